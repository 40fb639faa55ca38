"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of a file is addressed by the hash of its text, so copies under other paths and
unchanged versions are one blob. The ledger remembers which rule versions have scanned which
blobs and what they found. A run scans only the pairs that the ledger lacks, and joins old and
new findings back to every path that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.llm.columns import let, running, saved
from courtside.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret. Matches do not overlap and are taken from the left;
    then those whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key from its first line to its last. If the last line is missing, the key ends with its
# base64 text: long runs of it, and a shorter one up to the end of a line. Line breaks may be
# written as escapes, and lines may be indented, quoted or commented. Possessive quantifiers keep
# the matcher from recursing over long texts.
_BASE64, _BETWEEN = "[A-Za-z0-9+/=]", r"""\x20\t\r\\"'`,;>#*|-"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
    r"(?:(?!-----)[\s\S])*+-{5,}END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:[\n{_BETWEEN}]*+n?(?:Proc-Type|DEK-Info|Comment):[^\n]*+)*+"
    rf"(?:(?:[\n{_BETWEEN}]++{_BASE64}{{16,}}+)++"
    rf"(?:[{_BETWEEN}]*+\n?+[{_BETWEEN}]*+{_BASE64}{{1,15}}+(?:(?<==)|(?![^\r\n\\'\x22])))?+)?+)"
)

# Kinds in report order: assignments of a value to a telling name, cloud access key ids, long
# hexadecimal strings, private key blocks, signed web tokens, and the token prefixes of two
# widely used services.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
)
SPANS = "array<struct<start:int,rank:int,stop:int,key:string>>"
BLOCK_CHARS = 1024


def match_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``rule`` matches, in characters; the end is exclusive.

    The text between matches and the matches themselves alternate, so a match ends where the lengths of
    all gaps and matches up to it add up to.
    """
    pattern = F.lit(rule.pattern)
    matches = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda whole, part: F.struct(F.length(whole).alias("size"), (F.length(part) >= rule.least).alias("counts")),
    )

    def place(found: Column) -> Column:
        steps = let(F.split(text, rule.pattern), lambda gaps: F.transform(found, lambda m, i: m["size"] + F.length(F.get(gaps, i))))
        ends = F.zip_with(found, running(steps, lambda a, b: a + b), lambda m, stop: F.struct(m.alias("m"), stop.alias("stop")))
        return F.transform(
            F.filter(ends, lambda e: e["m"]["counts"]),
            lambda e: F.struct(
                (e["stop"] - e["m"]["size"]).alias("start"), F.lit(rank).alias("rank"), e["stop"].alias("stop"), F.lit(rule.key).alias("key")
            ),
        )

    return F.when(F.regexp_like(text, pattern), let(matches, place)).otherwise(F.array().cast(SPANS))


def blob_id(text: Column) -> Column:
    """Content address of a version; NULL is the same as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger of no scans: ``blob``, the ``scanned`` rule keys, and the spans ``found``."""
    return spark.createDataFrame([], f"blob string, scanned array<string>, found {SPANS}")


def scan_new_blobs(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the blobs of ``versions`` (``path``, ``text``) that some rule has not scanned.

    One copy of each such blob is scanned, by the missing rules only. Append the result to the ledger.
    """
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = versions.select("path", blob_id(F.col("text")).alias("blob")).groupBy("blob").agg(F.min("path").alias("path"))
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
    todo = blobs.join(seen, "blob", "left").select(
        "blob", "path", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))).alias("scanned")
    )
    todo = todo.where(F.size("scanned") > 0)
    texts = versions.select("path", blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    # Texts are only streamed past the small table of blobs, never sorted. A path may have other
    # versions, so the blob has to agree too.
    chosen = texts.join(todo.hint("shuffle_hash"), ["path", "blob"])
    found = [
        F.when(F.array_contains("scanned", r.key), match_spans(F.col("text"), r, rank)).otherwise(F.array().cast(SPANS))
        for rank, r in enumerate(rules)
    ]
    scans = chosen.select("blob", "scanned", F.sort_array(F.concat(*found)).alias("found"))
    return scans.dropDuplicates(["blob"])  # repeated rows of one version


def path_findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every version of every path with its ``blob`` and the ``spans`` that the current ``rules`` found in it."""
    current = F.array(*[F.lit(r.key) for r in rules])
    found = ledger.where(F.size("found") > 0).groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("spans"))
    kept = F.sort_array(F.filter("spans", lambda s: F.array_contains(current, s["key"])))
    # Repeated ledger rows repeat their spans, which stand side by side once they are sorted.
    once = let(kept, lambda x: F.filter(x, lambda s, i: (i == 0) | (s != F.get(x, i - 1))))
    found = found.select("blob", once.alias("spans"))
    paths = versions.select("path", blob_id(F.col("text")).alias("blob"))
    return paths.join(found, "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def scan_documents(documents: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings of every document (``doc_id``, ``blob``, ``spans``) and the ledger rows that this run adds.

    The new rows are written to the checkpoint folder; append them to the stored ledger to make
    the next run incremental. Only ``doc_id`` and ``text`` are read.
    """
    versions = documents.select(F.col("doc_id").alias("path"), "text")
    ledger = empty_ledger(documents.sparkSession) if ledger is None else ledger
    new = saved(scan_new_blobs(versions, ledger), "secret-ledger")
    return path_findings(versions, ledger.unionByName(new)).withColumnRenamed("path", "doc_id"), new


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``[secret]``; overlapping spans give one mark.

    ``spans`` are sorted by ``start``. The text is cut into blocks once, so taking a piece out of it
    does not count characters from the beginning each time.
    """

    def piece(blocks: Column, start: Column, stop: Column) -> Column:
        first = F.floor(start / BLOCK_CHARS).cast("int")
        last = F.floor((stop - 1) / BLOCK_CHARS).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.when(stop > start, F.substr(near, start - first * BLOCK_CHARS + 1, stop - start)).otherwise("")

    def marked(blocks: Column, reached: Column) -> Column:
        def before(span: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(reached, i - 1)).otherwise(0)
            return F.when(span["start"] >= done, F.concat(piece(blocks, done, span["start"]), F.lit("[secret]"))).otherwise("")

        rest = piece(blocks, F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), F.lit(0))
    reached = running(F.transform(spans, lambda s: s["stop"]), F.greatest)
    cut = let(F.struct(blocks.alias("blocks"), reached.alias("reached")), lambda c: marked(c["blocks"], c["reached"]))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def redacted_documents(documents: DataFrame) -> DataFrame:
    """All documents with their columns, and every secret in ``text`` replaced by a mark."""
    findings, _ = scan_documents(documents)
    findings = findings.where(F.size("spans") > 0).select(F.col("doc_id").alias("_found_id"), "blob", "spans")
    findings = findings.dropDuplicates(["_found_id", "blob"])  # repeated rows must not multiply
    whole = documents.select(F.struct("*").alias("doc"), blob_id(F.col("text")).alias("_blob"))
    same = (F.col("doc.doc_id") == F.col("_found_id")) & (F.col("_blob") == F.col("blob"))
    joined = whole.join(findings.hint("shuffle_hash"), same, "left")
    clean = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(redact(F.col("doc.text"), F.col("spans")))
    return joined.select(*[(clean if c == "text" else F.col("doc").getField(c)).alias(c) for c in documents.columns])


def document_secrets(spark: SparkSession, store: str) -> DataFrame:
    """Count the secrets in every document of ``store`` and list where they stand.

    ``base_sha256`` condenses the findings of the first three kinds, ``spans`` lists all of them
    as ``kind:start:end``.
    """
    findings, _ = scan_documents(spark.read.parquet(table_path(store, "documents")))
    kind = lambda s: F.element_at(F.split(s["key"], "@"), 1)
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["stop"])), ",")
    return findings.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
