"""Converting legacy ARC web archives to WARC, and reading WARC archives back.

An ARC file starts with a description of itself that names its version and the fields of its
header lines. Then every capture has one header line, which ends with the length of what
follows, and the server's answer. Version 1 lines have five fields, version 2 lines ten.
``convert_archives`` writes every capture as a WARC record with the same content. Captures whose
payload another one holds too become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.llm.columns import saved

# Named fields of a header line before and after the content type, by version.
LEADING = ("url", "ip", "date")
TRAILING = {1: ("length",), 2: ("status", "checksum", "location", "offset", "filename", "length")}
DESCRIPTION = "filedesc://"
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 16 << 20

CAPTURE = "archive string, number long, version int, url string, ip string, date string, mime string, record_id string"
RECORD = "archive string, number long, type string, record_id string, date string, url string, refers_to string, refers_to_url string"
CONTENT = "payload_digest string, payload_length long, head binary, payload binary"


def _open(content: bytes) -> BinaryIO:
    """A stream over an archive's bytes, unpacked on the way if they are compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if content[:2] == b"\x1f\x8b" else raw


def _header_fields(line: bytes, version: int) -> dict[str, str] | None:
    """The named fields of an ARC header line, or None if it isn't one."""
    trailing = TRAILING[version]
    parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
    if len(parts) < len(LEADING) + 1 + len(trailing) or not re.fullmatch(r"\d+", parts[-1]) or not re.fullmatch(r"\d{8,14}", parts[2]):
        return None
    mime = " ".join(parts[len(LEADING) : -len(trailing)])
    return dict(zip(LEADING, parts)) | dict(zip(trailing, parts[-len(trailing) :])) | {"mime": mime}


def arc_captures(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Version, header fields and content of everything in an ARC file, its description included.

    Lines between records that are no header lines are skipped, so reading goes on behind a damaged
    record. A last record that is cut off is returned as far as it goes.
    """
    stream, version = _open(content), 1
    while line := stream.readline():
        description = line.startswith(DESCRIPTION.encode())
        fields = _header_fields(line, 1 if description else version)
        if fields is None:
            continue
        block = stream.read(int(fields["length"]))
        if description:
            number = re.match(rb"\s*(\d+)", block)
            version = 2 if number and int(number[1]) >= 2 else 1
        yield version, fields, block


def split_answer(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP answer with its closing blank line, and the payload behind it.
    Other content is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC records name it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(date: str) -> str:
    """An ARC date, 8 to 14 digits, as a WARC date; missing parts are the earliest ones."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _read(spark: SparkSession, folder: str, rows_of: Callable, schema: str, payloads: bool) -> DataFrame:
    """Rows of all archives in ``folder``. ``rows_of(name, content)`` yields them one by one."""
    fields = f"{schema}, {CONTENT}" if payloads else f"{schema}, {CONTENT.split(', head')[0]}"
    names = [f.split(" ")[0] for f in fields.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[f.split(" ")[1]])
                           for n, f in zip(names, fields.split(", "))])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in rows_of(path.as_py().rsplit("/", 1)[-1], content.as_py()):
                    rows.append({n: row[n] for n in names})
                    size += row["payload_length"] + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, fields)


def _content(block: bytes) -> dict:
    head, payload = split_answer(block)
    return {"payload_digest": payload_digest(payload), "payload_length": len(payload), "head": head, "payload": payload}


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every capture of the ARC files in ``folder``, plain or compressed, and their descriptions.

    ``record_id`` is made from the file's name and the capture's ``number`` in it, so it is the same in every run.
    Without ``payloads``, ``head`` and ``payload`` are left out. A file is read by one task and has to
    be smaller than 2 GB, compressed; archives are usually closed at about 100 MB.
    """

    def rows(name: str, content: bytes) -> Iterator[dict]:
        for number, (version, fields, block) in enumerate(arc_captures(content)):
            identity = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}"
            known = {k: fields[k] for k in ("url", "ip", "mime")} | {"date": iso_date(fields["date"])}
            yield {"archive": name, "number": number, "version": version, "record_id": identity} | known | _content(block)

    return _read(spark, folder, rows, CAPTURE, payloads)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and content of every record of a WARC file."""
    stream = _open(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()) != b"":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files in ``folder``. The digest and length of a payload are measured;
    for revisits, which have none, they are those that the record states."""

    def rows(name: str, content: bytes) -> Iterator[dict]:
        for number, (fields, block) in enumerate(warc_records(content)):
            get, found = fields.get, _content(block)
            if get("warc-type") == "revisit":
                found["payload_digest"] = get("warc-payload-digest", "").removeprefix("sha1:")
                found["payload_length"] = int(get("payload-length", 0))
            yield {
                "archive": name,
                "number": number,
                "type": get("warc-type"),
                "record_id": get("warc-record-id", "").strip("<>"),
                "date": get("warc-date"),
                "url": get("warc-target-uri"),
                "refers_to": get("warc-refers-to", "").strip("<>") or None,
                "refers_to_url": get("warc-refers-to-target-uri"),
            } | found

    return _read(spark, folder, rows, RECORD, payloads)


def payload_holders(captures: DataFrame, keeper: Column, least: int = 0) -> DataFrame:
    """For every payload of at least ``least`` bytes that several captures have: its digest, the number of
    ``copies``, and the ``holder``, the capture with the highest ``keeper`` (then the highest record id)."""
    holder = F.struct(keeper.alias("keeper"), "record_id", "url", "date")
    able = captures.where((F.col("payload_length") >= least) & ~F.col("url").startswith(DESCRIPTION))
    holders = able.groupBy(F.col("payload_digest").alias("digest")).agg(F.count("*").alias("copies"), F.max(holder).alias("holder"))
    return holders.where("copies > 1").select("digest", "copies", F.col("holder").dropFields("keeper").alias("holder"))


def with_holders(captures: DataFrame, holders: DataFrame, least: int = 0) -> DataFrame:
    """Add ``holder`` to the captures whose payload another capture holds, and NULL to all others.

    Payloads with over a thousandth of all copies are at most a thousand, so these are broadcast.
    Their captures are dealt by their own ids after that, and no other payload can fill a task.
    """
    total = holders.agg(F.sum("copies")).first()[0] or 0
    common = holders.where(F.col("copies") * 1000 > total).select(F.col("digest").alias("common"), F.col("holder").alias("by_common"))
    rare = holders.where(F.col("copies") * 1000 <= total).select("digest", F.col("holder").alias("by_digest"))
    able = (F.col("payload_length") >= least) & ~F.col("url").startswith(DESCRIPTION)
    rows = captures.join(F.broadcast(common), able & (F.col("payload_digest") == F.col("common")), "left")
    rows = rows.withColumn("key", F.when(able & F.col("common").isNull(), F.col("payload_digest")).otherwise(F.col("record_id")))
    rows = rows.join(rare, F.col("key") == F.col("digest"), "left").withColumn("holder", F.coalesce("by_common", "by_digest"))
    other = F.col("holder.record_id") != F.col("record_id")
    return rows.withColumn("holder", F.when(other, F.col("holder"))).drop("common", "by_common", "key", "digest", "by_digest")


def warc_text() -> Column:
    """A capture with its ``holder`` as the text of a WARC record, without the blank lines at its end."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    text = lambda value: F.lit(value)
    http, described = F.length("head") > 0, F.col("url").startswith(DESCRIPTION)
    revisit = F.col("holder").isNotNull()
    kind = F.when(described, "warcinfo").when(revisit, "revisit").when(http, "response").otherwise("resource")
    about = F.concat(text("format: WARC File Format 1.1\r\ndescription: converted from "), F.substring("url", len(DESCRIPTION) + 1, 1 << 30), text("\r\n"))
    block = F.when(described, about.cast("binary")).when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    content_type = F.when(described, "application/warc-fields").when(http, "application/http;msgtype=response").otherwise(F.col("mime"))
    capture = lambda value: F.when(~described, value)
    header = F.concat(
        text("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(text("<"), "record_id", text(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", capture(F.col("url"))),
        line("WARC-IP-Address", capture(F.col("ip"))),
        line("WARC-Payload-Digest", capture(F.concat(text("sha1:"), "payload_digest"))),
        line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        line("WARC-Refers-To", F.concat(text("<"), "holder.record_id", text(">"))),
        line("WARC-Refers-To-Target-URI", F.col("holder.url")),
        line("WARC-Refers-To-Date", F.col("holder.date")),
        line("Payload-Length", F.when(revisit, F.col("payload_length").cast("string"))),
        line("Content-Type", content_type),
        line("Content-Length", F.octet_length(block).cast("string")),
        text("\r\n"),
    )
    return F.concat(header.cast("binary"), block)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, keeper: Column | None = None, least: int = 0) -> None:
    """Write the captures of all ARC files in ``arc_folder`` as compressed WARC files to the new ``warc_folder``.

    Of captures with the same payload of ``least`` bytes or more, the one with the highest ``keeper``
    keeps it, by default the earliest. The others become revisits. Captures without an HTTP header
    become ``resource`` records. The archives are read twice: for the digests, and for their content.
    """
    earliest = -F.regexp_replace("date", "[^0-9]", "").cast("long") if keeper is None else keeper
    holders = saved(payload_holders(read_arc(spark, arc_folder, payloads=False), earliest, least), "payload-holders")
    records = with_holders(read_arc(spark, arc_folder), holders, least).select(warc_text().cast("string").alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_folder)
