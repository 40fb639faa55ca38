import pytest

WORDS = "river stone window garden paper silver morning bridge yellow market winter letter".split()


def prose(seed, n):
    """Made-up text of ``n`` words, different for every seed."""
    return " ".join(f"{WORDS[(seed * 7 + i * i + i // 5) % 12]}{(seed * 31 + i) % 97}" for i in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with odd rows: NULLs, blanks, ties, copies, a very long text, clashing columns."""
    rows = [
        (1, prose(1, 60), "en", "a"),
        (2, prose(1, 60), None, "a"),
        (3, prose(1, 59) + " changed", "en", None),
        (4, None, "en", "b"),
        (5, "", "fr", "b"),
        (6, " \n\t ", None, None),
        (7, "one two", "en", "b"),
        (8, prose(8, 30000), "de", "a"),
        (9, "x y z " * 60, "en", "a"),
        (10, "Été à Zürich 日本語 😀 " + prose(10, 80), "fr", "c"),
        (11, "\x00\x00\x00" + "\x00" * 200, "en", "c"),
    ]
    extra = [r + (len(r[1] or ""), 0.5, 7, ["w"], "clash", True) for r in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, "
    return spark.createDataFrame(extra, schema + "score double, size int, words array<string>, spans string, position boolean")
