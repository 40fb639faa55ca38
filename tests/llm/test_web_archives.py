"""ARC archives of both versions, converted and read back. All captures are made up for the test."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from courtside.llm import web_archives as wa

FIRST = "URL IP-address Archive-date Content-type Archive-length"
SECOND = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def _arc(version, captures):
    about = f"{version} 0 Test\n{FIRST if version == 1 else SECOND}\n\n".encode()
    out = b"filedesc://old-%d.arc 0.0.0.0 20080430204825 text/plain %d\n" % (version, len(about)) + about + b"\n"
    for url, date, mime, block in captures:
        extra = "" if version == 1 else "200 - - 17 old.arc "
        out += f"{url} 192.0.2.7 {date} {mime} {extra}{len(block)}\n".encode() + block + b"\n"
    return out


def _answer(payload, end=b"\r\n\r\n"):
    return b"HTTP/1.1 200 OK" + end[: len(end) // 2] + b"Content-Type: text/html" + end + payload


ODD = "Füße 日本 😀\r\n\r\nWARC/1.1\r\nhttp://x.example 192.0.2.7 20080430204825 text/html 3\n".encode()
CAPTURES = [
    ("http://a.example/1", "20080430204826", "text/html", _answer(b"same")),
    ("http://a.example/2", "20080430204827", "text/html; charset=x", _answer(ODD)),
    ("http://a.example/3", "20080430204828", "text/html", _answer(b"")),
    ("http://a.example/4", "20080430", "text/html", _answer(b"\xff\x00binary")),
    ("dns:a.example", "20080430204829", "text/dns", b"a.example. 60 IN A 192.0.2.7"),
]
LATER = [
    ("http://b.example/1", "20090101000000", "text/html", _answer(b"same", b"\n\n")),
    ("http://b.example/2", "20090101000001", "text/html", _answer(b"x" * 3_000_000)),
    ("http://b.example/3", "20090101000002", "-", _answer(b"")),
    ("http://b.example/4", "20090101000003", "text/html", _answer(b"same")),
]


@pytest.fixture
def archives(tmp_path):
    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "old-1.arc").write_bytes(_arc(1, CAPTURES))
    (folder / "old-2.arc.gz").write_bytes(gzip.compress(_arc(2, LATER)) + gzip.compress(b"\nno header line\n"))
    return folder


def _payload(block):
    return wa.split_answer(block)[1]


def test_captures_survive_the_conversion(spark, archives, tmp_path):
    wa.convert_archives(spark, str(archives), str(tmp_path / "warc"))
    rows = {r.url: r for r in wa.read_warc(spark, str(tmp_path / "warc")).collect() if r.type != "warcinfo"}
    assert set(rows) == {c[0] for c in CAPTURES + LATER}
    first = {_payload(b): u for u, _, _, b in reversed(CAPTURES + LATER)}
    for url, date, _, block in CAPTURES + LATER:
        row, payload = rows[url], _payload(block)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_length == len(payload) and bytes(row.head) == wa.split_answer(block)[0]
        assert row.date.startswith(f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10] or '00'}")
        if first[payload] == url:
            assert bytes(row.payload) == payload and row.refers_to is None
            assert row.type == ("resource" if url.startswith("dns") else "response")
        else:
            assert (row.type, row.refers_to, row.refers_to_url) == ("revisit", rows[first[payload]].record_id, first[payload])


def test_short_payloads_and_another_keeper(spark, archives, tmp_path):
    wa.convert_archives(spark, str(archives), str(tmp_path / "warc"), keeper=F.col("url"), least=1)
    rows = {r.url: (r.type, r.refers_to_url) for r in wa.read_warc(spark, str(tmp_path / "warc"), payloads=False).collect()}
    assert rows["http://a.example/1"] == rows["http://b.example/1"] == ("revisit", "http://b.example/4")
    assert rows["http://a.example/3"] == rows["http://b.example/3"] == ("response", None)


def test_damaged_and_empty_archives(spark, tmp_path):
    whole = _arc(1, CAPTURES[:2])
    damaged = whole.replace(b"text/html 4", b"text/html four", 1)
    assert [f["url"] for _, f, _ in wa.arc_captures(damaged)][-1] == "http://a.example/2"
    assert len(list(wa.arc_captures(whole[:-50]))[-1][2]) == len(CAPTURES[1][3]) - 49
    assert list(wa.arc_captures(b"")) == []
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "empty.arc").write_bytes(b"")
    wa.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert wa.read_warc(spark, str(tmp_path / "warc")).count() == 0
