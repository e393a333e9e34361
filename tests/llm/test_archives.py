"""Archives written by hand for the test, converted and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from martflow.llm import archives

FIRST = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
SECOND = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HTTP = b"HTTP/1.0 200 OK\r\nX-Note: \xff\r\n\r\n"


def _arc(version: int, records: list[tuple[bytes, bytes]]) -> list[bytes]:
    fields = b"" if version == 1 else b"200 - - 0 a.arc "
    rows = [(b"filedesc://a.arc 0.0.0.0 19990102030405 text/plain", FIRST if version == 1 else SECOND), *records]
    return [b"%s %s%d\n%s\n" % (head, fields, len(block), block) for head, block in rows]


def _record(url: bytes, block: bytes, date: bytes = b"20010203040506") -> tuple[bytes, bytes]:
    return b"%s 10.0.0.1 %s text/html" % (url, date), block


def _converted(spark, folder: str, files: dict[str, bytes], **how) -> dict:
    (Path(folder) / "arc").mkdir()
    for name, data in files.items():
        (Path(folder) / "arc" / name).write_bytes(data)
    archives.convert(spark, f"{folder}/arc", f"{folder}/warc", **how)
    rows = archives.with_originals(archives.read_warc(spark, f"{folder}/warc")).collect()
    assert len({r.record_id for r in rows}) == len(rows)
    return {r.uri: r for r in rows if r.type != "warcinfo"}


def test_both_versions(spark, scratch_dir):
    inner = b"a line\n" + _arc(1, [_record(b"http://inside/", b"not a record")])[1] + b"\r\n\r\nWARC/1.1\r\nend \xff\xfe\n\n"
    one = _arc(1, [_record(b"http://a/x y", HTTP + inner), _record(b"dns:a", b"20010203\n"), _record(b"ftp://a/f", b"file", b"20010203")])
    two = _arc(2, [_record(b"http://b/", HTTP), _record(b"http://c/", b"HTTP/1.0 200 OK\nA: b\n\npayload"), _record(b"http://d/", HTTP + b"\n" * 50_000)])
    # The first file is gzipped record by record, the second as a whole.
    found = _converted(spark, scratch_dir, {"a.arc.gz": b"".join(map(gzip.compress, one)), "b.arc.gz": gzip.compress(b"".join(two))})
    payloads = {"http://a/x%20y": inner, "dns:a": b"20010203\n", "ftp://a/f": b"file", "http://b/": b"", "http://c/": b"payload", "http://d/": b"\n" * 50_000}
    assert {uri: bytes(r.payload) for uri, r in found.items()} == payloads
    for uri, r in found.items():
        assert (r.payload_bytes, r.payload_digest) == (len(payloads[uri]), base64.b32encode(hashlib.sha1(payloads[uri]).digest()).decode())
        assert r.type == ("resource" if uri.startswith("ftp") else "response") and not r.truncated
    assert bytes(found["http://b/"].http) == HTTP and found["http://b/"].ip == "10.0.0.1"
    assert (found["ftp://a/f"].date, found["http://b/"].date) == ("2001-02-03T00:00:00Z", "2001-02-03T04:05:06Z")


def test_revisits_refer_to_the_newest(spark, scratch_dir):
    records = [_record(b"http://a/%d" % k, HTTP + b"same", b"2001020304050%d" % (k % 7)) for k in range(10)] + [_record(b"http://b/%d" % k, HTTP + b"s") for k in range(3)]
    found = _converted(spark, scratch_dir, {"a.arc.gz": gzip.compress(b"".join(_arc(1, records)))}, newest="uri", least_bytes=2)
    last = found.pop("http://a/9")
    assert last.type == "response" and bytes(last.payload) == b"same"
    for uri, r in found.items():
        if uri.startswith("http://a"):
            assert (r.type, r.refers_to, r.payload_digest, r.original.payload_bytes, bytes(r.http)) == ("revisit", last.record_id, last.payload_digest, 4, HTTP)
        else:
            assert (r.type, r.refers_to, bytes(r.payload)) == ("response", None, b"s")


def test_damaged_and_empty_files(spark, scratch_dir):
    good = _arc(1, [_record(b"http://a/", b"one"), _record(b"http://b/", b"two, and more")])
    data = good[0] + b"no header\nhttp://x/ 10.0.0.1 20010203040506 text/html many\n" + good[1] + good[2][:-9]
    found = _converted(spark, scratch_dir, {"a.arc.gz": gzip.compress(data), "b.arc.gz": gzip.compress(b""), "notes.txt": b"no archive"})
    assert {uri: (bytes(r.payload)[:5], r.truncated) for uri, r in found.items()} == {"http://a/": (b"one", False), "http://b/": (b"two, ", True)}
