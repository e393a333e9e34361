"""Web archives: legacy ARC files in, WARC files out and in again.

An ARC file is a row of records, each a header line with a declared length and then that many bytes.
What the header line holds depends on the version that the file names in its first record. There are no
marks between records, so a file can only be read from its start. Archives are gzipped, as both formats
usually are: Spark then hands each file to one task, line by line, and no task holds more than a record.

Everything a WARC record needs beyond that is derived from the ARC record alone: the type, the time,
digests, and an identifier that is the same each time the file is converted.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.sources.storage import stored

RECORDS = "record_id string, type string, date string, uri string, ip string, content_type string, http binary, payload binary, payload_bytes long, payload_digest string, truncated boolean, refers_to string"
ARC_FIELDS = {"1": ["uri", "ip", "date", "type", "length"], "2": ["uri", "ip", "date", "type", "status", "checksum", "location", "offset", "name", "length"]}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
_FLUSH = 1 << 23


class Lines:
    """The bytes of one file, given as lines without their ends."""

    def __init__(self, lines: Iterator[bytes]) -> None:
        self.lines, self.rest = lines, b""

    def line(self) -> bytes | None:
        """The next line, or None after the last one."""
        rest, self.rest = self.rest, b""
        return rest[:-1] if rest else next(self.lines, None)

    def read(self, size: int) -> bytes:
        """The next `size` bytes, or fewer at the end of the file."""
        parts, got = [], 0
        while got < size and (line := self.line()) is not None:
            parts += line, b"\n"
            got += len(line) + 1
        data = b"".join(parts)
        self.rest = data[size:]
        return data[:size]


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Each file of a task with its lines; whatever the reader leaves of a file is passed over."""
    rows = ((path, line) for b in batches for path, line in zip(b.column("path").to_pylist(), b.column("line"), strict=True))
    ahead = next(rows, None)
    while ahead is not None:
        path = ahead[0]

        def lines():
            nonlocal ahead
            while ahead is not None and ahead[0] == path:
                yield ahead[1].as_py()
                ahead = next(rows, None)

        own = lines()
        yield path, own
        for _ in own:
            pass


def _read(spark: SparkSession, folder: str, records: Callable[[str, Lines], Iterator[dict]], with_payload: bool) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", "true").text(folder)
    frame = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("line"))
    names = StructType.fromDDL(RECORDS).names

    def parsed(batches):
        kept, size = [], 0
        for path, own in _files(batches):
            for record in records(path, Lines(own)):
                size += 500 + len(record["payload"]) * with_payload
                kept.append(record if with_payload else record | {"payload": None})
                if size > _FLUSH:
                    yield _batch(kept, names)
                    kept, size = [], 0
        yield _batch(kept, names)

    return frame.mapInArrow(parsed, RECORDS)


def _batch(records: list[dict], names: list[str]) -> pa.RecordBatch:
    types = {"http": pa.binary(), "payload": pa.binary(), "payload_bytes": pa.int64(), "truncated": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in records], types.get(n, pa.string())) for n in names], names)


def digest(data: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _text(data: bytes) -> str:
    return data.decode("utf-8", "replace")


def _http(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header with its status line and the empty line at its end, and the payload behind it."""
    if not block.startswith(b"HTTP/"):
        return None, block
    ends = re.search(rb"\r?\n\r?\n", block)  # some old servers end lines with a line feed only
    size = ends.end() if ends else len(block)
    return block[:size], block[size:]


def _header(line: bytes, version: str) -> dict | None:
    """The fields of an ARC header line, or None if it is not one. Addresses can hold spaces."""
    names = ARC_FIELDS[version]
    values = _text(line).rsplit(" ", len(names) - 1)
    found = dict(zip(names, values, strict=False))
    return found if len(values) == len(names) and found["length"].isascii() and found["length"].isdigit() and re.fullmatch(r"\d{8,14}", found["date"], re.ASCII) else None


def arc_records(path: str, file: Lines) -> Iterator[dict]:
    """The records of one ARC file. Lines that should be a header but are not are passed over, up to the
    next one that is; a record that the end of the file cuts short is marked."""
    version, number = "1", 0
    while (line := file.line()) is not None:
        if line.startswith(b"filedesc:"):
            version = "1" if _header(line, "2") is None else "2"
        header = _header(line, version)
        if header is None:
            continue
        length = int(header["length"])
        block = file.read(length)
        if line.startswith(b"filedesc:") and block[:1].decode("latin-1") in ARC_FIELDS:
            version = block[:1].decode()
        http, payload = _http(block)
        kind = "warcinfo" if line.startswith(b"filedesc:") else "response" if http is not None or line.startswith(b"dns:") else "resource"
        time = header["date"].ljust(14, "0")
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}", "type": kind,
            "date": f"{time[:4]}-{time[4:6]}-{time[6:8]}T{time[8:10]}:{time[10:12]}:{time[12:14]}Z",
            "uri": None if kind == "warcinfo" else re.sub(r"\s", "%20", header["uri"]), "ip": None if kind == "warcinfo" else header["ip"],
            "content_type": "application/http; msgtype=response" if http is not None else header["type"],
            "http": http, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload), "truncated": len(block) < length,
        }
        number += 1


def warc_records(path: str, file: Lines) -> Iterator[dict]:
    """The records of one WARC file. The digest and size of what a revisit refers to are those it declares;
    for all others they are computed."""
    while (line := file.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.line()) is not None and line.strip():
            name, _, value = _text(line).partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        http, payload = _http(block) if fields.get("content-type", "").startswith("application/http") else (None, block)
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"], "date": fields["warc-date"], "uri": fields.get("warc-target-uri"), "ip": fields.get("warc-ip-address"),
            "content_type": fields.get("content-type"), "http": http, "payload": payload, "payload_bytes": None if revisit else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload), "truncated": len(block) < length or "warc-truncated" in fields,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        }


def read_arc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all gzipped ARC files in a folder, as WARC knows them."""
    return _read(spark, folder, arc_records, with_payload)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all gzipped WARC files in a folder. A revisit has no payload of its own, so no `payload_bytes`."""
    return _read(spark, folder, warc_records, with_payload)


def with_originals(records: DataFrame) -> DataFrame:
    """The records with `original`: `record_id`, `http` and `payload_bytes` of what a revisit refers to, else null."""
    originals = records.where("type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.struct("record_id", "http", "payload_bytes").alias("original"))
    return records.join(originals, "refers_to", "left")


def revisits(records: DataFrame, newest: str, least_bytes: int = 0) -> DataFrame:
    """`record_id` of each response that an equal payload makes needless, with `original`, the one that stays.

    That is the response with the greatest `newest`, an SQL expression over the record's columns, then the greatest
    `record_id`. Payloads under `least_bytes` are never needless.
    """
    rows = records.where(F.col("type") == "response").where(F.col("payload_bytes") >= least_bytes)
    rows = stored(rows.select("record_id", "payload_digest", F.struct(F.expr(newest).alias("order"), "record_id", "uri", "date").alias("own")))
    kept = rows.groupBy("payload_digest").agg(F.max("own").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(kept, "payload_digest").where(F.col("record_id") != F.col("original.record_id")).select("record_id", "original")


def _warc_text(records: DataFrame) -> DataFrame:
    """One row of text for each record: its header, an empty line and its block."""
    revisit = F.col("original").isNotNull()
    block = F.concat(F.coalesce("http", F.lit(b"")), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))

    def line(name: str, value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), value)
        return text if when is None else F.when(when, text)

    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))), line("WARC-Record-ID", F.format_string("<%s>", "record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.lit(PROFILE), revisit), line("WARC-Refers-To", F.format_string("<%s>", "original.record_id"), revisit),
        line("WARC-Refers-To-Target-URI", F.col("original.uri"), revisit), line("WARC-Refers-To-Date", F.col("original.date"), revisit), line("WARC-Truncated", F.lit("disconnect"), F.col("truncated")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length(block).cast("string")),
    )
    return records.select(F.concat(header.cast("binary"), F.lit(END.encode()), block).cast("string").alias("record"))


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, newest: str = "date", least_bytes: int = 0) -> None:
    """Write all ARC files of a folder as gzipped WARC files, one for each task, into a new folder.

    Responses with equal payloads are written once, see `revisits`. The archives are read twice, as that takes
    less than moving payloads to each other; only where there are many revisits do payloads cross the network.
    """
    needless = revisits(read_arc(spark, arc_folder, with_payload=False), newest, least_bytes)
    records = read_arc(spark, arc_folder).join(needless, "record_id", "left")
    _warc_text(records).write.option("lineSep", END).option("compression", "gzip").text(warc_folder)
