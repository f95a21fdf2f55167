"""Web archives: one gzip member for each record, written and read by Spark tasks."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.files import stream, written
from hammerline.llm.frames import small_batches, spread

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 16


class DamagedArchive(ValueError):
    """The bytes are not a whole archive, or a digest does not match."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(name: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member. A revisit has the HTTP header alone, whose Content-Length still
    tells the payload's size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        head.insert(4, f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to:
        head[5:5] = [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """One record: header fields by lower-case name, and its content block."""

    headers: dict[str, str]
    block: bytes = field(repr=False)

    def http_payload(self) -> tuple[int, bytes]:
        """The payload's stated size, and what of it the record holds."""
        head, _, body = self.block.partition(b"\r\n\r\n")
        for line in head.split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length":
                return int(value), body
        return len(body), body


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Records in order, with memory for one record at a time.

    Each gzip member is decompressed piece by piece and must hold one record, framed by
    its Content-Length; block and payload digests are verified where they are stated.
    """
    rest = b""
    while rest or (rest := source.read(_READ)):
        member = zlib.decompressobj(31)
        content = bytearray()
        while not member.eof:
            if not rest and not (rest := source.read(_READ)):
                raise DamagedArchive("the last gzip member is cut off")
            try:
                content += member.decompress(rest)
            except zlib.error as error:
                raise DamagedArchive(str(error)) from error
            rest = b""
        rest = member.unused_data
        yield _framed(content)


def _framed(content: bytearray) -> Record:
    end = content.find(b"\r\n\r\n")
    version, *lines = bytes(content[: max(end, 0)]).decode("utf-8", "replace").split("\r\n")
    if end < 0 or not version.startswith("WARC/"):
        raise DamagedArchive("a gzip member does not start with a record")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(headers.get("content-length", -1))
    block = bytes(content[end + 4 : end + 4 + max(length, 0)])
    if length < 0 or content[end + 4 + length :] != b"\r\n\r\n":
        raise DamagedArchive("a record is not as long as it says")
    record = Record(headers, block)
    _verify(headers.get("warc-block-digest"), block)
    if headers.get("warc-type") == "response":
        _verify(headers.get("warc-payload-digest"), record.http_payload()[1])
    return record


def _verify(stated: str | None, content: bytes) -> None:
    if stated and stated.lower().startswith("sha1:") and stated[5:].upper() != payload_digest(content):
        raise DamagedArchive("a digest does not match")


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record for each page to files in ``folder``; returns ``path, records``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with the
    smallest id is a response and the others revisit it; smaller ones are all responses.
    Null html is an empty payload, a null url leaves its field out, and rows that repeat
    the smallest id are all responses. Other columns are not read.
    """
    spark = pages.sparkSession
    small_batches(spark)
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(html, F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    shared = (
        rows.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    linked = rows.join(shared, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        path, records = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with written(path) as out:
            while batch is not None:
                for number, uri, text, first in zip(*(column.to_pylist() for column in batch.columns)):
                    refers_to = None if first is None else f"urn:page:{first}"
                    out.write(record_bytes(f"urn:page:{number}", uri, date, text.encode(), refers_to))
                    records += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return materialize(linked.mapInArrow(write, "path string, records long"))


_FIELDS = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string"


def read_archives(spark: SparkSession, files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives that the column ``path`` names.

    Returns ``record_id, record_type, uri, refers_to, payload_bytes, payload_digest`` and
    with ``payloads`` also ``payload``, which is null for revisits. A damaged archive
    fails the job with :class:`DamagedArchive`.
    """
    schema = pa.schema(
        [(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (x.split() for x in _FIELDS.split(", "))]
        + [("payload", pa.binary())] * payloads
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with stream(path) as source:
                    for record in read_records(source):
                        rows.append(_row(record, payloads))
                        size += len(record.block) * payloads + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = files.select("path").distinct()
    return spread(names, files.count()).mapInArrow(read, _FIELDS + ", payload binary" * payloads)


def _row(record: Record, payloads: bool) -> dict:
    length, payload = record.http_payload()
    bare = lambda name: (record.headers.get(name) or "").strip("<>") or None
    row = {
        "record_id": bare("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "uri": record.headers.get("warc-target-uri"),
        "refers_to": bare("warc-refers-to"),
        "payload_bytes": length,
        "payload_digest": (record.headers.get("warc-payload-digest") or "").partition(":")[2] or None,
    }
    return row | {"payload": payload if row["record_type"] == "response" else None} if payloads else row
