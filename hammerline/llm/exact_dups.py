"""Exact duplicates by a cuckoo-filter index over digests of normalised text."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import Optional

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.frames import WHITE_SPACE

_SLOTS = 4
_KICKS = 100
#: Entries of one task's first pass before it hands them on and starts anew.
LOCAL_ENTRIES = 200_000
_INDEX = "digest binary, keep_id long, group_size long"


class CuckooIndex:
    """Digests in buckets of four, each with a 16-bit mark that answers most lookups.

    A digest has two possible buckets; its mark and either bucket give the other one. A
    matching mark is verified against the digest stored beside it, so answers are exact.
    When no place can be freed, the index doubles and is filled again from its digests.
    """

    def __init__(self, buckets: int = 256):
        self.size = 0
        self._empty(buckets)

    def _empty(self, buckets: int) -> None:
        self._last = buckets - 1  # a power of two, less one
        self._marks = array("H", bytes(2 * _SLOTS * buckets))
        self._entries: list = [None] * (_SLOTS * buckets)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        head = int.from_bytes(digest[:8], "little")
        mark = (head & 0xFFFF) or 1
        one = (head >> 16) & self._last
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._last)

    def _find(self, digest: bytes) -> int:
        mark, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
                if self._marks[slot] == mark and self._entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> Optional[list]:
        """The digest's entry ``[digest, keep_id, group_size]``, or None."""
        slot = self._find(digest)
        return None if slot < 0 else self._entries[slot]

    def insert(self, entry: list) -> None:
        """Add an entry whose digest is not in the index."""
        self.size += 1
        left = self._settle(entry)
        if left is not None:
            entries = [left, *self]
            self._empty(2 * (self._last + 1))
            while not all(self._settle(one) is None for one in entries):
                self._empty(2 * (self._last + 1))

    def _settle(self, entry: list) -> Optional[list]:
        """Place an entry, moving others to their second bucket; what is left over if full."""
        mark, one, two = self._places(entry[0])
        for bucket in (one, two):
            for slot in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
                if not self._marks[slot]:
                    self._marks[slot], self._entries[slot] = mark, entry
                    return None
        bucket = two
        for kick in range(_KICKS):
            slot = bucket * _SLOTS + kick % _SLOTS
            self._marks[slot], mark = mark, self._marks[slot]
            self._entries[slot], entry = entry, self._entries[slot]
            bucket = self._other(bucket, mark)
            for slot in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
                if not self._marks[slot]:
                    self._marks[slot], self._entries[slot] = mark, entry
                    return None
        return entry

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it was not there."""
        slot = self._find(digest)
        if slot >= 0:
            self._marks[slot], self._entries[slot] = 0, None
            self.size -= 1
        return slot >= 0

    def __iter__(self) -> Iterator[list]:
        return (entry for entry in self._entries if entry is not None)


def _grouped(most: Optional[int]):
    """Insert rows into an index; hand it on whole at the end, and beyond ``most`` entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, keep, size in zip(*(column.to_pylist() for column in batch.columns)):
                entry = index.get(digest)
                if size == 0:  # a digest to forget
                    index.delete(digest)
                elif entry is None:
                    index.insert([digest, keep, size])
                else:
                    entry[2] += size
                    if entry[1] is None or keep is not None and keep < entry[1]:
                        entry[1] = keep
            if most and index.size > most:
                yield from _rows(index)
                index = CuckooIndex()
        yield from _rows(index)

    return run


def _rows(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    entries = list(index)
    for i in range(0, len(entries), 50_000):
        digests, keeps, sizes = zip(*entries[i : i + 50_000])
        columns = [pa.array(digests, pa.binary()), pa.array(keeps, pa.int64()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["digest", "keep_id", "group_size"])


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one blank; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def digest_index(
    digests: DataFrame, earlier: Optional[DataFrame] = None, forgotten: Optional[DataFrame] = None
) -> DataFrame:
    """One row per live digest: ``digest, keep_id, group_size``.

    ``digests`` has the columns ``doc_id, digest`` of the documents to add. ``earlier`` is
    what an earlier call returned, and the digests of ``forgotten`` leave it first, so an
    index can be carried along as documents arrive and are withdrawn. Each task first
    gathers the copies among its own rows; a text with very many copies so reaches the
    task of its digest as one row from each.
    """
    rows = digests.select("digest", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    rows = rows.mapInArrow(_grouped(LOCAL_ENTRIES), _INDEX)
    if earlier is not None:
        rows = rows.withColumn("step", F.lit(2)).unionByName(earlier.withColumn("step", F.lit(0)))
        if forgotten is not None:
            gone = forgotten.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"))
            rows = rows.unionByName(gone.withColumn("step", F.lit(1)))
        rows = rows.repartition("digest").sortWithinPartitions("step").drop("step")
    else:
        rows = rows.repartition("digest")
    return rows.mapInArrow(_grouped(None), _INDEX)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the width of white space.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.
    Of equal texts the one with the smallest id is kept. Null text counts as empty; rows
    that repeat both id and text share one verdict; a row without an id is kept only if
    no equal text has one. Other columns are not read. An empty table gives no rows.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest")))
    index = digest_index(rows).withColumnRenamed("digest", "_digest")
    return rows.join(index, F.col("digest") == F.col("_digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    found = exact_duplicates(docs, doc_id, text).where(~F.col("kept"))
    dropped = found.select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest")).distinct()
    same = docs[doc_id].eqNullSafe(dropped["_id"]) & (text_digest(docs[text]) == dropped["_digest"])
    return docs.join(dropped, same, "left_anti")
