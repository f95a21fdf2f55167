"""Packing documents' token ids into training sequences by first-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.llm.frames import small_batches
from hammerline.llm.tokens import encoder

#: Documents in a group on average; a task holds the ids of one group at a time.
GROUP_DOCUMENTS = 2000
#: Free places of a sequence that are worth cutting another piece for.
LEAST_GAP = 16


class Bins:
    """Sequences of equal capacity under a tournament tree of the room left in each, which
    finds the first one with room for a piece in logarithmic time."""

    def __init__(self, most: int, capacity: int):
        self._leaves = 1 << max(0, most - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)
        self.used = 0

    def place(self, length: int) -> int:
        """Take room in the first sequence that has it; returns the sequence."""
        room, at = self._room, 1
        while at < self._leaves:
            at = 2 * at if room[2 * at] >= length else 2 * at + 1
        sequence = at - self._leaves
        room[at] -= length
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        self.used = max(self.used, sequence + 1)
        return sequence

    def left(self) -> list[int]:
        """Room left in each used sequence."""
        return self._room[self._leaves : self._leaves + self.used]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of pieces ``(document, start, length)``.

    Whole sequences are cut from the front of long documents. The rests are placed by
    first-fit decreasing. Then the emptiest sequences are given up one by one, and their
    pieces, cut where needed, fill the gaps of the others.
    """
    full = [[(d, k, capacity)] for d, n in enumerate(lengths) for k in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, d) for d, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    bins = Bins(len(rests), capacity)
    packed: list[list[tuple[int, int, int]]] = [[] for _ in rests]
    for rest, document in rests:
        packed[bins.place(rest)].append((document, lengths[document] - rest, rest))
    left = bins.left()
    order = sorted(range(bins.used), key=lambda s: (left[s], s))
    gaps = [s for s in order if left[s] >= LEAST_GAP]
    while len(gaps) > 1 and sum(left[s] for s in gaps[:-1]) >= capacity - left[gaps[-1]]:
        given = packed[gaps.pop()]
        while given:
            document, start, length = given.pop()
            gap = gaps[0]
            taken = min(length, left[gap])
            packed[gap].append((document, start, taken))
            left[gap] -= taken
            if taken < length:
                given.append((document, start + taken, length - taken))
            if not left[gap]:
                gaps.pop(0)
    return full + [pieces for pieces in packed if pieces]


_PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def packed_sequences(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text", seed: int = 17
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``capacity`` ids.

    Returns one row per piece: ``sequence_id, offset`` (its place there), ``doc_id, start,
    length`` (what it holds of its document), ``doc_tokens`` and ``ids`` (little-endian
    unsigned 32-bit). Documents are dealt into random groups that are packed by themselves,
    so the work of a task does not grow with the table. Null text counts as empty: its
    document is the end id alone. Rows that repeat an id, or have none, are packed like any
    other. Other columns are not read; an empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            ids, counts = own.encode(batch.column(2))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            narrow = ids.astype("<u2") if not len(ids) or ids.max() < 1 << 16 else ids
            offsets = np.concatenate([[0], np.cumsum((counts + 1) * narrow.itemsize)]).astype(np.int32)
            lists = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(narrow)])
            columns = [batch.column(0), batch.column(1), pa.array(counts + 1), lists]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "doc_tokens", "ids"])

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("doc_tokens", "ascending")])
        group, doc_ids, lengths, lists = (table.column(name).to_pylist() for name in ("part", "doc_id", "doc_tokens", "ids"))
        rows = []
        for number, pieces in enumerate(pack_lengths(lengths, capacity)):
            offset = 0
            for document, start, length in pieces:
                size = len(lists[document]) // lengths[document]
                part = np.frombuffer(lists[document], f"<u{size}", length, start * size).astype("<u4").tobytes()
                rows.append((group[0] << 32 | number, offset, doc_ids[document], start, length, lengths[document], part))
                offset += length
        columns = [pa.array(column, pa.binary() if k == 6 else pa.int64()) for k, column in enumerate(zip(*rows))]
        return pa.Table.from_arrays(columns, [field.split()[0] for field in _PIECES.split(", ")])

    part = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(groups)).alias("part")
    rows = docs.select(part, F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.mapInArrow(encoded, "part long, doc_id long, doc_tokens long, ids binary")
    return rows.groupBy("part").applyInArrow(pack, _PIECES)
