"""Files of token ids in Simple-8b: as many ids as fit share each 64-bit word.

A word's top four bits select how many ids follow and how wide each is. Ids are coded in
blocks of ``BLOCK``, and the file tells where each block starts, so many blocks are coded
and decoded side by side, and any document is read without the ids before it.

Layout, little-endian: the words; the first word of each block; ids, first id and number of
ids of each document; then the trailer with the number of ids, words and documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.files import random_access, written
from hammerline.llm.frames import small_batches, spread
from hammerline.llm.tokens import encoder

BLOCK = 1024
#: Selector by position: how many values of how many bits. Selector 0 is the escape: the
#: next word is one value of more than 60 bits.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_TRAILER = struct.Struct("<8sQQQ")
_MAGIC = b"SIMPLE8B"
#: Ids in a file before the next one is begun.
FILE_IDS = 32 << 20


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks and the first word of each; values are unsigned 64-bit."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = values.astype(np.uint64)
    # The largest of the next `count` values decides whether a selector can be used.
    choice = np.zeros(n, np.int8)
    room = np.minimum(n, (np.arange(n) // BLOCK + 1) * BLOCK) - np.arange(n)
    top, reach = values, 1
    for selector in range(len(COUNTS) - 1, 0, -1):
        while reach < COUNTS[selector]:
            step = min(reach, int(COUNTS[selector]) - reach)
            wider = top.copy()
            np.maximum(top[: n - step], top[step:], out=wider[: n - step])
            top, reach = wider, reach + step
        fits = (top >> np.uint64(WIDTHS[selector]) == 0) & (room >= COUNTS[selector])
        if not fits.any():  # nor will more and narrower values
            break
        choice[fits] = selector
    # Follow the choices through all blocks at once.
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    firsts, rows = [], []
    active = np.arange(len(at))
    while len(active):
        firsts.append(at[active])
        rows.append(active)
        at[active] += COUNTS[choice[at[active]]]
        active = active[at[active] < ends[active]]
    firsts, rows = np.concatenate(firsts), np.concatenate(rows)
    firsts.sort()
    rows = firsts // BLOCK
    chosen = choice[firsts]
    sizes = np.where(chosen == 0, 2, 1)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    for selector in np.unique(chosen):
        own = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[place[own] + 1] = values[firsts[own]]
            continue
        word = np.full(len(own), int(selector) << 60, np.uint64)
        for k in range(COUNTS[selector]):
            word |= values[firsts[own] + k] << np.uint64(k * WIDTHS[selector])
        words[place[own]] = word
    starts = place[np.searchsorted(rows, np.arange(-(-n // BLOCK)))]
    return words, starts


def unpack(words: np.ndarray) -> np.ndarray:
    """The values of whole blocks."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if (selectors == 0).any():  # a word after an escape is a value, whatever its top bits
        for k in np.flatnonzero(selectors == 0):
            if selectors[k] == 0 and k + 1 < len(words):
                selectors[k + 1] = -1
    counts = np.where(selectors < 0, 0, COUNTS[selectors])
    place = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors[selectors >= 0]):
        own = np.flatnonzero(selectors == selector)
        if selector == 0:
            out[place[own]] = words[own + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            out[place[own] + k] = words[own] >> np.uint64(k * WIDTHS[selector]) & mask
    return out


class TokenFileWriter:
    """Writes documents' ids in the order given, with memory for a few blocks."""

    def __init__(self, out: pa.NativeFile):
        self._out, self._rest = out, np.zeros(0, np.uint32)
        self._blocks: list[np.ndarray] = []
        self._docs: list[np.ndarray] = []
        self.ids = self.words = self.docs = 0

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self._docs.append(np.stack([doc_ids, self.ids + np.cumsum(counts) - counts, counts]))
        self.ids += len(ids)
        self.docs += len(doc_ids)
        ids = np.concatenate([self._rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._write(ids[:whole])
        self._rest = ids[whole:]

    def _write(self, ids: np.ndarray) -> None:
        words, starts = pack(ids)
        self._blocks.append(starts + self.words)
        self.words += len(words)
        self._out.write(words.astype("<u8").tobytes())

    def close(self) -> None:
        self._write(self._rest)
        self._out.write(np.concatenate(self._blocks).astype("<i8").tobytes())
        self._out.write(np.concatenate(self._docs, axis=1).astype("<i8").tobytes())
        self._out.write(_TRAILER.pack(_MAGIC, self.ids, self.words, self.docs))


def read_documents(source: pa.NativeFile) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each document's id, first id in the file, and ids, with memory for some blocks and
    one document."""
    size = source.size()
    source.seek(size - _TRAILER.size)
    magic, ids, words, docs = _TRAILER.unpack(source.read(_TRAILER.size))
    if magic != _MAGIC:
        raise ValueError("not a file of token ids")
    blocks = -(-ids // BLOCK)
    source.seek(8 * words)
    starts = np.append(np.frombuffer(source.read(8 * blocks), "<i8"), words)
    table = np.frombuffer(source.read(24 * docs), "<i8").reshape(3, docs)
    held, base, block = np.zeros(0, np.uint32), 0, 0
    for doc_id, first, count in table.T.tolist():
        if first + count > base + len(held):
            until = min(blocks, max(-(-(first + count) // BLOCK), block + 512))
            source.seek(8 * int(starts[block]))
            more = np.frombuffer(source.read(8 * int(starts[until] - starts[block])), "<u8")
            held = np.concatenate([held[first - base :], unpack(more).astype(np.uint32)])
            base, block = first, until
        yield doc_id, first, held[first - base : first - base + count]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all documents and write their ids, each with ``end_id`` after it, in ascending
    order of id to files in ``folder``; returns ``path, first_doc, ids, before``, where
    ``before`` counts the ids of all files before this one.

    Null text counts as empty, a null id sorts first and is written as -1, and repeated ids
    follow one another. Other columns are not read. An empty table gives no files.
    """
    small_batches(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(vocabulary), 0
        batch = next(batches, None)
        while batch is not None:
            path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{part:04d}.ids"
            with written(path) as out:
                file, first = TokenFileWriter(out), batch.column(0)[0].as_py()
                while batch is not None and file.ids < FILE_IDS:
                    ids, counts = own.encode(batch.column(1))
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    file.add(batch.column(0).to_numpy(zero_copy_only=False), counts + 1, ids)
                    batch = next(batches, None)
                file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc": [first], "ids": [file.ids]})
            part += 1

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(rows.mapInArrow(write, "path string, first_doc long, ids long"))
    # One row for each file of millions of ids.
    earlier = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """What the files hold of each document: ``doc_id, start, n_tokens, ids_crc32``.

    ``files`` is what :func:`write_token_files` returned. ``start`` counts the ids of all
    documents before this one, and the checksum is over ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(column.to_pylist() for column in batch.columns)):
                rows = []
                with random_access(path) as source:
                    for doc_id, first, ids in read_documents(source):
                        rows.append((doc_id, before + first, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = spread(files.select("path", "before"), files.count())
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
