"""BPE encoding that reuses the ids of passages shared between documents.

A rolling hash over the text's own bytes cuts it into chunks, so a passage that several
documents share is cut alike wherever it stands. The inner part of each distinct chunk is
encoded once by a task and remembered. Where two chunks join, the encoding is repaired:
the text from the join outwards to the nearest blank between two letters on either side
is encoded anew. Byte-level BPE never merges across such a blank, so from there on both
encodings agree exactly, and the result equals that of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.llm.frames import small_batches
from hammerline.llm.textscan import SLICE_BYTES, by_length, gather, run_hashes, utf8
from hammerline.llm.tokens import Encoder, Memory, encoder

#: Bytes that the rolling hash sees, and mean length of a chunk (a power of two).
WINDOW, CHUNK_BYTES = 16, 512
#: Ids of chunks that a task remembers before it starts anew.
CHUNK_IDS = 4_000_000

_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the hash of the last ``WINDOW`` bytes ends a chunk."""
    rolling, width, factor = _BYTE_VALUES[data], 1, 0x9E3779B1
    while width < WINDOW:
        longer = rolling.copy()
        longer[width:] += rolling[:-width] * np.uint32(factor)
        rolling, width, factor = longer, 2 * width, factor * factor % (1 << 32)
    return np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BYTES.bit_length() + 1) == 0) + 1


class ChunkedEncoder:
    """Encodes a text column as :class:`Encoder` does, with shared chunks encoded once."""

    def __init__(self, plain: Encoder):
        self.plain = plain
        self._memory = Memory(CHUNK_IDS, 1 << 17)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        data, offsets = utf8(texts)
        ids, counts = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for i, j in by_length(np.diff(offsets), SLICE_BYTES):
            part, ends = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            run = self._chunked if len(part) and self.plain.cuts_at_blanks(part) else self.plain.encode_utf8
            own, counts[i:j] = run(part, ends)
            ids.append(own)
        return np.concatenate(ids), counts

    def _chunked(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letter = _LETTER[data]
        blanks = np.flatnonzero((data[1:-1] == 0x20) & letter[:-2] & letter[2:]) + 1
        ends = np.union1d(chunk_ends(data), offsets[1:])
        ends = ends[ends > 0]
        # The first and last blank inside each chunk bound the part that is remembered.
        first = np.searchsorted(blanks, np.append(0, ends[:-1]), side="right")
        last = np.searchsorted(blanks, ends - 1) - 1
        inner = first < last
        starts, stops = blanks[first[inner]], blanks[last[inner]]
        cuts = np.unique(np.concatenate([offsets[:-1], starts, stops]))
        cuts = cuts[cuts < len(data)]
        lengths = np.diff(cuts, append=len(data))
        reused = np.zeros(len(cuts), bool)
        reused[np.searchsorted(cuts, starts)] = True

        hashes = run_hashes(data, cuts)

        def encode(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            joined = gather(data, cuts[pieces], lengths[pieces])
            return self.plain.encode_utf8(joined, np.concatenate([[0], np.cumsum(lengths[pieces])]))

        kept = np.flatnonzero(reused)
        at = self._memory.places(data, cuts[kept], lengths[kept], hashes[kept], lambda new: encode(kept[new]))
        repaired, repaired_counts = encode(np.flatnonzero(~reused))
        counts, begins = np.zeros(len(cuts), np.int64), np.zeros(len(cuts), np.int64)
        counts[~reused] = repaired_counts
        begins[~reused] = np.cumsum(repaired_counts) - repaired_counts
        counts[reused], begins[reused] = self._memory.counts[at], self._memory.starts[at] + len(repaired)
        flat = np.concatenate([repaired, self._memory.flat[: self._memory.used]])
        before = np.concatenate([[0], np.cumsum(counts)])
        return gather(flat, begins, counts), np.diff(before[np.searchsorted(cuts, offsets)])


_encoders: dict[str, ChunkedEncoder] = {}


def chunked_encoder(vocabulary: str) -> ChunkedEncoder:
    """This process's encoder for a vocabulary file; it remembers chunks between tasks."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = ChunkedEncoder(encoder(vocabulary))
    return _encoders[vocabulary]


Columns = Callable[[np.ndarray, np.ndarray], list[pa.Array]]


def id_lists(ids: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """The ids of each text as a list column."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))]


def encode(
    docs: DataFrame,
    vocabulary: str,
    doc_id: str = "doc_id",
    text: str = "text",
    columns: Columns = id_lists,
    schema: str = "ids array<int>",
) -> DataFrame:
    """Ids of every whole text: ``doc_id, ids``, in the rows' order.

    ``columns`` turns the ids and counts of a batch into other columns, with their
    ``schema``, where the lists themselves are not wanted. Null text counts as empty and
    has no ids. Repeated rows, ids and null ids are passed through; other columns are not read.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = chunked_encoder(vocabulary)
        for batch in batches:
            out = [batch.column(0), *columns(*own.encode(batch.column(1)))]
            yield pa.RecordBatch.from_arrays(out, names)

    kind = dict(docs.dtypes)[doc_id]
    names = ["doc_id", *(part.split()[0] for part in schema.split(", "))]
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, {schema}")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Texts of the rows that :func:`encode` returned: ``doc_id, text``. No ids give ''."""
    small_batches(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            lists = batch.column(1).fill_null([])
            counts = np.asarray(lists.value_lengths(), np.int64)
            texts = own.decode(np.asarray(lists.flatten(), np.int64), counts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", F.col("ids")).mapInArrow(run, f"doc_id {kind}, text string")
