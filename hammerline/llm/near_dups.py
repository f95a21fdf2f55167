"""Near-duplicates by banded MinHash and odd sketches, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.components import connected_components
from hammerline.llm.frames import small_batches
from hammerline.llm.textscan import SLICE_BYTES, by_length, gather, mixed, shingles, utf8, words

#: MinHash values of a document.
SAMPLES = 224
#: Chance, at most, that two documents exactly as similar as asked for share no band.
MISSED = 2e-5
#: Bits of an odd sketch: each sample flips one, so only samples that differ leave a trace.
SKETCH_BITS = 1024
#: A pair is compared in full unless its sketches put it this far below the threshold, which
#: is five standard errors.
MARGIN = 0.12
#: Documents of one candidate group compared by one task; larger groups are dealt in pairs
#: of such blocks.
BLOCK = 2000

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (2, SAMPLES), np.uint32) * np.uint32(2) + np.uint32(1)


def band_rows(percent: int) -> int:
    """The most samples in a band that keep missed pairs as rare as ``MISSED``."""
    fine = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (SAMPLES // r) <= MISSED]
    return max(fine, default=1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of the texts as distinct shingle hashes, sorted for each text, and offsets."""
    data, offsets = utf8(texts)
    for i, j in by_length(np.diff(offsets), SLICE_BYTES):
        hashes, ends = shingles(*words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]), size)
        sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def min_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SAMPLES`` values for each set that is not empty."""
    narrow = (hashes >> np.uint64(32)).astype(np.uint32) ^ hashes.astype(np.uint32)
    starts = offsets[:-1]
    return np.stack([np.minimum.reduceat(narrow * a + b, starts) for a, b in _FACTORS.T], axis=1)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples, as rows of 64-bit words."""
    number = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    bits = mixed(samples.astype(np.uint64) | number) % np.uint64(SKETCH_BITS)
    rows = np.repeat(np.arange(len(samples)), SAMPLES)
    flips = np.bincount(rows * SKETCH_BITS + bits.ravel().astype(np.int64), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips % 2).astype(np.uint8).reshape(len(samples), -1), axis=1).view(np.uint64)


def most_odd_bits(percent: int) -> int:
    """Differing bits of two sketches up to which the documents may be similar enough."""
    changed = 2 * SAMPLES * (1 - max(percent / 100 - MARGIN, 0))
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * changed / SKETCH_BITS))) + 1


def links_within(ids: list, sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple]:
    """Links that join all documents of a block that are similar, directly or by way of
    others. Pairs already joined are not compared, and no pair is compared in full whose
    sketches rule it out."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(int(flat.max()) + 1, bool)
    group, limit, out = np.arange(len(sets)), most_odd_bits(percent), []
    for i in range(len(sets) - 1):
        later = np.arange(i + 1, len(sets))
        small, large = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
        later = later[(group[later] != group[i]) & (100 * small >= percent * large)]
        odd = np.bitwise_count(sketches[later] ^ sketches[i]).sum(axis=1)
        later = later[odd <= limit]
        if not len(later):
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        present[own] = True
        hits = present[gather(flat, starts[later], sizes[later])]
        common = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes[later]) - sizes[later])
        present[own] = False
        for j in later[100 * common >= percent * (sizes[later] + sizes[i] - common)]:
            if group[j] != group[i]:
                out.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return out


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent``
    or more, directly or by way of other documents.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``, where
    ``component_id`` is the smallest id of the group and its document is kept. Words are
    told apart by white space, A-Z count as a-z. A text with fewer words than a shingle is
    one shingle; without words, or null, it is linked with nothing. Rows that repeat an id share
    a group; rows without an id are linked with nothing. Other columns are not read.

    Equal sets are one node from the start. Nodes that share a band of MinHash values form
    candidate groups, which are found without gathering them; only their texts are read
    again. Tasks compare a group's full sets block by block, all blocks with all others, so
    every link between candidates is found, however large the group.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    per_band = band_rows(percent)
    bands = SAMPLES // per_band

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for hashes, offsets in shingle_sets(batch.column(1), shingle_words):
                sizes = np.diff(offsets)
                full = sizes > 0
                keys, one, two = np.zeros((len(sizes), bands), np.uint64), np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
                if full.any():
                    starts = np.append(offsets[:-1][full], len(hashes))
                    samples = min_hashes(hashes, starts)[:, : bands * per_band].reshape(-1, bands, per_band)
                    key = np.tile(np.arange(bands, dtype=np.uint64), (len(samples), 1))
                    for k in range(per_band):
                        key = mixed(key + samples[:, :, k]) + np.uint64(k)
                    keys[full] = key
                    one[full] = np.add.reduceat(mixed(hashes), starts[:-1])
                    two[full] = np.add.reduceat(mixed(hashes ^ np.uint64(0x5555555555555555)), starts[:-1])
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.ravel().view(np.int64)))
                columns = [batch.column(0)[done : done + len(sizes)], pa.array(sizes), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists]
                done += len(sizes)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "one", "two", "bands"])

    sketched = materialize(rows.mapInArrow(sketch, "doc_id long, n_shingles long, one long, two long, bands array<long>"))
    linkable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize(linkable.groupBy("one", "two").agg(F.min("doc_id").alias("node")))
    candidates = _sharing_bands(linkable.join(nodes.select("node"), F.col("doc_id") == F.col("node"), "left_semi"))
    links = _confirmed(rows, connected_components(candidates), shingle_words, percent)
    groups = connected_components(links)
    members = linkable.select("doc_id", "n_shingles", "one", "two").join(nodes, ["one", "two"]).join(groups, "node", "left")
    alone = sketched.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = members.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")).unionByName(alone)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _sharing_bands(nodes: DataFrame) -> DataFrame:
    """A link from each node to the smallest node in each of its bands."""
    keys = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    first = keys.groupBy(F.col("key").alias("_key")).agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return keys.join(first, F.col("key") == F.col("_key")).where("node > first").select("node", "first").distinct()


def _confirmed(rows: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between candidates, from the full shingle sets of each candidate group."""
    roots = members.select("component").distinct().select(F.col("component").alias("node"), "component")
    members = materialize(members.unionByName(roots))
    # Only groups beyond one block are looked up: one row for every BLOCK documents at most.
    large = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    members = members.join(F.broadcast(large), "component", "left").fillna(1, "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Block k of n meets every other: pairs (k, n - 1) ... and (0, k) ...; a single one, itself.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != own) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own))
    placed = members.select("node", "component", pairs.alias("pairs"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for hashes, offsets in shingle_sets(batch.column(3), shingle_words):
                n = len(offsets) - 1
                lists = pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[done : done + n] for k in range(3)), lists], ["node", "component", "pairs", "shingles"])
                done += n

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_pylist()
        own = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in own])])
        found = links_within(ids, own, odd_sketches(min_hashes(np.concatenate(own), offsets)), percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    chosen = rows.join(placed, F.col("doc_id") == F.col("node")).select("node", "component", "pairs", "text")
    chosen = chosen.mapInArrow(sets, "node long, component long, pairs array<int>, shingles binary")
    chosen = chosen.select("node", "shingles", "component", F.explode("pairs").alias("pair"))
    return chosen.groupBy("component", "pair").applyInArrow(compare, "a long, b long")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`near_duplicates` keeps."""
    dropped = near_duplicates(docs, shingle_words, percent, doc_id, text).where(~F.col("kept"))
    dropped = dropped.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(dropped, docs[doc_id] == dropped["_id"], "left_anti")
