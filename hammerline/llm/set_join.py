"""Similarity join of documents by their word shingles, exact at any size of set.

Small and large sets are joined in different ways. For a small set, all subsets as large as
the overlap that a link needs are listed; two sets that share one are linked, and nothing is
compared. Large sets have too many subsets. They are found by inverted lists, whose keys are
parts of sets: the shingles are dealt into more parts by hash than two similar sets can
differ in, so at least one part is the same in both. The boundary between the two is where
subsets begin to cost more than lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.components import connected_components
from hammerline.llm.frames import small_batches
from hammerline.llm.near_dups import shingle_sets
from hammerline.llm.textscan import gather, mixed

#: Documents of one candidate group that a task compares; larger groups are dealt in pairs of
#: such blocks.
BLOCK = 2000
#: Width of a class of set sizes in percent: wide ones have more parts, narrow ones more sets
#: that belong to two classes.
CLASS_PERCENT = 130


class Sizes:
    """What sets of different sizes need for a similarity of ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent
        self.boundary = 0
        while self.subset_cost(self.boundary + 1) <= self.list_cost(self.boundary + 1):
            self.boundary += 1
        #: First size of each class of sets that are large, or similar to a large one.
        self.classes = [self.partners(self.boundary + 1)[0]]

    def overlap(self, a: int, b: int) -> int:
        """Common shingles that two sets need."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def partners(self, size: int) -> range:
        """Sizes of the sets that one may be similar to."""
        return range(-(-self.percent * size // 100), 100 * size // self.percent + 1)

    def subset_cost(self, size: int) -> int:
        return sum(comb(size, self.overlap(size, other)) for other in self.partners(size))

    def list_cost(self, size: int) -> int:
        """Keys in two classes, and the shingles to read for a comparison."""
        return 2 * self._parts(size) + size

    def _parts(self, largest: int) -> int:
        return 2 * largest * (100 - self.percent) // (100 + self.percent) + 1

    def classes_of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and parts of each set's class, and of the one above it in a second line.
        No parts where it needs no lists."""
        while len(self.classes) < 3 or self.classes[-2] <= sizes.max(initial=0):
            self.classes.append(max(self.classes[-1] + 1, self.classes[-1] * CLASS_PERCENT // 100))
        first = np.array(self.classes)
        parts = np.array([self._parts(end - 1) for end in self.classes[1:]])
        own = np.searchsorted(first, sizes, side="right") - 1
        reaches = 100 * sizes >= self.percent * first[own + 1]
        return np.stack([own, own + 1]), np.stack([np.where(own >= 0, parts[own], 0), np.where((own >= 0) & reaches, parts[own + 1], 0)])


@cache
def sizes_for(percent: int) -> Sizes:
    return Sizes(percent)


@cache
def _left_out(size: int, count: int) -> np.ndarray:
    """Every choice of ``count`` of ``size`` positions, one per line."""
    return np.array(list(combinations(range(size), count)), np.int64).reshape(comb(size, count), count)


def subset_keys(own: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Keys of a small set's subsets, one lot for each size of set it may be similar to: odd for
    its own size. Small sets are similar exactly if they share an odd key, or share an even one
    and differ in size."""
    values, out = mixed(own), [np.zeros(0, np.uint64)]
    for other in sizes.partners(len(own)):
        if other <= sizes.boundary:
            dropped = _left_out(len(own), len(own) - sizes.overlap(len(own), other))
            pair = mixed(np.array([min(len(own), other) << 32 | max(len(own), other)], np.uint64))
            kept = mixed(values.sum() - values[dropped].sum(axis=1, dtype=np.uint64) + pair)
            out.append(kept & ~np.uint64(1) | np.uint64(other == len(own)))
    return np.concatenate(out)


def list_keys(hashes: np.ndarray, offsets: np.ndarray, sizes: Sizes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of all sets, and ``len + 1`` offsets of each set's keys among them.

    A part without shingles says little. Sets that agree in no other part differ by exactly
    one shingle in the part after some empty one, so its key is joined with that part, whole
    and without each one of its shingles.
    """
    counts = np.diff(offsets)
    owner, values = np.repeat(np.arange(len(counts)), counts), mixed(hashes)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for number, parts in zip(*sizes.classes_of(counts)):
        tag = lambda at, part: mixed((number[at].astype(np.uint64) << np.uint64(33)) + part.astype(np.uint64))
        used = parts[owner] > 0
        own, high, value = owner[used], hashes[used] >> np.uint64(32), values[used]
        if not len(own):
            continue
        part = (high * parts[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)  # rises with the hash
        starts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (part[1:] != part[:-1])))
        own_run, part_run, total = own[starts], part[starts], np.add.reduceat(value, starts)
        owners.append(own_run)
        keys.append(mixed(total + tag(own_run, part_run)))
        filled = np.bincount(own_run, minlength=len(counts))
        for at in np.flatnonzero(filled < parts):
            first, last = np.searchsorted(own, [at, at + 1])
            mine, whole = part[first:last], value[first:last]
            empty = np.setdiff1d(np.arange(parts[at]), mine)
            for gap in empty:
                after = whole[mine == (gap + 1) % parts[at]]
                some = after.sum(dtype=np.uint64) - np.append(np.uint64(0), after)
                owners.append(np.full(len(some), at))
                keys.append(mixed(some + tag(np.array([at]), np.array([gap + (1 << 32)]))))
    owners, keys = np.concatenate(owners), np.concatenate(keys)
    return keys[np.argsort(owners, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(counts)))])


def links_within(ids: list, hashes: np.ndarray, offsets: np.ndarray, sizes: Sizes) -> list[tuple]:
    """Links that join all similar sets, directly or by way of others: the inverted lists of
    each set's keys are scanned for sets that it is not joined with yet."""
    counts, percent = np.diff(offsets), sizes.percent
    keys, ends = list_keys(hashes, offsets, sizes)
    _, keys = np.unique(keys, return_inverse=True)
    lists = np.repeat(np.arange(len(ids)), np.diff(ends))[np.argsort(keys, kind="stable")]
    lengths = np.bincount(keys)
    begins = np.cumsum(lengths) - lengths
    _, flat = np.unique(hashes, return_inverse=True)
    present, group, groups, out = np.zeros(int(flat.max()) + 1, bool), np.arange(len(ids)), len(ids), []
    for i in range(len(ids) - 1):
        own = keys[ends[i] : ends[i + 1]]
        own = own[lengths[own] > 1]
        if groups == 1 or not len(own):
            continue
        met = np.zeros(len(ids), bool)
        met[gather(lists, begins[own], lengths[own])] = True
        later = np.flatnonzero(met[i + 1 :]) + i + 1
        later = later[group[later] != group[i]]
        if not len(later):
            continue
        mine = flat[offsets[i] : offsets[i + 1]]
        present[mine] = True
        hits = present[gather(flat, offsets[later], counts[later])]
        present[mine] = False
        common = np.add.reduceat(hits.astype(np.int64), np.cumsum(counts[later]) - counts[later])
        for j in later[100 * common >= percent * (counts[later] + counts[i] - common)]:
            if group[j] != group[i]:
                out.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
                groups -= 1
    return out


def _lists(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.view(np.int64)))


def similar_sets(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by links between sets of word shingles with a Jaccard similarity of
    ``percent`` or more. No link is missed.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``, the smallest id
    that can be reached by links. Words are told apart by white space, A-Z count as a-z. A text
    with fewer words than a shingle is one shingle; without words, or null, it is linked with
    nothing. Rows that repeat an id share a group; rows without an id are linked with nothing.
    Other columns are not read. An empty table gives no rows.

    Equal sets are joined first and looked up once. Only texts that share a list are read again.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = sizes_for(percent)
        for batch in batches:
            done = 0
            for hashes, offsets in shingle_sets(batch.column(1), shingle_words):
                counts = np.diff(offsets)
                digests = np.zeros((2, len(counts)), np.uint64)
                for digest, salt in zip(digests, (0, 0x5555555555555555)):
                    digest[counts > 0] = np.add.reduceat(mixed(hashes ^ np.uint64(salt)), offsets[:-1][counts > 0]) if len(hashes) else 0
                small = [
                    subset_keys(hashes[a:b], sizes) if 0 < b - a <= sizes.boundary else np.zeros(0, np.uint64)
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
                ]
                subsets = _lists(np.concatenate(small), np.concatenate([[0], np.cumsum([len(x) for x in small])]))
                columns = [batch.column(0).slice(done, len(counts)), pa.array(counts), *map(pa.array, digests.view(np.int64))]
                done += len(counts)
                yield pa.RecordBatch.from_arrays(
                    [*columns, subsets, _lists(*list_keys(hashes, offsets, sizes))], ["doc_id", "n_shingles", "one", "two", "subsets", "parts"]
                )

    described = rows.mapInArrow(describe, "doc_id long, n_shingles long, one long, two long, subsets array<long>, parts array<long>")
    described = materialize(described)
    linkable = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Written first, so that a join with it can split a set that many documents have.
    nodes = materialize(linkable.groupBy("one", "two").agg(F.min("doc_id").alias("node")))
    distinct = linkable.join(nodes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
    lists = connected_components(_sharing(distinct, "parts"))
    similar = (F.col("key").bitwiseAND(F.lit(1)) == 1) | (F.col("least") < F.col("most"))
    links = _sharing(distinct, "subsets", similar).unionByName(_compared(rows, lists, shingle_words, percent))
    groups = connected_components(links)
    members = linkable.select("doc_id", "n_shingles", "one", "two").join(nodes, ["one", "two"]).join(groups, "node", "left")
    alone = described.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return members.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")).unionByName(alone)


def _sharing(nodes: DataFrame, keys: str, links: Column | None = None) -> DataFrame:
    """A link from each node to the smallest one that shares a key with it: ``a, b``. ``links``
    says which keys count, by the ``least`` and ``most`` shingles of the sets that have it."""
    listed = nodes.select(F.col("doc_id").alias("a"), "n_shingles", F.explode(keys).alias("key"))
    found = [F.min("a").alias("b"), F.max("a").alias("last")]
    if links is not None:
        found += [F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")]
    heads = listed.groupBy("key").agg(*found).where("b < last")
    heads = (heads if links is None else heads.where(links)).select("key", "b")
    return listed.join(heads, "key").where("a > b").select("a", "b").distinct()


def _compared(rows: DataFrame, lists: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between nodes that lists connect, from their full sets: ``a, b``."""
    roots = lists.select("component").distinct().select(F.col("component").alias("node"), "component")
    members = materialize(lists.unionByName(roots))
    # One row for every BLOCK documents at most, so it can be sent to every task.
    large = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    members = members.join(F.broadcast(large), "component", "left").fillna(1, "blocks")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    # Each two blocks meet in one task. A single block meets itself.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != own) | (F.col("blocks") == 1))
    placed = members.select("node", "component", F.transform(others, lambda x: F.least(x, own) * F.col("blocks") + F.greatest(x, own)).alias("pairs"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for hashes, offsets in shingle_sets(batch.column(3), shingle_words):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(done, n) for k in range(3)), _lists(hashes, offsets)], ["node", "component", "pairs", "shingles"]
                )
                done += n

    def compare(table: pa.Table) -> pa.Table:
        shingles = table.column("shingles").combine_chunks()
        offsets = np.concatenate([[0], np.cumsum(np.asarray(shingles.value_lengths(), np.int64))])
        found = links_within(table.column("node").to_pylist(), np.asarray(shingles.flatten()).view(np.uint64), offsets, sizes_for(percent))
        return pa.table({name: pa.array([link[k] for link in found], pa.int64()) for k, name in enumerate("ab")})

    chosen = rows.join(placed, F.col("doc_id") == F.col("node")).select("node", "component", "pairs", "text")
    chosen = chosen.mapInArrow(sets, "node long, component long, pairs array<int>, shingles array<long>")
    chosen = chosen.select("node", "shingles", "component", F.explode("pairs").alias("pair"))
    return chosen.groupBy("component", "pair").applyInArrow(compare, "a long, b long")
