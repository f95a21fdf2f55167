"""Hard negatives for contrastive training: rows of another label that are nearly as similar
to an anchor as its positives, by exact whole-number inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerline.llm.frames import small_batches

#: Rows and anchors that are multiplied with each other at once.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 1024
#: Blocks of rows that one task compares with a block of anchors.
BLOCKS_PER_TASK = 16
#: Doubles hold whole numbers below 2 ** 53 exactly.
WORD_BITS = 53
_LONG = np.iinfo(np.int64)
_WANTED = "array<struct<place:long,positive_id:long,positive_score:long,low:long,high:long>>"


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, one line per anchor.

    Components are shifted so that none is negative, and those of several rows are put into
    separate bit fields of one wide number. An anchor's component is then multiplied once for
    all of them, and each field of the sum is one row's product. Numbers below 2 ** 53 are
    multiplied as doubles, larger ones as Python's own. Products beyond 64 bits are cut to them.
    """
    width = anchors.shape[1]
    largest = max(np.abs(anchors).max(initial=0), np.abs(rows).max(initial=0))
    bits = int(4 * width * int(largest) ** 2).bit_length() + 1
    if bits > WORD_BITS:
        anchors, rows = (np.frompyfunc(int, 1, 1)(x) for x in (anchors, rows))
    least, floor = anchors.min(initial=0), rows.min(initial=0)
    shifted, packed = anchors - least, rows - floor
    if bits <= WORD_BITS:
        bits = max(1, int(width * shifted.max(initial=0) * packed.max(initial=0)).bit_length())
    fields = max(2, WORD_BITS // bits) if anchors.dtype == object else WORD_BITS // bits
    words = np.zeros((-(-len(rows) // fields), width), anchors.dtype)
    for k in range(fields):
        words[: len(packed[k::fields])] += packed[k::fields] * (1 << bits * k)
    products = shifted @ words.T
    products = products if products.dtype == object else products.astype(np.int64)
    out = np.zeros((len(anchors), len(rows)), products.dtype)
    for k in range(fields):
        out[:, k::fields] = (products[:, : len(rows[k::fields])] >> bits * k) & ((1 << bits) - 1)
    out += (rows.sum(axis=1) * least - width * least * floor).astype(out.dtype)
    out += (anchors.sum(axis=1) * floor).astype(out.dtype)[:, None]
    return np.clip(out, -_LONG.max, _LONG.max).astype(np.int64)


def first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, in order; ties go to the smaller id."""
    chosen = np.arange(len(scores))
    if len(scores) > count:
        chosen = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))][:count]


def _vectors(column: pa.ChunkedArray | pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number vectors, short ones filled up with 0, and which rows take part."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
    sizes = np.asarray(column.value_lengths().fill_null(0), np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    usable = np.isfinite(out).all(axis=1) & ~np.asarray(column.is_null())
    return np.nan_to_num(np.floor(scale * out[usable])), usable


def _lines(vectors: bytes, count: int) -> np.ndarray:
    flat = np.frombuffer(vectors)
    return flat.reshape(count, len(flat) // count)


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _blocks(rows: DataFrame, scale: float) -> DataFrame:
    """Rows packed into few rows of binary columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                vectors, usable = _vectors(part.column(2), scale)
                own = [np.asarray(part.column(k))[usable] for k in (0, 1)] + [vectors]
                if len(vectors):
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in own], ["ids", "labels", "vectors"])

    return rows.mapInArrow(pack, "ids binary, labels binary, vectors binary")


def _nearest(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], scale: float, count: int, same_label: bool) -> DataFrame:
    """For each thing an anchor wants, the first ``count`` rows with, or without, its label
    whose score lies between ``low`` and ``high``.

    All blocks of rows meet all blocks of anchors. Each pair of blocks has a key of its own,
    so that neither side is broadcast and no task has more than its share.
    """
    parts, shares = -(-sizes[1] // BLOCK_ANCHORS), -(-sizes[0] // (BLOCK_ROWS * BLOCKS_PER_TASK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))

    def block(table: pa.Table) -> pa.Table:
        vectors, usable = _vectors(table.column("vector"), scale)
        wants = table.column("wanted").combine_chunks().filter(pa.array(usable))
        owner = np.repeat(np.arange(len(wants)), np.asarray(wants.value_lengths(), np.int64))
        wants = np.column_stack([owner, *(np.asarray(x) for x in wants.flatten().flatten())]).astype(np.int64)
        own = [np.asarray(table.column(name))[usable] for name in ("id", "label")] + [vectors, wants]
        columns = {name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("a_ids", "a_labels", "a_vectors", "wants"), own)}
        return pa.table({"part": table.column("part")[:1], **columns})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    yield from _found(found)
                    part, found = row["part"], {}
                ids, labels, a_ids, a_labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "a_ids", "a_labels"))
                if not len(a_ids):
                    continue
                vectors, a_vectors = _lines(row["vectors"], len(ids)), _lines(row["a_vectors"], len(a_ids))
                width = max(vectors.shape[1], a_vectors.shape[1])
                scores = inner_products(_widened(a_vectors, width), _widened(vectors, width))
                before = None
                for anchor, *want in np.frombuffer(row["wants"], np.int64).reshape(-1, 6).tolist():
                    if anchor != before:
                        fitting = np.flatnonzero(((labels == a_labels[anchor]) == same_label) & (ids != a_ids[anchor]))
                        own, before = scores[anchor, fitting], anchor
                    inside = np.flatnonzero((own >= want[3]) & (own <= want[4]))
                    key = (int(a_ids[anchor]), *want[:3])
                    known = found.get(key, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    both = np.append(known[0], own[inside]), np.append(known[1], ids[fitting[inside]])
                    best = first(*both, count)
                    found[key] = both[0][best], both[1][best]
        yield from _found(found)

    wanting = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(1, parts))).cast("int"))
    blocks = wanting.groupBy("part").applyInArrow(block, "part int, a_ids binary, a_labels binary, a_vectors binary, wants binary")
    left = _blocks(rows, scale).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(max(1, shares))).cast("int"))
    pairs = left.withColumn("part", every(parts)).join(blocks.withColumn("share", every(shares)), ["part", "share"])
    found = pairs.mapInArrow(compare, "anchor_id long, place long, positive_id long, positive_score long, score long, id long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _found(found: dict) -> Iterator[pa.RecordBatch]:
    if found:
        sizes = np.array([len(scores) for scores, _ in found.values()])
        keys = np.repeat(np.array(list(found), np.int64), sizes, axis=0).T
        columns = [*keys, *(np.concatenate(x) for x in zip(*found.values()))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "place", "positive_id", "positive_score", "score", "id"])


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256.0,
    row_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Each component ``x`` counts as the whole number ``floor(scale * x)``; a row's score is its
    inner product with the anchor. An anchor's positives are the ``positives`` rows of its
    label with the highest scores. Of the rows of other labels that score between
    ``least_percent`` and ``most_percent`` of a positive, the ``negatives`` highest are its
    negatives. Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows without id, label or vector, or with a component that is null or not finite, take no
    part. A vector shorter than another is filled up with 0. Rows that repeat an id count one
    by one, but never for an anchor with that id; as anchors they count once, with the least
    label and vector. No anchors give no rows. Other columns are not read.
    """
    small_batches(rows.sparkSession)
    kept = rows.select(
        F.col(row_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("_anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    anchors = kept.where("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    candidates = kept.drop("_anchor")
    sizes = candidates.count(), anchors.count()
    anything = F.array(F.struct(*(F.lit(x).cast("long") for x in (0, 0, 0, -_LONG.max, _LONG.max))))
    nearest = _nearest(candidates, anchors.withColumn("wanted", anything.cast(_WANTED)), sizes, scale, positives, True)
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    bounds = nearest.select(
        F.col("anchor_id").alias("id"),
        F.struct(F.col("rank"), F.col("id"), F.col("score"), F.ceil(share(least_percent)), F.floor(share(most_percent))).alias("want"),
    )
    wants = bounds.groupBy("id").agg(F.collect_list("want").cast(_WANTED).alias("wanted"))
    found = _nearest(candidates, anchors.join(wants, "id"), sizes, scale, negatives, False)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
