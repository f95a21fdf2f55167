"""Severity of toxic text by cumulative-link ordinal regression.

A document's grade ``y`` of 0 (clean), 1 or 2 follows ``P(y <= k) = sigmoid(cut_k - w.x)``:
all grades share the weights ``w`` and differ only in their ordered cuts. ``x`` holds
hashed words and word beginnings, so inflected and joined forms of a term share evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.llm.frames import small_batches
from hammerline.llm.textscan import SLICE_BYTES, by_length, run_hashes, utf8

#: Hashed features; the weights are one float for each.
FEATURES = 1 << 18
#: Bytes of a word's beginnings that count as features beside the whole word.
BEGINNINGS = (6, 8)
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
GRADES = 3
#: A feature found in fewer documents of the sample has no weight.
MIN_DOCUMENTS = 4
RIDGE = 1e-4
#: Nor has one that toxic and clean documents have about equally often, by its log ratio.
LEAST_RATIO = 0.3

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the texts as feature numbers, values and offsets of each text's features.
    A feature's value is the square root of its share of the text's words."""
    data, offsets = utf8(texts)
    for i, j in by_length(np.diff(offsets), SLICE_BYTES):
        part, ends = _LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        inside = _LETTER[part]
        first = np.zeros(len(part) + 1, bool)
        first[ends] = True
        start = inside.copy()
        start[1:] &= ~inside[:-1] | first[1 : len(part)]
        starts = np.flatnonzero(start)
        if not len(starts):
            yield np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(j - i + 1, np.int64)
            continue
        place = np.arange(len(part)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(part)]])))
        texts_of = np.searchsorted(ends, starts, side="right") - 1
        keys = [run_hashes(part, starts, inside)]
        keys += [run_hashes(part, starts, inside & (place < size)) + np.uint64(size) for size in BEGINNINGS]
        number = np.concatenate([(key % np.uint64(FEATURES)).astype(np.int64) for key in keys])
        cells, counts = np.unique(np.tile(texts_of, len(keys)) * FEATURES + number, return_counts=True)
        rows = cells // FEATURES
        words = np.bincount(texts_of, minlength=j - i)
        values = np.sqrt(counts / words[rows]).astype(np.float32)
        yield cells % FEATURES, values, np.searchsorted(rows, np.arange(j - i + 1))


@dataclass(frozen=True)
class SeverityModel:
    """Shared weights and the ordered cuts between grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up, or more, for each score."""
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - scores[:, None], -60, 60)))


def _scores(weights: np.ndarray, number: np.ndarray, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[number] * values, dtype=np.float64)])
    return total[ends[1:]] - total[ends[:-1]]


def fit(number: np.ndarray, values: np.ndarray, ends: np.ndarray, grades: np.ndarray, rounds: int = 500) -> SeverityModel:
    """Maximum likelihood by accelerated gradient steps with a ridge penalty.

    Each feature is first scaled by how much more often graded documents have it than
    clean ones, which keeps rare words from being learnt by heart. Classes count alike,
    however rare they are in the sample.
    """
    rows = np.repeat(np.arange(len(grades)), np.diff(ends))
    toxic = grades > 0
    having = [np.bincount(number[pick[rows]], minlength=FEATURES) for pick in (toxic, ~toxic)]
    rate = [(have + 1) / (pick.sum() + 2) for have, pick in zip(having, (toxic, ~toxic))]
    scale = np.log(rate[0] / rate[1])
    scale[(having[0] + having[1] < MIN_DOCUMENTS) | (np.abs(scale) < LEAST_RATIO)] = 0
    features = np.flatnonzero(scale)
    used = scale[number] != 0
    ends = np.concatenate([[0], np.cumsum(used)])[ends]
    values, rows = (values * scale[number])[used], rows[used]
    number = np.searchsorted(features, number[used])
    share = np.bincount(grades, minlength=GRADES)
    balance = (1 / np.maximum(share, 1) / np.count_nonzero(share))[grades]
    state = np.concatenate([np.ones(len(features)), np.arange(GRADES - 1, dtype=float)])
    before, ahead = state, state
    for step in range(rounds):
        weights, cuts = ahead[: len(features)], np.sort(ahead[len(features) :])
        score = _scores(weights, number, values, ends)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        low, high = (1 / (1 + np.exp(-np.clip(score - edges[grades + k], -60, 60))) for k in (0, 1))
        chance = np.maximum(low - high, 1e-9)
        d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
        slope = balance * (d_high - d_low)  # of the loss, by the score
        of_weights = np.bincount(number, slope[rows] * values, len(features)) + RIDGE * weights
        of_cuts = [np.sum(balance * (d_low * (grades == k + 1) - d_high * (grades == k))) for k in range(GRADES - 1)]
        state = ahead - np.concatenate([of_weights, of_cuts])
        ahead = state + step / (step + 3) * (state - before)
        before = state
    shared = np.zeros(FEATURES, np.float32)
    shared[features] = state[: len(features)] * scale[features]
    return SeverityModel(shared, np.sort(state[len(features) :]))


def graded(number: np.ndarray, values: np.ndarray, ends: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: toxic documents are severe (2) if terms typical of toxic
    documents make up more of them than of the median toxic document, else mild (1)."""
    rows = np.repeat(np.arange(len(toxic)), np.diff(ends))
    rate = [(np.bincount(number[pick[rows]], minlength=FEATURES) + 1) / (pick.sum() + 2) for pick in (toxic, ~toxic)]
    typical = _scores((rate[0] > 4 * rate[1]).astype(float), number, values, ends)
    return np.where(toxic, np.where(typical > np.median(typical[toxic]), 2, 1), 0)


def severity_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Optional[SeverityModel]:
    """Fit on up to ``SAMPLE_PER_CLASS`` labelled documents of each class, chosen by a hash of
    their ids. None if the documents found are all of one class."""
    small_batches(docs.sparkSession)
    known = labels.where(F.col(toxic).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("toxic"))
    known = known.groupBy("_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    # At most twice SAMPLE_PER_CLASS rows of two numbers.
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), F.col("doc_id") == F.col("_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for number, values, ends in features(batch.column(1)):
                n, offsets = len(ends) - 1, pa.array(ends, pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (number.astype(np.int32), values)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[done : done + n], *lists], ["toxic", "number", "value"])
                done += n

    got = sample.select("toxic", "text").mapInArrow(extract, "toxic int, number array<int>, value array<float>").toArrow()
    label = got.column("toxic").to_numpy() == 1
    if label.all() or not label.any():
        return None
    number, values = (got.column(name).combine_chunks() for name in ("number", "value"))
    ends = np.concatenate([[0], np.cumsum(number.value_lengths().to_numpy())])
    number, values = number.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy()
    return fit(number, values, ends, graded(number, values, ends, label))


def toxic_severity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", reject_from: float = 0.5
) -> DataFrame:
    """Grade every document: ``doc_id, p_toxic, p_severe, severity, kept``.

    ``severity`` is the expected grade from 0 to 2; documents with a chance of ``reject_from``
    or more to be toxic at all are not kept. ``labels`` has ``doc_id, toxic`` (0 or 1) for some
    documents. Null and empty texts have no toxic words and are graded by the cuts alone;
    repeated rows and ids are graded one by one. Without labels of both classes the figures
    are null and everything is kept. Other columns are not read.
    """
    model = severity_model(docs, labels, doc_id, text, toxic)
    severity = _severity(model)(F.col(text).cast("string"))
    graded = docs.select(F.col(doc_id).alias("doc_id"), severity.alias("grade")).select("doc_id", "grade.*")
    return graded.withColumn("kept", F.coalesce(F.col("p_toxic") < reject_from, F.lit(True)))


def without_toxic(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", reject_from: float = 0.5
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`toxic_severity` keeps."""
    grade = _severity(severity_model(docs, labels, doc_id, text, toxic))(docs[text].cast("string"))
    return docs.where(F.coalesce(grade["p_toxic"] < reject_from, F.lit(True)))


def _severity(model: Optional[SeverityModel]):
    """A column function from text to ``struct<p_toxic, p_severe, severity>``."""

    @F.arrow_udf("p_toxic double, p_severe double, severity double")
    def grade(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            if model is None:
                chance = np.full((len(column), GRADES - 1), np.nan)
            else:
                chance = model.at_least(np.concatenate([np.zeros(0), *(_scores(model.weights, *part) for part in features(column))]))
            figures = [chance[:, 0], chance[:, 1], chance.sum(axis=1)]
            yield pa.StructArray.from_arrays([pa.array(x, from_pandas=True) for x in figures], ["p_toxic", "p_severe", "severity"])

    return grade
