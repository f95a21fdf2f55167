"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerline.lineage import materialize

_BINS = 1024


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The median of a finite number per group: ``keys, median``.

    Equal values are counted first. Each pass then divides the range that holds a group's
    middle into equal bins and keeps the bin with the middle in it, so no task sees more of
    a group than its bins. Nulls are left out, groups without a value too; keys must not be
    null. Of an even number of values, the median is the mean of the middle two.
    """
    keys = list(keys)
    counts = rows.select(*keys, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL").groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts)
    open_groups = counts.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    open_groups = open_groups.select(*keys, F.expr("(_n + 1) div 2").alias("_low"), F.expr("_n div 2 + 1").alias("_high"), "_min", "_max")
    found = []
    while True:
        narrowed = materialize(_narrowed(counts, open_groups, keys))
        found.append(narrowed.where("median IS NOT NULL").select(*keys, "median"))
        open_groups = narrowed.where("median IS NULL").drop("median")
        if open_groups.isEmpty():
            return reduce(DataFrame.unionByName, found)


def _narrowed(counts: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: its median, or the smaller range to search and the ranks there."""
    inside = counts.join(groups, keys).where("_v BETWEEN _min AND _max")
    # The greatest value always has the last bin and the least one the first, so ranges shrink.
    place = F.when(F.col("_v") == F.col("_max"), _BINS).otherwise(F.floor((F.col("_v") - F.col("_min")) / (F.col("_max") - F.col("_min")) * (_BINS - 1)))
    bins = inside.groupBy(*keys, "_low", "_high", place.alias("_bin")).agg(F.sum("_n").alias("_n"), F.min("_v").alias("_from"), F.max("_v").alias("_to"))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    holds = lambda rank: (F.col(rank) > F.col("_before")) & (F.col(rank) <= F.col("_before") + F.col("_n"))
    one = F.struct("_bin", "_before", "_from", "_to")
    middle = bins.groupBy(*keys, "_low", "_high").agg(F.max(F.when(holds("_low"), one)).alias("a"), F.max(F.when(holds("_high"), one)).alias("b"))
    # Middle values in two bins are neighbours: the last of one and the first of the other.
    median = F.when(F.col("a._bin") != F.col("b._bin"), (F.col("a._to") + F.col("b._from")) / 2).when(F.col("a._from") == F.col("a._to"), F.col("a._from"))
    ranks = [(F.col(rank) - F.col("a._before")).alias(rank) for rank in ("_low", "_high")]
    return middle.select(*keys, *ranks, F.col("a._from").alias("_min"), F.col("a._to").alias("_max"), median.alias("median"))
