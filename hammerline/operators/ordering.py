"""Order-dependent helpers that stay distributed: ranks and fresh ids."""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerline.lineage import materialize

_LOW_BITS = (1 << 33) - 1


def consecutive_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", kind: str = "int") -> DataFrame:
    """Add a 1-based consecutive rank in ``order`` without a single-task sort.

    The rows are range-partitioned and sorted; within a partition the row
    number comes from ``monotonically_increasing_id`` (its low bits count rows
    in partition order), and each partition's offset is a prefix sum over one
    row per partition. Only that per-partition table passes through a global
    window, and it is bounded by the number of partitions. Rows and counts are
    read from one stored result: two sorts could split the rows differently.
    """
    s = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    s = s.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = s.join(F.broadcast(offsets), "_pid")
    return out.select(
        *df.columns, (F.col("_off") + F.col("_local") + 1).cast(kind).alias(rank_col)
    )


def totals_before(df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its column over all rows earlier in ``order``.

    Rows are added up within each range-sorted partition, and one row per partition gives
    what lies before it.
    """
    values = {f"_value{k}": value.cast("long") for k, value in enumerate(totals.values())}
    s = materialize(df.withColumns(values).orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    s = s.withColumn("_pid", F.shiftright("_mid", 33))
    parts = s.groupBy("_pid").agg(*(F.sum(name).alias(name) for name in values))
    sums = lambda window: (F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for name in values)
    parts = parts.select("_pid", *(total.alias(f"_part{k}") for k, total in enumerate(sums(Window.orderBy("_pid")))))
    inner = sums(Window.partitionBy("_pid").orderBy("_mid"))
    return s.join(F.broadcast(parts), "_pid").select(
        *df.columns, *((F.col(f"_part{k}") + total).alias(name) for k, (name, total) in enumerate(zip(totals, inner)))
    )


def top_rows(
    df: DataFrame, order: Sequence[Column], limit: Optional[int], rank_col: str = "rank"
) -> DataFrame:
    """First ``limit`` rows in ``order`` with their rank; all rows when ``limit`` is None.

    A limit of zero or less gives no rows. With a limit the plan is a
    distributed top-k (partial top-k per partition, then a merge of at most
    ``limit`` rows per partition).
    """
    if limit is None:
        return consecutive_rank(df, order, rank_col)
    if limit <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    top = df.orderBy(*order).limit(int(limit))
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def fresh_ids(df: DataFrame, order: Sequence[Column], base_id: int, id_col: str = "id") -> DataFrame:
    """New ids from ``base_id + 1`` that rise with ``order``, without gaps.

    They depend on the data alone, not on how it is partitioned, so a job that is
    run again gives the same ids.
    """
    ranked = consecutive_rank(df, order, id_col, "long")
    return ranked.withColumn(id_col, F.col(id_col) + F.lit(int(base_id)))
