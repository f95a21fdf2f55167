"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerline.config import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def small_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python in batches of few bytes, so that long texts do not add up
    to more memory than a worker has."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own below the cluster's shared one."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spread(df: DataFrame, rows: int, most: int = 20_000) -> DataFrame:
    """Deal few but costly rows, such as file names, to one task each up to ``most``."""
    return df.repartition(max(1, min(rows, most)))
