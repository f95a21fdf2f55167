"""Read the landed inputs and state snapshots with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hammerline.config import prepare_session, shared_dir
from hammerline.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``name.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema, so nothing is inferred."""
    prepare_session(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """The six tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = prepare_session(spark)
        self.base_dir = base_dir
        shared_dir(self.spark)  # make sure checkpoints have a shared home

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
