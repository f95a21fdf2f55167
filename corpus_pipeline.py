"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept:
toxic documents go, then copies and near copies, then personal data is hidden, and what is
left is packed. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hammerline.llm.disclosure import without_personal_data
from hammerline.llm.exact_dups import without_exact_duplicates
from hammerline.llm.frames import new_folder
from hammerline.llm.near_dups import without_near_duplicates
from hammerline.llm.packing import packed_sequences
from hammerline.llm.tokens import default_vocabulary
from hammerline.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from those labelled in ``labels``."""
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of near duplicates."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it hidden."""
    return without_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 token ids."""
    return packed_sequences(docs, default_vocabulary(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written to the shared folder first."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
