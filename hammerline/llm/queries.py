"""Corpus jobs over the tables of a data folder, each with production parameters.

Every function takes ``(spark, data_dir)`` and returns one row per input row (or per piece,
record or conversation) of the whole table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerline.llm import disclosure, warc
from hammerline.llm.chunked_bpe import encode
from hammerline.llm.exact_dups import exact_duplicates
from hammerline.llm.frames import new_folder
from hammerline.llm.host_quality import quality_verdicts
from hammerline.llm.near_dups import near_duplicates
from hammerline.llm.packing import packed_sequences
from hammerline.llm.set_join import similar_sets
from hammerline.llm.source_divergence import source_divergence
from hammerline.llm.token_files import read_token_files, write_token_files
from hammerline.llm.tokens import default_vocabulary, encoder
from hammerline.llm.toxicity import toxic_severity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, all spans, and a digest of the fixed
    patterns' spans to compare runs by."""
    docs = table(spark, data_dir, "documents")
    found = disclosure.personal_data(docs)
    names = F.array(*map(F.lit, disclosure.KINDS))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    shown = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    fixed = F.filter("spans", lambda s: s["kind"] < len(disclosure.KINDS) - 1)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    found = found.withColumnRenamed("doc_id", "_id")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["text_key"])
    return docs.join(found, same, "left").select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(disclosure.KINDS)),
        F.sha2(shown(fixed), 256).alias("base_sha256"),
        shown(F.col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of ids, and digests of the ids and of the text decoded again."""
    vocabulary = default_vocabulary()

    def digests(ids: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        ends = np.cumsum(counts).tolist()
        shown = list(map(str, ids.tolist()))
        of_ids = [hashlib.sha256(",".join(shown[b - n : b]).encode()).hexdigest() for b, n in zip(ends, counts.tolist())]
        of_text = [hashlib.sha256(text.encode()).hexdigest() for text in encoder(vocabulary).decode(ids, counts)]
        return [pa.array(counts), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode(table(spark, data_dir, "documents"), vocabulary, columns=digests, schema=schema)


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    files = warc.write_archives(table(spark, data_dir, "pages"), new_folder(spark, "archives"))
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, files, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document, learnt from the labelled ones."""
    return toxic_severity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 ids."""
    pieces = packed_sequences(table(spark, data_dir, "documents"), default_vocabulary(), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to files and list what each document has there."""
    docs = table(spark, data_dir, "documents")
    return read_token_files(spark, write_token_files(docs, new_folder(spark, "token-files"), default_vocabulary(), end_id=2))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and the verdict by text and host."""
    return quality_verdicts(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word shingles."""
    return similar_sets(table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def source_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words each favours."""
    return source_divergence(table(spark, data_dir, "documents"))
