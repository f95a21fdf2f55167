"""Nulls, repeated rows, long and empty texts, clashing names and empty tables."""

import pytest
from pyspark.sql import functions as F

from hammerline.llm import queries
from hammerline.llm.chat import format_conversations
from hammerline.llm.chunked_bpe import decode, encode
from hammerline.llm.disclosure import personal_data, without_personal_data
from hammerline.llm.exact_dups import exact_duplicates, without_exact_duplicates
from hammerline.llm.host_quality import quality_verdicts
from hammerline.llm.near_dups import near_duplicates, without_near_duplicates
from hammerline.llm.packing import packed_sequences
from hammerline.llm.token_files import read_token_files, write_token_files
from hammerline.llm.tokens import default_vocabulary
from hammerline.llm.toxicity import toxic_severity, without_toxic
from hammerline.llm.warc import read_archives, write_archives

LONG = "word 1.2.3.4 " * 300 + "9" * 50_000
# Names that the jobs use themselves, to see that they do not get in each other's way.
EXTRA = ["digest", "_id", "_key", "kept", "component", "node", "spans", "host", "part", "key", "toxic", "ids"]
ROWS = [(1, "same text"), (1, "same text"), (2, "same  text"), (None, "same text"), (None, None), (3, None), (4, ""), (5, " \n"), (6, LONG), (7, LONG)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(i, text, None) for i, text in ROWS], "doc_id long, text string, source string")
    return rows.withColumns({name: F.lit("x") for name in EXTRA})


def pairs(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=str)


def test_copies(docs):
    found = pairs(exact_duplicates(docs), "doc_id", "keep_id", "group_size")
    want = [(1, 1, 4), (1, 1, 4), (2, 1, 4), (None, 1, 4), (None, 3, 3), (3, 3, 3), (4, 3, 3), (5, 5, 1), (6, 6, 2), (7, 6, 2)]
    assert found == sorted(want, key=str)
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns and pairs(kept, "doc_id") == [(1,), (1,), (3,), (5,), (6,)]
    found = pairs(near_duplicates(docs), "doc_id", "component_id")
    want = [(1, 1), (1, 1), (2, 1), (None, None), (None, None), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6)]
    assert found == sorted(want, key=str)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 8


def test_texts(docs):
    vocabulary = default_vocabulary()
    encoded = encode(docs, vocabulary)
    assert pairs(decode(encoded, vocabulary), "doc_id", "text") == sorted(((i, text or "") for i, text in ROWS), key=str)
    clean = without_personal_data(docs)
    assert clean.columns == docs.columns and clean.count() == len(ROWS)
    # "word" is found nowhere but beside the address, so it gives the address away.
    assert clean.where("doc_id = 6").first().text[:23] == "[TERM] [IP] [TERM] [IP]"
    assert personal_data(docs).count() == 2
    verdicts = quality_verdicts(docs)
    assert verdicts.count() == len(ROWS) and verdicts.where("kept").count() == 0


def test_personal_data_of_a_document_without_an_id(spark, tmp_path):
    rows = [(None, "write to zed@mail.example"), (1, "nothing")]  # made up for this test
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert pairs(queries.personal_data(spark, str(tmp_path)), "doc_id", "n_email") == [(1, 0), (None, 1)]


def test_labels(spark, docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    assert toxic_severity(docs, labels).where("kept AND severity IS NULL").count() == len(ROWS)
    assert without_toxic(docs, labels.union(spark.createDataFrame([(6, 0)], labels.schema))).columns == docs.columns


def test_token_outputs(spark, docs, tmp_path):
    vocabulary = default_vocabulary()
    pieces = packed_sequences(docs, vocabulary, end_id=1)
    total = encode(docs, vocabulary).agg(F.sum(F.size("ids") + 1)).first()[0]
    assert pieces.agg(F.sum("length")).first()[0] == total
    files = write_token_files(docs, f"file://{tmp_path}/ids", vocabulary, end_id=2)
    found = read_token_files(spark, files)
    assert found.count() == len(ROWS) and found.agg(F.sum("n_tokens")).first()[0] == total


def test_empty_tables(spark, docs, tmp_path):
    none, vocabulary = docs.limit(0), default_vocabulary()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = [
        exact_duplicates(none), near_duplicates(none), encode(none, vocabulary), without_personal_data(none), quality_verdicts(none),
        toxic_severity(none, labels), packed_sequences(none, vocabulary, end_id=1), format_conversations(turns),
        read_token_files(spark, write_token_files(none, f"file://{tmp_path}/ids", vocabulary, end_id=2)),
        read_archives(spark, write_archives(pages, f"file://{tmp_path}/warc")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_archives(spark, tmp_path):
    pages = spark.createDataFrame([(2, None, None), (1, "u", ""), (1, "u", ""), (None, "v", "x")], "page_id long, url string, html string")
    found = read_archives(spark, write_archives(pages.withColumn("first", F.lit(1)), f"file://{tmp_path}/warc"))
    want = [("urn:page:1", "response", 0), ("urn:page:1", "response", 0), ("urn:page:2", "revisit", 0), ("urn:page:None", "response", 1)]
    assert pairs(found, "record_id", "record_type", "payload_bytes") == want
