"""Source divergence against its plain SQL in DuckDB."""

import duckdb
import pytest
from pyspark.sql import functions as F

from hammerline.llm import queries
from hammerline.llm.source_divergence import SOURCE_DIVERGENCE_SQL, frequent_terms, source_divergence


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents(spark, data_root, name):
    folder = f"{data_root}/{name}"
    found = sorted(map(tuple, queries.source_distances(spark, folder).collect()))
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert found == sorted(connection.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def test_terms_of_all_lengths(spark):
    """Kept are terms in enough documents of one language, however long and whatever they start with."""
    long = "ä" * 700
    texts = [("en", f"Abc ABC abcdefg {long} rare{'x' * k} ünter-{long}b") for k in range(3)] + [("en", None), (None, "abc"), ("de", f"abcdefg {long}")]
    docs = spark.createDataFrame([(k, *row, None) for k, row in enumerate(texts)], "doc_id long, lang string, text string, source string")
    docs = docs.withColumns({name: F.lit("x") for name in ("key", "group", "term", "documents", "language")})
    found = {(row.lang, row.term): row.occurrences for row in frequent_terms(docs, 3).collect()}
    assert found == {("en", "abc"): 6, ("en", "abcdefg"): 3, ("en", long): 3, ("en", "ünter"): 3, ("en", long + "b"): 3}


def test_tables_without_terms(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "x"), (2, None, "en", "y"), (2, None, "en", "y"), (3, "", None, None)], "doc_id long, text string, lang string, source string")
    found = sorted(tuple(row) for row in source_divergence(docs).collect())
    assert found == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert source_divergence(docs.limit(0)).count() == 0
