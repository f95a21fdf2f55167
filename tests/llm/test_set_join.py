"""The similarity join against a comparison of all pairs."""

import numpy as np
import pytest
from brute_force import near_groups
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hammerline.llm import queries
from hammerline.llm.set_join import Sizes, links_within, list_keys, similar_sets, subset_keys
from hammerline.llm.textscan import mixed


@given(st.integers(0, 10**9), st.integers(1, 150), st.sampled_from([70, 80, 85, 90, 95]))
@settings(max_examples=400, deadline=None)
def test_similar_sets_share_a_key(seed, size, percent):
    rng, sizes = np.random.default_rng(seed), Sizes(percent)
    pool = mixed(rng.integers(1, 1 << 60, 2 * size + 2).astype(np.uint64))
    dropped, added = rng.integers(0, size // 5 + 2, 2)
    a, b = np.unique(pool[:size]), np.unique(np.append(pool[min(dropped, size - 1) : size], pool[size : size + added]))
    common = len(np.intersect1d(a, b))
    similar = 100 * common >= percent * (len(a) + len(b) - common)
    if max(len(a), len(b)) <= sizes.boundary:
        shared = np.intersect1d(subset_keys(a, sizes), subset_keys(b, sizes))
        assert (similar) == bool(((shared % 2 == 1) | (len(a) != len(b))).any())
    elif similar:
        keys, ends = list_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), sizes)
        assert len(np.intersect1d(keys[: ends[1]], keys[ends[1] :]))
        assert links_within([1, 2], np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), sizes) == [(1, 2)]


def test_short_and_long_texts(spark):
    rng = np.random.default_rng(3)
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "one"}
    for length in (5, 9, 12, 15, 21, 22, 23, 40, 90, 300):
        base = [f"w{k}" for k in rng.integers(0, 5000, length)]
        for copy in range(12):  # made-up copies, each further from the first
            words = list(base)
            for k in rng.integers(0, length, copy // 4):
                words[k] = f"x{copy}"
            texts[len(texts)] = " ".join(words + [f"end{copy}"] * (copy % 3))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumns({c: F.lit("x") for c in ("a", "key", "node", "parts")})
    for words, percent in ((3, 90), (5, 80), (1, 70)):
        found = {row[0]: tuple(row[1:]) for row in similar_sets(docs, words, percent).collect()}
        assert found == near_groups(texts, words, percent)
    assert similar_sets(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, similar_sets(docs, 3, 90).collect()), key=str)
    assert found == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None), (None, 0, None)], key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents(spark, data_root, name):
    folder = f"{data_root}/{name}"
    texts = {row.doc_id: row.text for row in queries.table(spark, folder, "documents").collect()}
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in queries.similar_documents(spark, folder).collect()}
    assert found == near_groups(texts, 3, 90)
