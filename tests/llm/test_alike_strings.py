"""Two different strings on which any polynomial hash that overflows agrees."""

import pytest
from brute_force import crc, sha256, token_ids

from hammerline.llm import queries

LETTERS = ["ab"[bin(k).count("1") % 2] for k in range(2048)]
ALIKE = ["".join(LETTERS), "".join("ba"["ab".index(c)] for c in LETTERS)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("alike"))
    texts = [*ALIKE, f"x y {ALIKE[0]} z v {'w ' * 300}", f"x y {ALIKE[1]} z v {'w ' * 300}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows.write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_ids_are_the_library_s(spark, folder):
    folder, texts = folder
    ids, _ = token_ids(texts)
    for _ in range(2):  # the second time from memory
        found = {row.doc_id: row for row in queries.token_digests(spark, folder).collect()}
        assert [found[k].ids_sha256 for k in range(4)] == [sha256(",".join(map(str, own))) for own in ids]
        assert [found[k].decoded_sha256 for k in range(4)] == [sha256(text) for text in texts]
    written = {row.doc_id: row.ids_crc32 for row in queries.token_file_contents(spark, folder).collect()}
    assert [written[k] for k in range(4)] == [crc([*own, 2]) for own in ids]
    pieces = {row.doc_id: row.ids_crc32 for row in queries.packed_pieces(spark, folder).collect() if row.length == row.doc_tokens}
    assert pieces and all(pieces[k] == crc([*ids[k], 1]) for k in pieces)


def test_they_are_not_linked(spark, folder):
    found = {row.doc_id: row.component_id for row in queries.near_copies(spark, folder[0]).collect()}
    assert found[0] == 0 and found[1] == 1
