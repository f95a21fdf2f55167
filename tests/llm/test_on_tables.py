"""Every corpus job over whole small tables, against plain Python."""

import os
from collections import defaultdict

import pytest
from brute_force import crc, exact_groups, near_groups, personal_data, quality, sha1, sha256, token_ids

from hammerline.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text for row in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    return dict(zip(texts, token_ids(texts.values())[0]))


def by_id(df, key, *columns):
    rows = df.select(key, *columns).collect()
    found = {row[0]: tuple(row[1:]) for row in rows}
    assert len(found) == len(rows)
    return found


def test_personal_data(spark, folder, texts):
    found = by_id(queries.personal_data(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert found == {key: personal_data(text) for key, text in texts.items()}


def test_token_digests(spark, folder, texts, ids):
    decode = token_ids([])[1]
    found = by_id(queries.token_digests(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert found == {key: (len(own), sha256(",".join(map(str, own))), sha256(decode(own))) for key, own in ids.items()}


def test_archive_records(spark, folder):
    payloads = {row.page_id: (row.html or "").encode() for row in queries.table(spark, folder, "pages").collect()}
    first = {}
    for key in sorted(payloads):
        first.setdefault(payloads[key], key)
    want = {}
    for key, payload in payloads.items():
        again = first[payload] != key
        want[key] = (len(payload), sha1(payload), "revisit" if again else "response", first[payload] if again else None)
    found = queries.archive_records(spark, folder)
    assert by_id(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_near_copies(spark, folder, texts):
    found = by_id(queries.near_copies(spark, folder), "doc_id", "n_shingles", "component_id", "kept")
    want = near_groups(texts, 3, 85)
    assert found == {key: (size, group, key == group) for key, (size, group) in want.items()}


def test_exact_copies(spark, folder, texts):
    found = by_id(queries.exact_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert found == exact_groups(texts)


def test_packed_pieces(spark, folder, ids):
    pieces = queries.packed_pieces(spark, folder).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        own[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    assert own.keys() == ids.keys()
    for key, parts in own.items():
        whole, at = [*ids[key], 1], 0
        for piece in sorted(parts, key=lambda x: x.start):
            assert (piece.start, piece.doc_tokens) == (at, len(whole))
            assert piece.ids_crc32 == crc(whole[at : at + piece.length])
            at += piece.length
        assert at == len(whole)
    used = 0
    for parts in sequences.values():
        at = 0
        for piece in sorted(parts, key=lambda x: x.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 2048
        used += at
    assert used > 0.98 * 2048 * (len(sequences) - 1)


def test_token_file_contents(spark, folder, ids):
    found = by_id(queries.token_file_contents(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    want, start = {}, 0
    for key in sorted(ids):
        want[key] = (start, len(ids[key]) + 1, crc([*ids[key], 2]))
        start += len(ids[key]) + 1
    assert found == want


def test_quality(spark, folder, texts):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = by_id(queries.quality(spark, folder), "doc_id", *columns, "kept")
    assert {key: row[:-1] for key, row in rows.items()} == {key: quality(text) for key, text in texts.items()}
    assert not any(row[-1] and row[-2] for row in rows.values())


def test_toxicity(spark, folder, texts):
    rows = by_id(queries.toxicity(spark, folder), "doc_id", "severity", "kept")
    assert rows.keys() == texts.keys()
    assert all(row[0] is None or 0 <= row[0] <= 2 for row in rows.values())
