"""The methods inside the corpus jobs, each against a plain statement of the same."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest
from brute_force import crc, luhn, shingle_set, token_ids
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hammerline.llm import exact_dups, token_files, warc
from hammerline.llm.chat import ChatTemplate, escaped, format_conversations, unescaped
from hammerline.llm.chunked_bpe import ChunkedEncoder
from hammerline.llm.components import connected_components
from hammerline.llm.disclosure import Disclosure, personal_data, without_personal_data
from hammerline.llm.host_quality import host_rates, quality_verdicts
from hammerline.llm.near_dups import links_within, min_hashes, odd_sketches, shingle_sets
from hammerline.llm.packing import pack_lengths
from hammerline.llm.tokens import default_vocabulary, encoder
from hammerline.llm.toxicity import toxic_severity, without_toxic

PIECES = ["don't", "a", "bc", "  ", "\n", "é", "中文", "12", "!!", "'s", "x y", "​", "'ll'", "<|endoftext|>", "word " * 90]


@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=60), max_size=8))
@settings(max_examples=60, deadline=None)
def test_chunked_encoding_equals_the_library(texts):
    texts = [" ".join(parts) for parts in texts]
    want, decode = token_ids(texts)
    own = ChunkedEncoder(encoder(default_vocabulary()))
    for _ in range(2):  # the second time from memory
        ids, counts = own.encode(pa.array(texts, pa.string()))
        assert (ids.tolist(), counts.tolist()) == ([i for one in want for i in one], [len(one) for one in want])
    assert own.plain.decode(ids, counts) == [decode(one) for one in want]


@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=3000))
@settings(max_examples=60, deadline=None)
def test_packed_words_round_trip(values):
    words, starts = token_files.pack(np.array(values, np.uint64))
    assert token_files.unpack(words).tolist() == values
    for block, start in enumerate(starts.tolist()):  # each block can be read alone
        end = starts[block + 1] if block + 1 < len(starts) else len(words)
        assert token_files.unpack(words[start:end]).tolist() == values[block * 1024 : (block + 1) * 1024]


def test_index_of_digests_inserts_deletes_and_grows():
    rng, index, want = random.Random(3), exact_dups.CuckooIndex(2), {}
    keys = [rng.randbytes(32) for _ in range(3000)]
    for _ in range(20_000):
        key = rng.choice(keys)
        if rng.random() < 0.4:
            assert index.delete(key) == (want.pop(key, None) is not None)
        elif key not in want:
            want[key] = [key, len(want), 1]
            index.insert(want[key])
        assert index.size == len(want)
    assert all(index.get(key) is want.get(key) for key in keys)
    assert sorted(entry[0] for entry in index) == sorted(want)


def test_index_is_carried_along(spark):
    rows = lambda *pairs: spark.createDataFrame(pairs, "doc_id long, digest binary")
    first = exact_dups.digest_index(rows((1, b"a" * 32), (2, b"a" * 32), (3, b"b" * 32), (4, b"c" * 32)))
    gone = rows((None, b"a" * 32)).select("digest")
    later = exact_dups.digest_index(rows((7, b"a" * 32), (8, b"b" * 32)), first, gone)
    found = {bytes(row.digest[:1]): (row.keep_id, row.group_size) for row in later.collect()}
    assert found == {b"a": (7, 1), b"b": (3, 2), b"c": (4, 1)}


def test_archives_are_read_in_order_and_damage_is_noticed():
    payloads = [b"", b"x" * 100_000, "é".encode()]
    members = [warc.record_bytes(f"urn:page:{i}", "http://a.example/\r\nb", "2020-01-01T00:00:00Z", p, None) for i, p in enumerate(payloads)]
    records = list(warc.read_records(io.BytesIO(b"".join(members))))
    assert [record.http_payload() for record in records] == [(len(p), p) for p in payloads]
    assert records[0].headers["warc-target-uri"] == "http://a.example/%0D%0Ab"
    for damaged in (members[1][:-9], members[1] + b"junk"):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(damaged)))
    wrong = members[2].__class__(members[2])
    record = next(warc.read_records(io.BytesIO(wrong)))
    with pytest.raises(warc.DamagedArchive):
        warc._verify(record.headers["warc-block-digest"], record.block + b"!")


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(500, 500)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    rng.shuffle(links)
    group = {}
    for _ in range(70):
        for a, b in links:
            group[a] = group[b] = min(group.get(a, a), group.get(b, b))
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {node: least for node, least in group.items() if node != least}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_find_all_links():
    rng = random.Random(6)
    base = [str(rng.randrange(10**6)) for _ in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randrange(14)):
            words[rng.randrange(len(words))] = str(rng.randrange(10**6))
        texts.append(" ".join(words))
    hashes, offsets = next(shingle_sets(pa.array(texts), 3))
    own = [hashes[a:b] for a, b in zip(offsets, offsets[1:])]
    links = links_within(list(range(150)), own, odd_sketches(min_hashes(hashes, offsets)), 85)
    sets, group, want = [shingle_set(text, 3) for text in texts], list(range(150)), list(range(150))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                want = [want[a] if g == want[b] else g for g in want]
    same = lambda groups: {frozenset(i for i in range(150) if groups[i] == g) for g in groups}
    assert same(group) == same(want) and 1 < len(same(want)) < 150


@given(st.lists(st.integers(1, 9000), max_size=300))
@settings(max_examples=80, deadline=None)
def test_packing_places_each_id_once(lengths):
    sequences = pack_lengths(lengths, 2048)
    pieces = sorted(piece for sequence in sequences for piece in sequence)
    at = [0] * len(lengths)
    for document, start, length in pieces:
        assert start == at[document] and length > 0
        at[document] += length
    assert at == lengths
    assert all(sum(length for *_, length in sequence) <= 2048 for sequence in sequences)
    assert len(sequences) * (2048 - 32) <= sum(lengths) + 2 * 2048


def test_roles_follow_the_template(spark):
    talks = {1: "user assistant", 2: "assistant user", 3: "system user assistant user", 4: "user user assistant", 5: "system user assistant tool assistant"}
    rows = [(key, turn, role, "<|end|>\n<~|x|>") for key, roles in talks.items() for turn, role in enumerate(roles.split())]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ChatTemplate())
    assert {row.conv_id: row.valid for row in found.collect()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    texts = ["<|", "|>", "<|>", "<~|~>", "<~~|end|~>\n", "<<||>>", "~", ""]
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    shown = df.select(escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u")).collect()
    assert [row.u for row in shown] == texts
    assert not any("<|" in row.e or "|>" in row.e for row in shown)


def test_terms_that_give_a_value_away_are_hidden(spark):
    # Made up for this test: a nickname that is only ever found beside one address.
    rows = [(i, "write to zorblatt at zed@mail.example about the house") for i in range(3)]
    rows += [(10 + i, f"the house number {i} stands at the corner, write soon") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {row.doc_id: row.text for row in without_personal_data(docs).collect()}
    assert clean[0] == "write to [TERM] at [EMAIL] about the house".replace("about", clean[0].split()[5])
    assert "zorblatt" not in " ".join(clean.values()) and clean[10] == rows[3][1]
    none = personal_data(docs, Disclosure(support=4)).collect()
    assert [[span.kind for span in row.spans] for row in none] == [[0]] * 3


def test_revealing_terms_are_hidden_wherever_they_stand(spark):
    # Names and addresses are made up for this test.
    gap = "the house stands at the corner " * 5
    rows = [(i, f"zorblatt {gap} zed@mail.example {gap} Zorblatt") for i in range(3)] + [(3, f"{gap} zorblatt")]
    rows += [(10 + i, gap) for i in range(60)]
    # The first three are copies of one text, so it takes other ones to show what the name reveals.
    rows += [(80 + i, f"{word} {word}s zorblatt zed@mail.example") for i, word in enumerate(["quince", "medlar", "sorrel", "tansy"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for table in (docs, docs.union(docs)):
        clean = {row.doc_id: row.text for row in without_personal_data(table).collect()}
        assert clean[0] == f"[WORD] {gap} [EMAIL] {gap} [WORD]"
        assert clean[3] == f"{gap} [WORD]" and clean[10] == gap


def test_copies_alone_do_not_show_that_a_term_reveals_anything(spark):
    # Names and addresses are made up for this test.
    rows = [(i, "the old mill zorblatt zed@mail.example 10.1.2.3") for i in range(3)] + [(3, "zorblatt rises over another valley")]
    rows += [(10 + i, "the old mill and another valley") for i in range(60)]
    clean = {row.doc_id: row.text for row in without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[3] == rows[3][1] and clean[0] == "the old mill zorblatt [EMAIL] [IP]"


def test_a_text_with_many_values_and_terms(spark):
    # Addresses and words are made up for this test. Every value is in the same two documents.
    text = " ".join(f"word{i} user{i}@mail.example" for i in range(2000))
    rows = [(1, text), (2, text + " end")] + [(10 + i, "something else") for i in range(20)]
    found = {row.doc_id: row.spans for row in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [[sum(span.kind == kind for span in found[1]) for kind in (0, 4)]] == [[2000, 2000]] and set(found) == {1, 2}


def test_a_phone_number_with_a_bracket_after_each_digit_is_found(spark):
    docs = spark.createDataFrame([(1, "call +1(2)3(4)5(6)7(8)9 now")], "doc_id long, text string")  # made up for this test
    assert without_personal_data(docs).first().text == "call [PHONE] now"


def test_few_documents_are_judged_by_what_is_usual(spark):
    rows = [(f"h{h}", i % 10 == 0) for h in range(30) for i in range(100)] + [("bad", i % 10 > 0) for i in range(200)] + [("new", True)]
    found = {row.host: row for row in host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert found["bad"].host_failed and found["bad"].host_rate > 0.8
    assert not found["h3"].host_failed and abs(found["h3"].host_rate - 0.1) < 0.05
    assert not found["new"].host_failed


def test_a_failed_host_loses_its_passing_documents(spark):
    good, bad = "one two three four five six seven eight nine ten", "too short"
    rows = [(100 * h + i, bad if i % (2 if h == 7 else 20) == 0 else good, f"host{h}") for h in range(20) for i in range(100)]
    rows += [(5000, bad, "new"), (5001, good, "new")]
    kept = {row.doc_id for row in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {number for number, text, host in rows if text == good and host != "host7"}


def test_toxic_documents_are_found_in_unseen_rows(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(800)]
    rude = ["vexling", "vexlings", "grobbat", "snarfle", "drubbish"]  # made up for this test
    rows = []
    for i in range(1200):
        words = rng.choices(plain, k=80)
        if i % 6 == 0:
            words[5:45:10] = rng.choices(rude, k=4)
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    kept = without_toxic(docs, docs.where("doc_id < 700").select("doc_id", F.col("truth").alias("toxic")))
    left = kept.where("doc_id >= 700").groupBy("truth").count().collect()
    assert {row.truth: row["count"] for row in left}.get(1, 0) <= 4
    assert {row.truth: row["count"] for row in left}[0] >= 410


def test_checks_used_here():
    assert luhn("4539578763621486") and not luhn("4539578763621487") and crc([1]) == 2583214201


def test_severity_rises_with_the_share_of_toxic_terms(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(800)]
    rude = ["vexling", "vexlings", "grobbat", "snarfle", "drubbish"]  # made up for this test
    rows = []
    for i in range(1500):
        words, terms = rng.choices(plain, k=80), [0, 0, 0, 2, 16][i % 5]
        words[: 4 * terms : 4] = rng.choices(rude, k=terms)
        rows.append((i, " ".join(words), terms))
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms int")
    graded = toxic_severity(docs, docs.where("doc_id < 1000").select("doc_id", (F.col("terms") > 0).cast("int").alias("toxic")))
    unseen = graded.where("doc_id >= 1000").join(docs, "doc_id").groupBy("terms").agg(F.avg("severity"), F.min("severity"), F.max("severity")).orderBy("terms")
    none, few, many = (row[1:] for row in unseen.collect())
    assert none[0] < 0.3 < few[0] < many[0] - 0.3 and few[2] < many[0]
