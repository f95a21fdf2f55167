"""How far the sources of a language differ in their words.

Only terms found in enough documents count. They are found without ever counting the rare
ones: byte prefixes are extended level by level, and a prefix with too few documents takes
all terms that start with it out of the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.frames import small_batches
from hammerline.llm.textscan import SLICE_BYTES, by_length, gather, mixed, run_hashes, utf8

#: Bytes of the first prefixes; each level doubles them.
FIRST_BYTES = 6
#: Bits of the filter that carries the kept prefixes from one level to the next. Its size is
#: fixed: where it gets full, more terms are counted, but none is lost.
FILTER_BITS = 1 << 26
#: Sources that are compared with all others at once, and sums that a task holds at most.
BLOCK_SOURCES, MOST_SUMS = 256, 1 << 22

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of each term: a run of letters, where every character
    beyond ASCII counts as one."""
    inside = np.append(_LETTER[data], False)
    edge = np.zeros(len(inside), bool)
    edge[offsets] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends - starts, np.searchsorted(offsets, starts, side="right") - 1


def prefix_keys(lower: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int, language: np.ndarray) -> np.ndarray:
    """Key of each term's first ``size`` bytes in its language; odd if that is all of it."""
    taken = np.minimum(lengths, size)
    hashes = run_hashes(gather(lower, starts, taken), np.cumsum(taken) - taken)
    return mixed(hashes + language) & ~np.uint64(1) | (lengths <= size)


def runs(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: the position of one occurrence, the texts and the occurrences."""
    order = np.argsort(keys, kind="stable")
    keys, texts = keys[order], texts[order]
    new = np.append(True, keys[1:] != keys[:-1])
    starts = np.flatnonzero(new)
    documents = np.add.reduceat((new | np.append(True, texts[1:] != texts[:-1])).astype(np.int64), starts)
    return order[starts], documents, np.diff(starts, append=len(keys))


def _scan(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a text column: number of the first text, lower-case bytes, and the terms."""
    data, offsets = utf8(column)
    for i, j in by_length(np.diff(offsets), 4 * SLICE_BYTES):
        part = data[offsets[i] : offsets[j]]
        found = terms(part, offsets[i : j + 1] - offsets[i])
        if len(found[0]):
            yield i, _LOWER[part], *found


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(1)
    return (bits[keys & np.uint64(1), place % np.uint64(FILTER_BITS) >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _kept_prefixes(rows: DataFrame, least_documents: int) -> np.ndarray:
    """The filter after the last level: one half for prefixes, one for complete terms."""
    bits, size = np.zeros((2, FILTER_BITS // 64), np.uint64), 0
    context = rows.sparkSession.sparkContext
    while True:
        before, size, known = size, max(FIRST_BYTES, 2 * size), context.broadcast(bits)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                language = np.asarray(batch.column(0)).view(np.uint64)
                for first, lower, starts, lengths, texts in _scan(batch.column(1)):
                    own = language[first + texts]
                    if before:
                        open_ = lengths > before
                        starts, lengths, texts, own = starts[open_], lengths[open_], texts[open_], own[open_]
                        open_ = _has(known.value, prefix_keys(lower, starts, lengths, before, own))
                        starts, lengths, texts, own = starts[open_], lengths[open_], texts[open_], own[open_]
                    if len(starts):
                        keys = prefix_keys(lower, starts, lengths, size, own)
                        at, documents, _ = runs(keys, texts)
                        yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(documents)], ["key", "documents"])

        counted = rows.select(F.xxhash64("lang"), "text").mapInArrow(count, "key long, documents long")
        kept = counted.groupBy("key").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
        place = F.shiftrightunsigned("key", 1)
        words = kept.groupBy(
            F.col("key").bitwiseAND(F.lit(1)).alias("complete"), F.shiftright(place.bitwiseAND(F.lit(FILTER_BITS - 1)), 6).alias("word")
        ).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 1) & 63 AS int))")).alias("bits"))
        complete, word, found = (np.asarray(column) for column in words.toArrow().columns)
        known.unpersist()
        bits[0] = 0
        bits[complete, word] |= found.view(np.uint64)
        if not (complete == 0).any():
            return bits


def frequent_terms(
    docs: DataFrame, least_documents: int = 30, lang: str = "lang", source: str = "source", text: str = "text"
) -> DataFrame:
    """Terms found in ``least_documents`` or more documents of their language, by source:
    ``lang, source, term, occurrences``, where there are any.

    A term is a run of letters and of characters beyond ASCII, with A-Z in lower case. Null
    languages and sources count as '', null texts have no terms. Every row is a document of
    its own. Other columns are not read.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))), F.col(text).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(_kept_prefixes(rows, least_documents))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, group = (np.asarray(batch.column(k)).view(np.uint64) for k in (0, 1))
            for first, lower, starts, lengths, texts in _scan(batch.column(2)):
                keys = prefix_keys(lower, starts, lengths, int(lengths.max()), language[first + texts])
                kept = _has(known.value, keys)
                if not kept.any():
                    continue
                starts, lengths, texts = starts[kept], lengths[kept], first + texts[kept]
                at, documents, occurrences = runs(mixed(keys[kept] + group[texts]), texts)
                ends = np.concatenate([[0], np.cumsum(lengths[at])]).astype(np.int32)
                shown = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(gather(lower, starts[at], lengths[at])))
                columns = [pa.array(group[texts[at]].view(np.int64)), shown, pa.array(documents), pa.array(occurrences)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "term", "documents", "occurrences"])

    # Groups go by number until the counts are added up; that spares the shuffle two strings a row.
    number = F.xxhash64("lang", "source").alias("group")
    counted = rows.select(F.xxhash64("lang"), number, "text").mapInArrow(count, "group long, term string, documents long, occurrences long")
    sums = [F.sum(name).alias(name) for name in ("documents", "occurrences")]
    found = counted.groupBy("group", "term").agg(*sums).join(rows.select("lang", "source", number).distinct(), "group")
    # Texts alone decide: another term with a kept term's key is dropped here.
    kept = found.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("own")
    )
    return kept.where(F.col("documents") >= least_documents).select("lang", "term", F.inline("own")).select("lang", "source", "term", "occurrences")


def _share(occurrences: Column, total: Column, kept_terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, in exact arithmetic."""
    share = lambda kind: F.call_function(
        "div", F.lit(1_000_000_000).cast(kind) * (occurrences + 5).cast("decimal(19,0)" if kind != "long" else kind), total + 5 * kept_terms
    )
    return 1 + F.when(total < 9_000_000_000, share("long")).otherwise(share("decimal(10,0)"))


def source_divergence(
    docs: DataFrame,
    least_documents: int = 30,
    most_terms: int = 50,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Distance of each source from the others of its language, and the terms it favours.

    Returns ``lang, source, part, item, value, rank``. In part ``pair``, ``item`` is each other
    source and ``value`` the sum, over all frequent terms, of the differences between their
    shares. In part ``term``, ``item`` is one of the ``most_terms`` terms whose share lies
    furthest above that in the whole language, and ``value`` by how much. Shares are smoothed
    and count in billionths; ranks go down by value, ties up by item. See
    :func:`frequent_terms` for what counts as a term. A language without frequent terms has
    pairs of value 0. An empty table gives no rows.
    """
    names = [F.coalesce(c, F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]
    found = materialize(frequent_terms(docs, least_documents, lang, source, text))
    totals = found.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = docs.select(*names).distinct().join(totals, ["lang", "source"], "left").fillna(0, "total")
    languages = groups.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("all")
    )
    sizes = found.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    languages = materialize(languages.join(sizes, "lang", "left").fillna(0, "terms"))

    own = found.groupBy("lang", "term").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "occurrences"))).alias("own"), F.sum("occurrences").alias("everywhere")
    )
    count = lambda s: F.coalesce(F.try_element_at("own", s["source"]), F.lit(0).cast("long"))
    shares = F.transform("sources", lambda s: _share(count(s), s["total"], F.col("terms")))
    profiles = materialize(
        own.join(languages, "lang").select(
            "lang", "term", shares.alias("shares"), F.transform("sources", lambda s: count(s) > 0).alias("has"),
            _share(F.col("everywhere"), F.col("all"), F.col("terms")).alias("usual"),
        )
    )
    named = languages.select("lang", F.posexplode("sources").alias("number", "s")).select("lang", "number", F.col("s.source").alias("source"))
    favoured = profiles.select("lang", "term", "usual", F.posexplode(F.arrays_zip("shares", "has")).alias("number", "x"))
    favoured = favoured.where(F.col("x.has") & (F.col("x.shares") > F.col("usual"))).join(named, ["lang", "number"])
    favoured = favoured.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("x.shares") - F.col("usual")).alias("value"))

    other = named.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = named.join(other, "lang").where("number != other").join(_distances(profiles), ["lang", "number", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).unionByName(favoured.withColumn("rank", rank).where(F.col("rank") <= most_terms))


def _distances(profiles: DataFrame) -> DataFrame:
    """Sum over all terms of the difference between each two sources: ``lang, number, other, value``."""

    def flushed(sums: dict) -> Iterator[pa.RecordBatch]:
        for (lang, block), total in sums.items():
            number, other = np.indices(total.shape, np.int32).reshape(2, -1)
            columns = [pa.repeat(pa.scalar(lang, pa.string()), total.size), number + np.int32(block * BLOCK_SOURCES), other, total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["lang", "number", "other", "value"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = {}, 0
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                for block in set(batch.column(2).to_pylist()):
                    rows = np.flatnonzero((np.asarray(langs.indices) == k) & (np.asarray(batch.column(2)) == block))
                    if not len(rows):
                        continue
                    shares = np.asarray(batch.column(1).take(pa.array(rows)).flatten()).reshape(len(rows), -1)
                    own = shares[:, block * BLOCK_SOURCES : (block + 1) * BLOCK_SOURCES]
                    if (lang, block) not in sums:
                        if held > MOST_SUMS:
                            yield from flushed(sums)
                            sums, held = {}, 0
                        sums[lang, block] = np.zeros((own.shape[1], shares.shape[1]), np.int64)
                        held += sums[lang, block].size
                    for i in range(own.shape[1]):
                        sums[lang, block][i] += np.abs(shares - own[:, i : i + 1]).sum(axis=0)
        yield from flushed(sums)

    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.size("shares") - 1) / BLOCK_SOURCES).cast("int")))
    partial = profiles.select("lang", "shares", blocks.alias("block")).mapInArrow(add, "lang string, number int, other int, value long")
    return partial.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))


#: The same result in plain SQL over a table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT doc_id, lang, source,
         translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM docs
), kept AS (
  SELECT lang, term, count(*) AS everywhere FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30
), sizes AS (
  SELECT lang, count(*) AS v, sum(everywhere) AS total FROM kept GROUP BY ALL
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), totals AS (
  SELECT lang, source, coalesce(sum(n), 0) AS total FROM groups LEFT JOIN counts USING (lang, source) GROUP BY ALL
), shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // (t.total + 5 * v)::HUGEINT AS p,
         1 + 1000000000::HUGEINT * (everywhere + 5) // (s.total + 5 * v)::HUGEINT AS q
  FROM totals t JOIN kept USING (lang) JOIN sizes s USING (lang) LEFT JOIN counts USING (lang, source, term)
), pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
  UNION ALL
  SELECT a.lang, a.source, 'pair', b.source, 0 FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  WHERE a.lang NOT IN (SELECT lang FROM kept)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (FROM pairs UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
