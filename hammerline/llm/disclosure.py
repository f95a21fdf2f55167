"""Removing personal data, and the terms that give it away.

Fixed patterns find the protected values: e-mail and IP addresses, card and phone numbers.
A value is also revealed by terms that hardly occur without it. Over the whole corpus, a
term discloses the share ``PMI(value; term) / information(value)`` of what there is to know
about a value in the same document; it is 1 if every document with the term has the value.
Terms above one threshold are removed, those above a lower one generalised, wherever they
stand: also in documents without the value.
Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.frames import let

# The patterns are possessive and start only where a run of their characters does (or where
# the last match ended), which changes no match but keeps long runs from being scanned again
# from every character.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{N}]{3,}+"
KINDS = ("email", "ip", "card", "phone", "term")
_SPAN = "array<struct<start:int,end:int,value:string>>"
# Parts that the places of one term or value are dealt out to, so that a frequent one is not one task's.
_PARTS = 16


@dataclass(frozen=True)
class Disclosure:
    """``support``: documents that must have both a term and a value before the term is judged.
    ``remove``, ``generalise``: shares of a value's information from which terms go."""

    support: int = 2
    remove: float = 0.95
    generalise: float = 0.85


def matches(text: Column, pattern: str) -> Column:
    """All matches as ``struct<start, end, value>``, in code points from 0, end exclusive."""

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        return let(
            gaps,
            lambda between: F.aggregate(
                F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("value")),
                F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out")),
                lambda done, one: let(
                    done["at"] + F.length(one["gap"]),
                    lambda begin: F.struct(
                        (begin + F.length(one["value"])).alias("at"),
                        F.concat(
                            done["out"],
                            F.array(F.struct(begin.alias("start"), (begin + F.length(one["value"])).alias("end"), one["value"].alias("value"))),
                        ).alias("out"),
                    ),
                ),
                lambda done: done["out"],
            ),
        )

    none = F.array().cast(_SPAN)
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small(part: Column) -> Column:
    digits = F.ltrim(part, F.lit("0"))
    return (F.length(digits) < 3) | (F.length(digits) == 3) & (digits <= "255")


def protected_values(text: Column) -> Column:
    """Valid matches of each kind as ``struct<kind, start, end, value>``, kinds in order."""

    def of(kind: int, pattern: str, may: Column, valid) -> Column:
        found = F.when(may, matches(text, pattern)).otherwise(F.array().cast(_SPAN))
        whole = lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))
        return F.transform(F.filter(found, lambda m: valid(m["value"])), whole)

    length = lambda value: F.length(_digits(value))
    digits = text.rlike("[0-9][0-9. -]*[0-9]")
    return F.when(
        digits | text.contains("@") | text.contains("+"),
        F.concat(
            of(0, EMAIL, text.contains("@"), lambda v: F.lit(True)),
            of(1, IP, digits & text.rlike(r"[0-9]\.[0-9]"), lambda v: F.forall(F.split(v, r"\."), _small)),
            of(2, CARD, digits, lambda v: length(v).between(12, 19) & F.call_function("luhn_check", _digits(v))),
            of(3, PHONE, text.contains("+"), lambda v: length(v).between(9, 15)),
        ),
    ).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>"))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks in place of all spans, so that no term is part of one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    step = lambda done, one: F.struct(
        F.greatest(done["at"], one["end"]).alias("at"),
        F.concat(
            done["out"],
            F.array(
                F.substring(text, done["at"] + 1, F.greatest(one["start"] - done["at"], F.lit(0))),
                F.repeat(F.lit(" "), one["end"] - F.greatest(one["start"], done["at"])),
            ),
        ).alias("out"),
    )
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.aggregate(ordered, start, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def _outside(text: Column) -> Column:
    """The text without its protected values, of the same length."""
    return let(protected_values(text), lambda spans: F.when(F.size(spans) > 0, _blanked(text, spans)).otherwise(text))


def _term_key(term: Column) -> Column:
    return F.xxhash64(F.lower(term))


def _term_keys(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), _term_key))


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """All rows whose ``key``, a 64-bit hash, is in ``wanted``, and few others.

    Every task gets a table of 2**26 bits at most, so only the rows that pass need a shuffle.
    """
    word, bit = F.shiftrightunsigned(key, 44), F.col(key).bitwiseAND(F.lit(63)).cast("int")
    bits = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def revealing_terms(docs: DataFrame, found: DataFrame, rule: Disclosure) -> DataFrame:
    """Terms that reveal a value they share documents with: ``key, share``.

    ``docs`` has the columns ``doc, text`` of the whole corpus, ``found`` each document with
    protected values once: ``doc, spans, terms, copies`` with the keys of its terms and the
    number of its rows. Values found in the same documents are judged as one. Documents with
    the same smallest key are taken for copies of one text: alone, they don't show that a term
    reveals anything about the documents that have it without the value.
    """
    values = found.select("doc", "copies", F.explode(F.array_distinct(F.transform("spans", lambda one: F.lower(one["value"])))).alias("value"))
    same = [F.bit_xor(F.xxhash64("doc", F.lit(seed))).alias(f"set{seed}") for seed in (0, 1)]
    holding = values.groupBy("value").agg(F.sum("copies").alias("holding"), F.count(F.lit(1)).alias("docs"), *same)
    holding = holding.where(F.col("docs") >= rule.support).groupBy("set0", "set1", "docs", "holding").agg(F.min("value").alias("value"))
    held = values.withColumn("part", _part(F.col("doc"))).join(_dealt(holding.select("value", "holding")), ["value", "part"])
    texts = found.select("doc", "terms", F.array_min("terms").alias("text"))
    pairs = held.join(texts, "doc").select("value", "holding", "copies", "text", F.explode("terms").alias("key"))
    together = pairs.groupBy("value", "holding", "key").agg(
        F.sum("copies").alias("together"), F.count(F.lit(1)).alias("docs"), (F.min("text") < F.max("text")).alias("independent")
    )
    # How many documents have each term, from every document of the corpus.
    having = docs.select(F.explode(_term_keys(_outside(F.col("text")))).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("having"))
    total = docs.count()
    # PMI / information = 1 + log(together / having) / log(total / holding)
    share = 1 + F.log(F.col("together") / F.col("having")) / F.log(F.lit(float(total + 1)) / F.col("holding"))
    judged = together.where(F.col("docs") >= rule.support).join(having, "key").where("independent OR together = having")
    judged = judged.select("key", share.alias("share"))
    return judged.where(F.col("share") >= rule.generalise).groupBy("key").agg(F.max("share").alias("share"))


def _part(doc: Column) -> Column:
    return F.pmod(doc["text_key"], F.lit(_PARTS)).cast("int")


def _dealt(rows: DataFrame) -> DataFrame:
    """Each row once for every part, to meet documents that are dealt out by :func:`_part`."""
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))


def _placed(text: Column, shares: Column) -> Column:
    """Spans of the terms whose keys are in ``shares``. Only these are gathered, so that a long
    text with few of them takes time in proportion to its length."""
    gaps = F.transform(F.split(text, TERM, -1), F.length)
    terms = F.transform(
        F.regexp_extract_all(text, F.lit(TERM), F.lit(0)),
        lambda term: F.struct(F.length(term).alias("length"), F.try_element_at(shares, _term_key(term)).alias("share")),
    )

    def step(done: Column, one: Column) -> Column:
        begin = done["at"] + one["gap"]
        end = begin + one["term"]["length"]
        span = F.struct(begin.alias("start"), F.lit(4).alias("kind"), end.alias("end"), one["term"]["share"].alias("share"))
        out = F.when(one["term"]["share"].isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(span)))
        return F.struct(end.alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,share:double>>").alias("out"))
    both = let(terms, lambda found: F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("term")))
    return F.aggregate(both, start, step, lambda done: done["out"])


def places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the given terms in all documents: ``doc, spans``, one row a document.

    ``docs`` has the columns ``doc, text``, ``terms`` has ``key, share``.
    """
    every = docs.select("doc", F.explode(_term_keys(_outside(F.col("text")))).alias("key"))
    having = _likely(every, "key", terms).withColumn("part", _part(F.col("doc"))).join(_dealt(terms), ["key", "part"])
    having = materialize(having.groupBy("doc").agg(F.map_from_entries(F.collect_set(F.struct("key", "share"))).alias("shares")))
    texts = _likely(docs.withColumn("text_key", F.col("doc.text_key")), "text_key", having.select("doc.text_key"))
    return texts.join(having, "doc").select("doc", let(_outside(F.col("text")), lambda t: _placed(t, F.col("shares"))).alias("spans")).dropDuplicates(["doc"])


def personal_data(docs: DataFrame, rule: Disclosure = Disclosure(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans to hide in each document that has any: ``doc_id, text_key, spans``.

    ``spans`` are ``struct<start, kind, end, share>`` by start, then kind (a position in
    ``KINDS``); ``share`` is null for the protected values themselves. ``text_key`` is a hash of the
    text, which tells apart rows that repeat an id. Null text has no spans; a null id is a value
    like any other; repeated rows give one row. Other columns are not read.
    """
    own = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"))
    rows = docs.select(own.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    held = lambda t, spans: F.struct(spans.alias("spans"), _term_keys(_blanked(t, spans)).alias("terms"))
    found = let(F.col("text"), lambda t: let(protected_values(t), lambda s: F.when(F.size(s) > 0, held(t, s))))
    found = rows.select("doc", found.alias("f")).where("f IS NOT NULL").groupBy("doc").agg(F.first("f").alias("f"), F.count(F.lit(1)).alias("copies"))
    found = materialize(found.select("doc", "f.*", "copies"))
    terms = places(rows, materialize(revealing_terms(rows, found, rule)))
    value = lambda one: F.struct(one["start"].alias("start"), one["kind"].alias("kind"), one["end"].alias("end"), F.lit(None).cast("double").alias("share"))
    spans = found.select("doc", F.transform("spans", value).alias("spans")).unionByName(terms)
    return spans.groupBy("doc").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans")).select("doc.*", "spans")


def hidden(text: Column, spans: Column, rule: Disclosure = Disclosure()) -> Column:
    """Text with each span replaced: values by their kind, terms by nothing but a mark or,
    below the threshold for removal, by what sort of term it is. Of overlapping spans the
    first decides."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    number = lambda one: F.substring(text, one["start"] + 1, one["end"] - one["start"]).rlike("^[0-9]+$")
    term = F.lit("[TERM]")
    mark = lambda one: F.when(one["share"].isNull(), F.get(names, one["kind"])).when(one["share"] >= rule.remove, term).otherwise(
        F.when(number(one), F.lit("[NUMBER]")).otherwise(F.lit("[WORD]"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    step = lambda done, one: F.when(one["start"] < done["at"], F.struct(F.greatest(done["at"], one["end"]).alias("at"), done["out"].alias("out"))).otherwise(
        F.struct(
            one["end"].alias("at"),
            F.concat(done["out"], F.array(F.substring(text, done["at"] + 1, one["start"] - done["at"]), mark(one))).alias("out"),
        )
    )
    return F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame, rule: Disclosure = Disclosure(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data and revealing terms hidden."""
    found = personal_data(docs, rule, doc_id, text).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    same = docs[doc_id].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text]) == found["_key"])
    clean = F.when(found["_spans"].isNull(), docs[text]).otherwise(hidden(docs[text], found["_spans"], rule))
    return docs.join(found, same, "left").select(*(clean.alias(c) if c == text else docs[c] for c in docs.columns))
