"""Quality rules on each text, and on each host by how often its texts fail them.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.lineage import materialize
from hammerline.llm.frames import WHITE_SPACE, let

_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that are found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        # Equal hashes are neighbours once sorted; their positions give the words covered.
        places = let(
            F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("x"), i.alias("i")))),
            lambda s: F.sort_array(
                F.filter(
                    F.transform(s, lambda one, k: F.when((F.get(s, k - 1)["x"] == one["x"]) | (F.get(s, k + 1)["x"] == one["x"]), one["i"])),
                    lambda i: i.isNotNull(),
                )
            ),
        )
        steps = let(places, lambda p: F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def windows(hashed: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashed) - WINDOW), lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(WINDOW))))

    repeated = let(
        let(F.transform(words, lambda word: F.xxhash64(word)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0),
    )
    return F.when(F.size(words) > WINDOW, repeated).otherwise(0)


def text_measures(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""

    def measures(text: Column) -> Column:
        trimmed = F.btrim(text, F.lit(_BLANKS))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE))
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
        counted = let(words, lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeated")))
        doubled = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        return let(
            counted,
            lambda c: F.struct(
                c["words"].cast("long").alias("n_words"),
                F.length(F.translate(text, _BLANKS, "")).cast("long").alias("word_chars"),
                (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
                doubled.cast("long").alias("n_dup_lines"),
                c["repeated"].cast("long").alias("n_repeat_words"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), measures)


def host_rates(verdicts: DataFrame, excess: float = 3.0, certainty: float = 0.95) -> DataFrame:
    """Failure rate of each host, shrunk towards all hosts': ``host, n_docs, n_failed,
    host_rate, host_failed``.

    The hosts' own rates give a beta prior by their mean and variance, so a host with few
    documents is judged mostly by what is usual. A host fails if, with a probability of
    ``certainty``, the odds that a text of it fails are over ``excess`` times the usual ones.
    """
    hosts = materialize(
        verdicts.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    # Three figures, however many hosts there are.
    usual = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_samp(rate).alias("variance"), F.avg(1 / F.col("n_docs")).alias("inverse")
    ).first()
    mean = min(max(usual["mean"] or 0.0, 1e-6), 1 - 1e-6)
    # Of the variance between hosts, chance alone makes mean * (1 - mean) / n_docs.
    between = max((usual["variance"] or 0.0) - mean * (1 - mean) * (usual["inverse"] or 0.0), 1e-6)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    # The rate's distribution is close to normal where there are enough documents to fail a host.
    deviation = F.sqrt(shrunk * (1 - shrunk) / (F.col("n_docs") + weight + 1))
    surely = shrunk - NormalDist().inv_cdf(certainty) * deviation
    limit = excess * mean / (1 - mean + excess * mean)
    return hosts.select("host", "n_docs", "n_failed", shrunk.alias("host_rate"), (surely > limit).alias("host_failed"))


def quality_verdicts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", excess: float = 3.0, certainty: float = 0.95
) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns one row per row of ``docs``: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, host, host_rate, kept``. A text fails with fewer
    than ten words, or with over a fifth of its words in repeated windows of five; a host as
    :func:`host_rates` says, and then none of its documents is kept. Null text
    counts as empty and fails; documents without a host are judged as one host; repeated rows
    are judged alike. Other columns are not read.
    """
    measured = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text_measures(F.col(text)).alias("m")
    ).select("doc_id", "host", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdicts = materialize(measured.withColumn("base_failed", failed))
    rates = host_rates(verdicts, excess, certainty).select(F.col("host").alias("_host"), "host_rate", "host_failed")
    return verdicts.join(rates, F.col("host") == F.col("_host")).select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host", "host_rate"),
        (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"),
    )
