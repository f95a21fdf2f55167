"""Landed listing documents: fetch outcome per row and latest usable per key."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.functions.text import is_json_object, parse_one_json
from hammerline.lineage import materialize
from hammerline.schemas import KEY
from hammerline.sources import keyfilter


def with_fetch_outcome(docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Add ``usable`` and ``fetch_error`` to landed document rows.

    A fetch is usable with a 2xx status and a body; JSON-site bodies must also
    be one JSON object. HTML bodies are not parsed here.
    """
    status = F.col("status")
    body = F.col("body")
    is_json_site = F.col("source_site") == F.lit(sites.json)
    parsed = parse_one_json(body)
    error = (
        F.when(status.isNull(), F.lit("timeout"))
        .when(~status.between(200, 299), F.concat(F.lit("http "), status.cast("string")))
        .when(body.isNull(), F.lit("empty body"))
        .when(is_json_site & parsed.isNull(), F.lit("invalid json"))
        .when(is_json_site & ~is_json_object(parsed), F.lit("not an object"))
    )
    return docs.withColumn("fetch_error", error).withColumn("usable", F.col("fetch_error").isNull())


def scan_documents(docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Every landed document row with its fetch outcome (duplicates kept)."""
    return with_fetch_outcome(docs, sites).select(
        "source_site", "source_listing_id", "fetched_at", "status", "usable", "fetch_error"
    )


def _latest_fetches(docs: DataFrame, counts: Column, keys: Optional[DataFrame], sites: Sites) -> DataFrame:
    """Rows landed at the time of each key's latest fetch for which ``counts`` holds.

    Only rows that may belong to ``keys``, if given, are looked at. The times come from rows
    without bodies and are combined before the shuffle, so a key fetched millions of times
    sends one row per task. Bodies are then read only at those times: all others are left out
    where they lie, before anything is shuffled.
    """
    if keys is not None:
        docs = keyfilter.likely_rows(docs, keys, KEY, keyfilter.BROADCAST_KEYS)
    times = with_fetch_outcome(docs, sites).where(counts).groupBy(*KEY).agg(F.max("fetched_at").alias("fetched_at"))
    if keys is not None:
        times = times.join(keys.select(*KEY), KEY, "left_semi")
    times, at = materialize(times), [*KEY, "fetched_at"]
    return with_fetch_outcome(keyfilter.likely_rows(docs, times, at, keyfilter.BROADCAST_KEYS).join(times, at, "left_semi"), sites)


def latest_usable(docs: DataFrame, sites: Sites = DEFAULT_SITES, keys: Optional[DataFrame] = None) -> DataFrame:
    """Latest usable document per key (ties to the greater body), of ``keys`` alone if given."""
    at_last = _latest_fetches(docs, F.col("usable"), keys, sites)
    # The condition stays inside the aggregate, so only the documents found are parsed for it.
    document = F.max(F.when(F.col("usable"), F.col("body"))).alias("document")
    return at_last.groupBy(*KEY, "fetched_at").agg(document)


def latest_fetch_error(docs: DataFrame, sites: Sites = DEFAULT_SITES, keys: Optional[DataFrame] = None) -> DataFrame:
    """Fetch error of each key's latest landed row (by fetched_at, then body)."""
    at_last = _latest_fetches(docs, F.lit(True), keys, sites)
    g = at_last.groupBy(*KEY).agg(F.max(F.struct("body", "fetch_error")).alias("w"))
    return g.select(*KEY, F.col("w.fetch_error").alias("fetch_error"))
