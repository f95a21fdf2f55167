"""Keyed state: work queues, lookups and merges of the four state tables.

Plain Parquet tables cannot be updated in place, so each merge is a pure
function ``(state, batch, now) -> new state`` written as one equi-join on the
listing key: rows outside the batch pass through unchanged and nothing is
ever deleted. NULLs in a batch overwrite, so every merge tests a ``matched``
marker rather than coalescing old and new values.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.operators.ordering import fresh_ids, top_rows
from hammerline.schemas import KEY, LISTING_DATA_COLUMNS
from hammerline.sources.documents import latest_usable

DISCOVERED_COLUMNS = [
    "id", "source_site", "source_listing_id", "url", "title", "auction_end_date",
    "eligible", "eligibility_reason", "discovered_at", "last_seen_at", "ingested_at",
]
RAW_COLUMNS = ["id", "source_site", "source_listing_id", "url", "payload", "created_at", "processed"]
LISTING_COLUMNS = [
    "id", "source_site", "source_listing_id", *LISTING_DATA_COLUMNS, "created_at", "updated_at",
]


def ts(now) -> Column:
    """A timestamp literal or column."""
    return now.cast("timestamp") if isinstance(now, Column) else F.lit(now).cast("timestamp")


def max_id(df: DataFrame) -> int:
    row = df.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def _key_join(state: DataFrame, batch: DataFrame, how: str) -> DataFrame:
    s, b = state.alias("s"), batch.alias("b")
    return s.join(b, [F.col(f"s.{k}") == F.col(f"b.{k}") for k in KEY], how)


def _key(name: str) -> Column:
    return F.coalesce(F.col(f"s.{name}"), F.col(f"b.{name}")).alias(name)


# ---------------------------------------------------------------- queues

def queued_discovered(discovered: DataFrame, source_site: str) -> DataFrame:
    """One site's listings awaiting screening, in no order."""
    return discovered.where((F.col("source_site") == source_site) & F.col("eligible").isNull()).select(
        "id", "source_site", "source_listing_id", "url", "discovered_at"
    )


def queued_raw(raw: DataFrame, source_site: str) -> DataFrame:
    """One site's stored documents awaiting transform, in no order."""
    return raw.where((F.col("source_site") == source_site) & ~F.col("processed")).select(
        "id", "source_site", "source_listing_id", "created_at"
    )


def pending_discovered(discovered: DataFrame, source_site: str, limit: Optional[int] = None) -> DataFrame:
    """One site's listings awaiting screening, oldest first, with a rank."""
    return top_rows(queued_discovered(discovered, source_site), [F.col("discovered_at"), F.col("id")], limit)


def pending_raw(raw: DataFrame, source_site: str, limit: Optional[int] = None) -> DataFrame:
    """One site's stored documents awaiting transform, oldest first, with a rank."""
    return top_rows(queued_raw(raw, source_site), [F.col("created_at"), F.col("id")], limit)


def raw_table_for(source_site: str, raw_html: DataFrame, raw_json: DataFrame, sites: Sites = DEFAULT_SITES):
    return raw_html if source_site == sites.html else raw_json


# ---------------------------------------------------------------- documents

def attach_documents(pending: DataFrame, docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Add to pending keys their latest usable landed document."""
    j = pending.join(latest_usable(docs, sites, pending), KEY, "left")
    return j.select(
        *pending.columns, "fetched_at",
        F.when(F.col("document").isNotNull(), F.lit("ok")).otherwise(F.lit("scrape_failed")).alias("fetch_state"),
        "document",
    )


def lookup_raw(keys: DataFrame, raw_html: DataFrame, raw_json: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Stored document per requested key, or a not-found error."""
    stored = raw_html.select(*KEY, F.col("raw_html").alias("payload"), "processed").unionByName(
        raw_json.select(*KEY, F.col("raw_json").alias("payload"), "processed")
    )
    stored = stored.withColumn("_found", F.lit(True))
    j = keys.select(*KEY).distinct().join(stored, KEY, "left")
    kind = F.when(F.col("source_site") == sites.html, F.lit("HTML")).otherwise(F.lit("JSON"))
    return j.select(
        *KEY, "payload", "processed",
        F.when(
            F.col("_found").isNull(),
            F.concat(F.lit("Raw "), kind, F.lit(" record not found for listing ID: "), F.col("source_listing_id")),
        ).alias("error"),
    )


# ---------------------------------------------------------------- discovered merges

def mark_handled(discovered: DataFrame, verdicts: DataFrame, only_pending: bool = True) -> DataFrame:
    """Write verdicts (key, eligible, reason): accepting clears the reason.

    A rejection without a non-blank reason is refused and leaves the row as
    it was; with ``only_pending`` judged rows are never rejudged.
    """
    v = verdicts.select(*KEY, F.col("eligible").alias("v_eligible"), F.col("reason").alias("v_reason"))
    j = discovered.join(v, KEY, "left")
    blank = F.coalesce(F.trim(F.col("v_reason")) == "", F.lit(True))
    apply = F.col("v_eligible").isNotNull() & ~(~F.col("v_eligible") & blank)
    if only_pending:
        apply = apply & F.col("eligible").isNull()
    return j.select(
        "id", *KEY, "url", "title", "auction_end_date",
        F.when(apply, F.col("v_eligible")).otherwise(F.col("eligible")).alias("eligible"),
        F.when(apply, F.when(F.col("v_eligible"), F.lit(None).cast("string")).otherwise(F.col("v_reason")))
        .otherwise(F.col("eligibility_reason"))
        .alias("eligibility_reason"),
        "discovered_at", "last_seen_at", "ingested_at",
    )


def mark_ingested(discovered: DataFrame, stored_keys: DataFrame, now) -> DataFrame:
    """Stamp ingested_at = now on keys whose documents were stored."""
    k = stored_keys.select(*KEY).distinct().withColumn("_stored", F.lit(True))
    j = discovered.join(k, KEY, "left")
    return j.select(
        *[
            F.when(F.col("_stored"), ts(now)).otherwise(F.col("ingested_at")).alias("ingested_at")
            if c == "ingested_at"
            else F.col(c)
            for c in DISCOVERED_COLUMNS
        ]
    )


# ---------------------------------------------------------------- raw merges

def upsert_raw(
    raw: DataFrame,
    batch: DataFrame,
    now,
    payload_col: str,
    base_id: Optional[int] = None,
    created_col: Optional[str] = None,
) -> DataFrame:
    """Store the latest document per key and re-queue it for transform.

    ``raw`` is one raw table (payload in ``payload_col``); ``batch`` has
    (key, url, payload, order) with ``order`` rising with the discovered id
    (NULL for keys without a discovered row). Matched keys get url and payload
    replaced and ``processed`` = false; id and created_at are kept. New keys
    get created_at = now (or ``created_col`` of the batch) and fresh ids above
    ``base_id``, rising with ``order``.
    """
    if base_id is None:
        base_id = max_id(raw)
    order = [F.col("order").asc_nulls_last(), F.col("source_site"), F.col("source_listing_id")]
    # Ids come from the keys alone, so no document is sorted or stored for them.
    ids = fresh_ids(batch.select(*KEY, "order"), order, base_id, "new_id")
    b = batch.join(ids.select(*KEY, "new_id"), KEY)
    state = raw.select(*KEY, "id", "url", F.col(payload_col).alias("payload"), "created_at", "processed")
    j = _key_join(state, b, "full_outer")
    in_s = F.col("s.id").isNotNull()
    in_b = F.col("b.new_id").isNotNull()
    created = F.col(f"b.{created_col}") if created_col else ts(now)
    return j.select(
        F.when(in_s, F.col("s.id")).otherwise(F.col("b.new_id")).alias("id"),
        _key("source_site"),
        _key("source_listing_id"),
        F.when(in_b, F.col("b.url")).otherwise(F.col("s.url")).alias("url"),
        F.when(in_b, F.col("b.payload")).otherwise(F.col("s.payload")).alias(payload_col),
        F.when(in_s, F.col("s.created_at")).otherwise(created).cast("timestamp").alias("created_at"),
        F.when(in_b, F.lit(False)).otherwise(F.col("s.processed")).alias("processed"),
    )


def mark_processed(raw: DataFrame, keys: DataFrame, processed: bool = True) -> DataFrame:
    """Flag the stored documents of ``keys``, and no others, as processed or not."""
    k = keys.select(*KEY).distinct().withColumn("_named", F.lit(True))
    j = raw.join(k, KEY, "left")
    return j.select(
        *[
            F.when(F.col("_named"), F.lit(processed)).otherwise(F.col("processed")).alias("processed")
            if c == "processed"
            else F.col(c)
            for c in raw.columns
        ]
    )


def raw_flags(raw: DataFrame) -> DataFrame:
    """A raw table without its documents: all that changes when rows are marked processed."""
    return raw.select("id", *KEY, "created_at", "processed")


def with_flags(raw: DataFrame, flags: DataFrame) -> DataFrame:
    """A raw table with the newer ``processed`` flags written apart from it."""
    return raw.drop("processed").join(flags.select(*KEY, "processed"), KEY).select(*raw.columns)


# ---------------------------------------------------------------- listings merge

def upsert_listings(listings: DataFrame, batch: DataFrame, now, base_id: Optional[int] = None) -> DataFrame:
    """Merge valid listing rows; matched keys get every data column replaced.

    ``batch`` has the key, the thirteen data columns and ``raw_created_at``,
    ``raw_id`` (the raw row's queue position, which orders new ids). Every
    batch row gets a provisional id from one sort of the batch; matched keys
    keep their stored id instead, so the state is joined exactly once.
    """
    if base_id is None:
        base_id = max_id(listings)
    order = [F.col("raw_created_at"), F.col("raw_id")]
    ids = fresh_ids(batch.select(*KEY, "raw_created_at", "raw_id"), order, base_id, "new_id")
    b = batch.join(ids.select(*KEY, "new_id"), KEY)
    j = _key_join(listings, b, "full_outer")
    in_s = F.col("s.id").isNotNull()
    in_b = F.col("b.new_id").isNotNull()
    return j.select(
        F.when(in_s, F.col("s.id")).otherwise(F.col("b.new_id")).alias("id"),
        _key("source_site"),
        _key("source_listing_id"),
        *[F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in LISTING_DATA_COLUMNS],
        F.when(in_s, F.col("s.created_at")).otherwise(ts(now)).alias("created_at"),
        F.when(in_b, ts(now)).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )
