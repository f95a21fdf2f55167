"""The listing jobs as pure DataFrame plans plus the writes that publish them.

Each ``*_plan`` function is pure: state in, new state and reports out. The
``run_*`` functions write the new states in a safe order (documents before
verdicts, listings before processed flags) through a :class:`Workspace`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.lineage import materialize
from hammerline.operators import discovery as D
from hammerline.operators import eligibility as E
from hammerline.operators import state as S
from hammerline.operators import transform as T
from hammerline.schemas import KEY
from hammerline.sources.documents import latest_fetch_error

QUARANTINE_COLUMNS = ["source_site", "source_listing_id", "stage", "error"]


# ---------------------------------------------------------------- discovery

@dataclass
class DiscoveryResult:
    discovered: DataFrame
    summary: DataFrame
    failures: DataFrame


def discover_plan(
    feed_pages: DataFrame,
    discovered: DataFrame,
    run_id: int,
    source_site: str,
    now,
    max_candidates: Optional[int] = None,
    sites: Sites = DEFAULT_SITES,
) -> DiscoveryResult:
    """One discovery run: that run's pages to a new discovered-listings state."""
    pages = feed_pages.where((F.col("source_site") == source_site) & (F.col("run_id") == run_id))
    cut = materialize(D.apply_cutoff(D.feed_rows(pages, sites), max_candidates))
    batch = D.latest_per_key_from(cut)
    new_state = D.upsert_discovered(discovered, batch, now).select(*S.DISCOVERED_COLUMNS)
    summary = D.discovery_counts(cut, discovered, pages)
    return DiscoveryResult(new_state, summary, discovery_failures(cut))


def discovery_failures(cut: DataFrame) -> DataFrame:
    """The classified items that could not be saved, each with its place in the feed."""
    return cut.where(F.col("outcome").isin("malformed", "date_missing")).select(
        "source_site", "run_id", "page", "pos", "source_listing_id",
        F.col("outcome").alias("reason"),
    )


# ---------------------------------------------------------------- ingest

@dataclass
class IngestResult:
    outcomes: DataFrame
    raw: DataFrame
    discovered: DataFrame
    summary: DataFrame
    quarantine: DataFrame
    documents: DataFrame


def ingest_outcomes(selected: DataFrame, docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Selected keys (id, key, url) with fetch state and verdict, and the document if accepted."""
    att = S.attach_documents(selected.select("id", *KEY, "url"), docs, sites)
    ok = att.where(F.col("fetch_state") == "ok")
    judged = E.screen(ok, sites)
    failed = att.where(F.col("fetch_state") != "ok").select(
        *att.columns,
        F.lit(None).cast("boolean").alias("eligible"),
        F.lit(None).cast("string").alias("reason"),
    )
    both = judged.unionByName(failed)
    outcome = (
        F.when(F.col("fetch_state") != "ok", F.lit("scrape_failed"))
        .when(F.col("eligible"), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    both = both.withColumn("outcome", outcome)
    return both.withColumn("document", F.when(F.col("outcome") == "accepted", F.col("document")))


def canonical_url(sites: Sites = DEFAULT_SITES):
    return (
        F.when(
            F.col("source_site") == sites.html,
            F.concat(F.lit(sites.html_listing_prefix()), F.col("source_listing_id"), F.lit("/")),
        ).otherwise(F.concat(F.lit(sites.json_listing_prefix()), F.col("source_listing_id")))
    )


def raw_batch(accepted: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Accepted documents as a raw-table batch: url defaults to the canonical one."""
    return accepted.select(
        *KEY,
        F.coalesce(F.col("url"), canonical_url(sites)).alias("url"),
        F.col("document").alias("payload"),
        F.col("id").alias("order"),
    )


def ingest_summary_of(outcomes: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    site_rows = outcomes.sparkSession.createDataFrame([(s,) for s in sites.both], "source_site string")
    counts = outcomes.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(F.col("outcome") == "scrape_failed").alias("scrape_failed"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
    )
    z = F.lit(0).cast("long")
    j = site_rows.join(counts, "source_site", "left")
    return j.select(
        "source_site",
        F.coalesce("selected", z).alias("selected"),
        F.coalesce("selected", z).alias("scrape_attempted"),
        F.coalesce("scrape_failed", z).alias("scrape_failed"),
        F.coalesce("rejected", z).alias("rejected"),
        F.coalesce("accepted", z).alias("raw_stored"),
        F.coalesce("accepted", z).alias("accepted"),
    )


def scrape_quarantine(outcomes: DataFrame, docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    failed = outcomes.where(F.col("outcome") == "scrape_failed").select(*KEY)
    errs = latest_fetch_error(docs, sites, failed)
    return failed.join(errs, KEY, "left").select(
        *KEY, F.lit("scrape").alias("stage"), F.coalesce("fetch_error", F.lit("no document")).alias("error")
    )


def ingest_plan(
    discovered: DataFrame,
    docs: DataFrame,
    raw: DataFrame,
    source_site: str,
    now,
    batch_size: Optional[int] = None,
    sites: Sites = DEFAULT_SITES,
    payload_col: Optional[str] = None,
    part: Optional[str] = None,
) -> IngestResult:
    """Screen one site's queued listings and store accepted documents.

    With ``part``, the documents are kept apart under that name: ``raw`` holds the names of
    such parts in ``payload_col``, and the result's ``documents`` are to be written as this one.
    """
    docs = docs.where(F.col("source_site") == source_site)
    payload_col = payload_col or ("raw_html" if source_site == sites.html else "raw_json")
    selected = S.queued_discovered(discovered, source_site)
    if batch_size is not None:
        selected = S.pending_discovered(discovered, source_site, batch_size)
    outcomes = materialize(ingest_outcomes(selected, docs, sites))
    return ingest_from_outcomes(outcomes, discovered, docs, raw, now, sites, payload_col, part)


def ingest_from_outcomes(outcomes, discovered, docs, raw, now, sites, payload_col, part=None) -> IngestResult:
    accepted = outcomes.where(F.col("outcome") == "accepted")
    batch = raw_batch(accepted, sites)
    new_raw = S.upsert_raw(raw, batch if part is None else batch.withColumn("payload", F.lit(part)), now, payload_col)
    verdicts = outcomes.where(F.col("outcome") != "scrape_failed").select(*KEY, "eligible", "reason")
    handled = S.mark_handled(discovered, verdicts)
    new_disc = S.mark_ingested(handled, accepted.select(*KEY), now)
    report = outcomes.select(
        *KEY, "outcome", "eligible", "reason", (F.col("outcome") == "accepted").alias("raw_stored")
    )
    return IngestResult(
        report,
        new_raw.select("id", *KEY, "url", payload_col, "created_at", "processed"),
        new_disc,
        ingest_summary_of(outcomes, sites),
        scrape_quarantine(outcomes, docs, sites),
        accepted.select(*KEY, "document"),
    )


# ---------------------------------------------------------------- transform

@dataclass
class TransformResult:
    outcomes: DataFrame
    listings: DataFrame
    raw: DataFrame
    summary: DataFrame
    quarantine: DataFrame


def transform_rows(raw: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Transform + validation of raw rows of either site, with queue columns."""
    if "raw_html" in raw.columns:
        t = T.transform_html_fields(raw.select("id", *KEY, "url", "raw_html", "created_at", "processed"), sites)
    else:
        t = T.transform_json_fields(raw.select("id", *KEY, "url", "raw_json", "created_at", "processed"), sites)
    t = t.select(*T.TRANSFORM_COLUMNS, "id", "created_at", "processed")
    v = T.with_violations(t)
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit("transform_failed"))
        .when(~F.col("valid"), F.lit("load_failed"))
        .otherwise(F.lit("loaded"))
    )
    message = F.coalesce(
        F.col("error"), F.when(~F.col("valid"), F.array_join("violations", "; "))
    )
    return v.withColumn("outcome", outcome).withColumn("message", message)


def load_batch(rows: DataFrame) -> DataFrame:
    """Loaded rows as a listings batch (32-bit ints, tmu defaulted, queue order)."""
    ok = rows.where(F.col("outcome") == "loaded").withColumnRenamed("created_at", "raw_created_at")
    ok = ok.withColumnRenamed("id", "raw_id")
    return T.conform_listing(ok, extra=["raw_created_at", "raw_id"])


def transform_summary_of(outcomes: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    site_rows = outcomes.sparkSession.createDataFrame([(s,) for s in sites.both], "source_site string")
    counts = outcomes.groupBy("source_site").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(F.col("outcome") == "loaded").alias("transformed_and_loaded"),
        F.count_if(F.col("outcome") == "transform_failed").alias("transform_failed"),
        F.count_if(F.col("outcome") == "load_failed").alias("load_failed"),
    )
    z = F.lit(0).cast("long")
    j = site_rows.join(counts, "source_site", "left")
    return j.select(
        "source_site",
        *[F.coalesce(c, z).alias(c) for c in ("selected", "transformed_and_loaded", "transform_failed", "load_failed")],
    )


def failure_quarantine(rows: DataFrame) -> DataFrame:
    bad = rows.where(F.col("outcome") != "loaded")
    return bad.select(
        *KEY,
        F.when(F.col("outcome") == "transform_failed", F.lit("transform")).otherwise(F.lit("load")).alias("stage"),
        F.col("message").alias("error"),
    )


def transform_plan(
    raw: DataFrame,
    listings: DataFrame,
    source_site: str,
    now,
    batch_size: Optional[int] = None,
    sites: Sites = DEFAULT_SITES,
) -> TransformResult:
    """Normalise one site's queued documents, load valid rows, flag them processed."""
    selected = S.queued_raw(raw, source_site)
    if batch_size is not None:
        selected = S.pending_raw(raw, source_site, batch_size)
    selected = selected.select(*KEY)
    rows = materialize(transform_rows(raw.join(selected, KEY, "left_semi"), sites))
    return transform_from_rows(rows, raw, listings, now, sites)


def transform_from_rows(rows, raw, listings, now, sites) -> TransformResult:
    new_listings = S.upsert_listings(listings, load_batch(rows), now)
    new_raw = S.mark_processed(raw, rows.where(F.col("outcome") == "loaded").select(*KEY))
    report = rows.select(
        *KEY, "outcome", F.when(F.col("outcome") != "loaded", F.col("message")).alias("error")
    )
    return TransformResult(
        report, new_listings, new_raw, transform_summary_of(rows, sites), failure_quarantine(rows)
    )
