"""Jobs that read a data folder, write new table states and return results.

``data_dir`` holds the landed inputs and the starting snapshots
(``<name>.parquet``); ``workspace`` is a folder on the cluster's shared file
system where every new table state is written (see :class:`Workspace`).
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites, prepare_session
from hammerline.lineage import materialize
from hammerline.operators import discovery as D
from hammerline.operators import state as S
from hammerline.plans import jobs as J
from hammerline.plans.stored import StoredDocuments
from hammerline.plans.workspace import Workspace
from hammerline.schemas import KEY
from hammerline.sources.tables import Tables


class State:
    """The current four state tables of a job, starting from the snapshots."""

    def __init__(self, tables: Tables, sites: Sites = DEFAULT_SITES):
        self.discovered = tables.discovered_listings
        self.raw_html = tables.raw_listing_html
        self.raw_json = tables.raw_listing_json
        self.listings = tables.listings
        self.stored = {
            sites.html: StoredDocuments(self.raw_html, "raw_html"), sites.json: StoredDocuments(self.raw_json, "raw_json")
        }

    def continue_from(self, ws: Workspace, sites: Sites) -> None:
        """Take the tables that a finished daily run left in its workspace."""
        last = f"transform-{sites.both[-1]}"
        if not ws.done(last):
            raise ValueError(f"the run in {ws.root} has not finished; resume it first")
        self.discovered = ws.read(f"ingest-{sites.both[-1]}", "discovered_listings")
        for site in sites.both:
            self.stored[site].keys = ws.read(f"transform-{site}", "stored_keys")
        self.listings = ws.read(last, "listings")


# ---------------------------------------------------------------- stage runners

def discover_stage(ws, stage, tables, state, site, run_id, now, max_candidates, sites):
    def build():
        r = J.discover_plan(tables.feed_pages, state.discovered, run_id, site, now, max_candidates, sites)
        return {"discovered_listings": r.discovered, "discovery_summary": r.summary, "discovery_failures": r.failures}

    out = ws.run_stage(stage, build, ["discovered_listings", "discovery_summary", "discovery_failures"])
    state.discovered = out["discovered_listings"]
    return out


def discover_day_stage(ws, tables, state, scrape_date, now, max_candidates, sites):
    """Apply every run with ``scrape_date`` at once, with the result of one after another.

    The more a site is crawled the more runs a day has, so the state is merged once for all
    of them. A day without runs leaves it as it is.
    """
    day = scrape_date if isinstance(scrape_date, dt.date) else dt.date.fromisoformat(str(scrape_date))
    landed = tables.feed_pages.where(F.col("scrape_date") == F.lit(day))
    if landed.isEmpty():
        return

    def build():
        pages = tables.feed_pages.join(landed.select(*D.RUN).distinct(), D.RUN, "left_semi")
        cut = materialize(D.apply_cutoff(D.feed_rows(pages, sites), max_candidates))
        discovered, summary = backfill_from(cut, landed, state.discovered, lambda _: S.ts(now))
        return {
            "discovered_listings": discovered,
            "discovery_summary": summary,
            "discovery_failures": J.discovery_failures(cut),
        }

    out = ws.run_stage("discover", build, ["discovered_listings", "discovery_summary", "discovery_failures"])
    state.discovered = out["discovered_listings"]


def ingest_stage(ws, stage, tables, state, site, now, batch_size, sites):
    stored = state.stored[site]

    def build():
        part = stored.part_name(ws, stage)
        r = J.ingest_plan(state.discovered, tables.listing_documents, stored.keys, site, now, batch_size, sites, "part", part)
        return {
            "documents": r.documents,
            "stored_keys": r.raw,
            "discovered_listings": r.discovered,
            "ingest_outcomes": r.outcomes,
            "ingest_summary": r.summary,
            "quarantine": r.quarantine,
        }

    # documents are written before the keys and verdicts that point at them
    out = ws.run_stage(
        stage, build, ["documents", "stored_keys", "discovered_listings", "ingest_outcomes", "ingest_summary", "quarantine"]
    )
    stored.keys = out["stored_keys"]
    state.discovered = out["discovered_listings"]
    return out


def transform_stage(ws, stage, state, site, now, batch_size, sites):
    stored = state.stored[site]

    def build():
        queued = stored.rows(stored.keys.where(~F.col("processed")))
        r = J.transform_plan(queued, state.listings, site, now, batch_size, sites)
        return {
            "listings": r.listings,
            "stored_keys": S.mark_processed(stored.keys, r.outcomes.where("outcome = 'loaded'")),
            "transform_outcomes": r.outcomes,
            "transform_summary": r.summary,
            "quarantine": r.quarantine,
        }

    # listings are written before the processed flags that depend on them
    out = ws.run_stage(stage, build, ["listings", "stored_keys", "transform_outcomes", "transform_summary", "quarantine"])
    state.listings = out["listings"]
    stored.keys = out["stored_keys"]
    return out


# ---------------------------------------------------------------- public jobs

def discover_job(spark, data_dir, workspace, source_site, run_id, now, max_candidates=None, sites=DEFAULT_SITES):
    """One discovery run; returns the new discovered_listings table."""
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    state = State(tables)
    discover_stage(ws, f"discover-{source_site}-{run_id}", tables, state, source_site, run_id, now, max_candidates, sites)
    return state.discovered


def ingest_job(spark, data_dir, workspace, source_site, now, batch_size=None, sites=DEFAULT_SITES):
    """Screen one site's queue and store accepted documents; returns per-key outcomes."""
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    out = ingest_stage(ws, f"ingest-{source_site}", tables, State(tables), source_site, now, batch_size, sites)
    return out["ingest_outcomes"]


def transform_job(spark, data_dir, workspace, source_site, now, batch_size=None, sites=DEFAULT_SITES):
    """Normalise and load one site's queued documents; returns per-key outcomes."""
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    out = transform_stage(ws, f"transform-{source_site}", State(tables), source_site, now, batch_size, sites)
    return out["transform_outcomes"]


def daily_run(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    scrape_date,
    now,
    max_candidates: Optional[int] = None,
    sites: Sites = DEFAULT_SITES,
    previous: Optional[str] = None,
    until: Optional[str] = None,
) -> DataFrame:
    """Discover the day's runs, ingest both queues, transform both queues.

    ``previous`` is the workspace of the run before, whose tables this one continues;
    without it the run starts from the snapshots in ``data_dir``.

    Every stage publishes its tables only when complete, so rerunning after a
    stop at any point resumes at the first unpublished stage and ends with the
    same tables as an uninterrupted run. ``until`` names a stage to stop after.
    Returns the final listings table.
    """
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    state = State(tables)
    if previous is not None:
        state.continue_from(Workspace(spark, previous), sites)
    discover_day_stage(ws, tables, state, scrape_date, now, max_candidates, sites)
    for site in sites.both:
        ingest_stage(ws, f"ingest-{site}", tables, state, site, now, None, sites)
        if until == f"ingest-{site}":
            return state.listings
    for site in sites.both:
        transform_stage(ws, f"transform-{site}", state, site, now, None, sites)
    return state.listings


# ---------------------------------------------------------------- backfill

def backfill_plan(feed_pages: DataFrame, discovered: DataFrame, sites: Sites = DEFAULT_SITES):
    """Apply every landed run in arrival order, computed set-at-a-time.

    Runs are ordered by (first fetched_at, run_id); each run's time is its
    first fetched_at. Per key, the last saving run supplies url, title and end
    date (its last occurrence) and last_seen_at; the first saving run supplies
    discovered_at for keys new to the snapshot. New ids rise with first
    arrival across runs. Returns (discovered state, per-run summary).
    """
    return backfill_from(materialize(D.apply_cutoff(D.feed_rows(feed_pages, sites), None)), feed_pages, discovered)


def backfill_from(cut: DataFrame, feed_pages: DataFrame, discovered: DataFrame, written_at: Callable[[Column], Column] = lambda t: t):
    """The same from items already classified. Of ``feed_pages`` only runs, landing times and
    scrape dates are read. ``written_at`` gives the time to write for a run's first landing."""
    runs = D.run_order(feed_pages, cut)
    saves = cut.where(F.col("outcome") == "save").join(runs, D.RUN)
    per_key = saves.groupBy(*KEY).agg(
        F.max(F.struct("run_seq", "page", "pos", "url", "title", "auction_end_date", "run_started_at")).alias("last"),
        F.min(F.struct("run_seq", "run_started_at", "run_id")).alias("first"),
        F.min(F.col("items_before") + F.col("ordinal")).alias("order"),
    )
    batch = per_key.select(
        *KEY,
        F.col("last.url").alias("url"),
        F.col("last.title").alias("title"),
        F.col("last.auction_end_date").alias("auction_end_date"),
        "order",
        written_at(F.col("last.run_started_at")).alias("seen_at"),
        written_at(F.col("first.run_started_at")).alias("first_seen_at"),
        F.col("first.run_id").alias("first_run_id"),
    )
    state = D.merge_discovered(discovered, batch.drop("first_run_id"), F.lit(None)).select(*S.DISCOVERED_COLUMNS)

    known = discovered.select(*KEY).withColumn("_known", F.lit(True))
    firsts = (
        per_key.select(*KEY, F.col("first.run_id").alias("run_id"))
        .join(known, KEY, "left")
        .where(F.col("_known").isNull())
    )
    site_of_first = saves.select(*KEY, "run_id", "source_site").distinct()
    new_counts = (
        firsts.join(site_of_first, [*KEY, "run_id"])
        .groupBy(*D.RUN)
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    base = D.discovery_counts(cut, discovered.limit(0), feed_pages)
    z = F.lit(0).cast("long")
    summary = base.join(new_counts, D.RUN, "left").select(
        *D.RUN,
        "candidates_inspected",
        F.coalesce("_new", z).alias("newly_discovered"),
        (F.col("newly_discovered") + F.col("already_discovered_or_updated") - F.coalesce("_new", z)).alias(
            "already_discovered_or_updated"
        ),
        "failed",
    )
    return state, summary


def backfill_discovery(spark, data_dir, workspace, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Replay every landed feed run against the discovered-listings snapshot."""
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)

    def build():
        state, summary = backfill_plan(tables.feed_pages, tables.discovered_listings, sites)
        return {"discovered_listings": state, "discovery_summary": summary}

    out = ws.run_stage("backfill", build, ["discovered_listings", "discovery_summary"])
    return out["discovered_listings"]
