"""Many daily runs at once.

A run a day, from a starting day on, would judge each queued listing once: on the first day
on which it is known and has a usable document, by the latest document landed by then. So
that day is looked up for every listing, and each stage runs once for all days. Every row is
written with the time at which its day's run ends, the midnight after it.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites, prepare_session
from hammerline.lineage import materialize
from hammerline.operators import discovery as D
from hammerline.operators import eligibility as E
from hammerline.operators import state as S
from hammerline.plans import jobs as J
from hammerline.plans.runs import State, backfill_from
from hammerline.plans.stored import StoredDocuments
from hammerline.plans.workspace import Workspace
from hammerline.schemas import KEY
from hammerline.sources.documents import with_fetch_outcome
from hammerline.sources.keyfilter import likely_rows
from hammerline.sources.tables import Tables

STAGE = "catch-up"


def day_of(landed: Column, start: dt.date) -> Column:
    """Day whose run sees what landed at a time; all before ``start`` counts as landed then."""
    return F.greatest(F.to_date(landed), F.lit(start))


def end_of(day: Column) -> Column:
    return F.date_add(day, 1).cast("timestamp")


def documents_when_judged(pending: DataFrame, docs: DataFrame, start: dt.date, sites: Sites) -> DataFrame:
    """For each pending key (with ``known_on``) that gets a verdict: the ``day``, and the
    ``document`` it is judged by."""
    fetches = with_fetch_outcome(likely_rows(docs, pending, KEY), sites).where("usable")
    # One row for each key and day, however often the key was fetched.
    daily = fetches.groupBy(*KEY, day_of(F.col("fetched_at"), start).alias("landed_on")).agg(F.max("fetched_at").alias("fetched_at"))
    daily = materialize(daily.join(pending.select(*KEY, "known_on"), KEY))
    judged = daily.groupBy(*KEY).agg(F.greatest(F.min("landed_on"), F.first("known_on")).alias("day"))
    times = daily.join(judged, KEY).where("landed_on <= day").groupBy(*KEY, "day").agg(F.max("fetched_at").alias("fetched_at"))
    times, at = materialize(times), [*KEY, "fetched_at"]
    found = with_fetch_outcome(likely_rows(docs, times, at), sites).where("usable").join(times, at)
    return found.groupBy(*KEY, "day").agg(F.max("body").alias("document"))


def catch_up_plan(
    feed_pages: DataFrame, docs: DataFrame, state: State, start: dt.date, part: str, continued: bool = False, sites: Sites = DEFAULT_SITES
) -> dict[str, DataFrame]:
    """The four state tables after the last landed day, with summaries by day and the failures.

    ``part`` names the stored documents that this adds. If ``continued``, feed runs that began
    to land before ``start`` have been applied already.
    """
    runs = feed_pages.groupBy(*D.RUN).agg(F.min("fetched_at").alias("began"))
    if continued:
        runs = runs.where(F.to_date("began") >= F.lit(start))
    runs = materialize(runs.select(*D.RUN, day_of(F.col("began"), start).alias("day")))
    pages = feed_pages.join(runs, D.RUN, "left_semi")
    cut = materialize(D.apply_cutoff(D.feed_rows(pages, sites)))
    discovered, discovery = backfill_from(cut, pages, state.discovered, lambda t: end_of(day_of(t, start)))
    discovered = materialize(discovered)

    known_on = F.greatest(F.date_sub(F.to_date("discovered_at"), 1), F.lit(start))
    pending = discovered.where("eligible IS NULL").select("id", *KEY, "url", known_on.alias("known_on"))
    judged = E.screen(documents_when_judged(pending, docs, start, sites), sites)
    judged = judged.withColumns({"document": F.when(F.col("eligible"), F.col("document")), "now": end_of(F.col("day"))})
    judged = materialize(judged.join(pending.drop("known_on"), KEY))
    accepted = judged.where("eligible")

    # What was queued before is transformed on the first day, unless that day's ingest replaces it.
    replaced = accepted.where(F.col("day") == F.lit(start)).select(*KEY)
    keys, rows = [], []
    for site, name in ((sites.html, "raw_html"), (sites.json, "raw_json")):
        stored, own = state.stored[site], accepted.where(F.col("source_site") == site)
        batch = J.raw_batch(own, sites).withColumn("payload", F.lit(part)).join(own.select(*KEY, "now"), KEY)
        merged = materialize(S.upsert_raw(stored.keys, batch, None, "part", created_col="now"))
        keys.append(merged)
        queued = stored.rows(stored.keys.where("NOT processed").join(replaced, KEY, "left_anti"))
        new = merged.join(own.select(*KEY, F.col("document").alias(name)), KEY).select("id", *KEY, "url", name, "created_at", "processed")
        both = J.transform_rows(queued, sites).withColumn("new", F.lit(False))
        rows.append(both.unionByName(J.transform_rows(new, sites).withColumn("new", F.lit(True))))
    rows = materialize(rows[0].unionByName(rows[1]).join(accepted.select(*KEY, "now"), KEY, "left"))
    rows = rows.withColumn("now", F.when(F.col("new"), F.col("now")).otherwise(end_of(F.lit(start))))
    listings = state.listings
    for new in (False, True):
        own = rows.where(F.col("new") == new)
        listings = materialize(S.upsert_listings(listings, J.load_batch(own).join(own.select(*KEY, "now"), KEY), F.col("b.now")))

    # A document that a later one replaced no longer counts.
    last = rows.join(accepted.select(*KEY).withColumn("_later", F.lit(True)), KEY, "left").where("new OR _later IS NULL")
    handled = S.mark_handled(discovered, judged.select(*KEY, "eligible", "reason"))
    handled = handled.join(accepted.select(*KEY, "now"), KEY, "left").withColumn("ingested_at", F.coalesce("now", "ingested_at"))
    unfetched = pending.join(judged.select(*KEY), KEY, "left_anti").withColumn("outcome", F.lit("scrape_failed"))
    scrape = J.scrape_quarantine(unfetched, docs, sites).join(unfetched.select(*KEY, F.col("known_on").alias("day")), KEY)
    failed = J.failure_quarantine(last).join(last.select(*KEY, F.date_sub(F.to_date("now"), 1).alias("day")), KEY)
    return {
        "documents": accepted.select(*KEY, "document"),
        "stored_keys": S.mark_processed(keys[0].unionByName(keys[1]), last.where("outcome = 'loaded'")),
        "discovered_listings": handled.select(*S.DISCOVERED_COLUMNS),
        "listings": listings,
        "discovery_summary": discovery.join(runs, D.RUN),
        "ingest_summary": _ingest_by_day(pending, judged),
        "transform_summary": rows.groupBy("source_site", F.date_sub(F.to_date("now"), 1).alias("day")).agg(
            *(F.count_if(F.col("outcome") == o).alias(name) for o, name in (("loaded", "transformed_and_loaded"), ("transform_failed",) * 2, ("load_failed",) * 2))
        ),
        "quarantine": scrape.unionByName(failed),
    }


def _ingest_by_day(pending: DataFrame, judged: DataFrame) -> DataFrame:
    """Per site and day on which anything changed: listings selected, judged and left waiting."""
    one, none = F.lit(1), F.lit(0)
    events = pending.select("source_site", F.col("known_on").alias("day"), one.alias("known"), none.alias("accepted"), none.alias("rejected"))
    verdicts = judged.select("source_site", "day", none.alias("known"), *(F.when(c, 1).otherwise(0).alias(n) for c, n in ((F.col("eligible"), "accepted"), (~F.col("eligible"), "rejected"))))
    days = events.unionByName(verdicts).groupBy("source_site", "day").agg(*(F.sum(c).alias(c) for c in ("known", "accepted", "rejected")))
    upto = Window.partitionBy("source_site").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    waiting = F.sum(F.col("known") - F.col("accepted") - F.col("rejected")).over(upto)
    days = days.withColumn("scrape_failed", waiting)
    return days.select("source_site", "day", (F.col("scrape_failed") + F.col("accepted") + F.col("rejected")).alias("selected"), "scrape_failed", "rejected", "accepted")


def catch_up_daily_runs(
    spark: SparkSession, data_dir: str, workspace: str, start: dt.date, sites: Sites = DEFAULT_SITES, previous: Optional[str] = None
) -> DataFrame:
    """Bring all tables up to the last landed day; returns the listings.

    ``previous`` is the workspace of an earlier catch-up that ended the day before ``start``.
    """
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    state = State(tables, sites)
    if previous is not None:
        before = Workspace(spark, previous)
        state.discovered, state.listings = before.read(STAGE, "discovered_listings"), before.read(STAGE, "listings")
        for site in sites.both:
            state.stored[site].keys = before.read(STAGE, "stored_keys").where(F.col("source_site") == site)
    part = StoredDocuments.part_name(ws, STAGE)
    build = lambda: catch_up_plan(tables.feed_pages, tables.listing_documents, state, start, part, previous is not None, sites)
    return ws.run_stage(STAGE, build)["listings"]
