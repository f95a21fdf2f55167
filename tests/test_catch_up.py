"""Catching up several days at once against one run after another."""

import datetime as dt

from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES
from hammerline.plans import catch_up, runs
from hammerline.plans import jobs as J
from hammerline.plans.workspace import Workspace
from hammerline.sources.tables import Tables

NAMES = {"raw_html": "gavelworks", "raw_json": "bidhaven"}


def replay(tables, start, days):
    """Discovered listings, raw tables and listings after one daily run for each day."""
    discovered, listings = tables.discovered_listings, tables.listings
    raws = {"raw_html": tables.raw_listing_html, "raw_json": tables.raw_listing_json}
    began = tables.feed_pages.groupBy("source_site", "run_id").agg(F.min("fetched_at").alias("t")).orderBy("t", "run_id").collect()
    for day in (start + dt.timedelta(days=k) for k in range(days)):
        now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        for site, run, landed in began:
            if max(landed.date(), start) == day:
                discovered = J.discover_plan(tables.feed_pages, discovered, run, site, now).discovered
        discovered = discovered.checkpoint()
        for name, site in NAMES.items():
            done = J.ingest_plan(discovered, tables.listing_documents.where(F.col("fetched_at") < F.lit(now)), raws[name], site, now)
            discovered, raws[name] = done.discovered.checkpoint(), done.raw.checkpoint()
            done = J.transform_plan(raws[name], listings, site, now)
            listings, raws[name] = done.listings.checkpoint(), done.raw.checkpoint()
    return discovered, raws, listings


def rows(df):
    """Rows without their ids: new ones are open."""
    return sorted(map(str, df.drop("id").select(*sorted(set(df.columns) - {"id"})).collect()))


def test_equals_one_run_after_another(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    tables = Tables(spark, source)
    # Few days, but with feed runs, documents and queued rows on most of them.
    landed = tables.listing_documents.select("fetched_at").union(tables.feed_pages.select("fetched_at"))
    end = landed.agg(F.max("fetched_at")).first()[0].date()
    start = end - dt.timedelta(days=2)
    discovered, raws, listings = replay(tables, start, 3)
    found = catch_up.catch_up_daily_runs(spark, source, str(tmp_path / "all"), start)
    assert rows(found) == rows(listings) and found.select("id").distinct().count() == found.count()
    ws = Workspace(spark, str(tmp_path / "all"))
    assert rows(ws.read(catch_up.STAGE, "discovered_listings")) == rows(discovered)
    state = runs.State(tables)
    for name, site in NAMES.items():
        stored = state.stored[site]
        stored.keys = ws.read(catch_up.STAGE, "stored_keys").where(F.col("source_site") == site)
        assert rows(stored.rows()) == rows(raws[name])
    counts = ws.read(catch_up.STAGE, "ingest_summary").agg(F.sum("accepted"), F.sum("rejected")).first()
    assert counts[0] + counts[1] > 0

    later = catch_up.catch_up_daily_runs(spark, source, str(tmp_path / "later"), end + dt.timedelta(days=1), previous=str(tmp_path / "all"))
    assert rows(later) == rows(found)
