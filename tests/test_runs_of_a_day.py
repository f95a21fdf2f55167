"""All feed runs of a day are applied at once, as if one after another."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from hammerline.plans import jobs as J
from hammerline.plans import runs
from hammerline.plans.workspace import Workspace
from hammerline.schemas import TABLES
from hammerline.sources.tables import Tables

DAY, NOW = dt.date(2026, 5, 1), dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
HTML, JSON = "gavelworks", "bidhaven"


def page(site, run, hour, *items, day=DAY):
    """A landed feed page with made-up listings, given by id and title."""
    if site == HTML:
        body = {"items": [{"url": f"https://gavelworks.example/listing/{i}/", "title": t, "timestamp_end": 1780000000} for i, t in items]}
    else:
        body = {"auctions": [{"id": i, "title": t, "auction_end": "2026-05-20T10:00:00Z"} for i, t in items]}
    return (site, run, day, 1, dt.datetime(2026, 5, 2, hour), json.dumps(body))


def test_runs_of_a_day_equal_one_after_another(spark, tmp_path):
    source, order = str(tmp_path / "data"), [(HTML, 7), (JSON, 3), (HTML, 5), (JSON, 4)]
    pages = [
        page(HTML, 5, 12, ("2002-b", "later"), ("2003-c", "c"), ("", "no id")),
        page(HTML, 7, 10, ("2002-b", "first"), ("2001-a", "a"), ("2001-a", "a again")),
        page(JSON, 3, 11, ("x", "x"), ("known", "new title")),
        page(JSON, 4, 13, ("y", "y"), ("x", "x later")),
        page(HTML, 6, 9, ("2009-z", "of another day"), day=dt.date(2026, 4, 30)),
    ]
    known = [(40, JSON, "known", "https://bidhaven.example/auctions/known", "old", None, False, "listing canceled", NOW, NOW, None)]
    rows = {"feed_pages": pages, "discovered_listings": known}
    for name, schema in TABLES.items():
        if name in ("feed_pages", "listing_documents", "discovered_listings", "raw_listing_html", "raw_listing_json", "listings"):
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{source}/{name}.parquet")

    tables, folder = Tables(spark, source), str(tmp_path / "run")
    discovered, summaries, failures = tables.discovered_listings, [], []
    for site, run in order:
        one = J.discover_plan(tables.feed_pages, discovered, run, site, NOW)
        discovered = one.discovered.checkpoint()
        summaries += map(str, one.summary.collect())
        failures += map(str, one.failures.collect())

    runs.daily_run(spark, source, folder, DAY, NOW, until=f"ingest-{HTML}")
    stages = [name for name in os.listdir(folder) if "discover" in name]
    assert len(stages) == 1
    ws = Workspace(spark, folder)
    in_order = lambda df: [str(r) for r in df.orderBy("id").drop("id").collect()]
    found = ws.read(stages[0], "discovered_listings")
    assert in_order(found) == in_order(discovered)
    assert [r.source_listing_id for r in found.orderBy("id").collect()] == ["known", "2002-b", "2001-a", "x", "2003-c", "y"]
    assert found.agg(F.count_distinct("id")).first()[0] == 6
    assert sorted(map(str, ws.read(stages[0], "discovery_summary").collect())) == sorted(summaries)
    assert sorted(map(str, ws.read(stages[0], "discovery_failures").collect())) == sorted(failures) != []
