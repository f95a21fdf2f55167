"""Runs end with the same tables however they were cut up, stopped or fed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hammerline import queries as Q
from hammerline.analytics.price_model import accuracy_by_family
from hammerline.config import DEFAULT_SITES
from hammerline.plans import jobs as J
from hammerline.plans import keyed as K
from hammerline.plans import runs
from hammerline.plans.workspace import Workspace
from hammerline.schemas import KEY, TABLES
from hammerline.sources.documents import latest_usable
from hammerline.sources.tables import Tables
from hammerline.streaming.incremental import Findings, incremental_run

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
STATE = ["discovered_listings", "raw_listing_html", "raw_listing_json", "listings"]


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_do_not_depend_on_arrival_order(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    tables = Tables(spark, source)
    folder = str(tmp_path / "landing")
    for name in STATE:
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    for name in ("feed_pages", "listing_documents"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{folder}/{name}.parquet")

    def land(name, half):
        part = getattr(tables, name).where(F.pmod(F.xxhash64("fetched_at"), F.lit(2)) == half)
        part.write.mode("append").parquet(f"{folder}/{name}.parquet")

    split = str(tmp_path / "split")
    land("listing_documents", 1)
    land("feed_pages", 0)
    incremental_run(spark, folder, split)
    land("feed_pages", 1)
    land("listing_documents", 0)
    at_last = incremental_run(spark, folder, split)
    at_once = incremental_run(spark, source, str(tmp_path / "once"))
    for name in [*STATE, "discovery_summary", "ingest_summary", "transform_summary", "quarantine"]:
        assert rows(at_last[name]) == rows(at_once[name]), name
    assert at_once["quarantine"].where("stage = 'scrape'").count() > 0

    # What lands next is all that is looked at: one newer document, one verdict.
    queued = tables.discovered_listings.where("eligible IS NULL AND source_site = 'gavelworks'").select(*KEY)
    key = at_once["discovered_listings"].where("eligible").join(queued, KEY).first()
    newer = tables.listing_documents.where((F.col(KEY[1]) == key.source_listing_id) & (F.col("status") == 200)).limit(1)
    newer = newer.withColumns({"fetched_at": F.lit(NOW), "body": F.lit("<html></html>")})
    newer.write.mode("append").parquet(f"{folder}/listing_documents.parquet")
    found = Findings(spark, split)
    before = {name: found.read(name).count() for name in ("documents", "decisions", "items", "classified")}
    changed = incremental_run(spark, folder, split)
    assert {name: found.read(name).count() - n for name, n in before.items()} == {"documents": 1, "decisions": 1, "items": 0, "classified": 0}
    verdict = changed["discovered_listings"].where(F.col(KEY[1]) == key.source_listing_id).first()
    assert (verdict.eligible, verdict.eligibility_reason) == (False, "listing outside US")


def test_run_stopped_before_every_publication_resumes_to_the_same_tables(spark, data_root, tmp_path, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    day = Q.latest_scrape_date(Tables(spark, source).feed_pages)
    whole = rows(runs.daily_run(spark, source, str(tmp_path / "whole"), day, NOW))
    publish, stopped = Workspace._write_marker, set()

    def stop_once(self, path):
        stage = os.path.dirname(path)
        if stage not in stopped:
            stopped.add(stage)
            raise InterruptedError(path)
        publish(self, path)

    monkeypatch.setattr(Workspace, "_write_marker", stop_once)
    for _ in range(30):
        try:
            resumed = runs.daily_run(spark, source, str(tmp_path / "stopped"), day, NOW)
            break
        except InterruptedError:
            continue
    assert len(stopped) >= 5
    assert rows(resumed) == whole
    monkeypatch.undo()

    # An ingest writes the documents it accepts and no others; readers see one row per key.
    ws, tables = Workspace(spark, str(tmp_path / "whole")), Tables(spark, source)
    state = runs.State(tables)
    state.continue_from(ws, DEFAULT_SITES)
    for site, name in zip(DEFAULT_SITES.both, ("raw_html", "raw_json")):
        accepted = ws.read(f"ingest-{site}", "ingest_outcomes").where("raw_stored").select(*KEY)
        written = ws.read(f"ingest-{site}", "documents")
        assert rows(written.select(*KEY)) == rows(accepted)
        stored, before = state.stored[site].rows(), getattr(tables, f"raw_listing_{name[4:]}")
        assert rows(stored.select(*KEY)) == rows(before.select(*KEY).union(accepted).distinct())
        assert rows(stored.join(accepted, KEY).select(*KEY, F.col(name).alias("document"))) == rows(written)
        assert rows(stored.join(accepted, KEY, "left_anti").select("id", *KEY, name)) == rows(before.join(accepted, KEY, "left_anti").select("id", *KEY, name))

    # The next day finds nothing left to load, and keeps what this one loaded.
    later = runs.daily_run(spark, source, str(tmp_path / "next"), dt.date(2030, 1, 1), NOW, previous=str(tmp_path / "whole"))
    assert rows(later) == whole
    with pytest.raises(ValueError, match="not finished"):
        runs.daily_run(spark, source, str(tmp_path / "x"), day, NOW, previous=str(tmp_path / "nothing"))


def test_repair_finishes_stranded_listings(spark, data_root, tmp_path):
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "data")
    tables = Tables(spark, source)
    raw = tables.raw_listing_json.where("processed").join(tables.listings, KEY, "left_semi")
    sound = J.transform_rows(raw).where("outcome = 'loaded'").select(*KEY)
    unloaded, unstored = [list(r) for r in sound.join(latest_usable(tables.listing_documents), KEY, "left_semi").orderBy(*KEY).take(2)]
    without = lambda df, key: df.where(~((F.col(KEY[0]) == key[0]) & (F.col(KEY[1]) == key[1])))
    changed = {
        "listings": without(tables.listings, unloaded),
        "raw_listing_json": without(tables.raw_listing_json, unstored),
        "discovered_listings": tables.discovered_listings.withColumn("eligible", F.lit(True)),
        "raw_listing_html": tables.raw_listing_html,
        "listing_documents": tables.listing_documents,
    }
    for name, df in changed.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    keys = spark.createDataFrame([unloaded, unstored], "source_site string, source_listing_id string")
    report = K.repair_stranded_listings(spark, folder, str(tmp_path / "run"), NOW, keys=keys).collect()
    found = {r.source_listing_id: r for r in report}
    assert set(found) == {unloaded[1], unstored[1]}
    assert (found[unloaded[1]].finding, found[unloaded[1]].outcome) == ("not loaded", "loaded")
    assert found[unstored[1]].finding == "not stored" and found[unstored[1]].outcome != "no document"


def test_price_model_beats_the_median_price_where_prices_follow_the_car(spark):
    # Made-up sales: the price doubles every ten years and differs by make.
    make, year = F.element_at(F.array(*map(F.lit, ["Ford", "Mazda", "Porsche"])), (F.col("id") % 3 + 1).cast("int")), 1980 + F.col("id") * 7 % 40
    sales = spark.range(1500).select(
        F.lit("gavelworks").alias("source_site"), F.col("id").cast("string").alias("source_listing_id"),
        make.alias("make"), F.lit("x").alias("model_raw"), year.cast("int").alias("year"),
        F.lit(None).cast("int").alias("mileage"), F.lit("manual").alias("transmission"), (F.col("id") % 10 > 0).alias("sold"),
        F.when(F.col("id") % 10 == 0, 1).otherwise(3000 * (1 + F.col("id") % 3) * F.pow(F.lit(2), (year - 1980) / 10)).cast("int").alias("sale_price"),
    )
    found = accuracy_by_family(sales).first()
    assert found.model_family == "other" and found.sold_listings == 1350 == found.trained_on + found.held_out
    assert found.median_error < 0.15 < found.baseline_error
    assert accuracy_by_family(sales.limit(0)).count() == 0
