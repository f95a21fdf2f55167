"""Discovery counters, queue order and merge policies on small made-up inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hammerline.operators import discovery as D
from hammerline.operators import state as S
from hammerline.schemas import DISCOVERED_LISTINGS, FEED_PAGES

T0 = dt.datetime(2026, 4, 20, 12, 0)


def feed(spark, pages, site="gavelworks", scrape=dt.date(2026, 4, 20), run_id=1):
    rows = [(site, run_id, scrape, i + 1, T0 + dt.timedelta(seconds=i), body) for i, body in enumerate(pages)]
    return spark.createDataFrame(rows, FEED_PAGES)


def item(lid, day):
    ts = None if day is None else int(dt.datetime(2026, 4, day, 12, tzinfo=dt.timezone.utc).timestamp())
    return {"url": f"/listing/{lid}/", "title": f" {lid} ", "timestamp_end": ts}


def counts(spark, pages, snapshot=None, cap=None):
    snap = snapshot if snapshot is not None else spark.createDataFrame([], DISCOVERED_LISTINGS)
    r = D.discovery_summary(feed(spark, pages), snap, cap).collect()[0]
    return (r["candidates_inspected"], r["newly_discovered"], r["already_discovered_or_updated"], r["failed"])


def test_stop_at_first_old_item_is_take_while(spark):
    pages = [json.dumps({"items": [item("2020-a", 20), item("2020-b", 20), item("2020-c", 19), item("2020-d", 21)]})]
    assert counts(spark, pages) == (3, 2, 0, 0)


def test_missing_dates_fail_and_empty_page_stops(spark):
    pages = [json.dumps({"items": [item("2020-a", None), item("2020-b", 21)]}), json.dumps({"items": []}),
             json.dumps({"items": [item("2020-z", 21)]})]
    assert counts(spark, pages) == (2, 1, 0, 1)


def test_cap_counts_well_formed_items(spark):
    pages = [json.dumps({"items": [item("2020-a", 21), {"url": "https://elsewhere.example/x"}, item("2020-b", 21), item("2020-c", 21)]})]
    assert counts(spark, pages, cap=2) == (2, 2, 0, 1)
    assert counts(spark, pages, cap=0) == (0, 0, 0, 0)


def test_repeated_keys_count_new_once(spark):
    pages = [json.dumps({"items": [item("2020-a", 21), item("2020-a", 22)]})]
    assert counts(spark, pages) == (2, 1, 1, 0)
    batch = D.latest_per_key(feed(spark, pages)).collect()
    assert len(batch) == 1 and batch[0]["occurrences"] == 2 and batch[0]["auction_end_date"] == dt.date(2026, 4, 22)


def test_rediscovery_keeps_id_first_seen_and_verdict(spark):
    snap = spark.createDataFrame(
        [(7, "gavelworks", "2020-a", "old", "old", dt.date(2026, 1, 1), False, "listing withdrawn", T0, T0, None)],
        DISCOVERED_LISTINGS,
    )
    pages = [json.dumps({"items": [item("2020-a", 21), item("2020-b", 21)]})]
    cut = D.apply_cutoff(D.feed_rows(feed(spark, pages)))
    now = dt.datetime(2026, 5, 1)
    out = {r["source_listing_id"]: r for r in D.upsert_discovered(snap, D.latest_per_key_from(cut), now).collect()}
    a, b = out["2020-a"], out["2020-b"]
    assert (a["id"], a["discovered_at"], a["eligible"], a["eligibility_reason"]) == (7, T0, False, "listing withdrawn")
    assert a["title"] == "2020-a" and a["last_seen_at"] == now
    assert b["id"] > 7 and b["eligible"] is None and b["discovered_at"] == now


def test_queue_order_and_limit(spark):
    rows = [
        (20, "gavelworks", "b", "u", None, None, None, None, T0, T0, None),
        (10, "gavelworks", "a", "u", None, None, None, None, T0, T0, None),
        (30, "gavelworks", "c", "u", None, None, True, None, T0, T0, None),
        (40, "bidhaven", "d", "u", None, None, None, None, T0, T0, None),
    ]
    disc = spark.createDataFrame(rows, DISCOVERED_LISTINGS)
    all_rows = [(r["id"], r["rank"]) for r in S.pending_discovered(disc, "gavelworks").orderBy("rank").collect()]
    assert all_rows == [(10, 1), (20, 2)]
    assert [r["id"] for r in S.pending_discovered(disc, "gavelworks", 1).collect()] == [10]
    assert S.pending_discovered(disc, "gavelworks", 0).count() == 0


def test_mark_handled_refuses_blank_rejections(spark):
    disc = spark.createDataFrame(
        [(1, "gavelworks", "a", "u", None, None, None, None, T0, T0, None),
         (2, "gavelworks", "b", "u", None, None, None, None, T0, T0, None),
         (3, "gavelworks", "c", "u", None, None, None, None, T0, T0, None)],
        DISCOVERED_LISTINGS,
    )
    verdicts = spark.createDataFrame(
        [("gavelworks", "a", True, "ignored"), ("gavelworks", "b", False, "  "), ("gavelworks", "c", False, "parts")],
        "source_site string, source_listing_id string, eligible boolean, reason string",
    )
    out = {r["source_listing_id"]: (r["eligible"], r["eligibility_reason"]) for r in S.mark_handled(disc, verdicts).collect()}
    assert out == {"a": (True, None), "b": (None, None), "c": (False, "parts")}


def test_consecutive_rank_is_independent_of_partitioning(spark):
    from hammerline.operators.ordering import consecutive_rank

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(13)
    ranks = consecutive_rank(df, [F.col("k")]).orderBy("k").collect()
    assert [r["rank"] for r in ranks] == list(range(1, 1001))
