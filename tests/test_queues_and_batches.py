"""Queues keep every row, and one bad row or body fails alone."""

import datetime as dt

from pyspark.sql import functions as F

from hammerline.functions.text import parse_one_json
from hammerline.operators import state as S
from hammerline.plans import jobs as J
from hammerline.sources.documents import scan_documents

NOW = dt.datetime(2026, 7, 1)


def test_large_queue_keeps_every_key_once_with_ranks_in_order(spark):
    n = 100_000
    queue = spark.range(n, numPartitions=7).select(
        (F.col("id") * 7919 % n).alias("id"),
        F.lit("gavelworks").alias("source_site"),
        F.concat(F.lit("k"), F.col("id") * 7919 % n).alias("source_listing_id"),
        F.lit("u").alias("url"),
        F.lit(NOW).alias("discovered_at"),
        F.lit(None).cast("boolean").alias("eligible"),
    )
    ranked = S.pending_discovered(queue, "gavelworks")
    assert ranked.select("source_listing_id").distinct().count() == n
    assert ranked.where(F.col("rank") == F.col("id") + 1).count() == n


# Made up for this test: three documents that differ in year alone.
DOCUMENT = (
    '{"status": "sold", "stats": {"sale_amount": 900, "auction_end": "2025-05-05T10:00:00Z"}, "listing": {"year": %s, '
    '"make": "Mazda", "model": "Miata", "is_not_car": false, "mileage": 5, "mileage_text": null, "vin": null, '
    '"transmission": 2, "engine": "", "transmission_details": "", "exterior_color": "", "interior_color": "", '
    '"title_status": "", "highlighted_points": [], "sections": {}}}'
)


def test_year_beyond_32_bits_fails_alone(spark):
    years = {"a": "1999", "b": "30000000000", "c": "2001"}
    rows = [(i, "bidhaven", key, "u", DOCUMENT % year, NOW, False) for i, (key, year) in enumerate(years.items())]
    raw = spark.createDataFrame(
        rows, "id long, source_site string, source_listing_id string, url string, raw_json string, created_at timestamp, processed boolean"
    )
    done = J.transform_rows(raw)
    assert {r.source_listing_id: (r.outcome, r.message) for r in done.collect()} == {
        "a": ("loaded", None),
        "b": ("load_failed", "year range"),
        "c": ("loaded", None),
    }
    assert {r.year for r in J.load_batch(done).collect()} == {1999, 2001}


def test_text_after_a_json_value_is_not_json(spark):
    bodies = {
        '{"a":1}': None,
        ' {"a":1}\n': None,
        '{"a":1}}': "invalid json",
        '{"a":1}{"b":2}': "invalid json",
        '{"a":1} x': "invalid json",
        '{"a":1},{"b":2}': "invalid json",
        '{"a":1}]': "invalid json",
        "[1]": "not an object",
        "": "invalid json",
    }
    rows = [("bidhaven", str(i), "u", NOW, 200, body) for i, body in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "source_site string, source_listing_id string, url string, fetched_at timestamp, status int, body string")
    found = {int(r.source_listing_id): r.fetch_error for r in scan_documents(docs).collect()}
    assert [found[i] for i in range(len(bodies))] == list(bodies.values())
    assert spark.range(1).select(F.to_json(parse_one_json(F.lit("null")))).first()[0] == "null"
