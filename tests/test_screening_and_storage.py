"""Which document counts, how it is judged, and what an ingest and a transform leave behind.

All listings, pages and documents here are made up for these tests.
"""

import datetime as dt
import json

from hammerline.operators import eligibility as E
from hammerline.operators import state as S
from hammerline.operators import transform as T
from hammerline.plans import jobs as J
from hammerline.schemas import KEY, TABLES
from hammerline.sources import keyfilter
from hammerline.sources.documents import latest_fetch_error, latest_usable

NOW = dt.datetime(2026, 7, 1)
DOCS = "source_site string, source_listing_id string, url string, fetched_at timestamp, status int, body string"


def page(country="USA", result="Sold for $5", *categories):
    groups = "".join(f'<a class="group-link"><strong class="group-title-label">Category</strong> {c}</a>' for c in categories)
    place = f'<span class="show-country-name">{country}</span>' if country else ""
    return f'<html><body>{place}{groups}<div class="listing-available-info">{result}</div></body></html>'


def document(status="sold", **listing):
    values = {
        "year": 1999, "make": "Mazda", "model": "Miata", "is_not_car": False, "mileage": 5, "mileage_text": None, "vin": None,
        "transmission": 2, "engine": "", "transmission_details": "", "exterior_color": "", "interior_color": "",
        "title_status": "", "highlighted_points": [], "sections": {}, **listing,
    }
    return json.dumps({"status": status, "stats": {"sale_amount": 900, "auction_end": "2025-05-05T10:00:00Z"}, "listing": values})


def verdicts(df):
    return {r.source_listing_id: r.reason for r in df.collect() if r.eligible == (r.reason is None)}


def test_page_rules_fire_in_order(spark):
    cases = {
        "no-year": (page("Peru"), "listing ID year missing"),
        "1945-a": (page("Peru"), "year before 1946"),
        "1946-b": (page("usa", "Withdrawn on 1 May"), "listing outside US"),
        "1990-c": (page(None), "listing outside US"),
        "1990-d": (page("USA", "WITHDRAWN on 1 May", "Boats"), "listing withdrawn"),
        "1990-e": (page("USA", "Sold", "Coupes", "Race  CARS", "Boats"), "excluded category: Race CARS"),
        "1990-f": (page("USA", "Sold", "Race Cars Restored"), None),
        "1990": (page(), None),
    }
    rows = [("gavelworks", key, body) for key, (body, _) in cases.items()]
    found = verdicts(E.eligibility_html(spark.createDataFrame(rows, "source_site string, source_listing_id string, document string")))
    assert {k: v and " ".join(v.split()) for k, v in found.items()} == {key: reason for key, (_, reason) in cases.items()}


def test_document_rules_fire_in_order(spark):
    cases = {
        "a": (document("canceled", is_not_car=True, model="Kart"), "listing marked not car"),
        "b": (document("canceled", is_not_car="true", model=" Golf  Cart", make="Other"), "excluded model:  Golf  Cart"),
        "c": (document("canceled", make="OTHER"), "excluded make: OTHER"),
        "d": (document(" Canceled ", year=None), "listing canceled"),
        "e": (document(year="unknown"), "listing year missing"),
        "f": (document(year=" 1945 "), "year before 1946"),
        "g": (document(year=1946.9, model="Customized"), None),
        "h": (document(year=True), "year before 1946"),
        "i": ('{"listing": 3}', "listing year missing"),
    }
    rows = [("bidhaven", key, body) for key, (body, _) in cases.items()]
    found = verdicts(E.eligibility_json(spark.createDataFrame(rows, "source_site string, source_listing_id string, document string")))
    assert found == {key: reason for key, (_, reason) in cases.items()}


def test_latest_usable_document(spark, monkeypatch):
    def fetch(key, day, status, body):
        return ("bidhaven", key, "u", dt.datetime(2026, 1, day), status, body)

    rows = [
        fetch("refetched", 1, 200, '{"a":1}'), fetch("refetched", 2, 200, '{"a":2}'), fetch("refetched", 3, 500, "x"),
        fetch("tied", 1, 200, '{"a":1}'), fetch("tied", 1, 200, '{"b":1}'), fetch("tied", 1, 200, "{z"), fetch("tied", 1, 200, '{"b":1}'),
        fetch("failed", 1, 404, "x"), fetch("failed", 2, None, None),
        fetch("Tied", 5, 200, "[]"),
    ] + [fetch("hot", 1 + i % 28, 200, '{"n":%d}' % (i % 28)) for i in range(500)]
    docs = spark.createDataFrame(rows, DOCS)
    expected = {"refetched": '{"a":2}', "tied": '{"b":1}', "hot": '{"n":27}'}
    keys = spark.createDataFrame([("bidhaven", "tied"), ("bidhaven", "failed")], "source_site string, source_listing_id string")
    for most_broadcast in (keyfilter.BROADCAST_KEYS, 0):
        monkeypatch.setattr(keyfilter, "BROADCAST_KEYS", most_broadcast)
        assert {r.source_listing_id: r.document for r in latest_usable(docs).collect()} == expected
        assert {r.source_listing_id: r.document for r in latest_usable(docs, keys=keys).collect()} == {"tied": '{"b":1}'}
    errors = {r.source_listing_id: r.fetch_error for r in latest_fetch_error(docs).collect()}
    assert errors == {"refetched": "http 500", "tied": "invalid json", "failed": "timeout", "Tied": "not an object", "hot": None}


def test_key_filter_loses_nothing_and_lets_little_through(spark):
    rows = spark.range(200_000).selectExpr("'s' AS source_site", "cast(id AS string) AS source_listing_id", "id")
    keys = rows.where("id % 4 = 0")
    for most_broadcast in (0, 1_000_000):
        kept = keyfilter.likely_rows(rows, keys, KEY, most_broadcast)
        assert kept.columns == rows.columns
        assert kept.where("id % 4 = 0").count() == 50_000 and kept.count() < 50_500


def test_ingest_then_transform(spark):
    old = dt.datetime(2026, 1, 1)

    def known(number, key, eligible=None):
        return (number, "bidhaven", key, f"u-{key}", None, None, eligible, None, old, old, None)

    discovered = spark.createDataFrame(
        [known(1, "stored"), known(2, "new"), known(3, "rejected"), known(4, "failed"), known(5, "judged", True), known(6, "broken")],
        TABLES["discovered_listings"],
    )
    raw = spark.createDataFrame(
        [(7, "bidhaven", "stored", "u", document(), old, True), (9, "bidhaven", "judged", "u", document(), old, True)], TABLES["raw_listing_json"]
    )
    bodies = {
        "stored": document(make="Honda"), "new": document(), "rejected": document("canceled"), "judged": document(make="Fiat"),
        "broken": document(transmission=8),
    }
    docs = spark.createDataFrame([("bidhaven", k, "u", old, 200, b) for k, b in bodies.items()], DOCS)

    done = J.ingest_plan(discovered, docs, raw, "bidhaven", NOW)
    stored = {r.source_listing_id: r for r in done.raw.collect()}
    assert {k: (r.id, r.created_at, r.processed) for k, r in stored.items()} == {
        "stored": (7, old, False), "judged": (9, old, True), "new": (11, NOW, False), "broken": (12, NOW, False),
    }
    assert json.loads(stored["stored"].raw_json)["listing"]["make"] == "Honda" and stored["new"].url == "u-new"
    assert {r.source_listing_id: (r.eligible, r.eligibility_reason, r.ingested_at) for r in done.discovered.collect()} == {
        "stored": (True, None, NOW), "new": (True, None, NOW), "broken": (True, None, NOW), "judged": (True, None, None),
        "rejected": (False, "listing canceled", None), "failed": (None, None, None),
    }
    counts = {r.source_site: tuple(r)[1:] for r in done.summary.collect()}
    assert counts == {"gavelworks": (0, 0, 0, 0, 0, 0), "bidhaven": (5, 5, 1, 1, 3, 3)}
    assert [tuple(r) for r in done.quarantine.collect()] == [("bidhaven", "failed", "scrape", "no document")]

    loaded = J.transform_plan(done.raw, spark.createDataFrame([], TABLES["listings"]), "bidhaven", NOW)
    assert {r.source_listing_id: (r.id, r.make) for r in loaded.listings.collect()} == {"stored": (1, "Honda"), "new": (2, "Mazda")}
    assert [tuple(r) for r in loaded.quarantine.collect()] == [
        ("bidhaven", "broken", "transform", "Could not normalize transmission: 8")
    ]
    after = S.with_flags(done.raw, S.raw_flags(loaded.raw))
    assert after.columns == done.raw.columns
    assert {r.source_listing_id: r.processed for r in after.collect()} == {"stored": True, "new": True, "judged": True, "broken": False}

    found = S.lookup_raw(discovered, spark.createDataFrame([], TABLES["raw_listing_html"]), after)
    missing = {r.source_listing_id: r.error for r in found.where("error IS NOT NULL").collect()}
    assert missing == {k: f"Raw JSON record not found for listing ID: {k}" for k in ("rejected", "failed")}


def test_violations_are_listed_in_order(spark):
    sound = {
        "make": "Mazda", "year": 1999, "mileage": 5, "sale_price": 1, "sold": True, "auction_end_date": dt.date(2025, 1, 1), "transmission": None,
    }
    cases = [
        ({}, []),
        ({"make": None, "year": None, "sold": None}, ["make null", "year null", "sold null"]),
        ({"year": 1885, "mileage": -1, "sale_price": 2**31}, ["year range", "mileage range", "sale_price range"]),
        ({"sale_price": None, "auction_end_date": None, "transmission": "cvt"}, ["sale_price null", "auction_end_date null", "transmission value"]),
        ({"year": 2100, "mileage": 2**31 - 1, "sale_price": 0, "transmission": "manual"}, []),
    ]
    rows = [("s", str(i), None, *{**sound, **change}.values()) for i, (change, _) in enumerate(cases)]
    schema = "source_site string, source_listing_id string, error string, make string, year long, mileage long, sale_price long, sold boolean, auction_end_date date, transmission string"
    found = T.validate_listings(spark.createDataFrame(rows, schema)).orderBy(*KEY).collect()
    assert [(r.violations, r.valid) for r in found] == [(broken, not broken) for _, broken in cases]
