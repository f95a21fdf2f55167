"""Field rules on small made-up pages and documents, with the expected values."""

import datetime as dt

from pyspark.sql import functions as F

from hammerline.functions import page_rules as P
from hammerline.functions.models import model_family
from hammerline.operators import transform as T
from hammerline.operators.discovery import candidates_json
from hammerline.schemas import TABLES

# Made up for these tests: a listing page with the elements the rules read.
PAGE = """<html><head>
<script type="application/ld+json">{"@type":"WebSite","name":"Gavel"}</script>
<script type="application/ld+json">{"@type":"Product","name":"Toyota Supra Targa","offers":{"price":31200}}</script>
</head><body>
<span class="show-country-name">USA</span>
<button class="group-title"><strong class="group-title-label">Make</strong> Toyota</button>
<button class="group-title"><strong class="group-title-label">Model</strong> Supra Targa</button>
<a class="group-link"><strong class="group-title-label">Category</strong> Coupes</a>
<div class="item"><strong>Listing Details</strong>
  <ul><li>Chassis: <a href="#">ZZ1TE57ST0V1N0042</a></li><li>64k Miles</li><li>Five-Speed Manual Gearbox</li></ul>
</div>
<div class="listing-available-info">Sold for <strong>USD $31,200</strong></div>
<span class="date date-localize" data-timestamp="1750000000"></span>
</body></html>"""


def test_html_transform_of_a_complete_page(spark):
    raw = spark.createDataFrame(
        [(1, "gavelworks", "1994-toyota-supra-targa-5", "u", PAGE, dt.datetime(2026, 1, 1), False)],
        "id long, source_site string, source_listing_id string, url string, raw_html string, created_at timestamp, processed boolean",
    )
    r = T.transform_html(raw).collect()[0].asDict()
    assert r["error"] is None
    assert (r["make"], r["model_raw"], r["model_normalized"], r["year"]) == ("Toyota", "Supra Targa", "Supra", 1994)
    assert (r["mileage"], r["tmu"], r["vin"], r["sale_price"], r["sold"]) == (64000, False, "ZZ1TE57ST0V1N0042", 31200, True)
    assert r["auction_end_date"] == dt.date(2025, 6, 15)
    assert r["transmission"] == "manual"
    assert r["url"] == "https://gavelworks.example/listing/1994-toyota-supra-targa-5/"


def test_unterminated_span_still_yields_its_timestamp(spark):
    page = '<div><span class="date date-localize" data-timestamp="1750000000"</span></div>'
    df = spark.createDataFrame([(page,)], "raw_html string")
    d = T.parse_pages(df.withColumn("source_listing_id", F.lit("x")))
    day, err = P.end_date_parts(F.col("pg"))
    row = d.select(day.alias("d"), err.alias("e")).collect()[0]
    assert row["d"] == dt.date(2025, 6, 15) and row["e"] is None


def test_mileage_lines(spark):
    cases = [
        ("100k Miles", 100000, False, None),
        ("50,000 Miles", 50000, False, None),
        ("42,000 miles shown", 42000, True, None),
        ("2,500 Miles, TMU", 2500, True, None),
        ("TMU", None, True, None),
        ("Mileage Unknown", None, True, None),
        ("1.5k Miles", 5000, False, None),
        ("1 Mile", None, None, P.ERR_MILEAGE),
        (None, None, True, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    m, tmu, err = P.mileage_parts(F.col("line"))
    got = [tuple(r) for r in df.select("line", m, tmu, err).collect()]
    assert got == [tuple(c) for c in cases]


def test_vins_and_gearboxes(spark):
    df = spark.createDataFrame(
        [("Chassis: ZZ1TE57ST0V1N0042",), ("Chassis: 12O45",), ("Chassis: zz9x7",), ("Chassis: -",)], "line string"
    )
    assert [r[0] for r in df.select(P.vin_of(F.col("line"))).collect()] == ["ZZ1TE57ST0V1N0042", "12", "ZZ9X7", None]
    bullets = spark.createDataFrame(
        [(["Column-Shifted Three-Speed Manual"],), (["Manual Steering"],), (["six speed gearbox"],), (["Automated Manual Transaxle"],)],
        "d array<string>",
    )
    line = P.gear_line(F.col("d"))
    gear, _ = P.transmission_parts(line)
    got = [tuple(r) for r in bullets.select(line, gear).collect()]
    assert got == [
        ("Column-Shifted Three-Speed Manual", "manual"),
        (None, None),
        ("six speed gearbox", "automatic"),
        ("Automated Manual Transaxle", "manual"),
    ]


def test_model_families(spark):
    cases = [
        ("bmw", "Touring M3/4 Special", "M3"),
        ("Cadillac", "CT5-V Blackwing", "CT5"),
        ("alfa \t romeo", "SPIDER Veloce", "Spider"),
        ("Porsche", "Cayman 911", "911"),
        ("BMW", "M30", None),
        ("BMW", "XM3", None),
        ("Mazda", "RX-70", None),
        ("Honda", "Supra", None),
        ("BMW", "  ", None),
        ("BMW", None, None),
    ]
    df = spark.createDataFrame(cases, "make string, model string, expected string")
    got = df.select(model_family(F.col("make"), F.col("model")).alias("f"), "expected").collect()
    assert [r["f"] for r in got] == [r["expected"] for r in got]


# Made up for these tests: a JSON document with every key the transform reads.
DOC = (
    '{"status": "sold", "stats": {"sale_amount": 41500, "current_bid": {"amount": 41500}, '
    '"auction_end": "2025-11-03T20:15:00Z"}, "listing": {"year": 2009, "make": "Honda", '
    '"model": "S2000 CR", "is_not_car": false, "mileage": 23900, "mileage_text": null, '
    '"vin": "ZZ2TE57ST0V1N0077", "transmission": 2, "engine": "2.2L", "transmission_details": "6-Speed", '
    '"exterior_color": "Teal", "interior_color": "Sand", "title_status": "Clean", '
    '"highlighted_points": [], "sections": {}, "title": "t", "seller": {"u": 1}}}'
)


def test_json_transform_of_a_complete_document(spark):
    raw = spark.createDataFrame(
        [(1, "bidhaven", "mk7q2", "u", DOC, dt.datetime(2026, 1, 1), False)],
        "id long, source_site string, source_listing_id string, url string, raw_json string, created_at timestamp, processed boolean",
    )
    r = T.transform_json(raw).collect()[0].asDict()
    assert r["error"] is None
    assert (r["make"], r["model_raw"], r["model_normalized"], r["year"], r["mileage"], r["tmu"]) == (
        "Honda", "S2000 CR", "S2000", 2009, 23900, False
    )
    assert (r["sale_price"], r["sold"], r["auction_end_date"], r["transmission"]) == (41500, True, dt.date(2025, 11, 3), "manual")
    import json

    details = json.loads(r["listing_details_raw"])
    assert set(details) == {
        "engine", "transmission_details", "exterior_color", "interior_color", "title_status", "highlighted_points", "sections"
    }


def test_numbers_keep_their_written_form(spark):
    listed = '{"auctions": [%s]}' % ", ".join(
        f'{{"title": "\\\\\\"id\\": 7.0 x", "auction_end": "2025-05-05", "id": {n} }}' for n in ("12.50", "3.0", "1e3", "7", "-0", '" 4.0 "', "0")
    )
    pages = spark.createDataFrame(
        [("bidhaven", 1, dt.date(2025, 1, 1), 1, dt.datetime(2025, 6, 1), listed)], TABLES["feed_pages"]
    )
    found = candidates_json(pages).orderBy("pos").collect()
    assert [r.source_listing_id for r in found] == ["12.50", "3.0", "1e3", "7", "-0", "4.0", "0"]
    assert {r.title for r in found} == {'\\"id": 7.0 x'}


def test_large_text_prices_are_exact(spark):
    cases = {'"9007199254740993"': 9007199254740993, '"9007199254740993.75"': 9007199254740993, '" +12.9 "': 12, '".5"': 0, '"-3.9"': -3,
             '"1.5e3"': 1500, "9007199254740993.0": 9007199254740993, "41.99": 41, '"12,000"': None, '"1e30"': None}
    products = spark.createDataFrame([(k,) for k in cases], "price string").withColumn(
        "product", F.parse_json(F.concat(F.lit('{"offers": {"price": '), "price", F.lit("}}")))
    )
    price, _ = P.sale_price_parts(F.col("product"), F.lit(None).cast("string"))
    assert {r[0]: r[1] for r in products.select("price", price).collect()} == cases


def test_json_errors_in_rule_order(spark):
    base = DOC
    variants = {
        base.replace('"year": 2009', '"year": 2013.0'): "invalid year",
        base.replace('"year": 2009', '"year": 2.013e3'): "invalid year",
        base.replace('"mileage": 23900', '"mileage": 5.0'): "invalid mileage",
        base.replace('"mileage": 23900', '"mileage": 99999999999999999999'): None,
        base.replace('"transmission": 2', '"transmission": 3'): "Could not normalize transmission: 3",
        base.replace('"transmission": 2', '"transmission": null'): "Could not normalize transmission: None",
        base.replace('"status": "sold"', '"status": "CANCELED "'): "Could not parse sold status: CANCELED ",
        base.replace('"sale_amount": 41500, "current_bid": {"amount": 41500}', '"sale_amount": null'): "Could not parse sale price",
        base.replace('"vin": "ZZ2TE57ST0V1N0077", ', ""): "missing key: listing.vin",
        base.replace('"year": 2009', '"year": "unknown"'): "invalid year",
    }
    rows = [(i, "bidhaven", f"k{i}", "u", d, dt.datetime(2026, 1, 1), False) for i, d in enumerate(variants)]
    raw = spark.createDataFrame(
        rows, "id long, source_site string, source_listing_id string, url string, raw_json string, created_at timestamp, processed boolean"
    )
    got = {r["source_listing_id"]: r["error"] for r in T.transform_json(raw).collect()}
    assert [got[f"k{i}"] for i in range(len(variants))] == list(variants.values())
