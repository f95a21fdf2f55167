"""Listing versions and comparable sales against plain Python over the same rows."""

import datetime as dt
import hashlib
import random
from collections import defaultdict
from statistics import median

import pytest

from hammerline import queries as Q
from hammerline.analytics.history import AT, listing_history, valid_documents
from hammerline.analytics.valuation import unsold_listing_values
from hammerline.schemas import LISTING_DATA_COLUMNS, TABLES
from hammerline.sources.tables import Tables
from test_screening_and_storage import DOCS, document


def versions(rows, bodies):
    """(key, fetched_at, columns, digest) of valid documents to versions, one row after another."""
    best = {}
    for key, at, columns, digest in rows:
        best[key, at] = max(best.get((key, at), (b"", None)), (bodies[digest], columns), key=lambda x: x[0])
    out, last = {}, {}
    for (key, at), (_, columns) in sorted(best.items(), key=lambda x: x[0]):
        if last.get(key, (0, None))[1] == columns:
            out[key, last[key][0]][2] += 1
            continue
        number = last.get(key, (0,))[0] + 1
        if number > 1:
            out[key, number - 1][1] = at
        last[key], out[key, number] = (number, columns), [at, None, 1, columns]
    return out


def found_versions(df):
    return {
        ((r.source_site, r.source_listing_id), r.version): [r.valid_from, r.valid_to, r.fetches, tuple(r[c] for c in LISTING_DATA_COLUMNS)]
        for r in df.collect()
    }


def expected_versions(docs):
    bodies = [r.body.encode() for r in docs.where("body IS NOT NULL").select("body").distinct().collect()]
    rows = valid_documents(docs).select(*AT, *LISTING_DATA_COLUMNS, "digest").collect()
    rows = [((r[0], r[1]), r[2], tuple(r[3:-1]), r[-1]) for r in rows]
    return versions(rows, {hashlib.sha256(body).hexdigest(): body for body in bodies})


def test_a_return_to_old_values_is_a_new_version(spark):
    at = lambda hour: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    bids = {0: 5, 1: 5, 30: 5, 31: 7, 60: 7, 90: 5, 91: 5, 92: None, 93: 5, 200: 6}
    rows = [("bidhaven", "a", "u", at(h), 200, document(mileage=m) if m else "{broken") for h, m in bids.items()]
    rows += [("bidhaven", "a", "u", at(200), 200, document(mileage=9)), rows[0], ("bidhaven", "b", "u", at(3), 500, "x")]
    found = listing_history(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), DOCS)).orderBy("version").collect()
    assert [(r.version, r.mileage, r.valid_from, r.valid_to, r.fetches) for r in found] == [
        (1, 5, at(0), at(31), 3), (2, 7, at(31), at(90), 2), (3, 5, at(90), at(200), 3), (4, 9, at(200), None, 1)
    ]


@pytest.mark.parametrize("name", ["odd"])
def test_history_of_landed_documents(spark, data_root, name):
    docs = Tables(spark, f"{data_root}/{name}").listing_documents
    want, found = expected_versions(docs), found_versions(Q.listing_history(spark, f"{data_root}/{name}"))
    assert len(found) > 50 and found == want


def test_comparable_sales(spark):
    # Made-up listings: few models, years and days, so that windows and ties matter.
    rng, rows = random.Random(4), []
    models = [("BMW", "M3"), ("bmw ", "m3 CSL"), ("Saab", " 900  Turbo"), ("SAAB", "900 turbo"), ("Saab", None), ("Saab", " "), ("Fiat", "M3")]
    for number in range(900):
        make, model = rng.choice(models)
        ended = dt.date(2024, 1, 1) + dt.timedelta(days=rng.choice([0, 1, 364, 365, 366, 700, 731, rng.randrange(900)]))
        rows.append((number, "gavelworks", f"k{number}", "u", make, model, None, rng.randrange(1990, 2000), None, False, None,
                     rng.choice([0, 100, 250, rng.randrange(10_000)]), rng.random() < 0.7, ended, None, None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)))
    table = spark.createDataFrame(rows, TABLES["listings"])

    def car(make, model):
        make, model = " ".join(make.lower().split()), " ".join((model or "").lower().split())
        return "family M3" if make == "bmw" else (make, model) if model else None

    sales = defaultdict(list)
    for row in rows:
        if row[12]:
            sales[car(row[4], row[5])].append((row[7], row[13], row[11]))
    want = {}
    for row in (row for row in rows if not row[12]):
        near = [p for y, d, p in sales[car(row[4], row[5])] if abs(y - row[7]) <= 3 and 0 <= (row[13] - d).days <= 365] if car(row[4], row[5]) else []
        middle = float(median(near)) if near else None
        want[row[2]] = (len(near), middle, row[11], row[11] / middle if middle else None)
    found = {r.source_listing_id: (r.comparables, r.median_price, r.high_bid, r.bid_share) for r in unsold_listing_values(table).collect()}
    assert found == want
    assert unsold_listing_values(table.where("sold")).count() == 0
