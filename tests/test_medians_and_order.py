"""Medians, running totals, ids by arrival and the database copy, each against plain Python."""

import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from hammerline import queries as Q
from hammerline.operators.medians import medians
from hammerline.operators.ordering import totals_before
from hammerline.schemas import KEY
from hammerline.sources.tables import Tables


def test_medians_equal_sorting(spark):
    rng = random.Random(3)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(5001)],
        "even": [rng.uniform(-5, 5) for _ in range(400)],
        "ties": [1.5] * 300 + [2.5] * 300,
        "wide": [-1e300, 1e-300, 2e-300, 3e-300, 1e300],
        "one": [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [("hot", None), ("none", None)]
    found = medians(spark.createDataFrame(rows, "name string, value double").repartition(7), ["name"], "value")
    assert {row.name: row.median for row in found.select("name", "median").toLocalIterator()} == {k: statistics.median(v) for k, v in groups.items()}


def test_totals_before_do_not_depend_on_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000).alias("place")).repartition(13)
    found = totals_before(rows, [F.col("place")], {"rank": F.lit(1), "total": F.col("place")}).collect()
    assert sorted(map(tuple, found)) == [(i, i, i * (i - 1) // 2) for i in range(1000)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_ids_rise_with_arrival(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    tables = Tables(spark, path)
    old = {(row[0], row[1]): row[2] for row in tables.discovered_listings.select(*KEY, "id").collect()}
    landed = {}
    for site, run, at in tables.feed_pages.select("source_site", "run_id", "fetched_at").collect():
        landed[site, run] = min(filter(None, (landed.get((site, run)), at)), default=None)
    arrival = {}
    for candidates in (Q.candidates_html(spark, path), Q.candidates_json(spark, path)):
        for row in candidates.where("state = 'ok'").collect():
            key, place = (row.source_site, row.source_listing_id), (landed[row.source_site, row.run_id], row.run_id, row.page, row.pos)
            arrival[key] = min(arrival.get(key, place), place)
    found = Q.assign_ids(spark, path).collect()
    ids = {(row.source_site, row.source_listing_id): row.id for row in found}
    assert len(ids) == len(found) and ids.keys() == old.keys() | arrival.keys()
    assert all(ids[key] == number for key, number in old.items()) and {r.is_new for r in found if (r[0], r[1]) in old} == {False}
    new = sorted(arrival.keys() - old.keys(), key=arrival.get)
    assert [ids[key] for key in new] == sorted({ids[key] for key in new}) and (not new or ids[new[0]] > max(old.values()))
