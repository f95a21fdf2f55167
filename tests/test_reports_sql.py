"""Reports cross-checked against their SQL statements run by DuckDB."""

import math
import os

import duckdb
import pytest

from hammerline import queries as Q
from hammerline.analytics import reports as R


def _duck(data_dir, sql):
    con = duckdb.connect()
    for name in ("discovered_listings", "listings", "listing_documents"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize(
    "name, sql",
    [
        ("eligibility_reason_counts", R.ELIGIBILITY_REASON_COUNTS_SQL),
        ("daily_sales_volume", R.DAILY_SALES_VOLUME_SQL),
        ("stuck_crawler_keys", R.STUCK_CRAWLER_KEYS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    got = [tuple(r) for r in getattr(Q, name)(spark, data_dir).collect()]
    assert _norm(got) == _norm(_duck(data_dir, sql))
