"""Every library query over the small and the deliberately dirty tables."""

import os

import pytest

from hammerline import queries as Q

FAST = [
    "feed_items_html", "feed_items_json", "candidates_html", "candidates_json", "feed_cutoff",
    "discovery_summary", "canonical_urls", "listing_years", "page_fields", "transform_html",
    "transform_json", "validate_listings", "unified_listings", "scan_documents", "attach_documents",
    "eligibility_html", "eligibility_json", "quarantine", "ingest_summary", "transform_summary",
    "eligibility_reason_counts", "queue_backlog", "fetch_status_summary", "most_fetched_listings",
    "relisted_vins", "price_by_model_family", "daily_sales_volume", "approx_price_quantiles",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", FAST)
def test_query_runs(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    df = getattr(Q, name)(spark, path)
    assert df.count() >= 0


def test_one_row_per_key(spark, data_root):
    path = os.path.join(data_root, "odd")
    for name in ("transform_html", "transform_json", "eligibility_html", "upsert_listings", "mark_handled"):
        df = getattr(Q, name)(spark, path)
        assert df.count() == df.select("source_site", "source_listing_id").distinct().count(), name
