"""Declared schemas of the landed inputs and the four keyed state tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


KEY = ["source_site", "source_listing_id"]

FEED_PAGES = _s(
    ("source_site", StringType()),
    ("run_id", LongType()),
    ("scrape_date", DateType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

LISTING_DOCUMENTS = _s(
    ("source_site", StringType()),
    ("source_listing_id", StringType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

DISCOVERED_LISTINGS = _s(
    ("id", LongType()),
    ("source_site", StringType()),
    ("source_listing_id", StringType()),
    ("url", StringType()),
    ("title", StringType()),
    ("auction_end_date", DateType()),
    ("eligible", BooleanType()),
    ("eligibility_reason", StringType()),
    ("discovered_at", TimestampType()),
    ("last_seen_at", TimestampType()),
    ("ingested_at", TimestampType()),
)

RAW_LISTING_HTML = _s(
    ("id", LongType()),
    ("source_site", StringType()),
    ("source_listing_id", StringType()),
    ("url", StringType()),
    ("raw_html", StringType()),
    ("created_at", TimestampType()),
    ("processed", BooleanType()),
)

RAW_LISTING_JSON = _s(
    ("id", LongType()),
    ("source_site", StringType()),
    ("source_listing_id", StringType()),
    ("url", StringType()),
    ("raw_json", StringType()),
    ("created_at", TimestampType()),
    ("processed", BooleanType()),
)

LISTINGS = _s(
    ("id", LongType()),
    ("source_site", StringType()),
    ("source_listing_id", StringType()),
    ("url", StringType()),
    ("make", StringType()),
    ("model_raw", StringType()),
    ("model_normalized", StringType()),
    ("year", IntegerType()),
    ("mileage", IntegerType()),
    ("tmu", BooleanType()),
    ("vin", StringType()),
    ("sale_price", IntegerType()),
    ("sold", BooleanType()),
    ("auction_end_date", DateType()),
    ("transmission", StringType()),
    ("listing_details_raw", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

# The fifteen normalised fields a transform yields, before validation.
LISTING_FIELDS = [
    "url",
    "make",
    "model_raw",
    "model_normalized",
    "year",
    "mileage",
    "tmu",
    "vin",
    "sale_price",
    "sold",
    "auction_end_date",
    "transmission",
    "listing_details_raw",
]

# Columns that a listings merge overwrites on a matched key.
LISTING_DATA_COLUMNS = LISTING_FIELDS

TABLES = {
    "feed_pages": FEED_PAGES,
    "listing_documents": LISTING_DOCUMENTS,
    "discovered_listings": DISCOVERED_LISTINGS,
    "raw_listing_html": RAW_LISTING_HTML,
    "raw_listing_json": RAW_LISTING_JSON,
    "listings": LISTINGS,
}
