"""Operational and market reports. All are grouped aggregates or windows over
partitioned groups; none gathers a table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.functions.models import model_family
from hammerline.functions.text import fold
from hammerline.schemas import KEY, LISTING_DATA_COLUMNS
from hammerline.sources.documents import with_fetch_outcome


def _sites(spark, sites: Sites) -> DataFrame:
    return spark.createDataFrame([(s,) for s in sites.both], "source_site string")


def eligibility_reason_counts(discovered: DataFrame) -> DataFrame:
    state = (
        F.when(F.col("eligible").isNull(), F.lit("pending"))
        .when(F.col("eligible"), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    d = discovered.select(
        "source_site", state.alias("state"),
        F.when(F.col("eligible") == F.lit(False), F.col("eligibility_reason")).alias("reason"),
    )
    g = d.groupBy("source_site", "state", "reason").agg(F.count(F.lit(1)).alias("listings"))
    site_total = F.sum("listings").over(Window.partitionBy("source_site"))
    return g.select("*", (F.col("listings") / site_total).cast("double").alias("share"))


def queue_backlog(discovered, raw_html, raw_json, sites: Sites = DEFAULT_SITES) -> DataFrame:
    pend = discovered.groupBy("source_site").agg(
        F.count_if(F.col("eligible").isNull()).alias("pending_screening"),
        F.min(F.when(F.col("eligible").isNull(), F.col("discovered_at"))).alias("oldest_pending_discovered_at"),
    )
    raw = raw_html.where(F.col("source_site") == sites.html).select(*KEY, "created_at", "processed").unionByName(
        raw_json.where(F.col("source_site") == sites.json).select(*KEY, "created_at", "processed")
    )
    tq = raw.groupBy("source_site").agg(
        F.count_if(~F.col("processed")).alias("pending_transform"),
        F.min(F.when(~F.col("processed"), F.col("created_at"))).alias("oldest_pending_created_at"),
    )
    stored = raw.select(*KEY).distinct().withColumn("_stored", F.lit(True))
    acc = (
        discovered.where(F.col("eligible") == F.lit(True))
        .select(*KEY)
        .join(stored, KEY, "left")
        .groupBy("source_site")
        .agg(F.count_if(F.col("_stored").isNull()).alias("accepted_not_stored"))
    )
    z = F.lit(0).cast("long")
    j = _sites(discovered.sparkSession, sites).join(pend, "source_site", "left").join(tq, "source_site", "left").join(
        acc, "source_site", "left"
    )
    return j.select(
        "source_site",
        F.coalesce("pending_screening", z).alias("pending_screening"),
        "oldest_pending_discovered_at",
        F.coalesce("pending_transform", z).alias("pending_transform"),
        "oldest_pending_created_at",
        F.coalesce("accepted_not_stored", z).alias("accepted_not_stored"),
    )


def failure_report(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("source_site", "stage", "error").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("source_listing_id").alias("example_listing_id"),
    )


def fetch_status_summary(docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    d = with_fetch_outcome(docs, sites).withColumn(
        "outcome", F.when(F.col("usable"), F.lit("ok")).otherwise(F.col("fetch_error"))
    )
    return d.groupBy("source_site", "outcome").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("source_listing_id").alias("distinct_listings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def most_fetched_listings(docs: DataFrame, top: int = 10, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Each site's most fetched keys: counts aggregate map-side, then a per-site top-k."""
    d = with_fetch_outcome(docs, sites)
    per_key = d.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("usable").alias("usable_fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    w = Window.partitionBy("source_site").orderBy(F.col("fetches").desc(), F.col("source_listing_id"))
    ranked = per_key.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("source_site", "rank", "source_listing_id", "fetches", "usable_fetches", "last_fetched_at")


def stuck_crawler_keys(docs: DataFrame, discovered: DataFrame, grace_days: int = 30, weeks: int = 3) -> DataFrame:
    """Weekly fetch counts of listings still fetched long after their auction ended.

    Fetches count when made more than ``grace_days`` after the end date, or after the
    first fetch where no end is known; a listing is stuck when they fall in ``weeks`` or
    more different weeks. Fetches are counted per key and day before any other step, so a
    key fetched millions of times is a row a day.
    """
    days = docs.where(F.col("fetched_at").isNotNull()).groupBy(*KEY, F.to_date("fetched_at").alias("day"))
    days = days.agg(F.count(F.lit(1)).alias("fetches"))
    ends = discovered.groupBy(*KEY).agg(F.max("auction_end_date").alias("end"))
    of_key = Window.partitionBy(*KEY)
    late = (
        days.join(ends, KEY, "left")
        .withColumn("counted_from", F.coalesce("end", F.min("day").over(of_key)))
        .where(F.datediff("day", "counted_from") > grace_days)
    )
    per_week = late.groupBy(*KEY, F.trunc("day", "week").alias("week_start"), "counted_from").agg(
        F.sum("fetches").alias("fetches")
    )
    stuck = per_week.withColumn("_weeks", F.count(F.lit(1)).over(of_key)).where(F.col("_weeks") >= weeks)
    return stuck.select(*KEY, "week_start", "counted_from", "fetches")


def _as_text(name: str):
    c = F.col(name)
    if name in ("tmu", "sold"):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if name == "auction_end_date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def listing_changes(listings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per key and data column, the stored value and the value a reload would write.

    ``candidates`` are valid transformed rows (listings shape) of unprocessed
    raw rows; details compare as parsed JSON.
    """
    old = listings.select(*KEY, *[_as_text(c).alias(c) for c in LISTING_DATA_COLUMNS])
    new = candidates.select(*KEY, *[_as_text(c).alias(c) for c in LISTING_DATA_COLUMNS])
    j = old.alias("o").join(new.alias("n"), KEY)
    pairs = []
    for c in LISTING_DATA_COLUMNS:
        o, n = F.col(f"o.{c}"), F.col(f"n.{c}")
        if c == "listing_details_raw":
            o = F.to_json(F.try_parse_json(o))
            n = F.to_json(F.try_parse_json(n))
        pairs.append(F.struct(F.lit(c).alias("column_name"), o.alias("old_value"), n.alias("new_value")))
    exploded = j.select(*[F.col(f"o.{k}").alias(k) for k in KEY], F.explode(F.array(*pairs)).alias("p"))
    out = exploded.select(*KEY, "p.column_name", "p.old_value", "p.new_value")
    return out.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def relisted_vins(listings: DataFrame) -> DataFrame:
    v = F.upper(F.trim(F.col("vin")))
    d = listings.where(F.length(v) == 17).withColumn("vin", v)
    g = d.groupBy("vin").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("source_site").alias("sites"),
        F.min("auction_end_date").alias("first_end_date"),
        F.max("auction_end_date").alias("last_end_date"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )
    return g.where(F.col("listings") >= 2)


def _sold_families(listings: DataFrame) -> DataFrame:
    d = listings.where(F.col("sold") == F.lit(True)).withColumn(
        "family", model_family(F.col("make"), F.col("model_raw"))
    )
    return d.where(F.col("family").isNotNull())


def price_by_model_family(listings: DataFrame) -> DataFrame:
    d = _sold_families(listings).withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    return d.groupBy("family", "decade").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("sale_price").cast("double").alias("avg_price"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )


def sell_through_by_make(listings: DataFrame) -> DataFrame:
    g = listings.groupBy(fold(F.col("make")).alias("make")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("sold") == F.lit(True)).alias("sold")
    )
    return g.withColumn("sell_through", (F.col("sold") / F.col("listings")).cast("double"))


def daily_sales_volume(listings: DataFrame) -> DataFrame:
    """Per site and day: sold count and value, and a 7-calendar-day rolling count.

    The rolling window is a range over the day number, partitioned by site.
    """
    sold = F.col("sold") == F.lit(True)
    g = listings.groupBy("source_site", "auction_end_date").agg(
        F.count_if(sold).alias("sold_count"),
        F.coalesce(F.sum(F.when(sold, F.col("sale_price").cast("bigint"))), F.lit(0).cast("bigint")).alias("sold_value"),
    )
    day = F.unix_date("auction_end_date")
    w = Window.partitionBy("source_site").orderBy(day).rangeBetween(-6, 0)
    return g.withColumn("rolling_7d_sold", F.sum("sold_count").over(w).cast("bigint"))


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per family from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded-size summary per group (relative
    rank error 1/accuracy) and merges summaries map-side, so a family with a
    third of all rows never needs its values in one place.
    """
    d = _sold_families(listings)
    g = d.groupBy("family").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("sale_price", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("family", "sales", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_distinct_vins(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct VINs per folded make from a HyperLogLog++ sketch (rsd 1%)."""
    v = F.upper(F.trim(F.col("vin")))
    return listings.groupBy(fold(F.col("make")).alias("make")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct(v, rsd).alias("distinct_vins_estimate"),
    )


# SQL statements of three reports over the tables as named views, used by the
# tests to cross-check the DataFrame versions with another engine.
ELIGIBILITY_REASON_COUNTS_SQL = """
SELECT source_site, state, reason, listings,
       CAST(listings AS DOUBLE) / SUM(listings) OVER (PARTITION BY source_site) AS share
FROM (
  SELECT source_site,
         CASE WHEN eligible IS NULL THEN 'pending' WHEN eligible THEN 'accepted' ELSE 'rejected' END AS state,
         CASE WHEN eligible = false THEN eligibility_reason END AS reason,
         COUNT(*) AS listings
  FROM discovered_listings
  GROUP BY 1, 2, 3
) t
"""

DAILY_SALES_VOLUME_SQL = """
WITH d AS (
  SELECT source_site, auction_end_date,
         COUNT(*) FILTER (WHERE sold) AS sold_count,
         COALESCE(SUM(CAST(sale_price AS BIGINT)) FILTER (WHERE sold), 0) AS sold_value
  FROM listings
  GROUP BY 1, 2
)
SELECT a.source_site, a.auction_end_date, a.sold_count, a.sold_value,
       CAST((SELECT SUM(b.sold_count) FROM d b
             WHERE b.source_site = a.source_site
               AND b.auction_end_date BETWEEN a.auction_end_date - 6 AND a.auction_end_date) AS BIGINT)
         AS rolling_7d_sold
FROM d a
"""

STUCK_CRAWLER_KEYS_SQL = """
WITH f AS (
  SELECT source_site, source_listing_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM listing_documents
), ends AS (
  SELECT f.source_site, f.source_listing_id, COALESCE(MAX(d.auction_end_date), MIN(f.day)) AS counted_from
  FROM f LEFT JOIN discovered_listings d USING (source_site, source_listing_id)
  GROUP BY 1, 2
), late AS (
  SELECT source_site, source_listing_id, CAST(DATE_TRUNC('week', day) AS DATE) AS week_start, counted_from, COUNT(*) AS fetches
  FROM f JOIN ends USING (source_site, source_listing_id)
  WHERE day - counted_from > 30
  GROUP BY 1, 2, 3, 4
)
SELECT * FROM late
QUALIFY COUNT(*) OVER (PARTITION BY source_site, source_listing_id) >= 3
"""
