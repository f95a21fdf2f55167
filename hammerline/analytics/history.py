"""Versions of a listing over its repeated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.lineage import materialize
from hammerline.operators import transform as T
from hammerline.schemas import KEY, LISTING_DATA_COLUMNS
from hammerline.sources.documents import with_fetch_outcome

AT = [*KEY, "fetched_at"]


def valid_documents(docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Every usable document as a valid listing, with ``fetched_at`` and its body's ``digest``."""
    usable = with_fetch_outcome(docs, sites).where("usable").select(*AT, "body", F.sha2("body", 256).alias("digest"))
    of = lambda site, name: usable.where(F.col("source_site") == site).withColumnRenamed("body", name)
    both = T.transform_html_fields(of(sites.html, "raw_html"), sites).unionByName(T.transform_json_fields(of(sites.json, "raw_json"), sites))
    both = materialize(both)
    return T.conform_listing(T.with_violations(both.where("error IS NULL")).where("valid"), extra=["fetched_at", "digest"])


def one_per_fetch(valid: DataFrame, docs: DataFrame) -> DataFrame:
    """Of documents with the same key and ``fetched_at``, the one with the greatest body, once.

    Only where bodies differ are they read again and compared.
    """
    tied = valid.groupBy(*AT).agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a < b").select(*AT)
    tied = valid.select(*AT, "digest").join(tied, AT, "left_semi").distinct()
    bodies = docs.select(*AT, "body", F.sha2("body", 256).alias("digest")).join(tied, [*AT, "digest"])
    greatest = bodies.groupBy(*AT).agg(F.max(F.struct("body", "digest")).alias("last")).select(*AT, F.col("last.digest").alias("greatest"))
    kept = valid.join(greatest, AT, "left").where("digest = coalesce(greatest, digest)")
    return kept.drop("greatest").dropDuplicates(AT)


def listing_history(docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """One row per version of each listing: the time it held, and its normalised columns.

    In order of ``fetched_at``, a document starts a new version when any column differs from
    the one before, so a return to earlier values is a new version. Documents that cannot be
    transformed or break a table rule are left out.

    A key's fetches are cut into days. Changes are found and counted within each day; a
    second, short pass joins the days. So a listing fetched millions of times is spread over
    as many tasks as it has days.
    """
    valid = materialize(valid_documents(docs, sites))
    state = F.sha2(F.to_json(F.struct(*LISTING_DATA_COLUMNS)), 256).alias("state")
    rows = materialize(one_per_fetch(valid, docs).select("*", state, F.to_date("fetched_at").alias("day")))

    in_day = Window.partitionBy(*KEY, "day").orderBy("fetched_at")
    before = F.lag("state").over(in_day)
    rows = rows.withColumn("changed", (before.isNotNull() & (before != F.col("state"))).cast("long"))
    rows = rows.withColumn("changes", F.sum("changed").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    days = rows.groupBy(*KEY, "day").agg(
        F.min(F.struct("fetched_at", "state"))["state"].alias("first"),
        F.max(F.struct("fetched_at", "state"))["state"].alias("last"),
        F.sum("changed").alias("within"),
    )
    by_day = Window.partitionBy(*KEY).orderBy("day")
    starts = (~F.col("first").eqNullSafe(F.lag("last").over(by_day))).cast("long")
    upto = F.sum(F.col("starts") + F.col("within")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    days = days.withColumn("starts", starts).select(*KEY, "day", (upto - F.col("within")).alias("offset"))

    numbered = rows.join(days, [*KEY, "day"]).withColumn("version", (F.col("offset") + F.col("changes")).cast("int"))
    versions = numbered.groupBy(*KEY, "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"), *(F.first(c).alias(c) for c in LISTING_DATA_COLUMNS)
    )
    versions = materialize(versions)
    following = versions.select(*KEY, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [*KEY, "version"], "left").select(
        *KEY, "version", "valid_from", "valid_to", "fetches", *LISTING_DATA_COLUMNS
    )
