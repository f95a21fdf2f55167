"""Named queries over a data folder: each takes ``(spark, data_dir)``.

Parameters that the jobs take (the clock, the run to apply, batch sizes) are
fixed here to reproducible defaults: ``NOW`` is one instant after all landed
data, the discovery run is each site's most recent run, and batch sizes are
unlimited. Jobs that publish state write under the session's shared folder
(``spark.checkpoint.dir``), in a new folder for each run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerline.analytics import history, valuation
from hammerline.analytics import reports as R
from hammerline.config import DEFAULT_SITES, prepare_session, shared_dir
from hammerline.operators import discovery as D
from hammerline.operators import eligibility as E
from hammerline.operators import state as S
from hammerline.operators import transform as T
from hammerline.functions import page_rules as P
from hammerline.functions.models import model_family
from hammerline.functions.text import with_link_id
from hammerline.lineage import materialize
from hammerline.plans import catch_up as CU
from hammerline.plans import jobs as J
from hammerline.plans import keyed as K
from hammerline.plans import runs as RUNS
from hammerline.schemas import KEY
from hammerline.sources import feeds
from hammerline.sources.documents import latest_usable, scan_documents as _scan
from hammerline.sources.tables import Tables
from hammerline.streaming import incremental as INC

SITES = DEFAULT_SITES
NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SNAPSHOT_DAY = dt.date(2026, 3, 1)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(prepare_session(spark), data_dir)


def workspace(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job. To resume a run, give the job its folder again."""
    return f"{shared_dir(spark)}/hammerline/{job}-{uuid.uuid4().hex}"


def latest_run(feed_pages: DataFrame, site: str) -> int:
    """Run id of a site's most recent run (by first landing time): one scalar."""
    row = (
        feed_pages.where(F.col("source_site") == site)
        .groupBy("run_id")
        .agg(F.min("fetched_at").alias("t"))
        .orderBy(F.col("t").desc(), F.col("run_id").desc())
        .first()
    )
    return int(row["run_id"])


def latest_scrape_date(feed_pages: DataFrame):
    row = feed_pages.groupBy("scrape_date").agg(F.max("fetched_at").alias("t")).orderBy(F.col("t").desc()).first()
    return row["scrape_date"]


# ---------------------------------------------------------------- feeds & discovery

def feed_items_html(spark, data_dir):
    return feeds.feed_items_html(_t(spark, data_dir).feed_pages, SITES)


def feed_items_json(spark, data_dir):
    return feeds.feed_items_json(_t(spark, data_dir).feed_pages, SITES)


def candidates_html(spark, data_dir):
    return D.candidates_html(_t(spark, data_dir).feed_pages, SITES)


def candidates_json(spark, data_dir):
    return D.candidates_json(_t(spark, data_dir).feed_pages, SITES)


def feed_cutoff(spark, data_dir):
    return D.feed_cutoff(_t(spark, data_dir).feed_pages, None, SITES)


def latest_per_key(spark, data_dir):
    return D.latest_per_key(_t(spark, data_dir).feed_pages, None, SITES)


def upsert_discovered(spark, data_dir):
    """Merge the most recent HTML-site run into the snapshot."""
    t = _t(spark, data_dir)
    run = latest_run(t.feed_pages, SITES.html)
    r = J.discover_plan(t.feed_pages, t.discovered_listings, run, SITES.html, NOW, None, SITES)
    return r.discovered


def discovery_summary(spark, data_dir):
    t = _t(spark, data_dir)
    return D.discovery_summary(t.feed_pages, t.discovered_listings, None, SITES)


def discover_html(spark, data_dir):
    t = _t(spark, data_dir)
    run = latest_run(t.feed_pages, SITES.html)
    return RUNS.discover_job(spark, data_dir, workspace(spark, "discover_html"), SITES.html, run, NOW)


def discover_json(spark, data_dir):
    t = _t(spark, data_dir)
    run = latest_run(t.feed_pages, SITES.json)
    return RUNS.discover_job(spark, data_dir, workspace(spark, "discover_json"), SITES.json, run, NOW)


def assign_ids(spark, data_dir):
    t = _t(spark, data_dir)
    return D.assign_ids(t.discovered_listings, t.feed_pages, SITES)


def backfill_discovery(spark, data_dir):
    return RUNS.backfill_discovery(spark, data_dir, workspace(spark, "backfill_discovery"))


# ---------------------------------------------------------------- page fields

def canonical_urls(spark, data_dir):
    docs = _t(spark, data_dir).listing_documents.select(*KEY, "url").distinct()
    canon = J.canonical_url(SITES)
    d = with_link_id(docs, "url", "_lid", SITES.html_host)
    html = F.col("source_site") == SITES.html
    return d.select(
        *KEY, "url", canon.alias("canonical_url"),
        F.when(html, F.col("_lid")).alias("link_id"),
        F.when(html, F.coalesce(F.col("_lid") == F.col("source_listing_id"), F.lit(False))).alias("link_matches"),
    )


def listing_years(spark, data_dir):
    d = _t(spark, data_dir).discovered_listings.where(F.col("source_site") == SITES.html)
    y = P.listing_year(F.col("source_listing_id"))
    return d.select(*KEY, y.alias("year"), F.when(y.isNull(), F.lit(P.ERR_YEAR)).alias("error"))


def _html(spark, data_dir) -> DataFrame:
    raw = _t(spark, data_dir).raw_listing_html.select(*KEY, "raw_html")
    return T.html_fields(T.parse_pages(raw))


def page_fields(spark, data_dir):
    d = T.parse_pages(_t(spark, data_dir).raw_listing_html.select(*KEY, "raw_html"))
    return d.select(*KEY, "pg.*")


def end_dates_epoch(spark, data_dir):
    d = _html(spark, data_dir)
    return d.select(*KEY, "auction_end_date", F.col("date_error").alias("error"))


def product_json_ld(spark, data_dir):
    d = _html(spark, data_dir)
    return d.select(*KEY, "product", F.when(F.col("product").isNull(), F.lit(P.ERR_PRODUCT)).alias("error"))


def group_values(spark, data_dir):
    d = _html(spark, data_dir)
    return d.select(
        *KEY, "make", "model_raw", "categories", F.when(F.col("make").isNull(), F.lit(P.ERR_MAKE)).alias("error")
    )


def listing_details(spark, data_dir):
    d = _html(spark, data_dir)
    return d.select(
        *KEY, "details", "mileage_line", "vin_line", "gear_line",
        F.when(F.col("details").isNull(), F.lit(P.ERR_DETAILS)).alias("error"),
    )


def listing_titles(spark, data_dir):
    d = _html(spark, data_dir)
    title, err = P.title_parts(F.col("_product"), F.col("pg"))
    return d.select(*KEY, title.alias("title"), err.alias("error"))


def mileage_html(spark, data_dir):
    d = _html(spark, data_dir).where(F.col("details").isNotNull())
    return d.select(*KEY, "mileage", "tmu", F.col("mileage_error").alias("error"))


def vins(spark, data_dir):
    d = _html(spark, data_dir).where(F.col("details").isNotNull())
    return d.select(*KEY, "vin", F.when(F.col("vin").isNull(), F.lit(P.ERR_VIN)).alias("error"))


def sale_price_html(spark, data_dir):
    d = _html(spark, data_dir).where(F.col("_product").isNotNull())
    return d.select(*KEY, "sale_price", F.col("price_error").alias("error"))


def sold_status_html(spark, data_dir):
    d = _html(spark, data_dir)
    return d.select(*KEY, "sold", "withdrawn", F.col("sold_error").alias("error"))


def transmission_html(spark, data_dir):
    d = _html(spark, data_dir).where(F.col("details").isNotNull())
    return d.select(*KEY, "transmission", F.col("gear_error").alias("error"))


# ---------------------------------------------------------------- JSON fields

def _json(spark, data_dir) -> DataFrame:
    raw = _t(spark, data_dir).raw_listing_json.select(*KEY, "raw_json")
    return T.json_fields(T.parse_documents(raw))


def end_dates_iso(spark, data_dir):
    return _json(spark, data_dir).select(*KEY, "auction_end_date", F.col("date_error").alias("error"))


def mileage_json(spark, data_dir):
    return _json(spark, data_dir).select(*KEY, "mileage", "tmu", F.col("mileage_error").alias("error"))


def sale_price_json(spark, data_dir):
    return _json(spark, data_dir).select(*KEY, "sale_price", F.col("price_error").alias("error"))


def sold_status_json(spark, data_dir):
    return _json(spark, data_dir).select(*KEY, "sold", F.col("sold_error").alias("error"))


def transmission_json(spark, data_dir):
    return _json(spark, data_dir).select(*KEY, "transmission", F.col("gear_error").alias("error"))


def details_json(spark, data_dir):
    return _json(spark, data_dir).select(*KEY, "details", F.col("details_error").alias("error"))


def normalize_models(spark, data_dir):
    d = _t(spark, data_dir).listings
    return d.select(*KEY, model_family(F.col("make"), F.col("model_raw")).alias("model_normalized"))


# ---------------------------------------------------------------- transforms

def transform_html(spark, data_dir):
    return T.transform_html(_t(spark, data_dir).raw_listing_html, SITES)


def transform_json(spark, data_dir):
    return T.transform_json(_t(spark, data_dir).raw_listing_json, SITES)


def _transformed(t: Tables) -> DataFrame:
    return T.transform_html(t.raw_listing_html, SITES).unionByName(
        T.transform_json(t.raw_listing_json, SITES)
    )


def validate_listings(spark, data_dir):
    return T.validate_listings(materialize(_transformed(_t(spark, data_dir))))


def unified_listings(spark, data_dir):
    t = _t(spark, data_dir)
    return T.unified_listings(t.raw_listing_html, t.raw_listing_json, SITES, materialize=materialize)


# ---------------------------------------------------------------- documents & queues

def scan_documents(spark, data_dir):
    return _scan(_t(spark, data_dir).listing_documents, SITES)


def pending_discovered(spark, data_dir):
    return S.pending_discovered(_t(spark, data_dir).discovered_listings, SITES.html, None)


def pending_raw(spark, data_dir):
    return S.pending_raw(_t(spark, data_dir).raw_listing_html, SITES.html, None)


def attach_documents(spark, data_dir):
    t = _t(spark, data_dir)
    pending = t.discovered_listings.where(F.col("eligible").isNull()).select("id", *KEY)
    return S.attach_documents(pending, t.listing_documents, SITES)


def eligibility_html(spark, data_dir):
    docs = _t(spark, data_dir).listing_documents.where(F.col("source_site") == SITES.html)
    return E.eligibility_html(latest_usable(docs, SITES), SITES)


def eligibility_json(spark, data_dir):
    docs = _t(spark, data_dir).listing_documents.where(F.col("source_site") == SITES.json)
    return E.eligibility_json(latest_usable(docs, SITES), SITES)


def _all_pending_outcomes(t: Tables) -> DataFrame:
    pending = t.discovered_listings.where(F.col("eligible").isNull()).select("id", *KEY, "url")
    return materialize(J.ingest_outcomes(pending, t.listing_documents, SITES))


def mark_handled(spark, data_dir):
    t = _t(spark, data_dir)
    out = _all_pending_outcomes(t).where(F.col("outcome") != "scrape_failed")
    return S.mark_handled(t.discovered_listings, out.select(*KEY, "eligible", "reason"))


def upsert_raw(spark, data_dir):
    t = _t(spark, data_dir)
    accepted = _all_pending_outcomes(t).where(F.col("outcome") == "accepted")
    batch = J.raw_batch(accepted, SITES)
    parts = []
    for site, raw, col in ((SITES.html, t.raw_listing_html, "raw_html"), (SITES.json, t.raw_listing_json, "raw_json")):
        merged = S.upsert_raw(raw, batch.where(F.col("source_site") == site), NOW, col)
        parts.append(merged.select("id", *KEY, "url", F.col(col).alias("payload"), "created_at", "processed"))
    return parts[0].unionByName(parts[1])


def mark_ingested(spark, data_dir):
    t = _t(spark, data_dir)
    outcomes = _all_pending_outcomes(t)
    verdicts = outcomes.where(F.col("outcome") != "scrape_failed").select(*KEY, "eligible", "reason")
    handled = S.mark_handled(t.discovered_listings, verdicts)
    stored = outcomes.where(F.col("outcome") == "accepted").select(*KEY)
    return S.mark_ingested(handled, stored, NOW).select("id", *KEY, "eligible", "eligibility_reason", "ingested_at")


def ingest_summary(spark, data_dir):
    t = _t(spark, data_dir)
    parts = []
    for site in SITES.both:
        sel = S.pending_discovered(t.discovered_listings, site, None)
        parts.append(J.ingest_outcomes(sel, t.listing_documents, SITES))
    return J.ingest_summary_of(parts[0].unionByName(parts[1]), SITES)


def ingest_discovered_html(spark, data_dir):
    return RUNS.ingest_job(spark, data_dir, workspace(spark, "ingest_discovered_html"), SITES.html, NOW)


def ingest_discovered_json(spark, data_dir):
    return RUNS.ingest_job(spark, data_dir, workspace(spark, "ingest_discovered_json"), SITES.json, NOW)


def transform_discovered_html(spark, data_dir):
    return RUNS.transform_job(spark, data_dir, workspace(spark, "transform_discovered_html"), SITES.html, NOW)


def transform_discovered_json(spark, data_dir):
    return RUNS.transform_job(spark, data_dir, workspace(spark, "transform_discovered_json"), SITES.json, NOW)


def ingest_listing_keys(spark, data_dir):
    return K.ingest_listing_keys(spark, data_dir, workspace(spark, "ingest_listing_keys"), NOW)


def transform_listing_keys(spark, data_dir):
    return K.transform_listing_keys(spark, data_dir, workspace(spark, "transform_listing_keys"), NOW)


def run_listing_keys(spark, data_dir):
    return K.run_listing_keys(spark, data_dir, workspace(spark, "run_listing_keys"), NOW)


def daily_run(spark, data_dir):
    t = _t(spark, data_dir)
    day = latest_scrape_date(t.feed_pages)
    return RUNS.daily_run(spark, data_dir, workspace(spark, f"daily_run-{day}"), day, NOW)


def resume_interrupted_run(spark, data_dir):
    """A daily run that ends after its first ingest, then resumed in the same folder."""
    day = latest_scrape_date(_t(spark, data_dir).feed_pages)
    folder = workspace(spark, f"resumed_run-{day}")
    RUNS.daily_run(spark, data_dir, folder, day, NOW, until=f"ingest-{SITES.html}")
    return RUNS.daily_run(spark, data_dir, folder, day, NOW)


def catch_up_daily_runs(spark, data_dir):
    """All days since the snapshots were taken."""
    return CU.catch_up_daily_runs(spark, data_dir, workspace(spark, "catch_up_daily_runs"), SNAPSHOT_DAY)


def repair_stranded_listings(spark, data_dir):
    return K.repair_stranded_listings(spark, data_dir, workspace(spark, "repair_stranded_listings"), NOW)


def rebuild_listings_from_raw(spark, data_dir):
    return K.rebuild_listings_from_raw(spark, data_dir, workspace(spark, "rebuild_listings_from_raw"), NOW)


def lookup_raw(spark, data_dir):
    t = _t(spark, data_dir)
    return S.lookup_raw(t.discovered_listings, t.raw_listing_html, t.raw_listing_json, SITES)


def _unprocessed_rows(t: Tables) -> DataFrame:
    rows = J.transform_rows(t.raw_listing_html.where(~F.col("processed")), SITES).unionByName(
        J.transform_rows(t.raw_listing_json.where(~F.col("processed")), SITES)
    )
    return materialize(rows)


def upsert_listings(spark, data_dir):
    t = _t(spark, data_dir)
    return S.upsert_listings(t.listings, J.load_batch(_unprocessed_rows(t)), NOW)


def mark_processed(spark, data_dir):
    t = _t(spark, data_dir)
    loaded = _unprocessed_rows(t).where(F.col("outcome") == "loaded").select(*KEY)
    cols = ["id", *KEY, "created_at", "processed"]
    return S.mark_processed(t.raw_listing_html, loaded).select(*cols).unionByName(
        S.mark_processed(t.raw_listing_json, loaded).select(*cols)
    )


def _quarantine(t: Tables) -> DataFrame:
    pending = t.discovered_listings.where(F.col("eligible").isNull()).select("id", *KEY, "url")
    att = S.attach_documents(pending, t.listing_documents, SITES).withColumn(
        "outcome", F.when(F.col("fetch_state") == "ok", F.lit("ok")).otherwise(F.lit("scrape_failed"))
    )
    scrape = J.scrape_quarantine(att, t.listing_documents, SITES)
    return scrape.unionByName(J.failure_quarantine(_unprocessed_rows(t)))


def quarantine(spark, data_dir):
    return _quarantine(_t(spark, data_dir))


def transform_summary(spark, data_dir):
    t = _t(spark, data_dir)
    rows = []
    for site, raw in ((SITES.html, t.raw_listing_html), (SITES.json, t.raw_listing_json)):
        sel = S.pending_raw(raw, site, None).select(*KEY)
        rows.append(J.transform_rows(raw.join(sel, KEY, "left_semi"), SITES))
    return J.transform_summary_of(materialize(rows[0].unionByName(rows[1])), SITES)


# ---------------------------------------------------------------- reports

def eligibility_reason_counts(spark, data_dir):
    return R.eligibility_reason_counts(_t(spark, data_dir).discovered_listings)


def queue_backlog(spark, data_dir):
    t = _t(spark, data_dir)
    return R.queue_backlog(t.discovered_listings, t.raw_listing_html, t.raw_listing_json, SITES)


def failure_report(spark, data_dir):
    return R.failure_report(_quarantine(_t(spark, data_dir)))


def fetch_status_summary(spark, data_dir):
    return R.fetch_status_summary(_t(spark, data_dir).listing_documents, SITES)


def most_fetched_listings(spark, data_dir):
    return R.most_fetched_listings(_t(spark, data_dir).listing_documents, 10, SITES)


def listing_changes(spark, data_dir):
    t = _t(spark, data_dir)
    rows = _unprocessed_rows(t).where(F.col("outcome") == "loaded")
    return R.listing_changes(t.listings, T.conform_listing(rows))


def relisted_vins(spark, data_dir):
    return R.relisted_vins(_t(spark, data_dir).listings)


def price_by_model_family(spark, data_dir):
    return R.price_by_model_family(_t(spark, data_dir).listings)


def sell_through_by_make(spark, data_dir):
    return R.sell_through_by_make(_t(spark, data_dir).listings)


def daily_sales_volume(spark, data_dir):
    return R.daily_sales_volume(_t(spark, data_dir).listings)


def approx_price_quantiles(spark, data_dir):
    return R.approx_price_quantiles(_t(spark, data_dir).listings)


def approx_distinct_vins(spark, data_dir):
    return R.approx_distinct_vins(_t(spark, data_dir).listings)


def listing_history(spark, data_dir):
    return history.listing_history(_t(spark, data_dir).listing_documents, SITES)


def unsold_listing_values(spark, data_dir):
    return valuation.unsold_listing_values(_t(spark, data_dir).listings)


# ---------------------------------------------------------------- streams

def _written(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a job's tables, in order, and read them back."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/tables/{name}")
    return {name: spark.read.parquet(f"{folder}/tables/{name}") for name in tables}


def stream_feed_discovery(spark, data_dir):
    folder = workspace(spark, "stream_feed_discovery")
    return _written(spark, folder, INC.stream_feed_discovery(spark, data_dir, folder))["discovered_listings"]


def stream_listing_documents(spark, data_dir):
    folder = workspace(spark, "stream_listing_documents")
    return _written(spark, folder, INC.stream_listing_documents(spark, data_dir, folder))["listings"]


def incremental_run(spark, data_dir):
    folder = workspace(spark, "incremental_run")
    return _written(spark, folder, INC.incremental_run(spark, data_dir, folder))["listings"]


def stream_run_summary(spark, data_dir):
    folder = workspace(spark, "stream_run_summary")
    return INC.run_summary(_written(spark, folder, INC.incremental_run(spark, data_dir, folder)))


# ---------------------------------------------------------------- sinks & models


def sale_price_model(spark, data_dir):
    from hammerline.analytics.price_model import fit_and_score

    return fit_and_score(_t(spark, data_dir).listings)


def sale_price_model_accuracy(spark, data_dir):
    from hammerline.analytics.price_model import accuracy_by_family

    return accuracy_by_family(_t(spark, data_dir).listings)


def stuck_crawler_keys(spark, data_dir):
    t = _t(spark, data_dir)
    return R.stuck_crawler_keys(t.listing_documents, t.discovered_listings)
