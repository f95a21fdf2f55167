"""Structured Streaming jobs over landed feed pages and listing documents.

Each call reads what has landed since the last one and stops. Spark keeps a state for each
feed page and each listing key, its latest response, so repeated, late and reordered rows
settle there. Only pages and keys whose latest response changed are looked at again:

* a changed page is taken apart, and the stop rules are applied to its run anew;
* a changed document is screened and, if accepted, transformed.

What comes out is appended to a few folders of the workspace, with the number of the
micro-batch. Nothing is written over. The newest row of a run or key counts, so a batch that
is replayed after a stop changes nothing. The state tables are the snapshots merged with
these rows; they do not depend on how the input was split or in what order it arrived.

Times written are data times (a run's first fetched_at, a document's fetched_at), never the
clock, so replays agree.
"""

from __future__ import annotations

import uuid
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.lineage import materialize
from hammerline.operators import discovery as D
from hammerline.operators import eligibility as E
from hammerline.operators import state as S
from hammerline.operators import transform as T
from hammerline.plans import jobs as J
from hammerline.plans.runs import backfill_from
from hammerline.schemas import KEY, TABLES
from hammerline.sources.documents import with_fetch_outcome
from hammerline.sources.tables import Tables, table_path

PAGE = [*D.RUN, "page"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class Findings:
    """Rows that the streams of one workspace have appended so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def exist(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def append(self, name: str, rows: DataFrame, batch_id: int, attempt: str) -> None:
        rows = rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)})
        rows.write.mode("append").parquet(f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def newest(self, name: str, keys: list[str]) -> DataFrame:
        """The batch and attempt that wrote the latest rows of each key."""
        last = F.max(F.struct("batch_id", "attempt")).alias("last")
        return self.read(name).groupBy(*keys).agg(last).select(*keys, "last.*")


def _follow(
    spark: SparkSession, data_dir: str, workspace: str, table: str, state: Callable[[DataFrame], DataFrame], take: Callable[[DataFrame, int], None]
) -> None:
    """Feed what is new in a landed table through ``state``, a grouped aggregate, and hand
    the groups that changed to ``take``."""
    source = table_path(data_dir, table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLES[table])
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        # a single landed file: watch its folder for that name
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    if spark.conf.get(STATE_STORE, None) is None:
        # The states hold whole responses: keep them on disk, not in memory.
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Written first: each use of the batch itself would run the state anew.
    once = lambda changed, batch_id: take(materialize(changed), batch_id)
    query = state(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(once)
    query.option("checkpointLocation", f"{workspace}/_checkpoint/{table}").trigger(availableNow=True).start().awaitTermination()


# ---------------------------------------------------------------- feed pages

def latest_page(pages: DataFrame) -> DataFrame:
    """Latest response of each feed page, and when the first one landed."""
    last = F.max(F.struct("fetched_at", "body", "scrape_date")).alias("last")
    return pages.groupBy(*PAGE).agg(last, F.min("fetched_at").alias("first_at"))


def follow_feed(spark: SparkSession, data_dir: str, workspace: str, sites: Sites = DEFAULT_SITES) -> Findings:
    """Classify the items of every run that has a new or changed page."""
    found = Findings(spark, workspace)

    def take(changed: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        found.append("pages", changed.select(*PAGE, F.col("first_at").alias("fetched_at"), "last.scrape_date"), batch_id, attempt)
        found.append("items", D.feed_rows(changed.select(*PAGE, "last.*"), sites), batch_id, attempt)
        runs = found.read("pages").where(F.col("attempt") == attempt).select(*D.RUN).distinct()
        of_runs = found.read("items").join(runs, D.RUN, "left_semi")
        last = found.newest("pages", PAGE).join(runs, D.RUN, "left_semi")
        items = of_runs.join(last, [*PAGE, "batch_id", "attempt"]).drop("batch_id", "attempt")
        found.append("classified", D.apply_cutoff(items), batch_id, attempt)
        found.append("runs", runs, batch_id, attempt)

    _follow(spark, data_dir, workspace, "feed_pages", latest_page, take)
    if not found.exist("runs"):  # nothing has landed yet
        take(latest_page(spark.createDataFrame([], TABLES["feed_pages"])), -1)
    return found


def discovered_so_far(found: Findings, snapshot: DataFrame, sites: Sites = DEFAULT_SITES) -> tuple[DataFrame, DataFrame]:
    """The snapshot merged with all classified runs, and a summary of each run."""
    cut = found.read("classified").join(found.newest("runs", D.RUN), [*D.RUN, "batch_id", "attempt"])
    return backfill_from(materialize(cut.drop("batch_id", "attempt")), found.read("pages"), snapshot)


# ---------------------------------------------------------------- listing documents

def latest_document(docs: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Latest usable document of each key, and its latest failed fetch."""
    fetches = with_fetch_outcome(docs, sites)
    last = F.max(F.when(F.col("usable"), F.struct("fetched_at", "body"))).alias("last")
    failed = F.max(F.when(~F.col("usable"), F.struct("fetched_at", "body", "fetch_error"))).alias("failed")
    return fetches.groupBy(*KEY).agg(last, failed)


def follow_documents(spark: SparkSession, data_dir: str, workspace: str, sites: Sites = DEFAULT_SITES) -> Findings:
    """Screen and transform every new latest document, of keys without a verdict yet.

    Whether a key is queued is asked when the tables are read: it may be discovered later.
    """
    found = Findings(spark, workspace)
    judged = Tables(spark, data_dir).discovered_listings.where("eligible IS NOT NULL").select(*KEY)

    def take(changed: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        usable = changed.where("last IS NOT NULL").select(*KEY, "last.fetched_at", F.col("last.body").alias("document"))
        screened = E.screen(usable, sites).withColumn("document", F.when(F.col("eligible"), F.col("document")))
        # Documents come first, then the verdicts on them; each is parsed once for both.
        found.append("documents", screened, batch_id, attempt)
        screened = found.read("documents").where(F.col("attempt") == attempt)
        found.append("decisions", _transformed(screened, sites), batch_id, attempt)
        errors = changed.where("last IS NULL").select(*KEY, "failed.fetch_error")
        found.append("failures", errors, batch_id, attempt)

    state = lambda docs: latest_document(docs.join(judged, KEY, "left_anti"), sites)
    _follow(spark, data_dir, workspace, "listing_documents", state, take)
    if not found.exist("failures"):
        take(latest_document(spark.createDataFrame([], TABLES["listing_documents"]), sites), -1)
    return found


def _transformed(screened: DataFrame, sites: Sites) -> DataFrame:
    """Verdicts, and for accepted documents the listing fields or what is wrong with them."""
    accepted, rows = screened.where("eligible"), []
    for site, name in ((sites.html, "raw_html"), (sites.json, "raw_json")):
        stored = accepted.where(F.col("source_site") == site).select(
            F.lit(0).cast("long").alias("id"), *KEY, F.lit("").alias("url"), F.col("document").alias(name),
            F.col("fetched_at").alias("created_at"), F.lit(False).alias("processed"),
        )
        rows.append(J.transform_rows(stored, sites).select(*KEY, *T.FIELDS, "outcome", "message"))
    fields = rows[0].unionByName(rows[1]).withColumnsRenamed({"url": "listing_url", "outcome": "load"})
    return screened.select(*KEY, "fetched_at", "eligible", "reason").join(fields, KEY, "left")


def tables_so_far(found: Findings, discovered: DataFrame, tables: Tables, sites: Sites = DEFAULT_SITES) -> dict[str, DataFrame]:
    """The four state tables, the ingest and transform summaries and the failures of each
    key, in an order safe to write: documents before the verdicts on them."""
    decisions = found.read("decisions").join(found.newest("decisions", KEY), [*KEY, "batch_id", "attempt"])
    pending = discovered.where("eligible IS NULL").select("id", *KEY, "url")
    outcome = F.when(F.col("eligible"), "accepted").when(~F.col("eligible"), "rejected").otherwise("scrape_failed")
    outcomes = materialize(pending.join(decisions, KEY, "left").withColumn("outcome", outcome))
    accepted = outcomes.where("eligible")
    documents = found.read("documents").select(*KEY, "attempt", "document")
    stored = accepted.select("id", *KEY, "url", "fetched_at", "attempt").join(documents, [*KEY, "attempt"])
    raws, places = {}, []
    for site, name in ((sites.html, "raw_html"), (sites.json, "raw_json")):
        own = stored.where(F.col("source_site") == site)
        batch = J.raw_batch(own, sites).join(own.select(*KEY, "fetched_at"), KEY)
        table = f"raw_listing_{name[4:]}"
        raws[table] = S.upsert_raw(getattr(tables, table), batch, None, name, created_col="fetched_at")
        raws[table] = raws[table].select("id", *KEY, "url", name, "created_at", "processed")
        places.append(raws[table].select("id", *KEY, "created_at"))
    rows = accepted.select(*KEY, "fetched_at", F.col("listing_url").alias("url"), *T.FIELDS[1:], F.col("load").alias("outcome"), "message")
    rows = materialize(rows.join(places[0].unionByName(places[1]), KEY))
    loaded = rows.where("outcome = 'loaded'")
    stamped = S.mark_handled(discovered, outcomes.where("eligible IS NOT NULL").select(*KEY, "eligible", "reason"))
    stamped = stamped.join(accepted.select(*KEY, F.col("fetched_at").alias("_t")), KEY, "left")
    batch = J.load_batch(rows).join(rows.select(*KEY, "fetched_at"), KEY)
    failures = found.read("failures").join(found.newest("failures", KEY), [*KEY, "batch_id", "attempt"])
    unfetched = outcomes.where("eligible IS NULL").select(*KEY).join(failures, KEY, "left")
    scrape = unfetched.select(*KEY, F.lit("scrape").alias("stage"), F.coalesce("fetch_error", F.lit("no document")).alias("error"))
    return {
        **{table: S.mark_processed(raw, loaded) for table, raw in raws.items()},
        "listings": S.upsert_listings(tables.listings, batch, F.col("b.fetched_at")),
        "discovered_listings": stamped.withColumn("ingested_at", F.coalesce("_t", "ingested_at")).select(*S.DISCOVERED_COLUMNS),
        "ingest_summary": J.ingest_summary_of(outcomes, sites),
        "transform_summary": J.transform_summary_of(rows, sites),
        "quarantine": scrape.unionByName(J.failure_quarantine(rows)),
    }


# ---------------------------------------------------------------- jobs

def stream_feed_discovery(spark: SparkSession, data_dir: str, workspace: str, sites: Sites = DEFAULT_SITES) -> dict[str, DataFrame]:
    """Apply landed feed pages to the discovered-listings state as a stream."""
    found = follow_feed(spark, data_dir, workspace, sites)
    discovered, summary = discovered_so_far(found, Tables(spark, data_dir).discovered_listings, sites)
    return {"discovered_listings": discovered, "discovery_summary": summary}


def stream_listing_documents(spark: SparkSession, data_dir: str, workspace: str, sites: Sites = DEFAULT_SITES) -> dict[str, DataFrame]:
    """Screen, store, transform and load the listings queued in the snapshot as documents arrive."""
    tables = Tables(spark, data_dir)
    return tables_so_far(follow_documents(spark, data_dir, workspace, sites), tables.discovered_listings, tables, sites)


def incremental_run(spark: SparkSession, data_dir: str, workspace: str, sites: Sites = DEFAULT_SITES) -> dict[str, DataFrame]:
    """Discovery from the feed stream, then the document rules for every pending key.

    Each call processes whatever has landed and stops. A key is screened once both
    its feed item and a usable document have landed, whichever came first; keys
    whose fetches all failed stay pending. Returns the four state tables, the three
    summaries and the failures.
    """
    first = stream_feed_discovery(spark, data_dir, workspace, sites)
    found = follow_documents(spark, data_dir, workspace, sites)
    decided = tables_so_far(found, materialize(first["discovered_listings"]), Tables(spark, data_dir), sites)
    return {"discovery_summary": first["discovery_summary"], **decided}


def run_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """What :func:`incremental_run` did with each site's queue: every key counted once, by
    its final state."""
    ingested = tables["ingest_summary"].select("source_site", "selected", "scrape_failed", "rejected", "accepted")
    return ingested.join(tables["transform_summary"].drop("selected"), "source_site")
