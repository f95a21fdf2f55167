"""Jobs for chosen listing keys that bypass the work queues, and full rebuilds."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites, prepare_session
from hammerline.operators import eligibility as E
from hammerline.operators import state as S
from hammerline.lineage import materialize
from hammerline.plans import jobs as J
from hammerline.plans.runs import State
from hammerline.plans.workspace import Workspace
from hammerline.schemas import KEY
from hammerline.sources.documents import latest_usable
from hammerline.sources.tables import Tables


def ingest_keys_plan(keys: DataFrame, docs: DataFrame, state: State, now, sites: Sites = DEFAULT_SITES):
    """Judge each key's latest usable document and store the accepted ones.

    Verdicts overwrite discovered rows even when already judged; accepted
    documents are stored even without a discovered row. Returns
    (report, new raw_html, new raw_json, new discovered).
    """
    k = keys.select(*KEY).distinct()
    found = latest_usable(docs, sites, k)
    judged = materialize(E.screen(found, sites))
    disc = state.discovered.select(*KEY, "id", "url")
    judged = judged.join(disc, KEY, "left")
    accepted = judged.where(F.col("eligible"))
    batch = J.raw_batch(accepted, sites)
    raws = {}
    for site, raw, col in ((sites.html, state.raw_html, "raw_html"), (sites.json, state.raw_json, "raw_json")):
        b = batch.where(F.col("source_site") == site)
        raws[site] = S.upsert_raw(raw, b, now, col).select("id", *KEY, "url", col, "created_at", "processed")
    handled = S.mark_handled(state.discovered, judged.select(*KEY, "eligible", "reason"), only_pending=False)
    new_disc = S.mark_ingested(handled, accepted.select(*KEY), now)
    report = k.join(judged.select(*KEY, "eligible", "reason"), KEY, "left").select(
        *KEY,
        F.col("eligible").alias("accepted"),
        F.col("eligible").alias("raw_stored"),
        F.when(~F.col("eligible"), F.col("reason")).alias("reason"),
        F.when(F.col("eligible").isNull(), F.lit("no usable document")).alias("error"),
    )
    return report, raws[sites.html], raws[sites.json], new_disc


def transform_keys_plan(keys: DataFrame, state: State, now, sites: Sites = DEFAULT_SITES):
    """Transform and load the stored documents of chosen keys, processed or not.

    Returns (report, new listings, new flags of both raw tables).
    """
    k = keys.select(*KEY).distinct()
    looked = S.lookup_raw(k, state.raw_html, state.raw_json, sites)
    rows = []
    for raw in (state.raw_html, state.raw_json):
        rows.append(J.transform_rows(raw.join(k, KEY, "left_semi"), sites))
    allrows = materialize(rows[0].unionByName(rows[1]))
    loaded = allrows.where(F.col("outcome") == "loaded")
    new_listings = S.upsert_listings(state.listings, J.load_batch(allrows), now)
    flags = S.raw_flags(state.raw_html).unionByName(S.raw_flags(state.raw_json))
    report = looked.select(*KEY, F.col("error").alias("lookup_error")).join(
        allrows.select(*KEY, "outcome", "message"), KEY, "left"
    )
    report = report.select(
        *KEY,
        F.coalesce(F.col("outcome").isin("loaded", "load_failed"), F.lit(False)).alias("transformed"),
        F.coalesce(F.col("outcome") == "loaded", F.lit(False)).alias("loaded"),
        F.coalesce(F.col("lookup_error"), F.when(F.col("outcome") != "loaded", F.col("message"))).alias("error"),
    )
    return report, new_listings, S.mark_processed(flags, loaded)


def ingest_listing_keys(
    spark, data_dir, workspace, now, sites: Sites = DEFAULT_SITES, keys: Optional[DataFrame] = None
) -> DataFrame:
    """Ingest ``keys`` (by default every landed key) directly; raw tables are written before verdicts."""
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    state = State(tables)

    def build():
        chosen = tables.listing_documents if keys is None else keys
        report, h, j, d = ingest_keys_plan(chosen, tables.listing_documents, state, now, sites)
        return {"raw_listing_html": h, "raw_listing_json": j, "discovered_listings": d, "report": report}

    out = ws.run_stage("ingest-keys", build, ["raw_listing_html", "raw_listing_json", "discovered_listings", "report"])
    return out["report"]


def transform_listing_keys(
    spark, data_dir, workspace, now, sites: Sites = DEFAULT_SITES, keys: Optional[DataFrame] = None
) -> DataFrame:
    """Transform the stored documents of ``keys`` (by default every discovered key); listings before flags."""
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    state = State(tables)

    def build():
        chosen = tables.discovered_listings if keys is None else keys
        report, listings, flags = transform_keys_plan(chosen, state, now, sites)
        return {"listings": listings, "raw_flags": flags, "report": report}

    out = ws.run_stage("transform-keys", build)
    return out["report"]


def run_listing_keys(
    spark, data_dir, workspace, now, sites: Sites = DEFAULT_SITES, keys: Optional[DataFrame] = None
) -> DataFrame:
    """Ingest then transform ``keys`` (by default every landed key), stopping at rejection."""
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    state = State(tables)
    chosen = tables.listing_documents if keys is None else keys

    def ingest():
        report, h, j, d = ingest_keys_plan(chosen, tables.listing_documents, state, now, sites)
        return {"raw_listing_html": h, "raw_listing_json": j, "discovered_listings": d, "report": report}

    first = ws.run_stage("ingest", ingest, ["raw_listing_html", "raw_listing_json", "discovered_listings", "report"])
    state.raw_html, state.raw_json = first["raw_listing_html"], first["raw_listing_json"]
    state.discovered = first["discovered_listings"]
    accepted = first["report"].where(F.col("accepted"))

    def transform():
        report, listings, flags = transform_keys_plan(accepted, state, now, sites)
        return {"listings": listings, "raw_flags": flags, "report": report}

    second = ws.run_stage("transform", transform)
    r1 = first["report"]
    r2 = second["report"].select(*KEY, "transformed", "loaded", F.col("error").alias("t_error"))
    j = r1.join(r2, KEY, "left")
    return j.select(
        *KEY, "accepted", "raw_stored",
        F.coalesce("transformed", F.lit(False)).alias("transformed"),
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        "reason",
        F.coalesce(F.col("error"), F.col("t_error")).alias("error"),
    )


def repair_stranded_listings(
    spark, data_dir, workspace, now, sites: Sites = DEFAULT_SITES, keys: Optional[DataFrame] = None
) -> DataFrame:
    """Finish listings that were accepted but not stored, or flagged processed but not loaded.

    Only ``keys`` are repaired if given. Missing documents are stored without a new verdict,
    then every stranded document is transformed and loaded; those that fail are queued again.
    Returns one row per stranded key with what was found and how the repair ended.
    """
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)
    state = State(tables)
    named = lambda df: df if keys is None else df.join(keys.select(*KEY), KEY, "left_semi")

    def store():
        flags = state.raw_html.select(*KEY, "processed").unionByName(state.raw_json.select(*KEY, "processed"))
        missing = named(state.discovered.where("eligible").join(flags, KEY, "left_anti")).select("id", *KEY, "url")
        unloaded = named(flags.where("processed").join(state.listings, KEY, "left_anti"))
        found = S.attach_documents(missing, tables.listing_documents, sites)
        found = materialize(found.withColumn("stored", F.col("fetch_state") == "ok"))
        stored = found.where("stored")
        batch = J.raw_batch(stored, sites)
        merged = {
            col: S.upsert_raw(raw, batch.where(F.col("source_site") == site), now, col)
            for site, raw, col in ((sites.html, state.raw_html, "raw_html"), (sites.json, state.raw_json, "raw_json"))
        }
        findings = found.select(*KEY, F.lit("not stored").alias("finding"), "stored").unionByName(
            unloaded.select(*KEY, F.lit("not loaded").alias("finding"), F.lit(True).alias("stored"))
        )
        return {
            "raw_listing_html": merged["raw_html"],
            "raw_listing_json": merged["raw_json"],
            "discovered_listings": S.mark_ingested(state.discovered, stored, now),
            "findings": findings,
        }

    first = ws.run_stage("store", store)
    raws, findings = [first["raw_listing_html"], first["raw_listing_json"]], first["findings"]

    def load():
        stored = findings.where("stored")
        html, json = (J.transform_rows(raw.join(stored, KEY, "left_semi"), sites) for raw in raws)
        rows = materialize(html.unionByName(json))
        loaded, failed = rows.where(F.col("outcome") == "loaded"), rows.where(F.col("outcome") != "loaded")
        flags = S.raw_flags(raws[0]).unionByName(S.raw_flags(raws[1]))
        flags = S.mark_processed(S.mark_processed(flags, loaded), failed, False)
        report = findings.join(rows.select(*KEY, "outcome", "message"), KEY, "left").select(
            *KEY, "finding", F.coalesce("outcome", F.lit("no document")).alias("outcome"),
            F.when(F.col("outcome") != "loaded", F.col("message")).alias("error"),
        )
        listings = S.upsert_listings(state.listings, J.load_batch(rows), now)
        return {"listings": listings, "raw_flags": flags, "report": report}

    return ws.run_stage("load", load)["report"]


def rebuild_plan(state: State, now, sites: Sites = DEFAULT_SITES):
    """Re-transform every stored document and merge the valid ones.

    Returns (listings, flags of both raw tables, quarantine).
    """
    rows = materialize(J.transform_rows(state.raw_html, sites).unionByName(J.transform_rows(state.raw_json, sites)))
    loaded = rows.where(F.col("outcome") == "loaded").select(*KEY)
    listings = S.upsert_listings(state.listings, J.load_batch(rows), now)
    flags = S.raw_flags(state.raw_html).unionByName(S.raw_flags(state.raw_json))
    return listings, S.mark_processed(flags, loaded), J.failure_quarantine(rows)


def rebuild_listings_from_raw(spark, data_dir, workspace, now, sites: Sites = DEFAULT_SITES) -> DataFrame:
    prepare_session(spark)
    tables, ws = Tables(spark, data_dir), Workspace(spark, workspace)

    def build():
        listings, flags, quarantine = rebuild_plan(State(tables), now, sites)
        return {"listings": listings, "raw_flags": flags, "quarantine": quarantine}

    out = ws.run_stage("rebuild", build)
    return out["listings"]
