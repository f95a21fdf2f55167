"""Discovery: feed items to candidates, take-while stop rules, dedup and merge.

Order is data here: every feed item carries its (page, pos) and every run its
first landing time, so results never depend on partitioning.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.lineage import materialize
from hammerline.functions.text import (
    epoch_date,
    epoch_in_range,
    is_falsy,
    is_json_null,
    is_json_number,
    is_json_object,
    is_json_string,
    iso_written_date,
    json_str,
    signed_digits,
    strip,
    text_form,
    whole_number,
    with_link_id,
)
from hammerline.operators.ordering import totals_before
from hammerline.schemas import KEY
from hammerline.sources.feeds import feed_item_variants

RUN = ["source_site", "run_id"]
CANDIDATE_COLUMNS = [
    "source_site", "run_id", "page", "pos", "source_listing_id", "url", "title",
    "auction_end_date", "state",
]


def _field(elem: Column, name: str) -> Column:
    return F.try_variant_get(elem, f'$["{name}"]', "variant")


def _title_of(t: Column) -> Column:
    return F.when(~is_falsy(t), strip(text_form(t)))


def _missing(v: Column) -> Column:
    return v.isNull() | is_json_null(v) | (is_json_string(v) & (json_str(v) == ""))


def _html_candidates(items: DataFrame, sites: Sites) -> DataFrame:
    e = F.col("elem")
    staged = items.where(F.col("state") == "item").select(
        "*",
        json_str(_field(e, "url")).alias("_url"),
        _field(e, "title").alias("_title"),
        _field(e, "timestamp_end").alias("_te"),
        is_json_object(e).alias("_obj"),
    )
    staged = with_link_id(staged, "_url", "_lid", sites.html_host)
    te = F.col("_te")
    staged = staged.withColumn(
        "_secs",
        F.when(is_json_number(te), whole_number(te)).when(is_json_string(te), signed_digits(json_str(te))),
    )
    readable = F.coalesce(epoch_in_range(F.col("_secs")), F.lit(False))
    state = (
        F.when(~F.col("_obj") | F.col("_lid").isNull(), F.lit("malformed"))
        .when(_missing(te), F.lit("date_missing"))
        .when(~readable, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    staged = staged.select(
        "*",
        state.alias("cstate"),
        F.when(readable, epoch_date(F.col("_secs"))).alias("_day"),
        _title_of(F.col("_title")).alias("_t"),
    )
    return _finish(
        staged,
        F.col("_lid"),
        F.concat(F.lit(sites.html_listing_prefix()), F.col("_lid"), F.lit("/")),
        F.col("_t"),
        F.col("_day"),
    )


def _json_candidates(items: DataFrame, sites: Sites) -> DataFrame:
    e = F.col("elem")
    staged = items.where(F.col("state") == "item").select(
        "*",
        _field(e, "id").alias("_idv"),
        _field(e, "title").alias("_title"),
        _field(e, "auction_end").alias("_ae"),
        is_json_object(e).alias("_obj"),
    )
    idv = F.col("_idv")
    staged = staged.withColumn("_id", strip(text_form(idv)))
    id_ok = idv.isNotNull() & ~is_json_null(idv) & ~(is_json_string(idv) & (json_str(idv) == ""))
    id_ok = F.coalesce(id_ok & (F.col("_id") != ""), F.lit(False))
    staged = staged.withColumn("_day", iso_written_date(json_str(F.col("_ae")), allow_space=False))
    state = (
        F.when(~F.col("_obj") | ~id_ok, F.lit("malformed"))
        .when(_missing(F.col("_ae")), F.lit("date_missing"))
        .when(F.col("_day").isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    staged = staged.select("*", state.alias("cstate"), _title_of(F.col("_title")).alias("_t"))
    return _finish(
        staged,
        F.col("_id"),
        F.concat(F.lit(sites.json_listing_prefix()), F.col("_id")),
        F.col("_t"),
        F.col("_day"),
    )


def _finish(staged, lid, url, title, day) -> DataFrame:
    ok = F.col("cstate") != "malformed"
    return staged.select(
        "source_site", "run_id", "scrape_date", "fetched_at", "page", "pos",
        F.when(ok, lid).alias("source_listing_id"),
        F.when(ok, url).alias("url"),
        F.when(ok, title).alias("title"),
        F.when(F.col("cstate") == "ok", day).alias("auction_end_date"),
        F.col("cstate").alias("state"),
    )


def html_feed(feed_pages: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    return feed_item_variants(feed_pages, sites.html, "items", missing_is_empty=True)


def json_feed(feed_pages: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    return feed_item_variants(feed_pages, sites.json, "auctions", missing_is_empty=False, as_written="id")


def candidates_html(feed_pages: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """HTML-site feed items to candidates (id and canonical URL from the link)."""
    return _html_candidates(html_feed(feed_pages, sites), sites).select(*CANDIDATE_COLUMNS)


def candidates_json(feed_pages: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """JSON-site feed auctions to candidates (id as written, end date as written)."""
    return _json_candidates(json_feed(feed_pages, sites), sites).select(*CANDIDATE_COLUMNS)


def feed_rows(feed_pages: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Both sites' feed rows: candidate items plus one row per empty or error page.

    Columns: source_site, run_id, scrape_date, fetched_at, page, pos,
    source_listing_id, url, title, auction_end_date, state, where state is
    'ok', 'date_missing' or 'malformed' for items and 'empty' or 'error' for pages.
    """
    parts = []
    for items, cands in (
        (html_feed(feed_pages, sites), _html_candidates),
        (json_feed(feed_pages, sites), _json_candidates),
    ):
        c = cands(items, sites)
        pages = items.where(F.col("state") != "item").select(
            "source_site", "run_id", "scrape_date", "fetched_at", "page", "pos",
            F.lit(None).cast("string").alias("source_listing_id"),
            F.lit(None).cast("string").alias("url"),
            F.lit(None).cast("string").alias("title"),
            F.lit(None).cast("date").alias("auction_end_date"),
            "state",
        )
        parts.append(c.unionByName(pages))
    return parts[0].unionByName(parts[1])


def apply_cutoff(rows: DataFrame, max_candidates: Optional[int] = None) -> DataFrame:
    """Take-while stop rules per run, as two-level prefix sums.

    Within a page (a few dozen items) a window orders items by pos; across
    pages a window over one small row per page orders pages. No run is ever
    gathered into a single task item by item, so a huge run cannot overload one.

    Adds: reached, outcome, ordinal (1-based position of the item in its run).
    """
    page_key = ["source_site", "run_id", "page"]
    item = F.col("state").isin("ok", "date_missing", "malformed")
    counts = F.col("state").isin("ok", "date_missing")
    too_old = (F.col("state") == "ok") & (F.col("auction_end_date") < F.col("scrape_date"))
    flagged = rows.select(
        "*",
        item.alias("_item"),
        counts.cast("int").alias("_nm"),
        F.coalesce(too_old, F.lit(False)).cast("int").alias("_old"),
    )
    in_page = Window.partitionBy(*page_key).orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = flagged.select(
        "*",
        F.coalesce(F.sum("_nm").over(in_page), F.lit(0)).alias("_nm_in"),
        F.coalesce(F.sum("_old").over(in_page), F.lit(0)).alias("_old_in"),
    )
    pages = flagged.groupBy(*page_key).agg(
        F.max((~F.col("_item")).cast("int")).alias("_bad"),
        F.sum("_nm").alias("_nm_p"),
        F.sum("_old").alias("_old_p"),
        F.sum(F.col("_item").cast("int")).alias("_n_p"),
    )
    before = Window.partitionBy(*RUN).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.select(
        *page_key,
        "_bad",
        F.coalesce(F.max("_bad").over(before), F.lit(0)).alias("_bad_before"),
        F.coalesce(F.sum("_nm_p").over(before), F.lit(0)).alias("_nm_before"),
        F.coalesce(F.sum("_old_p").over(before), F.lit(0)).alias("_old_before"),
        F.coalesce(F.sum("_n_p").over(before), F.lit(0)).alias("_n_before"),
    )
    j = flagged.join(pages, page_key)
    reached = (
        F.col("_item")
        & (F.col("_bad") == 0)
        & (F.col("_bad_before") == 0)
        & ((F.col("_old_before") + F.col("_old_in")) == 0)
    )
    if max_candidates is not None:
        reached = reached & ((F.col("_nm_before") + F.col("_nm_in")) < F.lit(int(max_candidates)))
    outcome = (
        F.when(~reached, F.lit(None).cast("string"))
        .when(F.col("state") == "malformed", F.lit("malformed"))
        .when(F.col("state") == "date_missing", F.lit("date_missing"))
        .when(F.col("_old") == 1, F.lit("too_old"))
        .otherwise(F.lit("save"))
    )
    out = j.where(F.col("_item")).select(
        *[c for c in rows.columns],
        reached.alias("reached"),
        outcome.alias("outcome"),
        (F.col("_n_before") + F.col("pos")).cast("long").alias("ordinal"),
    )
    return out


def feed_cutoff(
    feed_pages: DataFrame, max_candidates: Optional[int] = None, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Classify every feed item of every run: reached or not, and how it counts."""
    out = apply_cutoff(feed_rows(feed_pages, sites), max_candidates)
    return out.select(
        "source_site", "run_id", "page", "pos", "source_listing_id", "reached", "outcome"
    )


def latest_per_key_from(cut: DataFrame) -> DataFrame:
    """Collapse 'save' items per (key, run): last values win, first occurrence kept.

    A grouped max/min of structs aggregates partially on the map side, so a
    key repeated many times in one run is combined before the shuffle.
    """
    saves = cut.where(F.col("outcome") == "save")
    g = saves.groupBy(*KEY, "run_id").agg(
        F.max(F.struct("page", "pos", "url", "title", "auction_end_date")).alias("last"),
        F.min(F.struct("page", "pos", "ordinal")).alias("first"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    return g.select(
        *KEY,
        "run_id",
        F.col("last.url").alias("url"),
        F.col("last.title").alias("title"),
        F.col("last.auction_end_date").alias("auction_end_date"),
        F.col("first.page").alias("first_page"),
        F.col("first.pos").alias("first_pos"),
        "occurrences",
        F.col("first.ordinal").alias("first_ordinal"),
    )


def latest_per_key(
    feed_pages: DataFrame, max_candidates: Optional[int] = None, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Per run, one row per key among saved items (last values, first position)."""
    out = latest_per_key_from(apply_cutoff(feed_rows(feed_pages, sites), max_candidates))
    return out.drop("first_ordinal")


# ---------------------------------------------------------------- merge

DISCOVERED_COLUMNS = [
    "id", "source_site", "source_listing_id", "url", "title", "auction_end_date",
    "eligible", "eligibility_reason", "discovered_at", "last_seen_at", "ingested_at",
]


def max_id(df: DataFrame) -> int:
    """Largest id of a table (0 when empty): a single scalar aggregate."""
    row = df.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def merge_discovered(
    state: DataFrame, batch: DataFrame, now: Column, base_id: Optional[int] = None
) -> DataFrame:
    """Merge deduplicated candidates into the discovered-listings state.

    ``batch`` has one row per key with url, title, auction_end_date, an
    ``order`` column (distinct, rising with arrival) and optionally
    ``seen_at``/``first_seen_at`` (times of the last and first saving run;
    default ``now``). Matched keys take url, title and end date from the batch
    (nulls included) and last_seen_at; id, discovered_at, verdict and
    ingested_at are kept. New keys are inserted pending with id
    ``base_id + order``, where ``base_id`` defaults to the state's largest id.
    """
    if base_id is None:
        base_id = max_id(state)
    cols = set(batch.columns)
    seen = F.col("b.seen_at") if "seen_at" in cols else now
    first_seen = F.col("b.first_seen_at") if "first_seen_at" in cols else now
    s = state.alias("s")
    b = batch.alias("b")
    j = s.join(b, [F.col(f"s.{k}") == F.col(f"b.{k}") for k in KEY], "full_outer")
    in_s = F.col("s.id").isNotNull()
    in_b = F.col("b.source_listing_id").isNotNull()

    def pick(name: str) -> Column:
        return F.when(in_b, F.col(f"b.{name}")).otherwise(F.col(f"s.{name}"))

    return j.select(
        F.when(in_s, F.col("s.id")).otherwise(F.lit(base_id) + F.col("b.order")).cast("long").alias("id"),
        F.coalesce(F.col("s.source_site"), F.col("b.source_site")).alias("source_site"),
        F.coalesce(F.col("s.source_listing_id"), F.col("b.source_listing_id")).alias("source_listing_id"),
        pick("url").alias("url"),
        pick("title").alias("title"),
        pick("auction_end_date").alias("auction_end_date"),
        F.col("s.eligible").alias("eligible"),
        F.col("s.eligibility_reason").alias("eligibility_reason"),
        F.when(in_s, F.col("s.discovered_at")).otherwise(first_seen).cast("timestamp").alias("discovered_at"),
        F.when(in_b, seen).otherwise(F.col("s.last_seen_at")).cast("timestamp").alias("last_seen_at"),
        F.col("s.ingested_at").alias("ingested_at"),
    )


def upsert_discovered(
    state: DataFrame, batch: DataFrame, now, base_id: Optional[int] = None
) -> DataFrame:
    """Merge one run's ``latest_per_key`` rows (with ``first_ordinal``) into the state."""
    b = batch.select(
        *KEY, "url", "title", "auction_end_date", F.col("first_ordinal").alias("order")
    )
    return merge_discovered(state, b, _ts(now), base_id)


def _ts(now) -> Column:
    if isinstance(now, Column):
        return now.cast("timestamp")
    return F.lit(now).cast("timestamp")


# ---------------------------------------------------------------- runs

def run_order(feed_pages: DataFrame, cut: DataFrame) -> DataFrame:
    """Each run's first landing time, its place in arrival order and the items before it.

    One row per run: ``source_site, run_id, run_started_at, run_seq, items_before``. Runs
    arrive by (first fetched_at, run_id); ``cut`` has their classified items.
    """
    runs = feed_pages.groupBy(*RUN).agg(F.min("fetched_at").alias("run_started_at"))
    sizes = cut.groupBy(*RUN).agg(F.max("ordinal").alias("_items"))
    order = [F.col(name) for name in ("run_started_at", "run_id", "source_site")]
    totals = {"run_seq": F.lit(1), "items_before": F.coalesce("_items", F.lit(0))}
    return totals_before(runs.join(sizes, RUN, "left"), order, totals).drop("_items")


def discovery_counts(cut: DataFrame, snapshot: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Run summary counters of classified items against a discovered snapshot."""
    reached = cut.where(F.col("reached"))
    per_run = reached.groupBy(*RUN).agg(
        F.count_if(F.col("outcome").isin("date_missing", "too_old", "save")).alias("candidates_inspected"),
        F.count_if(F.col("outcome").isin("malformed", "date_missing")).alias("failed"),
        F.count_if(F.col("outcome") == "save").alias("_saves"),
    )
    keys = reached.where(F.col("outcome") == "save").select(*RUN, *KEY).distinct()
    known = snapshot.select(*KEY).distinct().withColumn("_known", F.lit(True))
    new_keys = (
        keys.join(known, KEY, "left")
        .where(F.col("_known").isNull())
        .groupBy(*RUN)
        .agg(F.count(F.lit(1)).alias("newly_discovered"))
    )
    all_runs = feed_pages.select(*RUN).distinct()
    out = all_runs.join(per_run, RUN, "left").join(new_keys, RUN, "left")
    z = F.lit(0).cast("long")
    return out.select(
        *RUN,
        F.coalesce("candidates_inspected", z).alias("candidates_inspected"),
        F.coalesce("newly_discovered", z).alias("newly_discovered"),
        (F.coalesce("_saves", z) - F.coalesce("newly_discovered", z)).alias("already_discovered_or_updated"),
        F.coalesce("failed", z).alias("failed"),
    )


def discovery_summary(
    feed_pages: DataFrame,
    discovered: DataFrame,
    max_candidates: Optional[int] = None,
    sites: Sites = DEFAULT_SITES,
) -> DataFrame:
    """One summary row per (site, run): inspected, new, known or updated, failed."""
    cut = materialize(apply_cutoff(feed_rows(feed_pages, sites), max_candidates))
    return discovery_counts(cut, discovered, feed_pages)


def assign_ids(
    discovered: DataFrame, feed_pages: DataFrame, sites: Sites = DEFAULT_SITES
) -> DataFrame:
    """Ids for every key of the state or among the 'ok' candidates of all runs.

    Existing keys keep theirs; each new key gets ``max(id) + arrival ordinal``
    where the ordinal is the position of its first 'ok' item over all runs
    ordered by (run's first fetched_at, run_id, page, pos). Run offsets come
    from a prefix sum over the run table, item ordinals from the per-run
    prefix sums, so no global sort of items is needed.
    """
    cut = materialize(apply_cutoff(feed_rows(feed_pages, sites), None))
    ok = cut.where(F.col("state") == "ok")
    runs = run_order(feed_pages, cut).select(*RUN, "items_before")
    firsts = (
        ok.join(runs, RUN)
        .groupBy(*KEY)
        .agg(F.min(F.col("items_before") + F.col("ordinal")).alias("_arrival"))
    )
    base = max_id(discovered)
    existing = discovered.select(*KEY, "id").withColumn("_old", F.lit(True))
    j = firsts.join(existing, KEY, "full_outer")
    return j.select(
        *KEY,
        F.when(F.col("_old"), F.col("id")).otherwise(F.lit(base) + F.col("_arrival")).cast("long").alias("id"),
        F.col("_old").isNull().alias("is_new"),
    )
