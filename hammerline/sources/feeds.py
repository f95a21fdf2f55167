"""Landed feed pages to ordered feed items (one row per list element)."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.functions.text import is_json_array, is_json_null, numbers_as_text, parse_one_json

PAGE_KEY = ["source_site", "run_id", "page"]


def latest_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per (site, run, page): exact duplicates once, else the latest fetch.

    Ties on ``fetched_at`` go to the greater body. A grouped ``max`` of a struct
    aggregates partially before the shuffle, so repeated landings of one page
    never pile up in one task.
    """
    return (
        feed_pages.groupBy(*PAGE_KEY)
        .agg(F.max(F.struct("fetched_at", "body", "scrape_date")).alias("w"))
        .select(*PAGE_KEY, "w.scrape_date", "w.fetched_at", "w.body")
    )


def feed_item_variants(
    feed_pages: DataFrame, source_site: str, list_key: str, missing_is_empty: bool, as_written: Optional[str] = None
) -> DataFrame:
    """Explode one site's feed pages into items, keeping each element as a variant.

    Columns: source_site, run_id, scrape_date, page, fetched_at, pos, elem, state.
    ``state`` is 'item' for each element, 'empty' for a page without elements
    and 'error' for an unreadable page (one row each, null pos). Numbers under
    the key ``as_written`` become strings that keep their form.
    """
    pages = latest_pages(feed_pages.where(F.col("source_site") == source_site))
    doc = parse_one_json(F.col("body") if as_written is None else numbers_as_text(F.col("body"), as_written))
    is_object = F.coalesce(F.col("body").rlike(r"^[ \t\n\r]*\{"), F.lit(False)) & doc.isNotNull()
    lst = F.try_variant_get(doc, f"$.{list_key}", "variant")  # SQL NULL when absent
    elems = F.try_variant_get(lst, "$", "array<variant>")
    absent_or_null = lst.isNull() | is_json_null(lst)
    state = (
        F.when(~is_object, F.lit("error"))
        .when(absent_or_null, F.lit("empty" if missing_is_empty else "error"))
        .when(~is_json_array(lst), F.lit("error"))
        .when(F.size(elems) == 0, F.lit("empty"))
        .otherwise(F.lit("item"))
    )
    staged = pages.select(
        "source_site", "run_id", "scrape_date", "page", "fetched_at",
        state.alias("state"),
        elems.alias("elems"),
    )
    exploded = staged.select(
        "source_site", "run_id", "scrape_date", "page", "fetched_at", "state",
        F.posexplode_outer(F.when(F.col("state") == "item", F.col("elems"))).alias("p0", "elem"),
    )
    return exploded.select(
        "source_site", "run_id", "scrape_date", "page", "fetched_at",
        F.when(F.col("state") == "item", (F.col("p0") + 1).cast("int")).alias("pos"),
        "elem",
        "state",
    )


def _items(feed_pages: DataFrame, site: str, key: str, missing_is_empty: bool) -> DataFrame:
    v = feed_item_variants(feed_pages, site, key, missing_is_empty)
    return v.select(
        "source_site", "run_id", "scrape_date", "page", "pos",
        F.when(F.col("state") == "item", F.to_json("elem")).alias("item"),
        "state",
    )


def feed_items_html(feed_pages: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """HTML-site feed: elements of ``items``; a missing or null list is an empty page."""
    return _items(feed_pages, sites.html, "items", missing_is_empty=True)


def feed_items_json(feed_pages: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """JSON-site feed: elements of ``auctions``; a missing or null list is an error."""
    return _items(feed_pages, sites.json, "auctions", missing_is_empty=False)
