"""Eligibility screening: ordered rules give (eligible, first reason)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.functions import page_rules as P
from hammerline.functions.json_rules import get
from hammerline.functions.text import (
    fold,
    is_json_bool,
    is_json_number,
    is_json_object,
    is_json_string,
    json_str,
    parse_one_json,
    signed_digits,
    whole_number,
)
from hammerline.operators.transform import parse_pages
from hammerline.schemas import KEY

MIN_YEAR = 1946
ALLOWED_COUNTRY = "USA"

# Category values that make an HTML-site listing ineligible (folded form).
EXCLUDED_CATEGORIES = (
    "aircraft",
    "all-terrain vehicles",
    "boats",
    "charity & non-profit",
    "go-karts",
    "hot rods",
    "military vehicles",
    "minibikes & scooters",
    "motorcycles",
    "parts",
    "projects",
    "race cars",
    "rvs & campers",
    "service vehicles",
    "side-by-sides",
    "tractors",
    "trains",
    "wheels",
)
# JSON-site models and makes that make a listing ineligible (folded form).
EXCLUDED_MODELS = ("kart", "replica", "golf cart", "custom")
EXCLUDED_MAKES = ("military vehicle", "other")


def _verdict(reason: Column) -> list[Column]:
    return [reason.isNull().alias("eligible"), reason.alias("reason")]


def html_reason(pg: Column, listing_id: Column, excluded=EXCLUDED_CATEGORIES) -> Column:
    """First rule that fires for an HTML page, else NULL."""
    year = P.listing_year(listing_id)
    country = pg.getField("country")
    result = pg.getField("result_text")
    categories = P.group_values(pg, "Category")
    bad = F.get(F.filter(categories, lambda c: fold(c).isin(*excluded)), 0)
    return (
        F.when(year.isNull(), F.lit("listing ID year missing"))
        .when(year < MIN_YEAR, F.lit(f"year before {MIN_YEAR}"))
        .when(F.coalesce(country != F.lit(ALLOWED_COUNTRY), F.lit(True)), F.lit("listing outside US"))
        .when(F.coalesce(F.lower(result).contains("withdrawn"), F.lit(False)), F.lit("listing withdrawn"))
        .when(bad.isNotNull(), F.concat(F.lit("excluded category: "), bad))
    )


def screen_html(docs: DataFrame, doc_col: str = "document") -> DataFrame:
    """Judge HTML pages; keeps the input columns other than the page text."""
    parsed = parse_pages(docs.withColumn("_page_html", F.col(doc_col)), "_page_html")
    others = [c for c in parsed.columns if c != "pg"]
    return parsed.select(*others, *_verdict(html_reason(F.col("pg"), F.col("source_listing_id"))))


def _fold_json(v: Column) -> Column:
    return F.coalesce(fold(json_str(v)), F.lit(""))


def json_reason(doc: Column) -> Column:
    """First rule that fires for a JSON document, else NULL."""
    raw_listing = get(doc, '$["listing"]')
    listing = F.when(is_json_object(raw_listing), raw_listing)
    not_car = get(listing, '$["is_not_car"]')
    model = get(listing, '$["model"]')
    make = get(listing, '$["make"]')
    status = get(doc, '$["status"]')
    y = get(listing, '$["year"]')
    year = (
        F.when(is_json_bool(y), F.when(F.to_json(y) == "true", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when(is_json_number(y), whole_number(y))
        .when(is_json_string(y), signed_digits(json_str(y)))
    )
    return (
        F.when(F.coalesce(F.to_json(not_car) == "true", F.lit(False)), F.lit("listing marked not car"))
        .when(_fold_json(model).isin(*EXCLUDED_MODELS), F.concat(F.lit("excluded model: "), json_str(model)))
        .when(_fold_json(make).isin(*EXCLUDED_MAKES), F.concat(F.lit("excluded make: "), json_str(make)))
        .when(_fold_json(status) == "canceled", F.lit("listing canceled"))
        .when(year.isNull(), F.lit("listing year missing"))
        .when(year < MIN_YEAR, F.lit(f"year before {MIN_YEAR}"))
    )


def screen_json(docs: DataFrame, doc_col: str = "document") -> DataFrame:
    """Judge JSON documents; keeps the input columns."""
    d = docs.withColumn("_doc", parse_one_json(F.col(doc_col)))
    d = d.withColumn("_reason", json_reason(F.col("_doc")))
    return d.select(*docs.columns, *_verdict(F.col("_reason")))


def screen(docs: DataFrame, sites: Sites = DEFAULT_SITES, doc_col: str = "document") -> DataFrame:
    """Judge both sites' documents (rows of other sites are dropped)."""
    h = screen_html(docs.where(F.col("source_site") == sites.html), doc_col)
    j = screen_json(docs.where(F.col("source_site") == sites.json), doc_col)
    return h.unionByName(j)


def eligibility_html(latest: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Verdict per HTML-site key on its latest usable page."""
    h = latest.where(F.col("source_site") == sites.html)
    return screen_html(h).select(*KEY, "eligible", "reason")


def eligibility_json(latest: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Verdict per JSON-site key on its latest usable document."""
    j = latest.where(F.col("source_site") == sites.json)
    return screen_json(j).select(*KEY, "eligible", "reason")
