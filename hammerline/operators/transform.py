"""Transform stored documents into the fifteen listing fields, then validate.

The HTML site's pages go through one Arrow-batched parse (the page struct);
every rule after that, and everything for the JSON site, is a Spark
expression. Each step yields a value and an error column; a row's error is
the first non-null step error, in the rule order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.config import DEFAULT_SITES, Sites
from hammerline.functions import json_rules as J
from hammerline.functions import page_rules as P
from hammerline.functions.html_page import page_fields_column
from hammerline.functions.models import MODEL_RULES, model_family
from hammerline.functions.text import is_json_object, parse_one_json
from hammerline.schemas import KEY

TRANSFORM_COLUMNS = [
    "source_site", "source_listing_id", "url", "make", "model_raw", "model_normalized",
    "year", "mileage", "tmu", "vin", "sale_price", "sold", "auction_end_date",
    "transmission", "listing_details_raw", "error",
]

FIELDS = TRANSFORM_COLUMNS[2:-1]


def parse_pages(df: DataFrame, html_col: str = "raw_html") -> DataFrame:
    """Add the parsed page struct ``pg`` and drop the HTML text.

    The parse is projected once, before any filter, so the Python stage runs
    exactly once per row.
    """
    others = [c for c in df.columns if c != html_col]
    return df.select(*others, page_fields_column(F.col(html_col)).alias("pg"))


def html_fields(parsed: DataFrame, zone: str = "UTC", rules=MODEL_RULES) -> DataFrame:
    """All intermediate fields and step errors of HTML pages (one column each)."""
    pg = F.col("pg")
    d = parsed.select("*", P.product(pg).alias("_product"), P.details(pg).alias("details"))
    makes = P.group_values(pg, "Make")
    models = P.group_values(pg, "Model")
    d = d.select(
        "*",
        F.to_json("_product").alias("product"),
        P.listing_year(F.col("source_listing_id")).alias("year"),
        F.get(makes, 0).alias("make"),
        F.get(models, 0).alias("model_raw"),
        P.group_values(pg, "Category").alias("categories"),
        P.mileage_line(F.col("details")).alias("mileage_line"),
        P.vin_line(F.col("details")).alias("vin_line"),
        P.gear_line(F.col("details")).alias("gear_line"),
        pg.getField("country").alias("country"),
        pg.getField("result_text").alias("result_text"),
    )
    mileage, tmu, mileage_err = P.mileage_parts(F.col("mileage_line"))
    price, price_err = P.sale_price_parts(F.col("_product"), pg.getField("winning_bid_row"))
    sold, withdrawn, sold_err = P.sold_parts(F.col("result_text"))
    day, day_err = P.end_date_parts(pg, zone)
    gear, gear_err = P.transmission_parts(F.col("gear_line"))
    d = d.select(
        "*",
        mileage.alias("mileage"),
        tmu.alias("tmu"),
        mileage_err.alias("mileage_error"),
        P.vin_of(F.col("vin_line")).alias("vin"),
        price.alias("sale_price"),
        price_err.alias("price_error"),
        sold.alias("sold"),
        withdrawn.alias("withdrawn"),
        sold_err.alias("sold_error"),
        day.alias("auction_end_date"),
        day_err.alias("date_error"),
        gear.alias("transmission"),
        gear_err.alias("gear_error"),
        model_family(F.get(makes, 0), F.get(models, 0), rules).alias("model_normalized"),
    )
    return d


def _html_error():
    c = F.col
    return F.coalesce(
        F.when(c("_product").isNull(), F.lit(P.ERR_PRODUCT)),
        F.when(c("details").isNull(), F.lit(P.ERR_DETAILS)),
        F.when(c("year").isNull(), F.lit(P.ERR_YEAR)),
        F.when(c("make").isNull(), F.lit(P.ERR_MAKE)),
        c("mileage_error"),
        F.when(c("vin").isNull(), F.lit(P.ERR_VIN)),
        c("price_error"),
        c("sold_error"),
        c("date_error"),
        c("gear_error"),
    )


def transform_html_fields(
    raw_html: DataFrame, sites: Sites = DEFAULT_SITES, zone: str = "UTC", rules=MODEL_RULES
) -> DataFrame:
    """Stored HTML rows to listing fields + error, keeping other input columns."""
    extra = [c for c in raw_html.columns if c not in ("raw_html", "url")]
    d = html_fields(parse_pages(raw_html.select(*extra, "raw_html")), zone, rules)
    d = d.withColumn("error", _html_error())
    ok = F.col("error").isNull()
    values = {
        "url": F.concat(F.lit(sites.html_listing_prefix()), F.col("source_listing_id"), F.lit("/")),
        "make": F.col("make"),
        "model_raw": F.col("model_raw"),
        "model_normalized": F.col("model_normalized"),
        "year": F.col("year").cast("int"),
        "mileage": F.col("mileage").cast("bigint"),
        "tmu": F.col("tmu"),
        "vin": F.col("vin"),
        "sale_price": F.col("sale_price").cast("bigint"),
        "sold": F.col("sold"),
        "auction_end_date": F.col("auction_end_date"),
        "transmission": F.col("transmission"),
        "listing_details_raw": F.to_json(F.col("details")),
    }
    keep = [c for c in extra if c not in KEY]
    return d.select(
        *KEY, *[F.when(ok, v).alias(k) for k, v in values.items()], "error", *keep
    )


def transform_html(raw_html: DataFrame, sites: Sites = DEFAULT_SITES, zone: str = "UTC") -> DataFrame:
    """Every stored HTML page to the fifteen listing fields, or its first error."""
    return transform_html_fields(raw_html, sites, zone).select(*TRANSFORM_COLUMNS)


# ---------------------------------------------------------------- JSON site

def parse_documents(df: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """Add ``doc`` (the parsed variant) and ``doc_error`` for unreadable bodies."""
    others = [c for c in df.columns if c != json_col]
    d = df.select(*others, parse_one_json(F.col(json_col)).alias("doc"))
    return d.withColumn(
        "doc_error",
        F.when(F.col("doc").isNull(), F.lit("invalid json")).when(
            ~is_json_object(F.col("doc")), F.lit("not an object")
        ),
    )


def json_fields(docs: DataFrame, rules=MODEL_RULES) -> DataFrame:
    """All intermediate fields and step errors of JSON documents."""
    d = J.extract(docs)
    model, model_err = J.string_field("model")
    make, make_err = J.string_field("make")
    vin, vin_err = J.string_field("vin")
    year, year_err = J.year_field()
    mileage, tmu, mileage_err = J.mileage_parts()
    price, price_err = J.sale_price_parts()
    sold, sold_err = J.sold_parts()
    day, day_err = J.end_date_parts()
    gear, gear_err = J.transmission_parts()
    details, details_err = J.details_parts()
    d = d.select(
        "*",
        model.alias("model_raw"), model_err.alias("model_error"),
        make.alias("make"), make_err.alias("make_error"),
        vin.alias("vin"), vin_err.alias("vin_error"),
        year.alias("year"), year_err.alias("year_error"),
        mileage.alias("mileage"), tmu.alias("tmu"), mileage_err.alias("mileage_error"),
        price.alias("sale_price"), price_err.alias("price_error"),
        sold.alias("sold"), sold_err.alias("sold_error"),
        day.alias("auction_end_date"), day_err.alias("date_error"),
        gear.alias("transmission"), gear_err.alias("gear_error"),
        details.alias("details"), details_err.alias("details_error"),
    )
    return d.withColumn("model_normalized", model_family(F.col("make"), F.col("model_raw"), rules))


def _json_error():
    c = F.col
    return F.coalesce(
        c("doc_error"),
        F.when(c("_listing").isNull(), F.lit("missing key: listing")),
        c("model_error"),
        c("mileage_error"),
        c("make_error"),
        c("year_error"),
        c("vin_error"),
        c("price_error"),
        c("sold_error"),
        c("date_error"),
        c("gear_error"),
        c("details_error"),
    )


def transform_json_fields(raw_json: DataFrame, sites: Sites = DEFAULT_SITES, rules=MODEL_RULES) -> DataFrame:
    extra = [c for c in raw_json.columns if c not in ("raw_json", "url")]
    d = json_fields(parse_documents(raw_json.select(*extra, "raw_json")), rules)
    d = d.withColumn("error", _json_error())
    ok = F.col("error").isNull()
    values = {
        "url": F.concat(F.lit(sites.json_listing_prefix()), F.col("source_listing_id")),
        "make": F.col("make"),
        "model_raw": F.col("model_raw"),
        "model_normalized": F.col("model_normalized"),
        "year": F.col("year").cast("bigint"),
        "mileage": F.col("mileage").cast("bigint"),
        "tmu": F.col("tmu"),
        "vin": F.col("vin"),
        "sale_price": F.col("sale_price").cast("bigint"),
        "sold": F.col("sold"),
        "auction_end_date": F.col("auction_end_date"),
        "transmission": F.col("transmission"),
        "listing_details_raw": F.col("details"),
    }
    keep = [c for c in extra if c not in KEY]
    return d.select(*KEY, *[F.when(ok, v).alias(k) for k, v in values.items()], "error", *keep)


def transform_json(raw_json: DataFrame, sites: Sites = DEFAULT_SITES) -> DataFrame:
    """Every stored JSON document to the fifteen listing fields, or its first error."""
    return transform_json_fields(raw_json, sites).select(*TRANSFORM_COLUMNS)


# ---------------------------------------------------------------- validation

INT_MAX = 2147483647

VIOLATION_RULES = (
    ("make null", lambda c: c("make").isNull()),
    ("year null", lambda c: c("year").isNull()),
    ("year range", lambda c: ~c("year").between(1886, 2100)),
    ("mileage range", lambda c: c("mileage").isNotNull() & ((c("mileage") < 0) | (c("mileage") > INT_MAX))),
    ("sale_price null", lambda c: c("sale_price").isNull()),
    ("sale_price range", lambda c: (c("sale_price") < 0) | (c("sale_price") > INT_MAX)),
    ("sold null", lambda c: c("sold").isNull()),
    ("auction_end_date null", lambda c: c("auction_end_date").isNull()),
    ("transmission value", lambda c: c("transmission").isNotNull() & ~c("transmission").isin("manual", "automatic")),
)


def with_violations(transformed: DataFrame) -> DataFrame:
    """Add ``violations`` (every broken table rule, in order) and ``valid``."""
    c = F.col
    checks = [F.when(F.coalesce(rule(c), F.lit(False)), F.lit(name)) for name, rule in VIOLATION_RULES]
    d = transformed.withColumn("violations", F.array_compact(F.array(*checks)))
    return d.withColumn("valid", F.size("violations") == 0)


def validate_listings(transformed: DataFrame) -> DataFrame:
    """Table-rule check of transformed rows without a transform error."""
    ok = transformed.where(F.col("error").isNull())
    return with_violations(ok).select(*KEY, "valid", "violations")


def conform_listing(df: DataFrame, extra=()) -> DataFrame:
    """Valid transformed rows in listings shape: 32-bit integers, tmu defaulted."""
    return df.select(
        *KEY,
        "url", "make", "model_raw", "model_normalized",
        F.col("year").try_cast("int").alias("year"),
        F.col("mileage").try_cast("int").alias("mileage"),
        F.coalesce(F.col("tmu"), F.lit(False)).alias("tmu"),
        "vin",
        F.col("sale_price").try_cast("int").alias("sale_price"),
        "sold", "auction_end_date", "transmission", "listing_details_raw",
        *extra,
    )


def unified_listings(
    raw_html: DataFrame, raw_json: DataFrame, sites: Sites = DEFAULT_SITES, materialize=None
) -> DataFrame:
    """Both sites' valid normalised listings in one listings-shaped table.

    ``materialize`` (e.g. a checkpoint) is applied to the transformed rows
    before filtering, so the rule expressions are evaluated once instead of
    being inlined into the filter conditions.
    """
    both = transform_html(raw_html, sites).unionByName(
        transform_json(raw_json, sites)
    )
    if materialize is not None:
        both = materialize(both)
    valid = with_violations(both.where(F.col("error").isNull())).where(F.col("valid"))
    return conform_listing(valid)
