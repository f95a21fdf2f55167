"""Field rules over a JSON-site listing document held as a variant.

A key that is absent reads as SQL NULL and an explicit JSON null as a variant
null, so "missing key" and "null value" stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerline.functions.text import (
    is_json_integer,
    is_json_null,
    is_json_number,
    is_json_string,
    iso_written_date,
    json_str,
    python_text,
    whole_number,
)

MILES_J = r"(?Ud)(\d{1,3}(?:,\d{3})*|\d+)(k)?\s+miles?\b"

# Status codes of the JSON site and whether they mean the car sold.
SOLD_STATUSES = {"sold": True, "sold_after": True, "reserve_not_met": False, "canceled": False}
# Transmission codes of the JSON site.
TRANSMISSION_CODES = {1: "automatic", 2: "manual"}
# Descriptive keys kept as a listing's details, in order.
DETAIL_KEYS = (
    "engine",
    "transmission_details",
    "exterior_color",
    "interior_color",
    "title_status",
    "highlighted_points",
    "sections",
)


def get(v: Column, path: str) -> Column:
    """Variant at a JSON path; SQL NULL when any step is absent."""
    return F.try_variant_get(v, path, "variant")


def key_path(name: str) -> str:
    return "$" + "".join(f'["{p}"]' for p in name.split("."))


def missing(v: Column, name: str) -> Column:
    """Error 'missing key: {name}' when the value is absent."""
    return F.when(v.isNull(), F.lit(f"missing key: {name}"))


def extract(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Pull every variant field the rules read into its own column.

    Staging the lookups keeps each rule's expression small, so the projection
    compiles into generated code instead of falling back to interpretation.
    """
    doc = F.col(doc_col)
    d = docs.select(
        "*",
        get(doc, '$["listing"]').alias("_listing"),
        get(doc, '$["stats"]').alias("_stats"),
        get(doc, '$["status"]').alias("_status"),
    )
    L, S = F.col("_listing"), F.col("_stats")
    listing_keys = ["model", "make", "vin", "year", "mileage", "mileage_text", "transmission", *DETAIL_KEYS]
    d = d.select(
        "*",
        *[get(L, f'$["{k}"]').alias(f"_l_{k}") for k in listing_keys],
        get(S, '$["sale_amount"]').alias("_s_sale_amount"),
        get(S, '$["current_bid"]').alias("_s_current_bid"),
        get(S, '$["auction_end"]').alias("_s_auction_end"),
    )
    return d.select("*", get(F.col("_s_current_bid"), '$["amount"]').alias("_s_bid_amount"))


def _c(name: str) -> Column:
    return F.col(name)


def end_date_parts():
    v = _c("_s_auction_end")
    day = iso_written_date(json_str(v), allow_space=True)
    error = F.coalesce(
        missing(v, "stats.auction_end"),
        F.when(day.isNull(), F.lit("Could not parse auction end date")),
    )
    return day, error


def mileage_parts():
    m, t = _c("_l_mileage"), _c("_l_mileage_text")
    m_null = is_json_null(m)
    t_null = is_json_null(t)
    text = F.lower(json_str(t))
    found = text.rlike(MILES_J)
    digits = F.regexp_replace(F.regexp_extract(text, MILES_J, 1), ",", "").try_cast("bigint")
    parsed = F.when(
        found,
        F.when(F.regexp_extract(text, MILES_J, 2) == "k", F.try_multiply(digits, F.lit(1000))).otherwise(digits),
    )
    error = F.coalesce(
        missing(m, "listing.mileage"),
        missing(t, "listing.mileage_text"),
        F.when(~m_null & ~is_json_integer(m), F.lit("invalid mileage")),
        F.when(m_null & ~t_null & ~is_json_string(t), F.lit("invalid mileage_text")),
    )
    mileage = F.when(~m_null, F.try_variant_get(m, "$", "bigint")).when(~t_null, parsed)
    tmu = F.when(~m_null, F.lit(False)).when(t_null, F.lit(False)).otherwise(F.lit(True))
    ok = error.isNull()
    return F.when(ok, mileage), F.when(ok, tmu), error


def sale_price_parts():
    stats, amount, bid, bid_amount = _c("_stats"), _c("_s_sale_amount"), _c("_s_current_bid"), _c("_s_bid_amount")
    use_amount = amount.isNotNull() & ~is_json_null(amount)
    bid_ok = bid.isNotNull() & ~is_json_null(bid) & bid_amount.isNotNull()
    chosen = F.when(use_amount, amount).otherwise(bid_amount)
    error = F.coalesce(
        missing(stats, "stats"),
        F.when(~use_amount & ~bid_ok, F.lit("Could not parse sale price")),
        F.when(~is_json_null(chosen) & ~is_json_number(chosen), F.lit("invalid sale price")),
    )
    value = F.when(error.isNull() & ~is_json_null(chosen), whole_number(chosen))
    return value, error


def sold_parts():
    s = _c("_status")
    code = json_str(s)
    sold = None
    for status, flag in SOLD_STATUSES.items():
        cond = code == F.lit(status)
        sold = F.when(cond, F.lit(flag)) if sold is None else sold.when(cond, F.lit(flag))
    error = F.coalesce(
        missing(s, "status"),
        F.when(sold.isNull(), F.concat(F.lit("Could not parse sold status: "), python_text(s))),
    )
    return F.when(error.isNull(), sold), error


def transmission_parts():
    c = _c("_l_transmission")
    num = F.when(is_json_number(c), F.try_variant_get(c, "$", "double"))
    value = None
    for code, label in TRANSMISSION_CODES.items():
        cond = num == F.lit(float(code))
        value = F.when(cond, F.lit(label)) if value is None else value.when(cond, F.lit(label))
    error = F.coalesce(
        missing(c, "listing.transmission"),
        F.when(value.isNull(), F.concat(F.lit("Could not normalize transmission: "), python_text(c))),
    )
    return F.when(error.isNull(), value), error


def details_parts():
    values = [_c(f"_l_{k}") for k in DETAIL_KEYS]
    error = F.coalesce(*[missing(v, f"listing.{k}") for k, v in zip(DETAIL_KEYS, values)])
    obj = F.to_json(F.struct(*[v.alias(k) for k, v in zip(DETAIL_KEYS, values)]))
    return F.when(error.isNull(), obj), error


def string_field(name: str):
    """A string field copied untouched: absent is an error, a non-string is invalid."""
    v = _c(f"_l_{name}")
    error = F.coalesce(
        missing(v, f"listing.{name}"),
        F.when(~is_json_null(v) & ~is_json_string(v), F.lit(f"invalid {name}")),
    )
    return json_str(v), error


def year_field():
    v = _c("_l_year")
    error = F.coalesce(
        missing(v, "listing.year"),
        F.when(~is_json_null(v) & ~is_json_integer(v), F.lit("invalid year")),
    )
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint")), error
