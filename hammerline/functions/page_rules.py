"""Field rules over the parsed page struct of an HTML listing.

Each function takes the page struct column (see ``html_page.PAGE_STRUCT``) and
returns Columns; errors are columns too, so one bad page never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hammerline.functions.text import (
    epoch_date,
    epoch_in_range,
    is_falsy,
    is_json_array,
    is_json_bool,
    is_json_number,
    is_json_object,
    is_json_string,
    parse_one_json,
    json_str,
    signed_digits,
    strip,
    text_form,
    truncated,
    whole_number,
)

# Bullet patterns of the "Listing Details" list (case-insensitive, Unicode-aware,
# and with '.' stopping only at a newline).
MILE_LINE = r"(?iUd)\bmiles?\b|\btmu\b|\bunknown\b"
VIN_LINE = r"(?iUd)^Chassis:"
GEAR_LINE = (
    r"(?iUd)\b(?:Transmission|Transaxle|Gearbox)\b"
    r"|\b(?:column|floor|console|dash)-?shift(?:ed)?\b.*\b(?:\w+-)?speed\b.*\b(?:manual|automatic)\b"
)
MILES_H = r"(?Ud)(\d{1,3}(?:,\d{3})*|\d+)(k)?\s+miles\b"
VIN = r"(?iUd)Chassis:\s*([A-HJ-NPR-Z0-9]+)"
BID = r"\$([0-9,]+)"
TITLE = r"(?Ud)(\d{4}\s+.+)"
YEAR = r"^([0-9]{4})(?:-|$)"

ERR_PRODUCT = "No valid Product JSON-LD found in listing HTML"
ERR_DETAILS = "Could not parse listing details"
ERR_YEAR = "Could not parse year from listing ID"
ERR_MAKE = "Could not find 'Make' group"
ERR_MILEAGE = "Could not parse mileage"
ERR_VIN = "Could not parse VIN"
ERR_PRICE = "Could not parse sale price"
ERR_SOLD = "Could not parse sold status"
ERR_NO_DATE = "Could not find sale date"
ERR_NO_TS = "Sale date missing data-timestamp"
ERR_BAD_TS = "Could not parse sale date"
ERR_GEAR = "Could not parse Transmission"
ERR_GEAR_EMPTY = "Could not normalize transmission"
ERR_TITLE = "Could not parse listing title"


def first_match(arr: Column, pattern: str) -> Column:
    return F.get(F.filter(arr, lambda x: x.rlike(pattern)), 0)


# ---------------------------------------------------------------- year

def listing_year(listing_id: Column) -> Column:
    """Leading four-digit year of an HTML listing id, else NULL."""
    return F.when(
        F.coalesce(listing_id.rlike(YEAR), F.lit(False)),
        F.regexp_extract(listing_id, YEAR, 1).try_cast("int"),
    )


# ---------------------------------------------------------------- JSON-LD

def _is_product(x: Column) -> Column:
    t = F.try_variant_get(x, '$["@type"]', "variant")
    return is_json_object(x) & F.coalesce(F.to_json(t) == '"Product"', F.lit(False))


def product(page: Column) -> Column:
    """First Product object (variant) among the page's JSON-LD blocks, else NULL."""
    blocks = F.transform(page.getField("json_ld"), parse_one_json)
    expanded = F.transform(
        blocks,
        lambda v: F.when(is_json_object(v), F.array(v))
        .when(is_json_array(v), F.try_variant_get(v, "$", "array<variant>"))
        .otherwise(F.array().cast("array<variant>")),
    )
    return F.get(F.filter(F.flatten(expanded), _is_product), 0)


# ---------------------------------------------------------------- groups

def group_values(page: Column, label: str) -> Column:
    groups = page.getField("groups")
    return F.transform(
        F.filter(groups, lambda g: g.getField("label") == F.lit(label)), lambda g: g.getField("value")
    )


# ---------------------------------------------------------------- details

def details(page: Column) -> Column:
    d = page.getField("details")
    return F.when(F.size(d) > 0, d)


def mileage_line(d: Column) -> Column:
    return first_match(d, MILE_LINE)


def vin_line(d: Column) -> Column:
    return first_match(d, VIN_LINE)


def gear_line(d: Column) -> Column:
    return first_match(d, GEAR_LINE)


# ---------------------------------------------------------------- mileage

def mileage_parts(line: Column):
    """(mileage bigint, tmu boolean, error) of an HTML mileage bullet."""
    t = F.lower(strip(line))
    tmu = t.contains("tmu") | t.contains("unknown") | t.contains("miles shown")
    found = t.rlike(MILES_H)
    digits = F.regexp_replace(F.regexp_extract(t, MILES_H, 1), ",", "")
    n = digits.try_cast("bigint")
    n = F.when(F.regexp_extract(t, MILES_H, 2) == "k", F.try_multiply(n, F.lit(1000))).otherwise(n)
    no_line = line.isNull()
    mileage = F.when(no_line, F.lit(None).cast("bigint")).when(found, n)
    tmu_out = F.when(no_line, F.lit(True)).when(found, tmu).when(tmu, F.lit(True))
    error = F.when(~no_line & ~found & ~tmu, F.lit(ERR_MILEAGE))
    return mileage, tmu_out, error


# ---------------------------------------------------------------- VIN

def vin_of(line: Column) -> Column:
    return F.when(F.coalesce(line.rlike(VIN), F.lit(False)), F.upper(F.regexp_extract(line, VIN, 1)))


# ---------------------------------------------------------------- price

_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _whole_part(text: Column) -> Column:
    """Whole part of a number given as text, exact at any length that fits 64 bits."""
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)(?:\.[0-9]*)?$", 1)
    return F.when(text.rlike(_NUMBER_TEXT), F.when(digits != "", digits.try_cast("bigint")).otherwise(truncated(text.try_cast("double"))))


def sale_price_parts(prod: Column, bid_row: Column):
    """(sale_price bigint, error): a truthy offer price, else the winning-bid row."""
    offers = F.try_variant_get(prod, "$.offers", "variant")
    price = F.when(is_json_object(offers), F.try_variant_get(offers, "$.price", "variant"))
    truthy = ~is_falsy(price)
    from_offer = (
        F.when(is_json_number(price), whole_number(price))
        .when(is_json_string(price), _whole_part(strip(json_str(price))))
        .when(F.to_json(price) == "true", F.lit(1))
    )
    bid_digits = F.regexp_replace(F.regexp_extract(bid_row, BID, 1), ",", "")
    from_bid = F.when(bid_digits != "", bid_digits.try_cast("bigint"))
    value = F.when(truthy, from_offer).otherwise(from_bid)
    return value, F.when(value.isNull(), F.lit(ERR_PRICE))


# ---------------------------------------------------------------- sold

def sold_parts(result_text: Column):
    sold = F.when(result_text.contains("Bid to"), F.lit(False)).when(
        result_text.contains("Sold for"), F.lit(True)
    )
    withdrawn = F.coalesce(F.lower(result_text).contains("withdrawn"), F.lit(False))
    return sold, withdrawn, F.when(sold.isNull(), F.lit(ERR_SOLD))


# ---------------------------------------------------------------- end date

def end_date_parts(page: Column, zone: str = "UTC"):
    has_date = F.coalesce(page.getField("has_date"), F.lit(False))
    ts = page.getField("end_timestamp")
    secs = signed_digits(ts)
    ok = F.coalesce(epoch_in_range(secs), F.lit(False))
    error = (
        F.when(~has_date, F.lit(ERR_NO_DATE))
        .when(ts.isNull() | (ts == ""), F.lit(ERR_NO_TS))
        .when(~ok, F.lit(ERR_BAD_TS))
    )
    return F.when(error.isNull(), epoch_date(secs, zone)), error


# ---------------------------------------------------------------- transmission

def transmission_parts(line: Column):
    low = F.lower(line)
    value = F.when(low.contains("manual"), F.lit("manual")).when(low != "", F.lit("automatic"))
    error = F.when(line.isNull(), F.lit(ERR_GEAR)).when(value.isNull(), F.lit(ERR_GEAR_EMPTY))
    return value, error


# ---------------------------------------------------------------- title

def title_parts(prod: Column, page: Column):
    name = F.try_variant_get(prod, "$.name", "variant")
    t = F.when(~is_falsy(name) & ~is_json_bool(name), text_form(name)).otherwise(page.getField("meta_title"))
    found = F.coalesce(t.rlike(TITLE), F.lit(False))
    title = F.when(found, strip(F.regexp_extract(t, TITLE, 1)))
    return title, F.when(~found, F.lit(ERR_TITLE))
