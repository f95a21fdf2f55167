"""Text, link and date rules as Spark Column expressions.

Everything here stays inside the JVM (built-in functions and higher-order
functions), so it fuses into whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip/str.split see it: the Unicode
# White_Space property plus the four ASCII information separators.
_WS = r"[\s\x{1c}-\x{1f}]"


def strip(c: Column) -> Column:
    """Strip Unicode whitespace at both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Collapse whitespace runs to one space and strip both ends."""
    return strip(F.regexp_replace(c, rf"(?U){_WS}+", " "))


def fold(c: Column) -> Column:
    """Case and whitespace folding used by every exclusion and rule match."""
    return F.lower(collapse_ws(c))


# ---------------------------------------------------------------- JSON typing

def json_text(v: Column) -> Column:
    """JSON text of a variant value (null for SQL NULL, i.e. an absent key)."""
    return F.to_json(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(F.startswith(F.to_json(v), F.lit('"')), F.lit(False))


def parse_one_json(text: Column) -> Column:
    """The variant of a text that is exactly one JSON value, else NULL.

    The parser stops after the first value. Text after it breaks the text once
    wrapped as an array or as an object's value, or makes a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    valued = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = valued.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.to_json(v), F.lit("{")), F.lit(False))


def is_json_array(v: Column) -> Column:
    return F.coalesce(F.startswith(F.to_json(v), F.lit("[")), F.lit(False))


def is_json_bool(v: Column) -> Column:
    return F.coalesce(F.to_json(v).isin("true", "false"), F.lit(False))


def is_json_number(v: Column) -> Column:
    t = F.to_json(v)
    return F.coalesce(t.rlike(r"^-?[0-9]"), F.lit(False))


def is_json_integer(v: Column) -> Column:
    """True for a number written without fraction and exponent; ``2013.0`` is none.

    A variant keeps such numbers as 64-bit integers, or as decimals if they are longer.
    """
    kept_as = F.schema_of_variant(v)
    return F.coalesce(kept_as.rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$"), F.lit(False))


def numbers_as_text(text: Column, key: str) -> Column:
    """JSON text with the numbers that stand under ``key`` turned into strings, as written.

    Parsing drops trailing zeros and expands exponents. Inside a string every quote has a
    backslash before it, so the pattern finds only real keys.
    """
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'(?<!\\)("{key}"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null, false for an absent key."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def json_str(v: Column) -> Column:
    """The value of a JSON string, else NULL."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def text_form(v: Column) -> Column:
    """A string's own text, else the value's JSON text."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string")).otherwise(
        F.to_json(v)
    )


def python_text(v: Column) -> Column:
    """Text the way Python's ``str()`` renders a JSON scalar; ``None`` for null."""
    t = F.to_json(v)
    return (
        F.when(v.isNull(), F.lit("None"))
        .when(is_json_null(v), F.lit("None"))
        .when(is_json_string(v), F.try_variant_get(v, "$", "string"))
        .when(t == "true", F.lit("True"))
        .when(t == "false", F.lit("False"))
        .otherwise(t)
    )


def is_falsy(v: Column) -> Column:
    """Python truthiness of a JSON value: absent, null, false, 0, '', [] and {} are falsy."""
    t = F.to_json(v)
    numeric_zero = t.rlike(r"^-?[0-9]") & (F.try_variant_get(v, "$", "double") == 0)
    return F.coalesce(
        v.isNull() | t.isin("null", "false", '""', "[]", "{}") | numeric_zero, F.lit(False)
    )


def whole_number(v: Column) -> Column:
    """A JSON number truncated toward zero to bigint; NULL for other types or overflow."""
    exact = F.try_variant_get(v, "$", "decimal(38,18)")
    cut = F.coalesce(truncated(exact), truncated(F.try_variant_get(v, "$", "double")))
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint")).when(is_json_number(v), cut)


def truncated(n: Column) -> Column:
    """A double or decimal without its fraction, as bigint; NULL beyond 64 bits."""
    in_range = (n > -9.2e18) & (n < 9.2e18)
    return F.when(in_range, F.when(n < 0, F.ceil(n)).otherwise(F.floor(n)).cast("bigint"))


def signed_digits(s: Column) -> Column:
    """Parse a string of optional sign and ASCII digits (whitespace around allowed)."""
    t = strip(s)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


# ---------------------------------------------------------------- dates

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def epoch_in_range(n: Column) -> Column:
    return n.between(_MIN_EPOCH, _MAX_EPOCH)


def epoch_date(n: Column, zone: str = "UTC") -> Column:
    """Calendar date, in ``zone``, of epoch seconds ``n`` (already range-checked)."""
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return F.date_from_unix_date(F.floor(n / F.lit(86400)).cast("int"))
    return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(n), F.lit(zone)))


_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]"
    r"(?::[0-5][0-9](?:\.[0-9]+)?)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)

_ISO_T_ONLY = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]"
    r"(?::[0-5][0-9](?:\.[0-9]+)?)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)


def iso_written_date(s: Column, allow_space: bool = True) -> Column:
    """Date as written in an ISO-8601 timestamp, never shifted to another zone.

    Accepts ``YYYY-MM-DD`` optionally followed by a time and offset; the date
    must exist. Any other shape gives NULL.
    """
    t = strip(s)
    pattern = _ISO if allow_space else _ISO_T_ONLY
    day = F.regexp_extract(t, pattern, 1)
    return F.when(t.rlike(pattern), F.try_to_date(day, "yyyy-MM-dd"))


# ---------------------------------------------------------------- links

def with_link_id(df: DataFrame, url_col: str, out_col: str, host: str) -> DataFrame:
    """Add ``out_col``: the listing id a link points at on ``host``, else NULL.

    The link is resolved against ``https://{host}`` as a browser would
    (relative paths, dot segments). Its authority, if any, must equal ``host``
    ignoring case, so ``www.``, a port or another host fail; the scheme is not
    checked; query, fragment and ``;params`` are dropped; the path must wholly
    match ``/listing/{id}`` with an optional final slash.

    Each step is its own projection so that shared sub-results stay shared.
    """
    keep = df.columns
    c = F.col
    u = F.regexp_replace(F.regexp_replace(c(url_col), r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")
    d = df.withColumn("_lk_u", u)
    d = d.withColumn("_lk_scheme", F.lower(F.regexp_extract(c("_lk_u"), r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)))
    d = d.withColumn(
        "_lk_rest",
        F.when(
            c("_lk_scheme") != "",
            F.regexp_extract(c("_lk_u"), r"^[A-Za-z][A-Za-z0-9+.\-]*:(.*)$", 1),
        ).otherwise(c("_lk_u")),
    )
    d = d.withColumn("_lk_auth", c("_lk_rest").startswith("//"))
    d = d.withColumn(
        "_lk_netloc",
        F.when(c("_lk_auth"), F.regexp_extract(c("_lk_rest"), r"^//([^/?#]*)", 1)).otherwise(F.lit("")),
    )
    d = d.withColumn(
        "_lk_path",
        F.regexp_extract(
            F.when(c("_lk_auth"), F.regexp_extract(c("_lk_rest"), r"^//[^/?#]*(.*)$", 1)).otherwise(c("_lk_rest")),
            r"^([^?#]*)",
            1,
        ),
    )
    # ;params are dropped from the last path segment only
    d = d.withColumn(
        "_lk_path",
        F.when(F.locate("/", c("_lk_path")) > 0, F.regexp_replace(c("_lk_path"), r";[^/]*$", "")).otherwise(
            F.regexp_replace(c("_lk_path"), r";.*$", "")
        ),
    )
    relative = (c("_lk_scheme") == "") | (c("_lk_scheme") == "https")
    own_authority = c("_lk_auth") & (c("_lk_netloc") != "")
    d = d.withColumn("_lk_resolves", relative & ~own_authority)
    d = d.withColumn("_lk_parts", F.split(c("_lk_path"), "/", -1))
    n = F.size(c("_lk_parts"))
    rel_segments = F.concat(
        F.array(F.lit("")),
        F.filter(F.slice(c("_lk_parts"), 1, F.greatest(n - 1, F.lit(0))), lambda x: x != ""),
        F.array(F.element_at(c("_lk_parts"), -1)),
    )
    d = d.withColumn(
        "_lk_segs", F.when(c("_lk_path").startswith("/"), c("_lk_parts")).otherwise(rel_segments)
    )
    stack = F.aggregate(
        c("_lk_segs"),
        F.array().cast("array<string>"),
        lambda acc, s: F.when(
            s == "..",
            F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc),
        )
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    d = d.withColumn("_lk_stack", stack)
    d = d.withColumn(
        "_lk_joined",
        F.array_join(
            F.when(
                F.element_at(c("_lk_segs"), -1).isin(".", ".."),
                F.concat(c("_lk_stack"), F.array(F.lit(""))),
            ).otherwise(c("_lk_stack")),
            "/",
        ),
    )
    # a resolved path always starts at the root of the host
    rooted = F.when(c("_lk_joined").startswith("/"), c("_lk_joined")).otherwise(F.concat(F.lit("/"), c("_lk_joined")))
    final_path = (
        F.when(c("_lk_resolves") & (c("_lk_path") != ""), rooted)
        .when(c("_lk_resolves"), F.lit(""))
        .otherwise(c("_lk_path"))
    )
    final_netloc = F.when(c("_lk_resolves"), F.lit(host)).otherwise(c("_lk_netloc"))
    d = d.withColumn("_lk_final", final_path).withColumn("_lk_host", final_netloc)
    pattern = r"^/listing/([^/]+)/?$"
    host_ok = (c("_lk_host") == "") | (F.lower(c("_lk_host")) == F.lit(host.lower()))
    ok = F.coalesce(
        c(url_col).isNotNull() & (c(url_col) != "") & host_ok & c("_lk_final").rlike(pattern), F.lit(False)
    )
    d = d.withColumn(out_col, F.when(ok, F.regexp_extract(c("_lk_final"), pattern, 1)))
    return d.select(*keep, out_col) if out_col not in keep else d.select(*keep)
