"""Scalar column expressions: keys, money, local time, parsing and geometry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.schemas import MONEY


IST = "Asia/Kolkata"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# ---------------------------------------------------------------- keys and ids

def variant_key(barcode, mrp) -> Column:
    """``barcode-mrp`` with the MRP rounded to two decimals, then trailing zeros and a bare
    point removed (30.00 -> 30, 30.50 -> 30.5, 100.00 -> 100). Null when either part is null."""
    price = F.regexp_replace(_c(mrp).cast("double").cast(MONEY).cast("string"), r"\.?0+$", "")
    return F.concat(_c(barcode), F.lit("-"), price)


def stable_id(kind: str, key) -> Column:
    """Lower-case hex md5 of ``kind|key``: the same id on every rerun."""
    return F.md5(F.concat(F.lit(f"{kind}|"), _c(key)))


# ---------------------------------------------------------------- money

def round_half_up(x, scale: int = 2) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round``)."""
    return F.round(_c(x), scale)


def money(x) -> Column:
    return round_half_up(x, 2).cast(MONEY)


def net_of_tax(gross, pct, scale: int = 6) -> Column:
    """``gross * 100 / (100 + pct)`` in decimal arithmetic, rounded half up; null when
    either input is null or the divisor is zero."""
    g, p = _c(gross), _c(pct)
    return F.round(F.try_divide(g * F.lit(100), F.lit(100) + p), scale).cast(f"decimal(18,{scale})")


def net_of_tax_exact(gross: str, pct: str) -> Column:
    """``gross * 100 / (100 + pct)`` rounded half up to 6 places, exactly.

    ``gross`` (a column name) has 2 decimals and ``pct`` 2, so the quotient in millionths
    is ``cents * 10^8 / (10000 + pct * 100)``; it is rounded in whole numbers, which avoids
    rounding twice through an intermediate decimal scale. Null when either input is null.
    """
    num = f"(CAST({gross} * 100 AS BIGINT) * 100000000)"
    den = f"(10000 + CAST({pct} * 100 AS BIGINT))"
    q = F.expr(f"sign({num}) * ((abs({num}) * 2 + {den}) div ({den} * 2))")
    return (q.cast("decimal(24,0)") * F.lit(0.000001).cast("decimal(7,6)")).cast("decimal(18,6)")


def null_safe_differs(a, b) -> Column:
    """True when the values differ, treating two nulls as equal and null vs value as different."""
    return ~_c(a).eqNullSafe(_c(b))


# ---------------------------------------------------------------- local time

def local_to_utc(literal_local: str, tz: str = IST) -> Column:
    """A local wall-clock literal converted to UTC; folds to a constant, so filters on
    it reach the Parquet scan."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), F.lit(literal_local).cast("timestamp_ntz"))


def utc_to_local(ts, tz: str = IST) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _c(ts))


def hours_between(start, end) -> Column:
    """Hours (double) from ``start`` to ``end``, both UTC wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(3.6e9)


def local_window(ts, start: str, end: str, tz: str = IST) -> Column:
    """Half-open ``[start, end)`` given in local time, applied to a UTC timestamp column."""
    return (_c(ts) >= local_to_utc(start, tz)) & (_c(ts) < local_to_utc(end, tz))


def local_month(ts, tz: str = IST) -> Column:
    return F.date_format(utc_to_local(ts, tz), "yyyy-MM")


def local_date(ts, tz: str = IST) -> Column:
    return F.to_date(utc_to_local(ts, tz))


def local_week_start(ts, tz: str = IST) -> Column:
    """Monday of the local week holding ``ts``."""
    return F.date_trunc("week", utc_to_local(ts, tz)).cast("date")


# ---------------------------------------------------------------- parsing

def leading_int(text) -> Column:
    """Integer from the leading digits of a text, as JavaScript's ``parseInt`` reads it:
    '12.7' -> 12, ' 7x' -> 7, 'x' -> null."""
    digits = F.regexp_extract(F.trim(_c(text)), r"^([+-]?\d+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def leading_number(text, kind: str, pattern: str = r"[0-9]+") -> Column:
    """The number at the start of a text, after white space of any kind, as type ``kind``: null if
    there is none or it doesn't fit. ``pattern`` says what may follow the sign."""
    found = F.regexp_extract(_c(text), rf"^\p{{IsWhite_Space}}*([+-]?(?:{pattern}))", 1)
    return F.when(found != "", found.try_cast(kind))


def leading_price(text) -> Column:
    """As ``leading_number``, with fraction and exponent, rounded once to two places."""
    return leading_number(text, "decimal(18,2)", r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def receipt_fields(text) -> Column:
    """What a posting receipt ``document | store | ... total`` says: ``document`` is the first
    field and ``total`` the last word of the third. Null when there are fewer fields or the
    total is not a plain amount."""
    fields = F.split(_c(text), r" \| ")
    word = F.element_at(F.split(F.get(fields, F.lit(2)), " "), -1)
    return F.when(word.rlike(r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"), F.struct(
        F.get(fields, F.lit(0)).alias("document"), word.try_cast("decimal(18,2)").alias("total")))


def map_attribute(json_text, path: list[str], value_tag: str = "S") -> Column:
    """One nested attribute from every entry of a JSON map of typed attributes, e.g.
    ``{"k1": {"M": {"itemRequest": {"S": "IR-1"}}}, ...}`` with path ``["M", "itemRequest"]``
    gives ``["IR-1", ...]``. Parsed by Spark's JSON reader into a map of structs."""
    leaf: T.DataType = T.StructType([T.StructField(value_tag, T.StringType())])
    for name in reversed(path):
        leaf = T.StructType([T.StructField(name, leaf)])
    parsed = F.from_json(_c(json_text), T.MapType(T.StringType(), leaf))

    def pick(v):
        for name in path:
            v = v[name]
        return v[value_tag]
    return F.transform(F.map_values(parsed), pick)


def patch_json(changed, fields: list[str]) -> Column:
    """A JSON object holding only the fields named in the array column ``changed``, in the
    order of ``fields``; a field changed to null is written as null, not dropped."""
    def member(f: str) -> Column:
        one = F.to_json(F.struct(F.col(f)), {"ignoreNullFields": "false"})
        return F.when(F.array_contains(_c(changed), F.lit(f)), F.regexp_extract(one, r"^\{(.*)\}$", 1))
    return F.concat(F.lit("{"), F.concat_ws(",", *[member(f) for f in fields]), F.lit("}"))


# ---------------------------------------------------------------- catalogue

def category_path(cat_2, cat_3) -> Column:
    """``[]``, ``[cat_2]`` or ``[cat_2, cat_3]``; a ``cat_3`` without ``cat_2`` never appears."""
    c2, c3 = _c(cat_2), _c(cat_3)
    return (F.when(c2.isNull(), F.array().cast("array<string>"))
            .when(c3.isNull(), F.array(c2))
            .otherwise(F.array(c2, c3)))


def order_cap(mrp, bundle, demand) -> Column:
    """Largest order quantity: ``greatest(bundle * (1 if mrp > 350 else 3),
    floor(coalesce(demand, 0) / bundle * bundle))``, computed in doubles as the
    warehouse query did (demand 61, bundle 7 gives 60)."""
    b = _c(bundle).cast("double")
    base = _c(bundle) * F.when(_c(mrp) > 350, F.lit(1)).otherwise(F.lit(3))
    by_demand = F.floor(F.try_divide(F.coalesce(_c(demand).cast("double"), F.lit(0.0)), b) * b)
    return F.greatest(base.cast("bigint"), by_demand.cast("bigint"))


# ---------------------------------------------------------------- geometry

def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere; null when any coordinate is null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
