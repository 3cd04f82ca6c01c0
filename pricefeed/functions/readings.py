"""Column expressions that validate, type and convert fuel-price readings.

A reading carries four text attributes: ``nom`` (fuel name), ``id`` (fuel code),
``maj`` (update time) and ``valeur`` (price).  Everything here is a built-in
Spark expression, so it stays inside whole-stage code generation and never
crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Update time: 'yyyy-MM-dd', then 'T' or one space, then 'HH:mm:ss', no zone.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A plain day at the start of the update time.
DAY_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Price: optional sign, digits, optional dot followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The price text that stands for "no value" (compared case-insensitively).
NO_VALUE_TEXT = "nan"

# Prices stamped before this instant are integer thousandths of a euro; the
# cutoff itself is already in euros.
UNIT_CUTOFF = "2022-01-01 00:00:00"
UNIT_DIVISOR = 1000.0
# Daily means are published with this many decimals, rounded half to even.
PRICE_DECIMALS = 3


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a Python datetime, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete(nom="nom", id="id", maj="maj", valeur="valeur") -> Column:
    """True when none of the four attributes is null (empty text is not null)."""
    return col(nom).isNotNull() & col(id).isNotNull() & col(maj).isNotNull() & col(valeur).isNotNull()


def parse_timestamp(maj="maj") -> Column:
    """Update time as TIMESTAMP_NTZ, or null when the text is not a real ISO time."""
    m = col(maj)
    return F.when(m.rlike(TIMESTAMP_PATTERN), m.try_cast("timestamp_ntz"))


def is_valid_timestamp(maj="maj") -> Column:
    return parse_timestamp(maj).isNotNull()


def parse_day_prefix(maj="maj") -> Column:
    """The first ten characters of the update time as a date, or null."""
    m = col(maj)
    return F.when(m.rlike(DAY_PREFIX_PATTERN), F.substring(m, 1, 10).try_cast("date"))


def is_no_value(valeur="valeur") -> Column:
    return F.lower(col(valeur)) == NO_VALUE_TEXT


def is_decimal(valeur="valeur") -> Column:
    return col(valeur).rlike(DECIMAL_PATTERN)


def parse_price_text(valeur="valeur") -> Column:
    """Price text as a double; null for 'nan' and for anything that is not a decimal."""
    v = col(valeur)
    return F.when(is_decimal(v), v.cast("double"))


def well_formed_or_fail(maj="maj", valeur="valeur", used: Column | None = None) -> Column:
    """A filter condition that is true for every row and fails the query on a malformed used reading.

    Used as a filter rather than a projection, so Catalyst cannot prune it away
    when the typed columns are not consumed (a plain ``count()``, say).
    """
    m, v = col(maj), col(valeur)
    u = used if used is not None else F.lit(True)
    bad_maj = u & m.isNotNull() & (m != "") & ~is_valid_timestamp(m)
    bad_val = u & v.isNotNull() & ~is_no_value(v) & ~is_decimal(v)
    return (
        F.when(bad_maj, F.raise_error(F.concat(F.lit("malformed update time in a reading: '"), m, F.lit("'"))))
        .when(bad_val, F.raise_error(F.concat(F.lit("malformed price in a reading: '"), v, F.lit("'"))))
        .otherwise(F.lit(True))
    )


def strict_timestamp(maj="maj", used: Column | None = None) -> Column:
    """Update time of a used reading, failing the query on text that is not an ISO time.

    The check is part of the value, so each row is parsed once; it only runs
    where the value is consumed (every aggregate over it does).  For row-level
    outputs that may be counted without reading the column, also filter with
    :func:`well_formed_or_fail`.
    """
    m = col(maj)
    skip = m.isNull() | (m == "") if used is None else ~used
    bad = F.raise_error(F.concat(F.lit("malformed update time in a reading: '"), m, F.lit("'")))
    return F.when(skip, F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(parse_timestamp(m), bad.cast("timestamp_ntz")))


def strict_price(valeur="valeur", used: Column | None = None) -> Column:
    """Price text of a used reading as a double ('nan' is null), failing the query on other text."""
    v = col(valeur)
    skip = v.isNull() | is_no_value(v)
    if used is not None:
        skip = ~used | skip
    bad = F.raise_error(F.concat(F.lit("malformed price in a reading: '"), v, F.lit("'")))
    return F.when(skip, F.lit(None).cast("double")).otherwise(F.coalesce(parse_price_text(v), bad.cast("double")))


def in_euros(price, ts, cutoff: str = UNIT_CUTOFF, divisor: float = UNIT_DIVISOR) -> Column:
    """Rescale old-unit prices: the unit follows the reading's own time, cutoff exclusive."""
    p, t = col(price), col(ts)
    return F.when(t < F.lit(cutoff).cast("timestamp_ntz"), p / F.lit(divisor)).otherwise(p)


def millionths(price) -> Column:
    """Price as an integer count of millionths of a euro, for exact sums."""
    return F.rint(col(price) * F.lit(1_000_000.0)).cast("bigint")


def rounded_mean_of_millionths(total: str, count: str, decimals: int = PRICE_DECIMALS) -> Column:
    """Exact mean of integer millionths, rounded half to even to ``decimals`` places.

    ``total`` and ``count`` name a BIGINT sum and count.  The arithmetic is on
    integers only, so the result does not depend on the order in which partial
    sums were combined.  Null when ``count`` is zero.
    """
    scale = 10 ** (6 - decimals)
    d = f"(CAST(`{count}` AS BIGINT) * {scale})"
    r = F.expr(f"pmod(`{total}`, {d})")
    q = F.expr(f"(`{total}` - pmod(`{total}`, {d})) div {d}")
    d_col = F.expr(d)
    up = (r * 2 > d_col) | ((r * 2 == d_col) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(F.col(count) > 0, rounded.cast("double") / F.lit(float(10**decimals)))


def period_key_of_day(day) -> Column:
    return F.date_format(col(day), "yyyyMMdd")


def day_of_period_key(key) -> Column:
    """'yyyyMMdd' back to a date; null unless it is eight digits naming a real day."""
    k = col(key)
    return F.when(k.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(k, F.lit("yyyyMMdd")).cast("date"))


def year_of_period_key(key) -> Column:
    k = col(key)
    return F.when(k.rlike(r"^[0-9]{4}\z"), k.cast("int"))


def month_start(day) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(col(day)), "month")
