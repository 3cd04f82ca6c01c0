"""Cleaning steps that turn raw text readings into typed, euro-priced readings.

Input frames have the four text attributes ``nom``, ``id``, ``maj`` and
``valeur`` plus any context columns (``period_key``, ``file_date``,
``station_id``), which are carried along untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.functions import readings as R


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Keep readings whose four attributes are all non-null; empty text is kept."""
    return readings.where(R.is_complete())


def complete_readings(readings: DataFrame) -> DataFrame:
    """Drop incomplete readings, then the redundant fuel code; text stays unchanged."""
    return drop_incomplete(readings).select("period_key", "file_date", "station_id", "nom", "maj", "valeur")


def price_readings(
    readings: DataFrame,
    *,
    strict: bool = True,
    keep_no_value: bool = True,
    cutoff: str = R.UNIT_CUTOFF,
    divisor: float = R.UNIT_DIVISOR,
) -> DataFrame:
    """Type the used readings and put their price in euros.

    A reading is used when its four attributes are non-null and ``maj`` is not
    empty.  Adds ``ts`` (TIMESTAMP_NTZ), ``day`` (DATE) and ``price`` (DOUBLE in
    euros, null for a 'nan' price).

    ``strict=True`` fails the query on a used reading whose time or price text
    is malformed, as a load must; the check is evaluated with the parse, so
    it applies wherever ``ts``/``price`` are consumed (any aggregate over
    them).  ``strict=False`` drops such readings instead, for audits that must
    not stop.  ``keep_no_value=False`` also drops 'nan' prices.
    """
    used = R.is_complete() & (F.col("maj") != "")
    if strict:
        typed = readings.where(used).withColumns(
            {"ts": R.strict_timestamp(used=used), "_raw_price": R.strict_price(used=used)}
        )
    else:
        kept = readings.where(used & R.is_valid_timestamp() & (R.is_decimal() | R.is_no_value()))
        typed = kept.withColumns({"ts": R.parse_timestamp(), "_raw_price": R.parse_price_text()})
    if not keep_no_value:
        # Where there is no price, a strict check must still see the time; no time is that early.
        typed = typed.where(F.col("_raw_price").isNotNull() | (F.col("ts") < F.lit("0001-01-01").cast("timestamp_ntz")))
    return typed.withColumns(
        {"day": F.to_date("ts"), "price": R.in_euros("_raw_price", "ts", cutoff, divisor)}
    ).drop("_raw_price")


def typed_readings(readings: DataFrame) -> DataFrame:
    """Complete, non-empty-time readings typed, prices not yet unit-corrected.

    Fails the query on time or price text that is neither ISO time nor decimal
    (a 'nan' price becomes null).
    """
    used = R.is_complete() & (F.col("maj") != "")
    return (
        readings.where(used)
        .where(R.well_formed_or_fail(used=used))
        .select("file_date", "station_id", "nom", R.parse_timestamp().alias("maj"), R.parse_price_text().alias("valeur"))
    )


def same_day(priced: DataFrame, day: str = "day", file_date: str = "file_date") -> DataFrame:
    """Keep readings dated on their own archive's day (drops stale and carried-over copies)."""
    return priced.where(F.col(day) == F.col(file_date))


def same_day_readings(readings: DataFrame) -> DataFrame:
    """Complete readings with a well-formed time dated on their archive's day; price text kept."""
    ts = R.parse_timestamp()
    return (
        readings.where(R.is_complete())
        .withColumn("_ts", ts)
        .where(F.col("_ts").isNotNull() & (F.substring("maj", 1, 10).try_cast("date") == F.col("file_date")))
        .select("file_date", "station_id", "nom", F.col("_ts").alias("maj"), "valeur")
    )


def normalised_prices(
    readings: DataFrame, cutoff: str = R.UNIT_CUTOFF, divisor: float = R.UNIT_DIVISOR
) -> DataFrame:
    """Every used annual reading with its day and euro price ('nan' gives null); repeats kept.

    A row-level output, so malformed text is also checked in a filter that
    holds even when the result is only counted.
    """
    used = R.is_complete() & (F.col("maj") != "")
    checked = readings.where(R.well_formed_or_fail(used=used))
    priced = price_readings(checked, strict=True, keep_no_value=True, cutoff=cutoff, divisor=divisor)
    return priced.select("period_key", "station_id", "nom", F.col("day").alias("date"), "price")


# Reasons in the order they are checked; the first that applies wins.
VALIDATION_REASONS = ("incomplete", "empty_maj", "bad_maj", "bad_valeur", "no_value", "stale", "ok")


def validation_reason() -> Column:
    """The first defect of a reading, or 'ok'.  Text is matched exactly, never trimmed."""
    return (
        F.when(~R.is_complete(), F.lit("incomplete"))
        .when(F.col("maj") == "", F.lit("empty_maj"))
        .when(~R.is_valid_timestamp(), F.lit("bad_maj"))
        .when(~R.is_decimal() & ~R.is_no_value(), F.lit("bad_valeur"))
        .when(R.is_no_value(), F.lit("no_value"))
        .when(F.to_date(R.parse_timestamp()) != F.col("file_date"), F.lit("stale"))
        .otherwise(F.lit("ok"))
    )


def classify_readings(readings: DataFrame) -> DataFrame:
    """Every reading with the reason it can or cannot be loaded, repeats kept."""
    return readings.select(
        "period_key", "file_date", "station_id", "nom", "maj", "valeur", validation_reason().alias("reason")
    )
