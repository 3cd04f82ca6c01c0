"""Analytics over the stored daily series (the target table).

The target table holds one row per (source, fuel, day) and run, so it grows by
a handful of rows a day however large the raw feed is.  Windows here are
partitioned by fuel and hold at most one row per calendar day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefeed.functions import readings as R
from pricefeed.session import ship_package

FEED_SOURCE_ID = 4
MAIN_FUEL_COLUMNS = {"gazole": "Gazole", "sp95": "SP95", "sp98": "SP98", "e10": "E10", "e85": "E85", "gplc": "GPLc"}


def latest_per_key(target: DataFrame, keys=("source_id", "fuel_type", "date")) -> DataFrame:
    """One row per key: the row of the latest run.

    Ties on ``execution_date_time`` go to the greatest ``trigger_date_time``,
    then the greatest ``average_price`` (nulls lose).  A ``max_by`` aggregate, so
    repeated keys are collapsed map-side with no sort.
    """
    keys = list(keys)
    others = [c for c in ("fuel_type", "date", "average_price", "source_id", "trigger_date_time", "execution_date_time") if c not in keys]
    order = F.struct("execution_date_time", "trigger_date_time", "average_price")
    picked = target.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def stored_series(target: DataFrame, source_id: int = FEED_SOURCE_ID, valued_only: bool = False) -> DataFrame:
    """The feed's own series: fuel_type, date, average_price, latest run per (fuel, day)."""
    rows = target.where(F.col("source_id") == source_id)
    order = F.struct("execution_date_time", "average_price")
    series = rows.groupBy("fuel_type", "date").agg(F.max_by("average_price", order).alias("average_price"))
    if valued_only:
        series = series.where(F.col("average_price").isNotNull())
    return series


def daily_price_pivot(target: DataFrame) -> DataFrame:
    """One row per stored day with a column per main fuel (null when absent)."""
    series = stored_series(target)
    cols = [F.max(F.when(F.col("fuel_type") == name, F.col("average_price"))).alias(alias) for alias, name in MAIN_FUEL_COLUMNS.items()]
    return series.groupBy("date").agg(*cols)


def moving_average_7d(target: DataFrame) -> DataFrame:
    """Trailing 7-calendar-day mean of each fuel's stored price, missing days skipped."""
    series = stored_series(target).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("fuel_type").orderBy("_d").rangeBetween(-6, 0)
    return series.select(
        "fuel_type",
        "date",
        "average_price",
        F.avg("average_price").over(w).alias("ma7"),
        F.count("average_price").over(w).cast("int").alias("days_used"),
    )


def day_over_day_change(target: DataFrame) -> DataFrame:
    """Each valued stored day with the previous valued day of the same fuel and the change."""
    series = stored_series(target, valued_only=True)
    w = Window.partitionBy("fuel_type").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_price = F.lag("average_price").over(w)
    return series.select(
        "fuel_type",
        "date",
        "average_price",
        prev_date.alias("prev_date"),
        (F.col("average_price") - prev_price).alias("change"),
        F.datediff("date", prev_date).alias("gap_days"),
    )


def monthly_volatility(target: DataFrame) -> DataFrame:
    """Per fuel and month: number of day-to-day changes, mean absolute change, their spread."""
    changes = day_over_day_change(target).where(F.col("change").isNotNull())
    return changes.groupBy("fuel_type", R.month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg(F.abs("change")).alias("mean_abs_change"),
        F.stddev_samp("change").alias("stddev_change"),
    )


EWMA_SCHEMA = T.StructType(
    [
        T.StructField("fuel_type", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("ewma", T.DoubleType()),
    ]
)


def ewma_price_series(target: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed stored price per fuel, in date order, gaps ignored.

    Null prices are dropped before the latest run per day is picked, so a
    later run that stored no price does not hide an earlier valued one.  The
    recurrence is sequential, so each fuel's series (one row per stored
    day, bounded by the calendar) is smoothed in one Arrow batch.
    """
    ship_package(target.sparkSession)
    series = stored_series(target.where(F.col("average_price").isNotNull()))

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        values = pdf["average_price"].to_numpy(dtype="float64")
        out = values.copy()
        for i in range(1, len(values)):
            out[i] = alpha * values[i] + (1.0 - alpha) * out[i - 1]
        return pdf.assign(ewma=out)[["fuel_type", "date", "average_price", "ewma"]]

    return series.groupBy("fuel_type").applyInPandas(smooth, EWMA_SCHEMA)


def series_gaps(target: DataFrame) -> DataFrame:
    """Calendar days missing strictly inside each (source, fuel) series."""
    dates = target.select("source_id", "fuel_type", "date").distinct()
    w = Window.partitionBy("source_id", "fuel_type").orderBy("date")
    nxt = F.lead("date").over(w)
    gaps = dates.withColumn("_next", nxt).where(F.datediff("_next", "date") > 1)
    return gaps.select(
        "source_id",
        "fuel_type",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("missing_date"),
    )


def series_gap_fill(target: DataFrame) -> DataFrame:
    """Every calendar day of each fuel's stored span, carrying the last valued price forward."""
    series = stored_series(target)
    w = Window.partitionBy("fuel_type").orderBy("date")
    carried = F.last("average_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_next = series.select(
        "fuel_type", "date", "average_price", carried.alias("_carried"), F.lead("date").over(w).alias("_next")
    )
    span_end = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    filled = with_next.select(
        "fuel_type",
        F.col("date").alias("_stored"),
        "average_price",
        "_carried",
        F.explode(F.sequence(F.col("date"), span_end)).alias("date"),
    )
    return filled.select(
        "fuel_type",
        "date",
        F.col("_carried").alias("price"),
        ((F.col("date") != F.col("_stored")) | F.col("average_price").isNull()).alias("filled"),
    )
