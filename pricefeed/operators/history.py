"""Prices over time: both feeds side by side, periods of unchanged price, spells of reporting.

As in :mod:`pricefeed.operators.stations`, a busy station is spread over its
days, and a table with one row per station, fuel and day links the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions import readings as R
from pricefeed.operators.stations import valid_prices
from pricefeed.session import materialised, tasks_for

SERIES = ["station_id", "nom"]


def daily_vs_annual_readings(day_readings: DataFrame, year_readings: DataFrame) -> DataFrame:
    """Beside each reading of the daily archives, the price the annual archives had in force at that moment.

    Per station, exact fuel name and time, the highest price of each feed
    counts.  A reading without an earlier or simultaneous annual one keeps
    nulls.

    The two feeds meet in one shuffle by station, fuel and day, which is stored.  Annual
    readings from before the first daily one matter only as the last price
    known then, so they are reduced to one row per station, fuel and month first.
    """
    spark = day_readings.sparkSession
    daily = valid_prices(day_readings).select(*SERIES, "day", "ts", "price", F.lit(None).cast("double").alias("annual"))
    first_day, n_daily = daily.agg(F.min("day"), F.count(F.lit(1))).first()
    is_old = F.substring("maj", 1, 10) < str(first_day)
    n_annual, n_old = year_readings.agg(F.count(F.lit(1)), F.count_if(is_old)).first()
    old_parts, parts = tasks_for(spark, n_old), tasks_for(spark, n_daily + n_annual - n_old)
    months = [*SERIES, "month"]
    old = valid_prices(year_readings.where(is_old)).select(*SERIES, R.month_start("ts").alias("month"), F.struct("ts", "price").alias("closing"))
    old = old.repartition(old_parts, *months).groupBy(*months).agg(F.max("closing").alias("closing")).withColumnRenamed("month", "day")
    recent = valid_prices(year_readings.where(~is_old)).select(*SERIES, "day", "ts", F.lit(None).cast("double").alias("price"), F.col("price").alias("annual"))

    keys = [*SERIES, "day"]
    points = daily.unionByName(recent).repartition(parts, *keys).groupBy(*keys, "ts").agg(F.max("price").alias("price"), F.max("annual").alias("annual"))
    annual = F.when(F.col("annual").isNotNull(), F.struct("ts", F.col("annual").alias("price")))
    known = F.last(annual, ignorenulls=True).over(Window.partitionBy(*keys).orderBy("ts"))
    so_far = materialised(points.withColumn("known", known).drop("annual"), "readings-of-both-feeds")

    # What each day begins with: the last annual reading of the days before.
    closings = so_far.groupBy(*keys).agg(F.max("known").alias("closing")).unionByName(old)
    before = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = closings.repartition(old_parts + parts, *SERIES).withColumn("opening", F.last("closing", ignorenulls=True).over(before)).drop("closing")

    openings = openings.where(F.col("opening").isNotNull() & (F.col("day") >= F.lit(first_day))).repartition(parts, *keys)
    matched = so_far.where("price is not null").repartition(parts, *keys).join(openings, keys, "left")
    in_force = matched.withColumn("known", F.coalesce("known", "opening"))
    return in_force.select(
        "station_id",
        F.col("nom").alias("fuel_type"),
        F.col("ts").alias("maj"),
        "price",
        F.col("known.ts").alias("annual_maj"),
        F.col("known.price").alias("annual_price"),
        F.round(F.col("price") - F.col("known.price"), 6).alias("difference"),
    )


def reporting_spells(year_readings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """First and last reading of every series of readings of a station and fuel without a gap of more than ``max_gap_days``.

    Each distinct time counts once, whatever the price text says.  Only the
    first and the last reading of a day can border a gap, so the session
    window sees two rows a day at most, however busy the station.
    """
    times = year_readings.where(R.is_complete()).withColumn("ts", R.parse_timestamp()).where("ts is not null")
    days = (
        times.select(*SERIES, "ts").distinct()
        .groupBy(*SERIES, F.to_date("ts").alias("day"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("readings"))
    )
    borders = F.array(
        F.struct(F.col("first").alias("ts"), "readings", F.lit(1).alias("days")),
        F.struct(F.col("last").alias("ts"), F.lit(0).cast("long").alias("readings"), F.lit(0).alias("days")),
    )
    # A reading at the very end of the gap still belongs to the session.
    spell = F.session_window("ts", f"{max_gap_days} days")
    spells = days.select(*SERIES, F.inline(borders)).groupBy(*SERIES, spell).agg(
        F.min("ts").alias("first_reading"), F.max("ts").alias("last_reading"), F.sum("readings").alias("readings"), F.sum("days").cast("long").alias("days")
    )
    return spells.select("station_id", F.col("nom").alias("fuel_type"), "first_reading", "last_reading", "readings", "days")


def price_periods(readings: DataFrame) -> DataFrame:
    """Periods of unchanged price per station and exact fuel name, without gaps or overlaps.

    Of readings that share a time, the highest price counts.  ``valid_to`` is
    the start of the next period, null for the last; ``last_seen`` is the last
    reading of the period.

    Each day's readings are first joined to runs of equal price, which are
    then joined over the days.
    """
    keys = [*SERIES, "day"]
    parts = tasks_for(readings.sparkSession, readings.count())
    points = valid_prices(readings).repartition(parts, *keys).groupBy(*keys, "ts").agg(F.max("price").alias("price"))

    def runs(rows: DataFrame, groups: list[str], order: str) -> DataFrame:
        within = Window.partitionBy(*groups).orderBy(order)
        is_new = F.coalesce((F.col("price") != F.lag("price").over(within)).cast("int"), F.lit(1))
        return rows.withColumn("_new", is_new).withColumn("run", F.sum("_new").over(within)).drop("_new")

    in_day = runs(points, keys, "ts").groupBy(*keys, "run").agg(
        F.first("price").alias("price"), F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("readings")
    )
    periods = runs(in_day.drop("run").repartition(parts, *SERIES), SERIES, "first").groupBy(*SERIES, "run").agg(
        F.first("price").alias("price"), F.min("first").alias("valid_from"), F.max("last").alias("last_seen"), F.sum("readings").alias("readings")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*SERIES).orderBy("valid_from"))
    return periods.select(
        "station_id", F.col("nom").alias("fuel_type"), "price", "valid_from", following.alias("valid_to"), "last_seen", "readings"
    )


def matched_price_index(year_readings: DataFrame) -> DataFrame:
    """Monthly price index per exact fuel name, each station being compared only with itself.

    A station's price of a month is the mean over its distinct times.
    ``change`` is the geometric mean, over the ``matched`` stations, of that
    price divided by the one in the fuel's previous month with readings;
    ``price_index`` multiplies the changes up from 100, and starts at 100 again
    after a month without matched stations.
    """
    points = valid_prices(year_readings).where("price > 0").groupBy(*SERIES, "ts").agg(F.max("price").alias("price"))
    monthly = points.groupBy("nom", R.month_start("ts").alias("month"), "station_id").agg((F.sum(R.millionths("price")) / F.count(F.lit(1))).alias("price"))
    months = monthly.select("nom", "month").distinct().withColumn("place", F.row_number().over(Window.partitionBy("nom").orderBy("month")))
    placed = monthly.join(months, ["nom", "month"])
    earlier = Window.partitionBy("nom", "station_id").orderBy("place")
    follows = F.lag("place").over(earlier) == F.col("place") - 1
    ratio = F.when(follows, F.log(F.col("price") / F.lag("price").over(earlier)))
    changes = placed.withColumn("ratio", ratio).groupBy("nom", "month").agg(F.count("ratio").alias("matched"), F.avg("ratio").alias("log_change"))
    in_order = Window.partitionBy("nom").orderBy("month")
    chained = changes.withColumn("chain", F.count_if(F.col("log_change").isNull()).over(in_order))
    level = F.sum(F.coalesce("log_change", F.lit(0.0))).over(Window.partitionBy("nom", "chain").orderBy("month"))
    return chained.select(
        F.col("nom").alias("fuel_type"), "month", "matched", F.exp("log_change").alias("change"), (100 * F.exp(level)).alias("price_index")
    )
