"""Station-level analytics over the readings.

One station may publish a large share of all readings, so nothing here
partitions the raw readings by station alone: per-station results are
aggregates (combined map-side), and ordered scans are partitioned by station,
fuel *and day*, with one row per day stitching the days back together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefeed.functions import readings as R
from pricefeed.operators.cleaning import price_readings
from pricefeed.operators.daily import exact_median
from pricefeed.session import materialised, ship_package, tasks_for


def valid_prices(year_readings: DataFrame) -> DataFrame:
    """Complete readings with a well-formed time and a decimal price, in euros; others ignored."""
    return price_readings(year_readings, strict=False, keep_no_value=False)


def station_latest_prices(year_readings: DataFrame) -> DataFrame:
    """Latest reading time and its price per (station, exact fuel name); ties take the highest price."""
    latest = valid_prices(year_readings).groupBy("station_id", "nom").agg(F.max(F.struct("ts", "price")).alias("_l"))
    return latest.select(
        "station_id", F.col("nom").alias("fuel_type"), F.col("_l.ts").alias("maj"), F.col("_l.price").alias("price")
    )


def price_points(year_readings: DataFrame) -> DataFrame:
    """One row per station, fuel and time, with its neighbours within the day.

    Readings sharing a time collapse to their highest price.  The readings are
    shuffled once, by (station, fuel, day): a busy station is spread over its
    days instead of landing in one task.  ``prev_price`` and ``next_ts`` are
    null at the ends of the day; ``opening`` is the day's first time and price.
    """
    keys = ["station_id", "nom", "day"]
    parts = tasks_for(year_readings.sparkSession, year_readings.count())
    points = valid_prices(year_readings).repartition(parts, *keys).groupBy(*keys, "ts").agg(F.max("price").alias("price"))
    in_day = Window.partitionBy(*keys).orderBy("ts")
    return points.withColumns(
        {
            "prev_price": F.lag("price").over(in_day),
            "next_ts": F.lead("ts").over(in_day),
            "opening": F.first(F.struct("ts", "price")).over(in_day),
        }
    )


def station_price_changes(year_readings: DataFrame) -> DataFrame:
    """Every actual price change per station and fuel, in time order.

    Within a day each price is compared with the one before it.  A day's first
    price is compared with the last one of the station's previous active day,
    from a table with one row per (station, fuel, day) taken from the same
    shuffled points.
    """
    points = price_points(year_readings)
    days = Window.partitionBy("station_id", "nom").orderBy("day")
    openings = points.where("next_ts is null").select(
        "station_id", "nom", "opening.ts", "opening.price", F.lag("price").over(days).alias("prev_price")
    )
    compared = points.select("station_id", "nom", "ts", "price", "prev_price").unionByName(openings)
    return (
        compared.where("prev_price is not null and price != prev_price")
        .withColumnsRenamed({"nom": "fuel_type", "ts": "maj"})
        .withColumn("change", F.col("price") - F.col("prev_price"))
    )


def station_update_frequency(year_readings: DataFrame) -> DataFrame:
    """Readings, active days, share of all readings and busyness rank per station.

    The total is a scalar subquery over the per-station counts, which reuses
    their shuffle.  The dense rank is the position of a station's count among
    the distinct counts, so the ordered window sees one row per distinct
    count, not one per station or reading.
    """
    per = year_readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct(F.when(F.col("maj").isNotNull(), F.substring("maj", 1, 10))).alias("active_days"),
    )
    total = per.agg(F.sum("readings")).scalar()
    ranks = per.select("readings").distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("readings"))).cast("int")
    )
    return per.join(ranks, "readings").select(
        "station_id", "readings", "active_days", (F.col("readings") / total).alias("share"), "rank"
    )


def station_activity_span(year_readings: DataFrame, day_readings: DataFrame) -> DataFrame:
    """First and last reading time, fuels sold (sorted) and readings per station across both feeds."""
    both = year_readings.select("station_id", "nom", "maj").unionByName(day_readings.select("station_id", "nom", "maj"))
    kept = both.where(F.col("nom").isNotNull()).withColumn("_ts", R.parse_timestamp()).where(F.col("_ts").isNotNull())
    return kept.groupBy("station_id").agg(
        F.min("_ts").alias("first_seen"),
        F.max("_ts").alias("last_seen"),
        F.sort_array(F.collect_set("nom")).alias("fuels"),
        F.count(F.lit(1)).alias("readings"),
    )


def fuel_offer_by_station(year_readings: DataFrame) -> DataFrame:
    """Sorted distinct fuel names each station offered in each annual archive."""
    return (
        year_readings.where(F.col("nom").isNotNull())
        .groupBy("period_key", "station_id")
        .agg(F.sort_array(F.collect_set("nom")).alias("fuels"))
        .withColumn("n_fuels", F.size("fuels"))
    )


def station_deviation_from_mean(year_readings: DataFrame) -> DataFrame:
    """Each station's mean gap to the national daily mean of the same fuel.

    The gap sums are rewritten as sum(price) - sum(count * day_mean), so the
    readings are reduced once to one row per (station, fuel, day); the daily
    mean is a window over that small table (one row per reporting station in
    each fuel and day), and the readings are scanned a single time.
    """
    priced = price_readings(year_readings, strict=True, keep_no_value=False)
    per_station_day = priced.groupBy("station_id", "nom", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_s")
    )
    fuel_day = Window.partitionBy("nom", "day")
    joined = per_station_day.withColumn("_mean", F.sum("_s").over(fuel_day) / F.sum("_n").over(fuel_day))
    return joined.groupBy("station_id", "nom").agg(
        F.sum("_n").alias("readings"),
        ((F.sum("_s") - F.sum(F.col("_n") * F.col("_mean"))) / F.sum("_n")).alias("mean_gap"),
    ).select("station_id", F.col("nom").alias("fuel_type"), "readings", "mean_gap")


def price_outliers(year_readings: DataFrame, low: float = 0.75, high: float = 1.25) -> DataFrame:
    """Readings priced above ``high`` or below ``low`` times their fuel's median that day.

    The medians, one row per (fuel, day), are written first.  Their size is
    then known, and as long as it is small the readings aren't shuffled.
    """
    priced = price_readings(year_readings, strict=True, keep_no_value=False)
    medians = materialised(exact_median(priced, ["nom", "day"]).drop("n"), "daily-medians")
    joined = priced.join(medians, ["nom", "day"])
    return joined.where(
        (F.col("price") > F.lit(high) * F.col("median")) | (F.col("price") < F.lit(low) * F.col("median"))
    ).select(
        "period_key",
        "station_id",
        F.col("nom").alias("fuel_type"),
        F.col("ts").alias("maj"),
        "price",
        "median",
        (F.col("price") / F.col("median")).alias("ratio"),
    )


ROBUST_SCHEMA = T.StructType(
    [
        T.StructField("fuel_type", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("robust_mean", T.DoubleType()),
        T.StructField("kept", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("rounds", T.IntegerType()),
    ]
)


def _trim_groups(pdf: pd.DataFrame, k: float) -> pd.DataFrame:
    """Trim every (fuel, day) histogram in ``pdf`` at once, vectorised over groups."""
    g, keys = pd.factorize(pd.MultiIndex.from_arrays([pdf["nom"], pdf["day"]]))
    n_groups = len(keys)
    price = pdf["price"].to_numpy(dtype="float64")
    copies = pdf["copies"].to_numpy(dtype="float64")
    keep = np.ones(len(price), dtype=bool)
    done = np.zeros(n_groups, dtype=bool)
    rounds = np.zeros(n_groups, dtype=np.int32)
    mean = np.zeros(n_groups)
    kept = np.zeros(n_groups)
    while not done.all():
        w = copies * keep
        n = np.bincount(g, weights=w, minlength=n_groups)
        m = np.bincount(g, weights=w * price, minlength=n_groups) / n
        sd = np.sqrt(np.bincount(g, weights=w * (price - m[g]) ** 2, minlength=n_groups) / n)
        live = ~done[g]
        drop = keep & live & (np.abs(price - m[g]) > k * sd[g])
        dropped = np.bincount(g, weights=drop, minlength=n_groups) > 0
        rounds[~done] += 1
        finished = ~done & ~dropped
        mean[finished], kept[finished] = m[finished], n[finished]
        keep &= ~drop
        done |= finished
    total = np.bincount(g, weights=copies, minlength=n_groups)
    return pd.DataFrame(
        {
            "fuel_type": keys.get_level_values(0),
            "date": keys.get_level_values(1),
            "robust_mean": mean,
            "kept": kept.astype("int64"),
            "dropped": (total - kept).astype("int64"),
            "rounds": rounds,
        }
    )


def _trim_partition(batches, k: float):
    """Stream a partition sorted by group: trim the groups a batch completes, carry the last one on.

    Memory holds one Arrow batch plus the rows of one unfinished group.
    """
    carry = None
    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        last = (batch["nom"] == batch["nom"].iat[-1]) & (batch["day"] == batch["day"].iat[-1])
        complete, carry = batch[~last], batch[last]
        if len(complete):
            yield _trim_groups(complete, k)
    if carry is not None and len(carry):
        yield _trim_groups(carry, k)


def robust_daily_mean(year_readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Per fuel and day, the mean left after repeatedly discarding readings beyond k standard deviations.

    Each round uses the mean and population standard deviation of the readings
    still kept, and the loop stops at the first round that discards nothing.
    Readings are first reduced on the JVM side to a histogram of (price,
    copies) per group, combined map-side, so a group's size is its number of
    distinct prices, not its number of readings.  The histograms are then
    hash-partitioned by group, sorted within each partition, and trimmed in
    vectorised passes over whole groups as the partition streams by.
    """
    ship_package(year_readings.sparkSession)
    priced = price_readings(year_readings, strict=True, keep_no_value=False)
    hist = priced.groupBy("nom", "day", "price").agg(F.count(F.lit(1)).alias("copies"))
    grouped = hist.repartition("nom", "day").sortWithinPartitions("nom", "day")
    return grouped.mapInPandas(lambda it: _trim_partition(it, k), ROBUST_SCHEMA)


def heavy_hitter_stations(year_readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations producing the most readings: all that hold at least ``min_share`` of the rows.

    Counts per station are combined map-side in the single pass over the
    readings; the station table is tiny next to the feed, so the counts are
    exact rather than sketched.  The total comes from a scalar subquery that
    reuses the per-station shuffle.
    """
    per = year_readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("est_readings"))
    total = per.agg(F.sum("est_readings")).scalar()
    return per.where(F.col("est_readings") >= F.lit(min_share) * total)
