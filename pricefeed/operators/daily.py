"""Per-fuel, per-day (and per-month) price aggregates.

All aggregates group on a handful of keys (fuel name and a day), so Spark
plans them as a partial aggregate in every scan task, one hash exchange of the
small partial results, and a final aggregate.  A station that floods the feed
is collapsed map-side and never concentrates in one task.

Means are computed on integer millionths of a euro, so sums are exact and do
not depend on the order partial results are merged in; see
:func:`pricefeed.functions.readings.rounded_mean_of_millionths`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions import readings as R
from pricefeed.operators.cleaning import price_readings, same_day

def year_archive_totals(year_readings: DataFrame, **unit) -> DataFrame:
    """One pass over annual readings: per (archive, exact fuel name, day) the row count and sums.

    ``rows`` counts every reading row of the archive (so empty archives can be
    told apart), ``_sum`` and ``_valued`` the used readings.  Malformed used
    readings fail the query.  Small enough to materialise and check before
    the means are finished by :func:`means_from_year_totals`.
    """
    used = R.is_complete() & (F.col("maj") != "")
    checked = year_readings.withColumns({"_ts": R.strict_timestamp(used=used), "_raw": R.strict_price(used=used)})
    m = R.millionths(R.in_euros("_raw", "_ts", **unit))
    return checked.groupBy("period_key", "nom", F.to_date("_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(used, F.lit(1))).alias("readings"),
        F.sum(F.when(used, m)).alias("_sum"),
        F.count(F.when(used, m)).alias("_valued"),
    )


def means_from_year_totals(totals: DataFrame) -> DataFrame:
    """Daily means over every archive copy from :func:`year_archive_totals`."""
    per_day = totals.where(F.col("readings") > 0).groupBy("nom", "day").agg(
        F.sum("_sum").alias("_sum"), F.sum("_valued").alias("_valued")
    )
    return per_day.select(
        F.col("nom").alias("fuel_type"),
        F.col("day").alias("date"),
        R.rounded_mean_of_millionths("_sum", "_valued").alias("average_price"),
    )


def exact_mean(priced: DataFrame, keys: Iterable[str], price: str = "price") -> DataFrame:
    """Mean price per group, rounded half to even to 3 decimals; null when no reading has a value.

    Also returns ``n_readings``, the group's readings including those without a value.
    """
    keys = list(keys)
    m = R.millionths(price)
    return priced.groupBy(*keys).agg(
        F.sum(m).alias("_sum"), F.count(m).alias("_valued"), F.count(F.lit(1)).alias("n_readings")
    ).select(*keys, R.rounded_mean_of_millionths("_sum", "_valued").alias("average_price"), "n_readings")


def unrounded_mean(price: str = "price"):
    """Mean of the valued readings as the double nearest to the exact mean of millionths."""
    m = R.millionths(price)
    return F.sum(m).cast("double") / (F.count(m).cast("double") * F.lit(1_000_000.0))


def daily_mean(priced: DataFrame) -> DataFrame:
    """Mean price per (exact fuel name, day): fuel_type, date, average_price."""
    return exact_mean(priced, ["nom", "day"]).select(
        F.col("nom").alias("fuel_type"), F.col("day").alias("date"), "average_price"
    )


def backfill_prices(year_readings: DataFrame, **unit) -> DataFrame:
    """Daily means over every reading of the annual archives, with no date filter.

    A reading counts in every archive that holds a copy of it, also when its day
    falls outside the archive's year.  Malformed text fails the query.
    """
    return daily_mean(price_readings(year_readings, strict=True, keep_no_value=True, **unit))


def daily_prices_for_days(day_readings: DataFrame, **unit) -> DataFrame:
    """Daily means from daily archives, counting each reading only in its own day's archive."""
    return daily_mean(same_day(price_readings(day_readings, strict=True, keep_no_value=True, **unit)))


def day_archive_totals(day_readings: DataFrame, **unit) -> DataFrame:
    """One pass over daily readings: per (archive day, exact fuel name) the element count and same-day sums.

    ``elements`` counts every reading of the archive, usable or not, so a
    caller can tell an archive without readings from one whose readings are
    all stale; ``readings``, ``_sum`` and ``_valued`` cover the used same-day
    readings that the daily mean is made of.  Malformed used readings fail
    the query.  The result has one row per archive and fuel, small enough to
    materialise and check before anything is written.
    """
    used = R.is_complete() & (F.col("maj") != "")
    checked = day_readings.withColumns({"_ts": R.strict_timestamp(used=used), "_raw": R.strict_price(used=used)})
    same = used & (F.to_date("_ts") == F.col("file_date"))
    m = R.millionths(R.in_euros("_raw", "_ts", **unit))
    return checked.groupBy("file_date", "nom").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count(F.when(same, F.lit(1))).alias("readings"),
        F.sum(F.when(same, m)).alias("_sum"),
        F.count(F.when(same, m)).alias("_valued"),
    )


def means_from_day_totals(totals: DataFrame) -> DataFrame:
    """Daily means (fuel_type, date, average_price) from :func:`day_archive_totals`."""
    return totals.where(F.col("readings") > 0).select(
        F.col("nom").alias("fuel_type"),
        F.col("file_date").alias("date"),
        R.rounded_mean_of_millionths("_sum", "_valued").alias("average_price"),
    )


def daily_mean_all_copies(day_readings: DataFrame) -> DataFrame:
    """Daily means over every copy in every daily archive (no same-day filter), with reading counts.

    Malformed readings are left out.
    """
    priced = price_readings(day_readings, strict=False, keep_no_value=True)
    return exact_mean(priced, ["nom", "day"]).select(
        F.col("nom").alias("fuel_type"), F.col("day").alias("date"), "average_price", "n_readings"
    )


def daily_vs_all_copies(day_readings: DataFrame) -> DataFrame:
    """Same-day mean next to the all-copies mean per fuel and day; malformed readings skipped.

    Both means come out of one aggregation: the same-day sums are conditional
    sums, so the readings are scanned and shuffled once.
    """
    priced = price_readings(day_readings, strict=False, keep_no_value=True)
    m = R.millionths("price")
    is_same = F.col("day") == F.col("file_date")
    agg = priced.groupBy("nom", "day").agg(
        F.sum(m).alias("_all_s"),
        F.count(m).alias("_all_n"),
        F.sum(F.when(is_same, m)).alias("_same_s"),
        F.count(F.when(is_same, m)).alias("_same_n"),
    )
    same = R.rounded_mean_of_millionths("_same_s", "_same_n")
    every = R.rounded_mean_of_millionths("_all_s", "_all_n")
    return agg.select(
        F.col("nom").alias("fuel_type"),
        F.col("day").alias("date"),
        same.alias("same_day_price"),
        every.alias("all_copies_price"),
        (every - same).alias("diff"),
    )


def daily_price_stats(year_readings: DataFrame) -> DataFrame:
    """Count, min, max, unrounded mean and sample standard deviation per fuel and day."""
    priced = price_readings(year_readings, strict=True, keep_no_value=False)
    return priced.groupBy("nom", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        unrounded_mean().alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    ).withColumnsRenamed({"nom": "fuel_type", "day": "date"})


def exact_median(priced: DataFrame, keys: Iterable[str], price: str = "price") -> DataFrame:
    """Exact median of ``price`` per group (mean of the two middle values when even) and the count ``n``.

    Readings are first reduced map-side to a histogram of (price, copies) per
    group; the exact percentile then weighs each distinct price by its
    copies, so its work and memory follow the number of distinct prices in a
    group rather than the number of readings.
    """
    keys = list(keys)
    hist = priced.groupBy(*keys, price).agg(F.count(F.lit(1)).alias("_copies"))
    return hist.groupBy(*keys).agg(
        F.percentile(price, 0.5, F.col("_copies")).alias("median"), F.sum("_copies").alias("n")
    )


def daily_median_exact(year_readings: DataFrame) -> DataFrame:
    """Exact median price per fuel and day, with the number of readings."""
    priced = price_readings(year_readings, strict=True, keep_no_value=False)
    return exact_median(priced, ["nom", "day"]).select(
        F.col("nom").alias("fuel_type"), F.col("day").alias("date"), F.col("median").alias("median_price"), "n"
    )


def daily_quantiles_approx(year_readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per fuel and day, with an exact count.

    A mergeable quantile sketch per group: rank error is at most n / accuracy
    (0.1% of the group by default), whatever the group's size, in fixed memory.
    """
    priced = price_readings(year_readings, strict=True, keep_no_value=False)
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return priced.groupBy("nom", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        F.col("nom").alias("fuel_type"),
        F.col("day").alias("date"),
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def monthly_mean_prices(year_readings: DataFrame) -> DataFrame:
    """Mean price per fuel per calendar month, each reading weighing the same."""
    priced = price_readings(year_readings, strict=True, keep_no_value=True).withColumn(
        "month", R.month_start("day")
    )
    return exact_mean(priced, ["nom", "month"]).select(
        F.col("nom").alias("fuel_type"), "month", "average_price", "n_readings"
    )


def station_weighted_daily_mean(year_readings: DataFrame) -> DataFrame:
    """Mean price per fuel and day over the stations' own means, so frequent reporters can't skew it.

    Malformed and 'nan' readings are ignored.  A busy station's readings are
    summed before the shuffle.
    """
    priced = price_readings(year_readings, strict=False, keep_no_value=False)
    per_station = priced.groupBy("nom", "day", "station_id").agg(F.avg("price").alias("mean"), F.count(F.lit(1)).alias("n"))
    return per_station.groupBy(F.col("nom").alias("fuel_type"), F.col("day").alias("date")).agg(
        F.avg("mean").alias("average_price"), F.count(F.lit(1)).alias("stations"), F.sum("n").alias("readings")
    )


def fuel_spread_daily(year_readings: DataFrame) -> DataFrame:
    """Daily gaps SP98 - E10 and E10 - Gazole between unrounded daily means.

    Only the three fuels are read, and the pivot is a single aggregation with
    one conditional mean per fuel.
    """
    fuels = ["SP98", "E10", "Gazole"]
    priced = price_readings(year_readings.where(F.col("nom").isin(fuels)), strict=True, keep_no_value=True)
    m = R.millionths("price")

    def mean_of(fuel):
        fm = F.when(F.col("nom") == fuel, m)
        return F.sum(fm).cast("double") / (F.count(fm).cast("double") * F.lit(1_000_000.0))

    per_day = priced.groupBy("day").agg(*[mean_of(f).alias(f) for f in fuels])
    return per_day.where(F.col("SP98").isNotNull() & F.col("E10").isNotNull()).select(
        F.col("day").alias("date"),
        (F.col("SP98") - F.col("E10")).alias("sp98_minus_e10"),
        (F.col("E10") - F.col("Gazole")).alias("e10_minus_gazole"),
    )


def stations_reporting_daily(day_readings: DataFrame) -> DataFrame:
    """Distinct stations and readings per fuel per day, same-day readings only."""
    ts = R.parse_timestamp()
    kept = day_readings.where(R.is_complete()).where(F.to_date(ts) == F.col("file_date"))
    return kept.groupBy("nom", "file_date").agg(
        F.countDistinct("station_id").alias("stations"), F.count(F.lit(1)).alias("readings")
    ).select(F.col("nom").alias("fuel_type"), F.col("file_date").alias("date"), "stations", "readings")


def stations_reporting_approx(year_readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct stations per fuel per month from mergeable HLL sketches.

    With ``lg_k=14`` the relative standard error is below 1%; small groups are
    counted exactly, since a sketch keeps its exact list until it fills.
    """
    month_ok = F.col("maj").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])")
    month = F.make_date(F.substring("maj", 1, 4).cast("int"), F.substring("maj", 6, 2).cast("int"), F.lit(1))
    kept = year_readings.where(R.is_complete() & month_ok).withColumn("month", month)
    return kept.groupBy("nom", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_k)).alias("stations")
    ).select(F.col("nom").alias("fuel_type"), "month", "stations")


def cheapest_stations_daily(day_readings: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` cheapest stations per fuel and day by their lowest same-day price.

    Readings are first reduced to one best price per (fuel, day, station) with a
    map-side combine; the ranking window then sees one row per station, so its
    partitions are bounded by the number of stations, not readings.
    """
    priced = price_readings(day_readings, strict=False, keep_no_value=False)
    best = same_day(priced).groupBy("nom", "file_date", "station_id").agg(F.min("price").alias("price"))
    w = Window.partitionBy("nom", "file_date").orderBy("price", "station_id")
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        F.col("nom").alias("fuel_type"), F.col("file_date").alias("date"), "rank", "station_id", "price"
    )
