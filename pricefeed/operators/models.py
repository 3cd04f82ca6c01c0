"""Learned views of the prices: short-term forecasts, reading anomaly scores and change points.

All three are fitted with DataFrame aggregates and windows.  The forecast and
the change points work on the stored daily series (one row per fuel and day);
the anomaly model learns one small profile per (station, fuel) from the
readings and scores readings by joining that profile back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.operators.cleaning import price_readings
from pricefeed.operators.daily import exact_median
from pricefeed.operators.series import stored_series
from pricefeed.session import materialised

# A normal distribution's interquartile range is 1.349 standard deviations.
IQR_TO_SIGMA = 1.349


def price_forecast(target: DataFrame, horizon: int = 7, window: int = 28) -> DataFrame:
    """Forecast each fuel's average price for the ``horizon`` days after its last stored day.

    Per fuel, a least-squares line is fitted to the last ``window`` calendar
    days of the stored series (feed source, latest run per day, valued days
    only); the forecast continues that trend from the last stored price.
    With fewer than two training days the forecast stays flat.
    """
    series = stored_series(target, valued_only=True)
    last = series.groupBy("fuel_type").agg(
        F.max("date").alias("last_date"), F.max_by("average_price", "date").alias("last_price")
    )
    train = series.join(last, "fuel_type").where(F.col("date") > F.date_sub("last_date", window))
    t = F.datediff("date", "last_date").cast("double")
    p = F.col("average_price")
    fit = train.groupBy("fuel_type", "last_date", "last_price").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(t).alias("st"),
        F.sum(p).alias("sp"),
        F.sum(t * t).alias("stt"),
        F.sum(t * p).alias("stp"),
    )
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(
        (F.col("n") >= 2) & (denominator != 0), (F.col("n") * F.col("stp") - F.col("st") * F.col("sp")) / denominator
    ).otherwise(F.lit(0.0))
    fitted = fit.select("fuel_type", "last_date", "last_price", "n", slope.alias("slope_per_day"))
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select(
        "fuel_type",
        F.date_add("last_date", F.col("horizon")).alias("date"),
        F.col("horizon").cast("int").alias("horizon"),
        (F.col("last_price") + F.col("slope_per_day") * F.col("horizon")).alias("forecast"),
        "slope_per_day",
        F.col("n").alias("training_days"),
    )


def reading_anomaly_scores(
    year_readings: DataFrame, score_from: str, min_spread: float = 0.005, threshold: float = 6.0
) -> DataFrame:
    """Score readings of archives ``score_from`` onward against what each station usually charges.

    The model learns, from archives before ``score_from``, each (station,
    fuel)'s typical log-ratio of its price to the national median of that fuel
    and day (the median of that ratio) and its robust spread (interquartile
    range / 1.349, floored at ``min_spread``).  Stations without history fall
    back to the fuel's profile.  A reading's ``score`` is its distance from
    the expected price in robust standard deviations; ``suspect`` marks scores
    above ``threshold``, such as a price typed in the wrong unit.

    The daily medians and the profiles are small and written first, so the
    readings are joined with them without a shuffle; fit and scoring each read
    only their own archives.  Station and fuel profiles come out of one
    ``rollup`` aggregation of mergeable quantile sketches.
    """
    priced = price_readings(year_readings, strict=False, keep_no_value=False).where(F.col("price") > 0)
    medians = exact_median(priced, ["nom", "day"]).select("nom", "day", F.col("median").alias("day_median"))
    rel = priced.join(materialised(medians, "daily-medians"), ["nom", "day"]).select(
        "period_key", "station_id", "nom", "ts", "price", "day_median", F.log(F.col("price") / F.col("day_median")).alias("rel")
    )
    quartiles = F.percentile_approx("rel", [0.25, 0.5, 0.75], 10_000)
    profiles = (
        rel.where(F.col("period_key") < score_from)
        .rollup("nom", "station_id")
        .agg(quartiles.alias("_q"), F.grouping_id().alias("_level"))
        .select(
            "nom",
            "station_id",
            "_level",
            F.col("_q")[1].alias("center"),
            ((F.col("_q")[2] - F.col("_q")[0]) / F.lit(IQR_TO_SIGMA)).alias("spread"),
        )
    )
    profiles = materialised(profiles, "price-profiles")
    station = profiles.where(F.col("_level") == 0).select(
        "nom", "station_id", F.col("center").alias("station_center"), F.col("spread").alias("station_spread")
    )
    fuel = profiles.where(F.col("_level") == 1).select(
        "nom", F.col("center").alias("fuel_center"), F.col("spread").alias("fuel_spread")
    )
    scored = (
        rel.where(F.col("period_key") >= score_from)
        .join(station, ["station_id", "nom"], "left")
        .join(fuel, ["nom"], "left")
    )
    center = F.coalesce("station_center", "fuel_center", F.lit(0.0))
    spread = F.greatest(F.coalesce("station_spread", "fuel_spread", F.lit(0.0)), F.lit(min_spread))
    score = F.abs(F.col("rel") - center) / spread
    return scored.select(
        "period_key",
        "station_id",
        F.col("nom").alias("fuel_type"),
        F.col("ts").alias("maj"),
        "price",
        (F.col("day_median") * F.exp(center)).alias("expected_price"),
        score.alias("score"),
        (score > F.lit(threshold)).alias("suspect"),
    )


def price_change_points(target: DataFrame, half_window: int = 14, min_score: float = 4.0) -> DataFrame:
    """Days where a fuel's stored series shifts its level or its trend.

    For each stored day, the ``half_window`` valued days before it are
    compared with the ``half_window`` days from it on: the level score is the
    difference of means over its standard error, the trend score the
    difference of least-squares slopes over the spread of day-to-day changes.
    A day is reported when its score is at least ``min_score`` and the
    largest within ``half_window`` days on either side.
    """
    series = stored_series(target, valued_only=True)
    order = Window.partitionBy("fuel_type").orderBy("date")
    s = series.withColumn("i", F.row_number().over(order).cast("double"))
    before = order.rowsBetween(-half_window, -1)
    after = order.rowsBetween(0, half_window - 1)
    p, i = F.col("average_price"), F.col("i")

    def slope(w):
        n = F.count(p).over(w)
        sx, sy = F.sum(i).over(w), F.sum(p).over(w)
        sxx, sxy = F.sum(i * i).over(w), F.sum(i * p).over(w)
        return (n * sxy - sx * sy) / (n * sxx - sx * sx)

    stats = s.select(
        "fuel_type",
        "date",
        F.count(p).over(before).alias("nb"),
        F.count(p).over(after).alias("na"),
        F.avg(p).over(before).alias("mean_before"),
        F.avg(p).over(after).alias("mean_after"),
        F.var_samp(p).over(before).alias("var_before"),
        F.var_samp(p).over(after).alias("var_after"),
        slope(before).alias("slope_before"),
        slope(after).alias("slope_after"),
        (p - F.lag(p).over(order)).alias("step"),
    )
    noise = stats.groupBy("fuel_type").agg(F.stddev_samp("step").alias("step_sd"))
    full = stats.join(noise, "fuel_type").where((F.col("nb") == half_window) & (F.col("na") == half_window))
    eps = F.lit(1e-9)
    level = F.abs(F.col("mean_after") - F.col("mean_before")) / F.sqrt(
        (F.col("var_before") + F.col("var_after")) / F.lit(half_window) + eps
    )
    trend = F.abs(F.col("slope_after") - F.col("slope_before")) / (F.col("step_sd") / F.lit(half_window) + eps)
    scored = full.select(
        "fuel_type",
        "date",
        F.explode(
            F.array(
                F.struct(F.lit("level").alias("kind"), F.col("mean_before").alias("before"), F.col("mean_after").alias("after"), level.alias("score")),
                F.struct(F.lit("trend").alias("kind"), F.col("slope_before").alias("before"), F.col("slope_after").alias("after"), trend.alias("score")),
            )
        ).alias("c"),
    ).select("fuel_type", "date", "c.*")
    nearby = Window.partitionBy("fuel_type", "kind").orderBy(F.unix_date("date")).rangeBetween(-half_window, half_window)
    return scored.withColumn("_best", F.max("score").over(nearby)).where(
        (F.col("score") >= min_score) & (F.col("score") == F.col("_best"))
    ).drop("_best")
