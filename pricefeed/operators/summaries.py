"""Small mergeable summaries of each archive day, and prices over any span of days from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.operators.cleaning import same_day
from pricefeed.operators.stations import valid_prices

# Sizes of the sketches.  Ranks err by about 0.4% of the readings, also after
# merging any number of days; station counts by about 1%, and hardly up to
# some hundred.  A summary takes some 30 KB at most.
PRICE_SKETCH, STATION_SKETCH = 800, 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def store_day_summaries(day_readings: DataFrame, path: str) -> DataFrame:
    """One summary per archive day and exact fuel name, written to ``path`` and read back.

    It holds the number of priced readings dated on the archive's own day, a
    sketch of their prices and one of their stations.  Days that are written
    again replace their summaries; other days stay.
    """
    priced = same_day(valid_prices(day_readings))
    summaries = priced.groupBy("file_date", "nom").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double("price", PRICE_SKETCH).alias("prices"),
        F.hll_sketch_agg("station_id", STATION_SKETCH).alias("stations"),
    )
    writer = summaries.repartition("file_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_date").parquet(path)
    return day_readings.sparkSession.read.schema("nom string, n long, prices binary, stations binary, file_date date").parquet(path)


def months_and_whole(summaries: DataFrame) -> DataFrame:
    """Every calendar month with a reading, in full, and the span of all days with one."""
    days = summaries.select("file_date").distinct()
    months = days.select(F.trunc("file_date", "month").alias("first_day"), F.last_day("file_date").alias("last_day"))
    whole = days.agg(F.min("file_date").alias("first_day"), F.max("file_date").alias("last_day")).where("first_day is not null")
    return months.unionByName(whole)


def price_spans(summaries: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Number of readings, price quantiles and stations per span and fuel, from day summaries alone.

    ``spans`` has first_day and last_day, both included; by default those of
    :func:`months_and_whole`.  Quantiles are prices that occur.
    """
    spans = (months_and_whole(summaries) if spans is None else spans).select("first_day", "last_day").distinct()
    days = spans.where("first_day <= last_day").withColumn("file_date", F.explode(F.sequence("first_day", "last_day")))
    merged = (
        summaries.join(days, "file_date")
        .groupBy("first_day", "last_day", F.col("nom").alias("fuel_type"))
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("prices").alias("_prices"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations"),
        )
    )
    quantiles = [F.kll_sketch_get_quantile_double("_prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("first_day", "last_day", "fuel_type", "n", *quantiles, "stations")
