"""Prices over spans of days from stored summaries, against the readings themselves."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from pricefeed.operators.cleaning import same_day
from pricefeed.operators.stations import valid_prices
from pricefeed.operators.summaries import price_spans, store_day_summaries
from pricefeed.session import scratch_path
from pricefeed.sources import tables as S

from table_folders import data_folder


def within_bounds(row, readings):
    prices, stations = sorted(readings["price"]), readings["station_id"].nunique()
    assert row["n"] == len(prices)
    assert row["stations"] == stations if stations <= 100 else abs(row["stations"] - stations) <= 0.05 * stations
    for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
        ranks = [i + 1 for i, p in enumerate(prices) if p == row[name]]
        wanted, slack = math.ceil(q * len(prices)), max(1, 0.02 * len(prices))
        assert ranks and ranks[0] - slack <= wanted <= ranks[-1] + slack


def test_spans_of_the_daily_feed(spark):
    readings = S.day_readings(spark, data_folder("odd"))
    stored = store_day_summaries(readings, scratch_path(spark, "test-summaries"))
    priced = same_day(valid_prices(readings)).select("day", "nom", "price", "station_id").toPandas()
    got = price_spans(stored).collect()
    assert {(r["first_day"], r["last_day"]) for r in got} >= {(date(2021, 12, 1), date(2021, 12, 31)), (date(2022, 2, 1), date(2022, 2, 28))}
    for r in got:
        within_bounds(r, priced[(priced["nom"] == r["fuel_type"]) & (priced["day"] >= r["first_day"]) & (priced["day"] <= r["last_day"])])
    assert sum(r["n"] for r in got) == 2 * len(priced)  # each reading is in its month and in the whole span


def test_many_merged_days_keep_the_bounds_and_reloaded_days_replace_theirs(spark):
    first = date(2022, 1, 1)
    day = F.date_add(F.lit(first), (F.col("id") % 40).cast("int"))
    made = spark.range(60_000).select(
        day.alias("file_date"),
        (F.col("id") % 700).alias("station_id"),
        F.lit("E10").alias("nom"),
        F.lit("5").alias("id"),
        F.concat(day.cast("string"), F.lit("T08:00:00")).alias("maj"),
        F.format_string("%.3f", 1 + (F.xxhash64("id") % 1000) / 1000).alias("valeur"),
    )
    path = scratch_path(spark, "test-summaries")
    store_day_summaries(made, path)
    stored = store_day_summaries(made.where(F.col("file_date") == F.lit(first)), path)
    spans = spark.createDataFrame([(first, first + timedelta(39))] * 2 + [(first + timedelta(3), first)], "first_day date, last_day date")
    (row,) = price_spans(stored, spans).collect()
    within_bounds(row, valid_prices(made).select("price", "station_id").toPandas())
