"""Physical plan checks: pushdown, pruning, one exchange per aggregate, Python only where needed."""

from datetime import date

import pytest

from pricefeed import batch

from table_folders import data_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapGroupsInArrow", "MapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_mean_is_one_exchange_with_pushdown_and_pruning(spark):
    p = plan(batch.backfill_prices(spark, data_folder("sf0.001")))
    assert p.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(nom), IsNotNull(id), IsNotNull(maj), IsNotNull(valeur), Not(EqualTo(maj,))]" in p
    assert "ReadSchema: struct<nom:string,id:string,maj:string,valeur:string>" in p
    assert "partial_sum" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_chosen_days_are_pushed_to_the_scan(spark):
    from pyspark.sql import functions as F

    from pricefeed.operators.daily import day_archive_totals
    from pricefeed.sources import tables as S

    feed = S.day_feed(spark, data_folder("sf0.001"))
    days = [date(2022, 1, 3), date(2022, 1, 4)]
    p = plan(day_archive_totals(S.flatten_feed(feed.where(F.col("file_date").isin(days)))))
    assert "In(file_date" in p
    assert p.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [n for n in ("daily_price_stats", "daily_median_exact", "monthly_mean_prices", "station_latest_prices",
                 "station_activity_span", "archive_quality_profile", "cheapest_stations_daily", "station_price_changes",
                 "station_deviation_from_mean", "price_outliers", "stored_vs_recomputed", "daily_vs_all_copies")],
)
def test_no_python_in_plan(spark, name):
    p = plan(getattr(batch, name)(spark, data_folder("sf0.001")))
    assert not any(n in p for n in PYTHON_NODES)


def test_per_station_aggregates_combine_map_side(spark):
    for name in ("station_latest_prices", "station_update_frequency", "heavy_hitter_stations"):
        p = plan(getattr(batch, name)(spark, data_folder("sf0.001")))
        assert "partial_" in p, name


@pytest.mark.parametrize("name", ["price_outliers", "reading_anomaly_model"])
def test_readings_meet_their_daily_median_without_a_shuffle(spark, name):
    p = plan(getattr(batch, name)(spark, data_folder("sf0.001")))
    assert "BroadcastHashJoin" in p
    assert "hashpartitioning" not in p
    assert p.count("maj:string") == 1  # one scan of the readings


def test_single_scan_aggregates(spark):
    from pricefeed.operators.daily import year_archive_totals
    from pricefeed.sources import tables as S

    deviation = plan(batch.station_deviation_from_mean(spark, data_folder("sf0.001")))
    assert deviation.count("FileScan") == 1
    totals = plan(year_archive_totals(S.year_readings(spark, data_folder("sf0.001"))))
    assert totals.count("FileScan") == 1 and totals.count("Exchange ") == 1
