"""The hand-worked golden example: daily job vs backfill over twelve readings."""

from datetime import date

import pytest

from pricefeed.operators import daily
from pricefeed.operators.cleaning import complete_readings
from pricefeed.sources.tables import flatten_feed

from feed_rows import GOLDEN, day_feed_frame, year_readings_frame


def as_dict(df):
    return {(r["fuel_type"], r["date"]): r["average_price"] for r in df.collect()}


def test_daily_job_counts_each_reading_in_its_own_day(spark):
    readings = flatten_feed(day_feed_frame(spark, GOLDEN))
    got = as_dict(daily.daily_prices_for_days(readings))
    assert got == {
        ("Gazole", date(2021, 12, 31)): 1.56,
        ("E10", date(2022, 1, 1)): 1.66,
        ("SP98", date(2022, 1, 1)): 1.562,
    }


def test_backfill_counts_every_copy(spark):
    got = as_dict(daily.backfill_prices(year_readings_frame(spark, GOLDEN)))
    assert got == {
        ("E10", date(2021, 12, 30)): 1.62,
        ("Gazole", date(2021, 12, 31)): 1.57,
        ("E10", date(2022, 1, 1)): 1.66,
        ("SP98", date(2022, 1, 1)): 1.562,
    }


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_result_does_not_depend_on_partitioning(spark, partitions):
    frame = year_readings_frame(spark, GOLDEN * 5).repartition(partitions)
    got = as_dict(daily.backfill_prices(frame))
    assert got[("SP98", date(2022, 1, 1))] == 1.562
    assert got[("Gazole", date(2021, 12, 31))] == 1.57


def test_many_days_equal_union_of_single_days(spark):
    feed = day_feed_frame(spark, GOLDEN)
    both = as_dict(daily.daily_prices_for_days(flatten_feed(feed)))
    one = {}
    for d in (date(2021, 12, 31), date(2022, 1, 1)):
        one.update(as_dict(daily.daily_prices_for_days(flatten_feed(feed.where(feed.file_date == d)))))
    assert both == one


def test_complete_readings_lose_their_fuel_code_and_nothing_else(spark):
    got = complete_readings(flatten_feed(day_feed_frame(spark, GOLDEN)))
    assert got.columns == ["period_key", "file_date", "station_id", "nom", "maj", "valeur"]
    want = [(f"{day:%Y%m%d}", day, station, nom, maj, value) for day, station, nom, code, maj, value in GOLDEN if code is not None]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) == 10
