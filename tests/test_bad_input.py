"""Odd and malformed readings (all values invented for the tests)."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from pricefeed.operators import cleaning, daily
from pricefeed.sources.tables import flatten_feed

from feed_rows import day_feed_frame

D = date(2022, 3, 27)


def means(spark, readings):
    feed = day_feed_frame(spark, [(D, 1, n, i, m, v) for n, i, m, v in readings])
    return {(r["fuel_type"], r["date"]): r["average_price"] for r in daily.daily_prices_for_days(flatten_feed(feed)).collect()}


@pytest.mark.parametrize("bad", ["", "1,5", "1.5d", " 1.5", "inf"])
def test_malformed_price_fails(spark, bad):
    with pytest.raises((PySparkException, Py4JJavaError)):
        means(spark, [("E10", "5", "2022-03-27T08:00:00", "1.5"), ("E10", "5", "2022-03-27T09:00:00", bad)])


@pytest.mark.parametrize("bad", ["junk", "2022-03-27", "2022-03-27T08:00", "2022-02-30T08:00:00", "2022-03-27T08:00:00Z"])
def test_malformed_time_fails(spark, bad):
    with pytest.raises((PySparkException, Py4JJavaError)):
        means(spark, [("E10", "5", bad, "1.5")])


def test_malformed_text_fails_even_when_only_counted(spark):
    feed = day_feed_frame(spark, [(D, 1, "E10", "5", "junk", "1.5")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        cleaning.typed_readings(flatten_feed(feed)).count()


def test_nan_is_skipped_and_all_nan_group_is_null(spark):
    got = means(
        spark,
        [("E10", "5", "2022-03-27T08:00:00", "1.5"), ("E10", "5", "2022-03-27T09:00:00", "nan"), ("E85", "3", "2022-03-27T09:00:00", "NaN")],
    )
    assert got == {("E10", D): 1.5, ("E85", D): None}


def test_empty_time_is_dropped_and_dst_gap_kept(spark):
    got = means(spark, [("E10", "5", "", "9.9"), ("E10", "5", "2022-03-27T02:30:00", "1.5")])
    assert got == {("E10", D): 1.5}


def test_names_are_exact(spark):
    got = means(
        spark,
        [("E10", "5", "2022-03-27T08:00:00", "1.5"), ("e10", "5", "2022-03-27T08:00:00", "1.6"),
         ("E10 ", "5", "2022-03-27T08:00:00", "1.7"), ("", "5", "2022-03-27T08:00:00", "1.8")],
    )
    assert got == {("E10", D): 1.5, ("e10", D): 1.6, ("E10 ", D): 1.7, ("", D): 1.8}


def test_missing_code_drops_a_valid_price(spark):
    assert means(spark, [("E10", None, "2022-03-27T08:00:00", "1.5"), ("E10", "5", "2022-03-27T08:00:00", "1.7")]) == {("E10", D): 1.7}


def test_validation_reasons_in_order(spark):
    rows = [
        ("E10", None, "x", "y"), ("E10", "5", "", "y"), ("E10", "5", "junk", "y"), ("E10", "5", "2022-03-27T08:00:00", "1,5"),
        ("E10", "5", "2022-03-27T08:00:00", "NAN"), ("E10", "5", "2022-03-26T08:00:00", "1.5"), ("E10", "5", "2022-03-27 08:00:00", "1.5"),
    ]
    feed = day_feed_frame(spark, [(D, i, *r) for i, r in enumerate(rows)])
    got = [r["reason"] for r in cleaning.classify_readings(flatten_feed(feed)).orderBy("station_id").collect()]
    assert got == ["incomplete", "empty_maj", "bad_maj", "bad_valeur", "no_value", "stale", "ok"]
    assert tuple(got) == cleaning.VALIDATION_REASONS
