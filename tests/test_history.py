"""Prices over time, on a few readings worked out by hand (invented for the tests)."""

from datetime import date, datetime

from pricefeed import session
from pricefeed.operators import audit, history, stations
from pricefeed.plans.store import store_by_station
from pricefeed.session import scratch_path
from pricefeed.sources.tables import TARGET_SCHEMA

SCHEMA = "station_id long, nom string, id string, maj string, valeur string"


def readings(spark, *rows):
    return spark.createDataFrame([(s, n, "1", m, v) for s, n, m, v in rows], SCHEMA)


def times(text):
    return datetime.fromisoformat(text)


def test_annual_price_in_force_at_each_daily_reading(spark):
    annual = readings(
        spark,
        (1, "Gazole", "2020-05-01T10:00:00", "1300"),  # long before any daily reading
        (1, "Gazole", "2021-12-30 08:00:00", "1500"),
        (1, "Gazole", "2021-12-30 08:00:00", "1510"),  # the same moment: the higher price counts
        (1, "Gazole", "2022-01-02T12:00:00", "1.6"),
        (1, "gazole", "2022-01-02T09:00:00", "9.9"),  # another name
        (2, "E10", "2022-01-03T00:00:00", "1.7"),  # later than its daily readings
        (3, "E10", "2019-01-01T00:00:00", "1400"),
        (1, "Gazole", "2022-01-02T11:59:59", "nan"),
    )
    daily = readings(
        spark,
        (1, "Gazole", "2021-12-29T07:00:00", "1499"),
        (1, "Gazole", "2021-12-30T08:00:00", "1520"),
        (1, "Gazole", "2022-01-02T11:00:00", "1.55"),
        (1, "Gazole", "2022-01-02T11:00:00", "1.55"),
        (1, "Gazole", "2022-01-02T12:00:01", "1.65"),
        (2, "E10", "2022-01-02T23:59:59", "1.8"),
        (3, "E10", "2022-01-02T23:59:59", "1.8"),
        (3, "E10", "junk", "1.8"),
    )
    got = {tuple(r) for r in history.daily_vs_annual_readings(daily, annual).collect()}
    assert got == {
        (1, "Gazole", times("2021-12-29T07:00:00"), 1.499, times("2020-05-01T10:00:00"), 1.3, 0.199),
        (1, "Gazole", times("2021-12-30T08:00:00"), 1.52, times("2021-12-30T08:00:00"), 1.51, 0.01),
        (1, "Gazole", times("2022-01-02T11:00:00"), 1.55, times("2021-12-30T08:00:00"), 1.51, 0.04),
        (1, "Gazole", times("2022-01-02T12:00:01"), 1.65, times("2022-01-02T12:00:00"), 1.6, 0.05),
        (2, "E10", times("2022-01-02T23:59:59"), 1.8, None, None, None),
        (3, "E10", times("2022-01-02T23:59:59"), 1.8, times("2019-01-01T00:00:00"), 1.4, 0.4),
    }


def test_readings_of_one_feed_only(spark):
    some, none = readings(spark, (1, "E10", "2022-01-02T11:00:00", "1.5")), readings(spark).limit(0)
    assert history.daily_vs_annual_readings(none, some).count() == 0
    assert [r["annual_price"] for r in history.daily_vs_annual_readings(some, none).collect()] == [None]


def test_spells_end_after_fourteen_days(spark):
    got = history.reporting_spells(
        readings(
            spark,
            (1, "E10", "2021-01-01T08:00:00", "x"),
            (1, "E10", "2021-01-01 08:00:00", "1"),
            (1, "E10", "2021-01-01T20:00:00", "1"),
            (1, "E10", "2021-01-15T20:00:00", "1"),  # exactly 14 days later
            (1, "E10", "2021-01-29T20:00:01", "1"),  # one second more
            (1, "e10", "2021-01-20T20:00:01", "1"),
        )
    ).collect()
    assert {tuple(r) for r in got} == {
        (1, "E10", times("2021-01-01T08:00:00"), times("2021-01-15T20:00:00"), 3, 2),
        (1, "E10", times("2021-01-29T20:00:01"), times("2021-01-29T20:00:01"), 1, 1),
        (1, "e10", times("2021-01-20T20:00:01"), times("2021-01-20T20:00:01"), 1, 1),
    }


def many_readings(spark):
    return spark.range(300).selectExpr("id % 60 station_id", "if(id % 2 = 0, 'E10', 'SP98') nom", "'1' id", "concat('2022-01-0', 1 + id % 7, 'T10:00:00') maj", "'1.5' valeur")


def test_more_readings_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    compared = history.daily_vs_annual_readings(many_readings(spark), many_readings(spark).hint("merge"))
    assert compared.where("difference = 0").count() == 300
    assert compared.rdd.getNumPartitions() >= 60


def test_more_readings_are_joined_to_periods_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert history.price_periods(many_readings(spark)).rdd.getNumPartitions() >= 30
    assert stations.price_points(many_readings(spark)).rdd.getNumPartitions() >= 30


def test_periods_of_unchanged_price(spark):
    rows = [
        (1, "E10", "2022-01-01T08:00:00", "1.5"),
        (1, "E10", "2022-01-01T09:00:00", "1.5"),
        (1, "E10", "2022-01-01T10:00:00", "1.6"),
        (1, "E10", "2022-01-01T11:00:00", "1.5"),
        (1, "E10", "2022-01-03T08:00:00", "1.5"),
        (1, "E10", "2022-01-04T08:00:00", "1.4"),
        (1, "E10", "2022-01-04T08:00:00", "1.7"),
    ]
    got = {tuple(r)[2:] for r in history.price_periods(readings(spark, *rows, *rows[:3])).collect()}
    assert got == {
        (1.5, times("2022-01-01T08:00:00"), times("2022-01-01T10:00:00"), times("2022-01-01T09:00:00"), 2),
        (1.6, times("2022-01-01T10:00:00"), times("2022-01-01T11:00:00"), times("2022-01-01T10:00:00"), 1),
        (1.5, times("2022-01-01T11:00:00"), times("2022-01-04T08:00:00"), times("2022-01-03T08:00:00"), 2),
        (1.7, times("2022-01-04T08:00:00"), None, times("2022-01-04T08:00:00"), 1),
    }


def test_station_joins_of_stored_tables_need_no_shuffle(spark):
    tag = scratch_path(spark, "x").rsplit("/", 1)[-1]
    history_table, sites = (
        store_by_station(spark.range(500).selectExpr("id % 90 station_id", f"id {column}"), f"{column}_{tag}", scratch_path(spark, column), buckets=4)
        for column in ("price", "area")
    )
    joined = history_table.hint("merge").join(sites, "station_id").groupBy("station_id").count()
    assert joined.count() == 90
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_index_compares_each_station_with_itself(spark):
    got = history.matched_price_index(
        readings(
            spark,
            (1, "E10", "2021-01-05T08:00:00", "1000"),
            (2, "E10", "2021-01-05T08:00:00", "2000"),
            (1, "E10", "2021-02-05T08:00:00", "1100"),
            (1, "E10", "2021-02-06T08:00:00", "1300"),
            (3, "E10", "2021-02-06T08:00:00", "9000"),
            (2, "E10", "2021-04-06T08:00:00", "2000"),  # not there the month before
            (2, "E10", "2021-05-06T08:00:00", "1000"),
            (2, "E10", "2021-05-06T09:00:00", "0"),
        )
    ).orderBy("month")
    assert [(r["month"].month, r["matched"], r["change"] and round(r["change"], 9), round(r["price_index"], 9)) for r in got.collect()] == [
        (1, 0, None, 100),
        (2, 1, 1.2, 120),
        (4, 0, None, 100),
        (5, 1, 0.5, 50),
    ]


def test_what_the_target_table_said_after_a_run(spark):
    def row(day, price, trigger, run):
        return "E10", date(2022, 1, day), price, 4, datetime(2022, 1, 9, trigger), datetime(2022, 1, run)

    target = spark.createDataFrame([row(1, 1.5, 1, 10), row(1, 1.5, 1, 10), row(1, 1.4, 0, 10), row(1, None, 1, 12), row(1, 1.5, 1, 11), row(2, 1.7, 1, 11)], TARGET_SCHEMA)
    versions = audit.stored_price_versions(target)
    got = sorted((r["date"].day, r["version"], r["average_price"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in versions.collect())
    assert got == [(1, 1, 1.5, 10, 11), (1, 2, 1.5, 11, 12), (1, 3, None, 12, None), (2, 1, 1.7, 11, None)]
    assert audit.prices_as_of(versions, datetime(2022, 1, 9)).count() == 0
    assert {(r["date"].day, r["average_price"]) for r in audit.prices_as_of(versions, datetime(2022, 1, 11)).collect()} == {(1, 1.5), (2, 1.7)}
    assert {(r["date"].day, r["average_price"]) for r in audit.prices_as_of(versions, datetime(2023, 1, 1)).collect()} == {(1, None), (2, 1.7)}
