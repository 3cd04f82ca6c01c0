"""Small tables with expected rows worked out by hand (all values invented for the tests)."""

from datetime import date, datetime

import pytest

from pricefeed.operators import audit, daily, quality, series, stations
from pricefeed.plans import jobs
from pricefeed.plans.store import RunContext, ledger_table, target_table
from pricefeed.session import scratch_path
from pricefeed.sources.tables import LEDGER_SCHEMA, TARGET_SCHEMA, flatten_feed

from feed_rows import day_feed_frame, year_readings_frame


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def near(expected):
    return [tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row) for row in sorted(expected, key=repr)]


def day(n, month=1):
    return date(2022, month, n)


RUN1, RUN2, RUN3 = (datetime(2022, 2, n, 5) for n in (1, 2, 3))


@pytest.fixture(scope="module")
def target(spark):
    stored = [
        ("E10", day(1), 1.0, 4, RUN1, RUN1),
        ("E10", day(1), 2.0, 4, RUN2, RUN2),  # a later run loaded the day again
        ("E10", day(2), None, 4, RUN1, RUN1),
        ("E10", day(5), 3.0, 4, RUN1, RUN1),
        ("E10", day(12), 2.5, 4, RUN1, RUN1),
        ("E10", day(3), 9.0, 7, RUN1, RUN1),  # another feed
        ("e10", day(20), 1.5, 4, RUN3, RUN3),  # another name
    ]
    return spark.createDataFrame(stored, TARGET_SCHEMA)


def test_stored_series(target):
    assert rows(series.moving_average_7d(target)) == near([
        ("E10", day(1), 2.0, 2.0, 1), ("E10", day(2), None, 2.0, 1), ("E10", day(5), 3.0, 2.5, 2),
        ("E10", day(12), 2.5, 2.5, 1), ("e10", day(20), 1.5, 1.5, 1),
    ])
    assert rows(series.day_over_day_change(target)) == near([
        ("E10", day(1), 2.0, None, None, None), ("E10", day(5), 3.0, day(1), 1.0, 4),
        ("E10", day(12), 2.5, day(5), -0.5, 7), ("e10", day(20), 1.5, None, None, None),
    ])
    assert rows(series.monthly_volatility(target)) == near([("E10", day(1), 2, 0.75, 1.5 / 2**0.5)])
    assert rows(series.ewma_price_series(target, 0.5)) == near([
        ("E10", day(1), 2.0, 2.0), ("E10", day(5), 3.0, 2.5), ("E10", day(12), 2.5, 2.5), ("e10", day(20), 1.5, 1.5),
    ])


def test_gaps_and_their_filling(target):
    missing = [3, 4, 6, 7, 8, 9, 10, 11]
    assert rows(series.series_gaps(target)) == near([(4, "E10", day(n)) for n in missing])
    filled = {r[1].day: r[2:] for r in rows(series.series_gap_fill(target)) if r[0] == "E10"}
    assert filled == {1: (2.0, False), 5: (3.0, False), 12: (2.5, False)} | {n: (2.0, True) for n in (2, 3, 4)} | {
        n: (3.0, True) for n in range(6, 12)
    }


def test_target_audits(target):
    assert rows(audit.high_water_mark_by_source_fuel(target)) == near([
        (4, "E10", day(12), 4, 8), (4, "e10", day(20), 1, 0), (7, "E10", day(3), 1, 17),
    ])
    assert rows(audit.target_duplicate_keys(target)) == near([(4, "E10", day(1), 2, 2, 1.0, 2.0)])


EPOCH = datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def ledger(spark):
    def event(run, seq, start, status, n=0, error=None):
        end = start.replace(minute=1) if seq else EPOCH
        return (run, seq, 4, start, start, end, status, n, error, error)

    events = [
        event("a", 0, RUN1, "WIP"), event("a", 1, RUN1, "OK", 5),
        event("b", 0, RUN2, "WIP"), event("b", 1, RUN2, "FAILED", 0, "ValueError"), event("b", 1, RUN2, "FAILED", 0, "ValueError"),
        event("c", 0, RUN3, "WIP"),
    ]
    return spark.createDataFrame(events, LEDGER_SCHEMA)


def test_ledger_audits(ledger, target):
    assert rows(audit.run_failure_summary(ledger)) == near([
        (4, "OK", None, 1, 5, RUN1), (4, "FAILED", "ValueError", 1, 0, RUN2), (4, "WIP", None, 1, 0, RUN3),
    ])
    assert rows(audit.orphan_runs(ledger, datetime(2022, 2, 3, 11, 30))) == near([("c", 4, RUN3, 6.5)])
    assert rows(audit.orphan_runs(ledger, RUN3)) == []
    assert [r[3] for r in audit.run_durations(ledger).orderBy("run_id").collect()] == ["OK", "FAILED"]
    assert rows(audit.ledger_table_reconcile(ledger, target)) == near([
        (4, RUN1, "OK", 5, 4, True), (4, RUN2, "FAILED", 0, 1, True), (4, RUN3, "WIP", 0, 1, True), (7, RUN1, None, 0, 1, True),
    ])


def load_tables(spark, target, ledger):
    root = scratch_path(spark, "test-jobs")
    tag = root.rsplit("/", 1)[1]
    tables = jobs.LoadTables(target_table(spark, f"t_{tag}", f"{root}/t"), ledger_table(spark, f"l_{tag}", f"{root}/l"), f"{root}/runs")
    tables.target.append(target)
    tables.ledger.append(ledger)
    return tables


def test_only_rows_of_failed_runs_are_withdrawn(spark, target, ledger):
    tables = load_tables(spark, target, ledger)
    expected = [r for r in rows(target) if r[5] != RUN2]  # killed runs and other feeds stay
    assert rows(jobs.withdraw_failed_runs(tables)) == expected
    assert rows(jobs.withdraw_failed_runs(tables)) == expected


def test_gaps_are_repaired_once(spark, target, ledger):
    tables = load_tables(spark, target, ledger)
    readings = year_readings_frame(spark, [
        (day(1), 1, "E10", "5", "2022-01-02T08:00:00", "1.1"),  # stored without a price: no gap
        (day(1), 1, "E10", "5", "2022-01-03T08:00:00", "1.500"),
        (day(1), 2, "E10", "5", "2022-01-03 09:00:00", "1.625"),
        (day(1), 2, "E10", "5", "2022-01-04T09:00:00", "nan"),
        (day(1), 2, "E10", "5", "2022-01-13T09:00:00", "1.7"),  # after the last stored day
        (day(1), 2, "e10", "5", "2022-01-06T09:00:00", "1.7"),  # another name
    ])
    ctx = RunContext(4, RUN3, datetime(2022, 3, 1, 5))
    added = jobs.gap_repair_load(readings, tables, ctx)
    assert [r[:3] for r in rows(added)] == [("E10", day(3), 1.562), ("E10", day(4), None)]
    assert tables.target.read().count() == target.count() + 2
    assert jobs.gap_repair_load(readings, tables, RunContext(4, RUN3, datetime(2022, 3, 2, 5))).count() == 0

    bad = year_readings_frame(spark, [(day(1), 1, "E10", "5", "2022-01-06T08:00:00", "1,1")])
    with pytest.raises(Exception, match="malformed price"):
        jobs.gap_repair_load(bad, tables, RunContext(4, RUN3, datetime(2022, 3, 3, 5)))
    last = tables.ledger.read().where("start_date_time = timestamp_ntz'2022-03-03 05:00:00' and seq = 1").first()
    assert (last["status"], last["nb_rows"]) == ("FAILED", 0)
    assert tables.target.read().count() == target.count() + 2


@pytest.fixture(scope="module")
def year(spark):
    return year_readings_frame(spark, [
        (day(1), 1, "E10", "5", "2021-12-31T12:00:00", "2000"),  # old unit
        (day(1), 1, "E10", "5", "2022-01-01T12:00:00", "1.0"),
        (day(1), 1, "E10", "5", "2022-01-01T12:00:00", "1.0"),  # repeated
        (day(1), 1, "E10", "5", "2022-01-01T18:00:00", "2.0"),
        (day(1), 2, "E10", "5", "2022-01-01 00:00:00", "4.0"),
        (day(1), 2, "E10", "5", "2022-01-02T06:00:00", "3.0"),
        (day(1), 3, "E10", "5", "2022-01-01T10:00:00", "nan"),
        (day(1), 3, "E10", None, "2022-01-01T10:00:00", "9.0"),
    ])


def test_station_queries(year):
    t = datetime
    assert rows(stations.station_price_changes(year)) == near([
        (1, "E10", t(2022, 1, 1, 12), 1.0, 2.0, -1.0), (1, "E10", t(2022, 1, 1, 18), 2.0, 1.0, 1.0),
        (2, "E10", t(2022, 1, 2, 6), 3.0, 4.0, -1.0),
    ])
    assert rows(stations.station_latest_prices(year)) == near([(1, "E10", t(2022, 1, 1, 18), 2.0), (2, "E10", t(2022, 1, 2, 6), 3.0)])
    assert rows(stations.station_update_frequency(year)) == near([(1, 4, 2, 0.5, 1), (2, 2, 2, 0.25, 2), (3, 2, 1, 0.25, 2)])
    # 1 January: prices 1, 1, 2 and 4 have the mean 2; on the other days each station is alone.
    assert rows(stations.station_deviation_from_mean(year)) == near([(1, "E10", 4, -0.5), (2, "E10", 2, 1.0)])
    assert rows(daily.daily_median_exact(year)) == near([("E10", date(2021, 12, 31), 2.0, 1), ("E10", day(1), 1.5, 4), ("E10", day(2), 3.0, 1)])
    assert rows(quality.year_archive_leakage(year)) == [("2022", 2021, 1, 1)]


@pytest.fixture(scope="module")
def sites(spark):
    # One degree of latitude is 111.19 km; station 9 is across the date line from station 8.
    places = [(1, "A", 45.0, 5.0), (2, "A", 45.05, 5.0), (3, "B", 45.12, 5.0), (4, None, None, None), (8, "C", 0.0, 179.99), (9, "C", 0.0, -179.99)]
    return spark.createDataFrame(places, "station_id long, area string, latitude double, longitude double")


def latest(station, price, at="2022-01-01T08:00:00"):
    return (day(1), station, "E10", "5", at, str(price))


def test_daily_feed_queries(spark):
    feed = flatten_feed(day_feed_frame(spark, [
        (day(1), 1, "E10", "5", "2022-01-01T08:00:00", "1.5"),
        (day(1), 1, "E10", "5", "2022-01-01T08:00:00", "1.5"),  # repeated within the archive
        (day(2), 1, "E10", "5", "2022-01-01T08:00:00", "1.5"),  # carried over to the next
        (day(1), 2, "E10", "5", "2022-01-01T09:00:00", "1.4"),
        (day(1), 3, "E10", "5", "2022-01-01T09:00:00", "1.5"),
        (day(1), 4, "E10", "5", "2022-01-01T09:00:00", "1.6"),
        (day(2), 5, "E10", "5", "2022-01-03T09:00:00", "1.6"),  # dated after its archive
    ]))
    assert rows(quality.exact_duplicate_readings(feed)) == [(day(1), 1, "E10", "5", "2022-01-01T08:00:00", "1.5", 2)]
    assert rows(quality.carried_over_readings(feed)) == [(1, "E10", "5", "2022-01-01T08:00:00", "1.5", 2, day(1), day(2))]
    assert rows(quality.stale_readings_profile(feed)) == [(day(1), 0, 5), (day(2), -1, 1), (day(2), 1, 1)]
    assert rows(daily.stations_reporting_daily(feed)) == [("E10", day(1), 4, 5)]
    assert rows(daily.cheapest_stations_daily(feed)) == [("E10", day(1), 1, 2, 1.4), ("E10", day(1), 2, 1, 1.5), ("E10", day(1), 3, 3, 1.5)]
