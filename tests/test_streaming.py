"""Streaming loads over archives landed as files (readings invented for the tests)."""

import os
import time
from datetime import date, timedelta

import pytest

from pricefeed.operators import daily
from pricefeed.plans.store import CatalogTable
from pricefeed.session import scratch_path
from pricefeed.sources.tables import flatten_feed
from pricefeed.streaming import feed_stream
from pyspark.sql import types as T

from feed_rows import day_feed_frame

DAYS = [date(2021, 12, 30) + timedelta(days=i) for i in range(4)]


def feed_rows():
    rows = []
    for i, d in enumerate(DAYS):
        ds = d.isoformat()
        prev = (d - timedelta(days=1)).isoformat()
        rows += [
            (d, 1, "E10", "5", f"{ds}T08:00:00", "1650" if d.year == 2021 else "1.650"),
            (d, 2, "E10", "5", f"{ds} 09:00:00", "1700" if d.year == 2021 else "1.700"),
            (d, 2, "E10", "5", f"{prev}T09:00:00", "1690" if d.year <= 2022 and prev < "2022" else "1.690"),
            (d, 3, "SP98", "6", f"{ds}T10:00:00", "nan"),
            (d, 3, "Gazole", "1", f"{ds}T10:{i:02d}:00", str(1500 + 10 * i) if d.year == 2021 else f"1.{500 + 10 * i}"),
        ]
    return rows


def local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def land(spark, rows, landing, days, start_index):
    base = time.time() - 1000
    for k, d in enumerate(days):
        target = f"{landing}/file_date={d.isoformat()}"
        day_feed_frame(spark, [r for r in rows if r[0] == d]).drop("file_date").coalesce(1).write.parquet(target)
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (base + start_index + k, base + start_index + k))


def test_daily_stream_restarts_without_double_counting(spark):
    root = local(scratch_path(spark, "test-stream"))
    rows = feed_rows()
    land(spark, rows, f"{root}/landing", DAYS[:2], 0)
    feed_stream.start_daily_prices(spark, f"{root}/landing", f"{root}/out", f"{root}/bad", f"{root}/ck").awaitTermination()
    land(spark, rows, f"{root}/landing", DAYS[2:], 2)
    feed_stream.start_daily_prices(spark, f"{root}/landing", f"{root}/out", f"{root}/bad", f"{root}/ck").awaitTermination()
    got = sorted(tuple(r) for r in feed_stream.daily_prices(spark, f"{root}/out", f"{root}/bad").collect())
    expected = sorted(tuple(r) for r in daily.daily_prices_for_days(flatten_feed(day_feed_frame(spark, rows))).collect())
    assert got == expected
    assert len({(r[0], r[1]) for r in got}) == len(got)


def test_daily_stream_takes_a_day_in_several_files(spark):
    root = local(scratch_path(spark, "test-stream"))
    rows = [r for r in feed_rows() if r[0] == DAYS[0]]
    for k, row in enumerate(rows):  # one file per reading, in turn with another day's
        for day in (DAYS[0], DAYS[1]):
            part = [row] if day == DAYS[0] else [(day, 7, "E10", "5", f"{day.isoformat()}T08:00:00", str(1600 + k))]
            target = f"{root}/landing/file_date={day.isoformat()}"
            day_feed_frame(spark, part).drop("file_date").coalesce(1).write.mode("append").parquet(target)
    feed_stream.start_daily_prices(spark, f"{root}/landing", f"{root}/out", f"{root}/bad", f"{root}/ck").awaitTermination()
    got = {(r[0], r[1]): r[2] for r in feed_stream.daily_prices(spark, f"{root}/out", f"{root}/bad").collect()}
    assert got == {
        ("E10", DAYS[0]): 1.675,
        ("SP98", DAYS[0]): None,
        ("Gazole", DAYS[0]): 1.5,
        ("E10", DAYS[1]): 1.602,
    }


def test_daily_stream_rejects_an_archive_with_a_malformed_reading(spark):
    root = local(scratch_path(spark, "test-stream"))
    rows = feed_rows() + [(DAYS[1], 9, "E10", "5", f"{DAYS[1].isoformat()}T11:00:00", "1,573")]
    land(spark, rows, f"{root}/landing", DAYS, 0)
    feed_stream.start_daily_prices(spark, f"{root}/landing", f"{root}/out", f"{root}/bad", f"{root}/ck").awaitTermination()
    prices = feed_stream.daily_prices(spark, f"{root}/out", f"{root}/bad")
    assert {r["date"] for r in prices.collect()} == set(DAYS) - {DAYS[1]}
    assert [tuple(r) for r in spark.read.parquet(f"{root}/bad").collect()] == [("malformed price: 1,573", DAYS[1])]


LATEST = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("maj", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("seen_in", T.DateType()),
    ]
)


def test_station_latest_ignores_stale_copies_and_restarts(spark):
    root = local(scratch_path(spark, "test-stream"))
    d = [date(2022, 1, 10) + timedelta(days=i) for i in range(3)]
    rows = [
        (d[0], 1, "E10", "5", "2022-01-10T08:00:00", "1.700"),
        (d[1], 1, "E10", "5", "2022-01-10T08:00:00", "1.700"),  # carried over unchanged
        (d[1], 1, "E10", "5", "2022-01-11T08:00:00", "1.710"),
        (d[2], 1, "E10", "5", "2022-01-09T08:00:00", "1.990"),  # stale, arrives last
        (d[2], 2, "E10", "5", "junk", "1.5"),  # malformed, skipped
    ]
    state = CatalogTable(spark, f"latest_{os.path.basename(root)}", f"{root}/state", LATEST)
    land(spark, rows, f"{root}/landing", d[:2], 0)
    feed_stream.start_station_latest(spark, f"{root}/landing", state, f"{root}/ck").awaitTermination()
    land(spark, rows, f"{root}/landing", d[2:], 2)
    land(spark, [(d[2] + timedelta(days=i), 7, "E85", "3", f"{d[2] + timedelta(days=i)}T08:00:00", "0.900") for i in range(1, 4)],
         f"{root}/landing", [d[2] + timedelta(days=i) for i in range(1, 4)], 3)
    feed_stream.start_station_latest(spark, f"{root}/landing", state, f"{root}/ck").awaitTermination()
    got = [tuple(r) for r in state.read().collect()]
    assert len([d for d in os.listdir(f"{root}/state") if d.startswith("v-")]) <= 3
    from datetime import datetime

    assert [g for g in got if g[0] == 1] == [(1, "E10", datetime(2022, 1, 11, 8), 1.71, d[1])]


def event_time_run(spark, root, **options):
    tag = os.path.basename(root)
    table = feed_stream.event_time_table(spark, f"event_time_{tag}", f"{root}/out")
    accepted = feed_stream.accepted_table(spark, f"accepted_{tag}", f"{root}/accepted")
    feed_stream.start_event_time_prices(
        spark, f"{root}/landing", table, accepted, f"{root}/late", f"{root}/ck", **options
    ).awaitTermination()
    late = feed_stream.late_readings(spark, f"{root}/late")
    return sorted(tuple(r) for r in table.read().collect()), {r[0]: r[1] for r in late.collect()}, accepted


def test_event_time_counts_each_reading_once_and_drops_late_ones(spark):
    root = local(scratch_path(spark, "test-stream"))
    d = [date(2022, 1, 10) + timedelta(days=i) for i in range(5)]
    rows = [
        (d[0], 1, "E10", "5", "2022-01-10T08:00:00", "1.700"),
        (d[1], 1, "E10", "5", "2022-01-10T08:00:00", "1.700"),  # copy: counted once
        (d[2], 2, "E10", "5", "2022-01-10T09:00:00", "1.800"),  # two days late: accepted
        (d[3], 3, "E10", "5", "2022-01-10T10:00:00", "1.900"),  # three days late: dropped
        (d[4], 1, "E10", "5", "2022-01-14T08:00:00", "nan"),
    ]
    land(spark, rows, f"{root}/landing", d[:2], 0)
    event_time_run(spark, root)
    land(spark, rows, f"{root}/landing", d[2:], 2)
    got, late, accepted = event_time_run(spark, root)  # a restart goes on where the first run ended
    assert got == [("E10", date(2022, 1, 10), 1.75, 2), ("E10", date(2022, 1, 14), None, 1)]
    assert late == {d[3]: 1}
    assert {r["day"] for r in accepted.read().collect()} == {d[4]}  # closed days are forgotten


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_event_time_survives_a_reading_from_the_future_and_split_days(spark, files_per_trigger):
    root = local(scratch_path(spark, "test-stream"))
    d = [date(2022, 1, 10) + timedelta(days=i) for i in range(4)]
    rows = [(x, 1, "E10", "5", f"{x}T08:00:00", "1.700") for x in d]
    rows.append((d[0], 2, "E10", "5", "2023-01-10T08:00:00", "1.500"))  # dated a year ahead
    land(spark, rows, f"{root}/landing", d, 0)
    for i in range(3):  # the last day comes in three more files, each with a late reading
        more = [(d[3], 5 + i, "E10", "5", f"{d[3]}T09:00:00", "1.900"), (d[3], 5 + i, "E10", "5", f"{d[0]}T09:00:00", "1.900")]
        target = f"{root}/landing/file_date={d[3].isoformat()}"
        day_feed_frame(spark, more).drop("file_date").coalesce(1).write.mode("append").parquet(target)
    got, late, _ = event_time_run(spark, root, files_per_trigger=files_per_trigger)
    assert got == [("E10", x, 1.7, 1) for x in d[:3]] + [("E10", d[3], 1.85, 4), ("E10", date(2023, 1, 10), 1.5, 1)]
    assert late == {d[3]: 3}
