"""Alerts about silent stations, on a few days invented for the tests."""

from datetime import date, timedelta

from pricefeed.session import scratch_path
from pricefeed.streaming.silence import silent_station_alerts, start_silent_stations

from feed_rows import day_feed_frame

START = date(2022, 1, 1)
# Days on which each station reports; nobody does on day 3, and day 9 is the last.
REPORTS = {1: range(10), 2: [0, 1, 7], 3: [0], 4: [2, 5, 6, 7, 8], 5: [4, 9]}


def day_rows(spark, n):
    day = START + timedelta(days=n)
    stamp = f"{day.isoformat()}T08:00:00"
    rows = [(day, s, None, None, stamp, None) for s, days in REPORTS.items() if n in days and n != 3]
    stale = [(day, s, "E10", "5", "2021-12-01T08:00:00", "1") for s in REPORTS]  # dated another day
    return day_feed_frame(spark, rows + rows[:1] + stale)


def test_each_silence_and_return_is_reported_once_across_restarts(spark):
    root = scratch_path(spark, "test-silence")
    reported = []
    for days in (range(4), range(4, 8), range(8, 10)):
        for n in days:
            day_rows(spark, n).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        start_silent_stations(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", groups=2).awaitTermination()
        reported.append(silent_station_alerts(spark, f"{root}/out").count())
    got = {(r["station_id"], (r["date"] - START).days, r["event"], (r["last_report"] - START).days) for r in silent_station_alerts(spark, f"{root}/out").collect()}
    assert got == {
        (2, 5, "silent", 1),  # days 2, 4 and 5 without a report; day 3 doesn't count
        (2, 7, "returned", 1),
        (3, 4, "silent", 0),
        (5, 7, "silent", 4),
        (5, 9, "returned", 4),
    }
    assert reported == [0, 4, 5]
