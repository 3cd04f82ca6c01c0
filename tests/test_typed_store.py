"""The typed, de-duplicated annual store (readings invented for the test)."""

from datetime import date, datetime

from pricefeed.plans import jobs
from pricefeed.session import scratch_path
from pricefeed.sources.tables import flatten_feed

from feed_rows import day_feed_frame, year_readings_frame

D = date(2021, 6, 1)


def test_mean_of_all_copies_leaves_malformed_readings_out(spark):
    rows = [
        (D, 1, "E10", "5", "2021-06-01T08:00:00", "1500"),
        (date(2021, 6, 2), 1, "E10", "5", "2021-06-01T08:00:00", "1500"),  # carried over: counts again
        (D, 2, "E10", "5", "2021-06-01T09:00:00", "1800"),
        (D, 2, "E10", "5", "2021-06-01T09:00:00", "nan"),
        (D, 2, "E10", None, "2021-06-01T08:00:00", "1"),  # incomplete: no reading at all
        (D, 2, "E10", "5", "", "1"),  # malformed, as are the next two
        (D, 2, "E10", "5", "junk", "1"),
        (D, 2, "E10", "5", "2021-06-01T08:00:00", "1,5"),
        (D, 3, "E85", "3", "2021-06-02T08:00:00", "NaN"),
    ]
    table, left_out = jobs.mean_of_all_copies(flatten_feed(day_feed_frame(spark, rows)), scratch_path(spark, "test-all-copies"))
    assert left_out == 3
    assert sorted(map(tuple, table.collect())) == [("E10", D, 1.6, 4), ("E85", date(2021, 6, 2), None, 1)]


def test_typed_year_store_dedupes_and_counts_left_out(spark):
    rows = [
        (D, 1, "E10", "5", "2021-06-01T08:00:00", "1500"),
        (D, 1, "E10", "5", "2021-06-01T08:00:00", "1500"),  # exact repeat
        (D, 1, "E10", "5", "2021-06-01 08:00:00", "1500"),  # same reading, space separator
        (D, 1, "E10", "5", "2021-06-01T09:00:00", "nan"),
        (D, 2, "E10", None, "2021-06-01T08:00:00", "1500"),  # incomplete: left out
        (D, 2, "E10", "5", "junk", "1500"),  # malformed: left out
        (D, 2, "E10", "5", "2021-06-01T08:00:00", "1,5"),  # malformed: left out
    ]
    out = scratch_path(spark, "test-typed-store")
    table, left_out = jobs.typed_year_store(year_readings_frame(spark, rows), out)
    got = sorted((r["year"], r["station_id"], r["maj"], r["price"], r["copies"]) for r in table.collect())
    assert left_out == 3
    assert got == [(2021, 1, datetime(2021, 6, 1, 8), 1.5, 3), (2021, 1, datetime(2021, 6, 1, 9), None, 1)]
