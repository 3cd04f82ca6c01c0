"""End-to-end loads: target table, ledger events, failures, re-runs, resume, upsert and compaction."""

import os
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from pricefeed.plans import jobs
from pricefeed.plans.store import RunContext, ledger_table, stamp_lineage, target_table
from pricefeed.session import scratch_path
from pricefeed.sources.tables import TARGET_SCHEMA

from feed_rows import GOLDEN, day_feed_frame, year_readings_frame

TODAY = date(2022, 1, 2)
T0 = datetime(2022, 1, 2, 5, 0, 0, 123456)


def fresh_tables(spark, stored=()):
    root = scratch_path(spark, "test-loads")
    tag = uuid.uuid4().hex[:10]
    ns = f"{root}/ns"
    target = target_table(spark, f"fuel_test.daily_{tag}", f"{root}/daily", namespace_location=ns)
    ledger = ledger_table(spark, f"fuel_test.ledger_{tag}", f"{root}/ledger", namespace_location=ns)
    if stored:
        target.append(spark.createDataFrame(list(stored), TARGET_SCHEMA))
    return jobs.LoadTables(target, ledger, f"{root}/runs")


def ctx(start=T0):
    return RunContext(4, datetime(2022, 1, 2, 4, 59, 0, 999), start)


def events(tables, run_id):
    return [r.asDict() for r in tables.ledger.read().where(f"run_id = '{run_id}'").orderBy("seq").collect()]


def stored_row(day, fuel="Gazole", price=1.5, source=4, run=datetime(2021, 12, 30, 6, 0)):
    return (fuel, day, price, source, run, run)


def test_incremental_load_appends_and_logs(spark):
    tables = fresh_tables(spark, [stored_row(date(2021, 12, 31))])
    c = ctx()
    out = jobs.incremental_load(day_feed_frame(spark, GOLDEN), tables, c, TODAY)
    got = {(r["fuel_type"], r["date"]): r["average_price"] for r in out.collect()}
    assert got == {("Gazole", date(2021, 12, 31)): 1.56, ("E10", date(2022, 1, 1)): 1.66, ("SP98", date(2022, 1, 1)): 1.562}
    assert {r["execution_date_time"] for r in out.collect()} == {datetime(2022, 1, 2, 5, 0, 0)}
    assert {r["trigger_date_time"] for r in out.collect()} == {datetime(2022, 1, 2, 4, 59, 0)}
    assert tables.target.read().count() == 4  # the newest stored day is loaded again
    ev = events(tables, c.run_id)
    assert [(e["seq"], e["status"], e["nb_rows"]) for e in ev] == [(0, "WIP", 0), (1, "OK", 3)]
    assert ev[0]["end_date_time"] == datetime(1970, 1, 1)


def test_skip_existing_appends_only_new_keys_and_is_idempotent(spark):
    tables = fresh_tables(spark, [stored_row(date(2021, 12, 31))])
    feed = day_feed_frame(spark, GOLDEN)
    first = jobs.incremental_load(feed, tables, ctx(), TODAY, skip_existing=True)
    assert first.count() == 2
    second = jobs.incremental_load(feed, tables, ctx(T0 + timedelta(hours=1)), TODAY, skip_existing=True)
    assert second.count() == 0
    assert tables.target.read().count() == 3


def test_failed_run_appends_nothing_and_logs_failure(spark):
    bad = GOLDEN + [(date(2022, 1, 1), 9, "E10", "5", "2022-01-01T10:00:00", "1,573")]
    tables = fresh_tables(spark, [stored_row(date(2021, 12, 31))])
    c = ctx()
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.incremental_load(day_feed_frame(spark, bad), tables, c, TODAY)
    assert tables.target.read().count() == 1
    ev = events(tables, c.run_id)
    assert [(e["status"], e["nb_rows"]) for e in ev] == [("WIP", 0), ("FAILED", 0)]
    assert "1,573" in ev[1]["error_message"] and ev[1]["error_type"]


def test_missing_archive_fails_the_run(spark):
    tables = fresh_tables(spark, [stored_row(date(2021, 12, 29))])
    c = ctx()
    with pytest.raises(jobs.MissingPeriodError):
        jobs.incremental_load(day_feed_frame(spark, GOLDEN), tables, c, TODAY)
    assert events(tables, c.run_id)[-1]["error_type"] == "MissingPeriodError"


def test_nothing_to_load_is_ok_with_zero_rows(spark):
    tables = fresh_tables(spark, [stored_row(TODAY)])
    c = ctx()
    assert jobs.incremental_load(day_feed_frame(spark, GOLDEN), tables, c, TODAY).count() == 0
    assert [e["status"] for e in events(tables, c.run_id)] == ["WIP", "OK"]


def test_empty_target_loads_full_window_and_creates_table(spark):
    tables = fresh_tables(spark)
    assert not tables.target.exists()
    with pytest.raises(jobs.MissingPeriodError):  # the 29-day window holds days without archives
        jobs.incremental_load(day_feed_frame(spark, GOLDEN), tables, ctx(), TODAY)
    feed = day_feed_frame(spark, [(date(2021, 12, 4) + timedelta(days=i), 1, "E10", "5", f"{date(2021, 12, 4) + timedelta(days=i)}T08:00:00", "1500") for i in range(29)])
    out = jobs.incremental_load(feed, tables, ctx(T0 + timedelta(hours=2)), TODAY)
    assert out.count() == 29 and tables.target.exists()


def test_backfill_and_rerun_skip_existing(spark):
    tables = fresh_tables(spark)
    years = year_readings_frame(spark, GOLDEN)
    out = jobs.backfill_load(years, tables, ctx(), 2021, 2022)
    assert out.count() == 4
    again = jobs.backfill_load(years, tables, ctx(T0 + timedelta(hours=1)), 2021, 2022, skip_existing=True)
    assert again.count() == 0 and tables.target.read().count() == 4
    with pytest.raises(jobs.MissingPeriodError):
        jobs.backfill_load(years, tables, ctx(T0 + timedelta(hours=2)), 2020, 2022)


def test_resume_after_stop_closes_orphans_and_loads_once(spark):
    tables = fresh_tables(spark, [stored_row(date(2021, 12, 31))])
    killed = RunContext(4, datetime(2021, 12, 31, 5, 0), datetime(2021, 12, 31, 5, 0, 3))
    from pricefeed.plans.store import append_events, ledger_event

    append_events(tables.ledger, [ledger_event(killed, 0, "WIP")])
    # The killed run had managed to write one of its rows.
    tables.target.append(spark.createDataFrame([("SP98", date(2022, 1, 1), 1.562, 4, killed.trigger_date_time, killed.start_date_time)], TARGET_SCHEMA))
    out = jobs.resume_after_stop(day_feed_frame(spark, GOLDEN), tables, ctx(), TODAY)
    assert {(r["fuel_type"], r["date"]) for r in out.collect()} == {("E10", date(2022, 1, 1))}
    closing = events(tables, killed.run_id)
    assert [(e["seq"], e["status"], e["error_message"]) for e in closing] == [(0, "WIP", None), (1, "FAILED", "abandoned")]


def test_upsert_replaces_keys_and_is_idempotent(spark):
    other = stored_row(date(2022, 1, 1), fuel="Gazole", price=9.0, source=7)
    tables = fresh_tables(spark, [stored_row(date(2022, 1, 1), fuel="E10", price=9.0), stored_row(date(2022, 1, 1), fuel="E10", price=8.0), other])
    feed = day_feed_frame(spark, GOLDEN)
    merged = jobs.upsert_daily_prices(feed, tables, ctx(), [date(2022, 1, 1)])
    rows = sorted((r["source_id"], r["fuel_type"], r["average_price"]) for r in merged.collect())
    assert rows == [(4, "E10", 1.66), (4, "SP98", 1.562), (7, "Gazole", 9.0)]
    again = jobs.upsert_daily_prices(feed, tables, ctx(T0 + timedelta(hours=1)), [date(2022, 1, 1)])
    assert sorted((r["source_id"], r["fuel_type"], r["average_price"]) for r in again.collect()) == rows


def test_compaction_keeps_latest_run_and_is_idempotent(spark):
    early, late = datetime(2022, 1, 1, 6), datetime(2022, 1, 2, 6)
    tables = fresh_tables(
        spark,
        [
            ("E10", date(2022, 1, 1), 1.0, 4, early, early),
            ("E10", date(2022, 1, 1), None, 4, early, late),
            ("E10", date(2022, 1, 1), 2.0, 4, early, late),
            ("E10", date(2022, 1, 1), 2.0, 4, early, late),
        ],
    )
    once = [tuple(r) for r in jobs.compact_target(tables.target).collect()]
    assert once == [("E10", date(2022, 1, 1), 2.0, 4, early, late)]
    assert [tuple(r) for r in jobs.compact_target(tables.target).collect()] == once


def write_zip_feed(root, readings):
    """One ZIP per archive day holding that day's feed document (readings invented for the tests)."""
    import io
    import zipfile
    from xml.sax.saxutils import quoteattr

    os.makedirs(root, exist_ok=True)
    landed = []
    for day in sorted({r[0] for r in readings}):
        key = day.strftime("%Y%m%d")
        parts = ["<feed>"]
        for station in sorted({r[1] for r in readings if r[0] == day}):
            parts.append(f'<station id="{station}">')
            for _, st, nom, id_, maj, val in [r for r in readings if r[0] == day and r[1] == station]:
                attrs = "".join(f" {n}={quoteattr(v)}" for n, v in (("nom", nom), ("id", id_), ("maj", maj), ("valeur", val)) if v is not None)
                parts.append(f"<prix{attrs}/>")
            parts.append("</station>")
        parts.append("</feed>")
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"fuel_day_{key}.xml", "".join(parts))
        with open(f"{root}/fuel_day_{key}.zip", "wb") as f:
            f.write(buf.getvalue())
        landed.append((f"fuel_day_{key}.zip", key, "day", f"fuel_day_{key}.xml", datetime(2022, 1, 2, 4)))
    return landed


@pytest.mark.parametrize("split_bytes", [None, 150])
def test_incremental_load_from_archives_matches_parsed_feed(spark, split_bytes):
    root = scratch_path(spark, "test-archives")
    root = root[len("file:"):] if root.startswith("file:") else root
    landed = write_zip_feed(f"{root}/landing", GOLDEN)
    archives = spark.createDataFrame(landed, "archive string, period_key string, kind string, member string, landed_at timestamp_ntz")
    from_files = jobs.incremental_load_from_archives(
        archives, f"{root}/landing", fresh_tables(spark, [stored_row(date(2021, 12, 31))]), ctx(), TODAY, split_bytes=split_bytes
    )
    from_table = jobs.incremental_load(day_feed_frame(spark, GOLDEN), fresh_tables(spark, [stored_row(date(2021, 12, 31))]), ctx(), TODAY)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
    # A planned day without a landed archive fails the run.
    with pytest.raises(Exception):
        jobs.incremental_load_from_archives(archives.where("period_key = '20211231'"), f"{root}/landing", fresh_tables(spark, [stored_row(date(2021, 12, 31))]), ctx(), TODAY)


def test_quarantined_load_sets_malformed_readings_aside(spark):
    bad = GOLDEN + [
        (date(2022, 1, 1), 9, "E10", "5", "2022-01-01T10:00:00", "1,573"),  # malformed price, invented
        (date(2022, 1, 1), 9, "E10", "5", "junk", "1.600"),  # malformed time, invented
    ]
    tables = fresh_tables(spark, [stored_row(date(2021, 12, 31))])
    c = ctx()
    out = jobs.incremental_load_quarantined(day_feed_frame(spark, bad), tables, c, TODAY)
    got = {(r["fuel_type"], r["date"]): r["average_price"] for r in out.collect()}
    assert got == {("Gazole", date(2021, 12, 31)): 1.56, ("E10", date(2022, 1, 1)): 1.66, ("SP98", date(2022, 1, 1)): 1.562}
    closing = events(tables, c.run_id)[-1]
    assert (closing["status"], closing["nb_rows"], closing["error_message"]) == ("OK", 3, "quarantined 2 readings")


@pytest.mark.parametrize("split_bytes", [None, 200])
def test_backfill_from_archives_matches_parsed_readings(spark, split_bytes):
    import io
    import zipfile
    from xml.sax.saxutils import quoteattr

    root = scratch_path(spark, "test-year-archives")
    root = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(f"{root}/landing", exist_ok=True)
    landed = []
    for year in ("2021", "2022"):
        rows = [r for r in GOLDEN if str(r[0].year) == year]
        parts = ["<feed>"]
        for station in sorted({r[1] for r in rows}):
            parts.append(f'<station id="{station}">')
            for _, st, nom, id_, maj, val in [r for r in rows if r[1] == station]:
                attrs = "".join(f" {n}={quoteattr(v)}" for n, v in (("nom", nom), ("id", id_), ("maj", maj), ("valeur", val)) if v is not None)
                parts.append(f"<prix{attrs}/>")
            parts.append("</station>")
        parts.append("</feed>")
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(f"fuel_year_{year}.xml", "".join(parts))
        with open(f"{root}/landing/fuel_year_{year}.zip", "wb") as f:
            f.write(buf.getvalue())
        landed.append((f"fuel_year_{year}.zip", year, "year", f"fuel_year_{year}.xml", datetime(2023, 1, 2)))
    archives = spark.createDataFrame(landed, "archive string, period_key string, kind string, member string, landed_at timestamp_ntz")
    from_files = jobs.backfill_load_from_archives(
        archives, f"{root}/landing", fresh_tables(spark), ctx(), 2021, 2022, split_bytes=split_bytes
    )
    from_table = jobs.backfill_load(year_readings_frame(spark, GOLDEN), fresh_tables(spark), ctx(), 2021, 2022)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def landed_day(day, piece, hour, *prices, content=None):
    """A row of landed files: one station with a reading per price (contents invented for the tests)."""
    import io
    import zipfile

    elements = "".join(f'<prix nom="E10" id="5" maj="{day.isoformat()}T08:00:00" valeur="{p}"/>' for p in prices)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("feed.xml", f'<feed><station id="1">{elements}</station></feed>')
    return f"fuel_day_{day:%Y%m%d}.zip", piece, day, datetime(2022, 1, 3, hour), out.getvalue() if content is None else content


def test_days_that_landed_again_are_corrected_once(spark):
    schema = "archive string, piece long, file_date date, landed_at timestamp_ntz, content binary"
    one, two, three = date(2022, 1, 1), date(2022, 1, 2), date(2022, 1, 3)
    loaded = datetime(2022, 1, 3, 6)
    stored = [stored_row(d, fuel, 9.0, source, loaded) for d in (one, two) for fuel, source in (("E10", 4), ("gone", 4), ("E10", 7))]
    tables = fresh_tables(spark, stored)
    files = [
        landed_day(one, 0, 1, "9.0"),
        landed_day(one, 0, 9, "1.5", "1.7"),  # after the load
        landed_day(one, 0, 9, "1.5", "1.7"),  # the same landing once more
        landed_day(one, 1, 2, "1.9"),
        landed_day(two, 0, 2, "1.0"),  # in time
        landed_day(three, 0, 9, "1.0"),  # never loaded
    ]
    before = sorted(map(str, tables.target.read().collect()))
    broken = spark.createDataFrame([*files, landed_day(one, 2, 9, content=b"cut off")], schema)
    malformed = spark.createDataFrame([*files, landed_day(one, 2, 9, "1,5")], schema)
    for bad in (broken, malformed):
        run = ctx(datetime(2022, 1, 4))
        with pytest.raises(Exception):
            jobs.correction_load(bad, tables, run)
        assert [(e["status"], e["nb_rows"]) for e in events(tables, run.run_id)] == [("WIP", 0), ("FAILED", 0)]
        assert sorted(map(str, tables.target.read().collect())) == before

    run = ctx(datetime(2022, 1, 4))
    new = jobs.correction_load(spark.createDataFrame(files, schema), tables, run).collect()
    assert [(r["fuel_type"], r["date"], r["average_price"], r["execution_date_time"]) for r in new] == [("E10", one, 1.7, datetime(2022, 1, 4))]
    assert events(tables, run.run_id)[-1]["nb_rows"] == 1
    after = {(r["fuel_type"], r["date"], r["source_id"], r["average_price"]) for r in tables.target.read().collect()}
    assert after == {("E10", one, 4, 1.7), ("E10", one, 7, 9.0), ("E10", two, 4, 9.0), ("gone", two, 4, 9.0), ("E10", two, 7, 9.0)}
    assert jobs.correction_load(spark.createDataFrame(files, schema), tables, ctx(datetime(2022, 1, 5))).count() == 0
    assert tables.target.read().count() == 5


def test_stamped_rows_carry_the_runs_times_in_whole_seconds(spark):
    prices = spark.createDataFrame([(date(2022, 1, 1), 1.5, "E10")], "date date, average_price double, fuel_type string")
    run = RunContext(4, datetime(2022, 1, 2, 4, 59, 0, 999), datetime(2022, 1, 2, 5, 0, 7, 123456))
    stamped = stamp_lineage(prices, run)
    assert stamped.columns == TARGET_SCHEMA.names
    assert [tuple(r) for r in stamped.collect()] == [("E10", date(2022, 1, 1), 1.5, 4, datetime(2022, 1, 2, 4, 59), datetime(2022, 1, 2, 5, 0, 7))]
    tables = fresh_tables(spark)
    tables.target.append(stamped)
    assert [tuple(r) for r in tables.target.read().collect()] == [tuple(r) for r in stamped.collect()]
