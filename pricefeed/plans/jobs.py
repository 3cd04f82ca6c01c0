"""Load jobs: incremental catch-up, multi-year backfill, re-runs, resume, upsert and compaction.

Every load follows the same plan:

1. append a ``WIP`` event to the ledger;
2. choose the periods (a few rows, collected to name what to read);
3. scan the periods' readings once, reducing them to per-archive totals that
   are written to the run folder below the shared folder (malformed text
   fails the run here, before anything reaches the target);
4. check from those totals that every period has readings, so a missing or
   empty archive fails the run, and finish the stamped daily prices;
5. write the rows to the run folder, then append (or merge) them into the
   target table;
6. append an ``OK`` event with the row count, or ``FAILED`` with the error.

The rows returned are read back from the run folder, so they are exactly the
rows the run wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricefeed.functions import readings as R
from pricefeed.operators.audit import run_state, target_dedup_latest
from pricefeed.operators.cleaning import classify_readings
from pricefeed.operators.daily import (
    daily_mean_all_copies,
    day_archive_totals,
    exact_mean,
    means_from_day_totals,
    means_from_year_totals,
    year_archive_totals,
)
from pricefeed.operators.series import series_gaps
from pricefeed.plans.store import CatalogTable, RunContext, append_events, ledger_event, stamp_lineage
from pricefeed.plans.windows import catchup_window, year_range
from pricefeed.sources.tables import TARGET_COLUMNS, flatten_feed

TARGET_KEY = ["source_id", "fuel_type", "date"]


class MissingPeriodError(RuntimeError):
    """A planned archive was never landed or holds no readings."""


@dataclass
class LoadTables:
    """Where a load reads and writes: the target table, the ledger and a run folder root."""

    target: CatalogTable
    ledger: CatalogTable
    runs_root: str

    @property
    def spark(self) -> SparkSession:
        return self.target.spark


def run_logged(
    tables: LoadTables,
    ctx: RunContext,
    compute: Callable[[str], DataFrame],
    commit: str | Callable[[DataFrame], None] = "append",
    summary: Callable[[], str | None] | None = None,
) -> DataFrame:
    """Run one load between its ledger events; returns the rows the run wrote.

    ``compute`` gets the run's folder (for intermediate tables) and returns
    the rows to write.  ``commit`` is ``append`` (add the rows), ``merge``
    (replace stored rows of the same key, atomically) or a function that puts
    the written rows into the target.  On failure the ledger
    gets a ``FAILED`` event and the error is raised again.  ``summary``, if
    given, supplies a note for the ``OK`` event's message column.
    """
    spark = tables.spark
    tables.target.ensure_namespace()
    append_events(tables.ledger, [ledger_event(ctx, 0, "WIP")])
    try:
        run_folder = f"{tables.runs_root.rstrip('/')}/run-{ctx.run_id}"
        rows = compute(run_folder)
        rows.select(*TARGET_COLUMNS).write.mode("errorifexists").parquet(f"{run_folder}/rows")
        written = spark.read.parquet(f"{run_folder}/rows")
        n = written.count()
        note = summary() if summary else None
        if callable(commit):
            commit(written)
        elif commit == "merge":
            merge_into_target(tables.target, written)
        elif n:
            tables.target.append(written)
    except Exception as ex:
        append_events(
            tables.ledger, [ledger_event(ctx, 1, "FAILED", datetime.now(), 0, str(ex), type(ex).__name__)]
        )
        raise
    _log_success(tables.ledger, ledger_event(ctx, 1, "OK", datetime.now(), n, note))
    return written


def _log_success(ledger: CatalogTable, event: tuple, attempts: int = 3) -> None:
    """Append the closing event of a run whose rows are in the target, trying again if that fails.

    Such a run is never logged as failed.  If the ledger can't be written at
    all, the run stays open there and the error is raised.
    """
    for left in reversed(range(attempts)):
        try:
            return append_events(ledger, [event])
        except Exception:
            if not left:
                raise


def checked_day_prices(stations: DataFrame, days: list[date], work_folder: str) -> DataFrame:
    """Daily means of the chosen days' archives (station rows), scanned once."""
    if not days:
        return stations.sparkSession.createDataFrame([], "fuel_type string, date date, average_price double")
    return checked_reading_prices(flatten_feed(stations.where(F.col("file_date").isin(days))), days, work_folder)


def checked_year_prices(year_readings: DataFrame, years: list[str], work_folder: str) -> DataFrame:
    """Backfill means over the chosen annual archives, scanned once; fails on an empty year."""
    spark = year_readings.sparkSession
    year_archive_totals(year_readings.where(F.col("period_key").isin(years))).write.mode("overwrite").parquet(
        f"{work_folder}/year_totals"
    )
    totals = spark.read.parquet(f"{work_folder}/year_totals")
    found = {r["period_key"] for r in totals.select("period_key").distinct().collect()}
    missing = [y for y in years if y not in found]
    if missing:
        raise MissingPeriodError(f"annual archives missing or without readings: {', '.join(missing)}")
    return means_from_year_totals(totals)


def prices_for_days(stations: DataFrame, days: list[date], ctx: RunContext, work_folder: str) -> DataFrame:
    """Stamped daily prices of the chosen days' archives, same-day readings only."""
    return stamp_lineage(checked_day_prices(stations, days, work_folder), ctx)


def checked_reading_prices(readings: DataFrame, days: list[date], work_folder: str) -> DataFrame:
    """Daily means of flat daily readings (one row per ``prix`` element), scanned once.

    Readings are reduced to per-(archive day, fuel) totals, which are written
    to ``work_folder``; the check that every chosen day has readings and the
    final means both read that small table.  Fails on a missing or empty
    archive, or on a malformed used reading.
    """
    spark = readings.sparkSession
    day_archive_totals(readings).write.mode("overwrite").parquet(f"{work_folder}/day_totals")
    totals = spark.read.parquet(f"{work_folder}/day_totals")
    found = {r["file_date"] for r in totals.groupBy("file_date").agg(F.sum("elements").alias("n")).where("n > 0").collect()}
    missing = [d.isoformat() for d in days if d not in found]
    if missing:
        raise MissingPeriodError(f"daily archives missing or without readings: {', '.join(missing)}")
    return means_from_day_totals(totals)


def without_stored_keys(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Drop rows whose (source, exact fuel name, day) is already stored."""
    return rows.join(target.select(*TARGET_KEY).distinct(), TARGET_KEY, "left_anti")


def catchup_days(target: DataFrame, today: date) -> list[date]:
    return [r["day"] for r in catchup_window(target, today).collect()]


def incremental_load(
    stations: DataFrame, tables: LoadTables, ctx: RunContext, today: date, skip_existing: bool = False
) -> DataFrame:
    """Catch up from the newest stored day to yesterday and append the daily prices.

    The newest stored day is loaded again, so by default its keys repeat in the
    table; ``skip_existing`` appends only keys not yet stored.
    """

    def compute(work_folder: str) -> DataFrame:
        stored = tables.target.read()
        days = catchup_days(stored, today)
        rows = prices_for_days(stations, days, ctx, work_folder)
        return without_stored_keys(rows, stored) if skip_existing else rows

    return run_logged(tables, ctx, compute)


def incremental_load_from_archives(
    archives: DataFrame,
    landing_dir: str,
    tables: LoadTables,
    ctx: RunContext,
    today: date,
    skip_existing: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """The catch-up from raw files: plan the days, unpack their ZIPs, read the XML, load.

    ``archives`` lists the landed archives (archive, member, period_key,
    landed_at) whose ZIP files sit in ``landing_dir``.  The window's members
    are unpacked into the run folder, parsed once into a flat readings table
    there, checked and aggregated, then appended like :func:`incremental_load`.
    A day without a landed archive, an archive that cannot be read, a member
    rejected as unsafe, malformed XML or text, or a day without readings fails
    the run.  Daily documents are usually small; ``split_bytes`` cuts larger
    ones into parts parsed in parallel, as the backfill from archives does.
    """
    from pricefeed.sources.archives import ArchiveError, latest_of_periods, staged_folder, unpack_archives
    from pricefeed.sources.xml_feed import land_feed_readings

    def compute(work_folder: str) -> DataFrame:
        stored = tables.target.read()
        days = catchup_days(stored, today)
        if not days:
            return stamp_lineage(tables.spark.createDataFrame([], "fuel_type string, date date, average_price double"), ctx)
        keys = [d.strftime("%Y%m%d") for d in days]
        staging = f"{work_folder}/staging"
        unpacked = unpack_archives(latest_of_periods(archives), landing_dir, staging, keys, split_bytes=split_bytes).collect()
        rejected = sorted(r["archive"] for r in unpacked if r["status"] != "ok")
        if rejected:
            raise ArchiveError(f"archives with unsafe member names: {', '.join(rejected)}")
        documents = [staged_folder(staging, r["archive"]) + ("" if split_bytes else f"/{r['member']}") for r in unpacked]
        readings = land_feed_readings(tables.spark, documents, f"{work_folder}/readings", expected_keys=keys)
        rows = stamp_lineage(checked_reading_prices(readings, days, work_folder), ctx)
        return without_stored_keys(rows, stored) if skip_existing else rows

    return run_logged(tables, ctx, compute)


QUARANTINED_REASONS = ("bad_maj", "bad_valeur")


def incremental_load_quarantined(
    stations: DataFrame,
    tables: LoadTables,
    ctx: RunContext,
    today: date,
    skip_existing: bool = False,
    days: list[date] | None = None,
) -> DataFrame:
    """The catch-up that sets malformed readings aside instead of failing the run.

    ``days`` loads these days instead of the catch-up window, for archives
    that a strict load had to leave out.

    Every reading of the window is classified and written once into the run
    folder, partitioned into ``valid`` and ``quarantine`` tables.  Readings
    with a malformed time or price stay in quarantine; the daily means are
    computed from the usable same-day readings exactly as the strict load
    does.  A missing or empty archive still fails the run.  The ``OK`` event
    notes how many readings were quarantined.
    """
    quarantined = {"n": 0}

    def compute(work_folder: str) -> DataFrame:
        stored = tables.target.read()
        planned = catchup_days(stored, today) if days is None else days
        readings = flatten_feed(stations.where(F.col("file_date").isin(planned))) if planned else None
        if readings is None:
            return stamp_lineage(tables.spark.createDataFrame([], "fuel_type string, date date, average_price double"), ctx)
        classified = validate_and_quarantine(readings, f"{work_folder}/readings")
        per_day = (
            classified.groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isin(*QUARANTINED_REASONS)).alias("q"))
            .collect()
        )
        found = {r["file_date"] for r in per_day if r["n"]}
        missing = [d.isoformat() for d in planned if d not in found]
        if missing:
            raise MissingPeriodError(f"daily archives missing or without readings: {', '.join(missing)}")
        quarantined["n"] = sum(r["q"] for r in per_day)
        ts = R.parse_timestamp()
        usable = (
            classified.where(F.col("reason").isin("ok", "no_value"))
            .withColumn("_ts", ts)
            .where(F.to_date("_ts") == F.col("file_date"))
            .withColumn("price", R.in_euros(R.parse_price_text(), "_ts"))
        )
        means = exact_mean(usable, ["nom", "file_date"]).select(
            F.col("nom").alias("fuel_type"), F.col("file_date").alias("date"), "average_price"
        )
        rows = stamp_lineage(means, ctx)
        return without_stored_keys(rows, stored) if skip_existing else rows

    return run_logged(tables, ctx, compute, summary=lambda: f"quarantined {quarantined['n']} readings")


def backfill_load(
    year_readings: DataFrame,
    tables: LoadTables,
    ctx: RunContext,
    start_year: int,
    end_year: int,
    skip_existing: bool = False,
) -> DataFrame:
    """Daily means over every reading of the annual archives start..end, appended.

    No date filter: a reading counts in every archive copy, even when dated
    outside the requested years.
    """

    def compute(work_folder: str) -> DataFrame:
        years = [r["period_key"] for r in year_range(tables.spark, start_year, end_year).collect()]
        rows = stamp_lineage(checked_year_prices(year_readings, years, work_folder), ctx)
        return without_stored_keys(rows, tables.target.read()) if skip_existing else rows

    return run_logged(tables, ctx, compute)


def backfill_load_from_archives(
    archives: DataFrame,
    landing_dir: str,
    tables: LoadTables,
    ctx: RunContext,
    start_year: int,
    end_year: int,
    skip_existing: bool = False,
    split_bytes: int | None = 64 << 20,
) -> DataFrame:
    """The backfill from raw files: unpack the years' ZIPs, read their XML once, load.

    Annual documents are large, so they are unpacked in parts of about
    ``split_bytes`` cut at station boundaries and parsed in parallel, then
    landed as Parquet in the run folder; the totals, checks and means run on
    that table exactly as :func:`backfill_load` does on parsed readings.
    """
    from pricefeed.sources.archives import ArchiveError, latest_of_periods, staged_folder, unpack_archives
    from pricefeed.sources.xml_feed import land_feed_readings

    def compute(work_folder: str) -> DataFrame:
        years = [r["period_key"] for r in year_range(tables.spark, start_year, end_year).collect()]
        if not years:
            return stamp_lineage(tables.spark.createDataFrame([], "fuel_type string, date date, average_price double"), ctx)
        staging = f"{work_folder}/staging"
        unpacked = unpack_archives(latest_of_periods(archives), landing_dir, staging, years, split_bytes=split_bytes).collect()
        rejected = sorted(r["archive"] for r in unpacked if r["status"] != "ok")
        if rejected:
            raise ArchiveError(f"archives with unsafe member names: {', '.join(rejected)}")
        documents = [staged_folder(staging, r["archive"]) + ("" if split_bytes else f"/{r['member']}") for r in unpacked]
        readings = land_feed_readings(
            tables.spark, documents, f"{work_folder}/readings", partition_by="period_key", expected_keys=years
        )
        rows = stamp_lineage(checked_year_prices(readings, years, work_folder), ctx)
        return without_stored_keys(rows, tables.target.read()) if skip_existing else rows

    return run_logged(tables, ctx, compute)


def gap_repair_load(year_readings: DataFrame, tables: LoadTables, ctx: RunContext) -> DataFrame:
    """Fill the days missing inside each fuel's stored series from the annual archives.

    The catch-up never looks back further than its window, so a day it missed
    stays missing.  Every archive copy of a reading counts, as in the
    backfill.  A stored null price is no gap, and filled days are stored, so a
    second run appends nothing.  A malformed reading anywhere fails the run.
    """

    def compute(work_folder: str) -> DataFrame:
        stored = tables.target.read().where(F.col("source_id") == ctx.source_id)
        gaps = series_gaps(stored).select("fuel_type", F.col("missing_date").alias("date"))
        year_archive_totals(year_readings).write.mode("overwrite").parquet(f"{work_folder}/year_totals")
        means = means_from_year_totals(tables.spark.read.parquet(f"{work_folder}/year_totals"))
        return stamp_lineage(means.join(gaps, ["fuel_type", "date"], "left_semi"), ctx)

    return run_logged(tables, ctx, compute)


def outdated_days(files: DataFrame, target: DataFrame, source_id: int) -> tuple[DataFrame, list[date]]:
    """The latest landing of each archive and piece, and the stored days that one of these came too late for."""
    landings = files.groupBy("archive", "piece").agg(F.max(F.struct("landed_at", "file_date")).alias("latest"))
    latest = landings.select("archive", "piece", "latest.*")
    loaded = target.where(F.col("source_id") == source_id).groupBy("date").agg(F.max("execution_date_time").alias("loaded_at"))
    outdated = latest.join(loaded, latest["file_date"] == loaded["date"]).where("landed_at > loaded_at")
    return latest, [r["date"] for r in outdated.select("date").distinct().orderBy("date").collect()]


def correction_load(files: DataFrame, tables: LoadTables, ctx: RunContext) -> DataFrame:
    """Compute the stored days anew whose archives landed again after they were loaded, and replace them.

    ``files`` are landed ZIP files.  Of each archive and piece the latest
    landing counts.  All rows of the run's source for these days give way to
    the new ones in one step; all other rows stay.  An outdated day with a
    file that can't be read, without readings or with malformed text fails the
    run and leaves the table as it was.  The run's start must be later than
    all landings; then a second run finds nothing to correct.
    """
    from pricefeed.sources.archives import ArchiveError
    from pricefeed.sources.landings import LANDING, landed_elements

    days: list[date] = []

    def compute(work_folder: str) -> DataFrame:
        latest, outdated = outdated_days(files, tables.target.read(), ctx.source_id)
        days.extend(outdated)
        if not days:
            return stamp_lineage(tables.spark.createDataFrame([], "fuel_type string, date date, average_price double"), ctx)
        of_days = files.where(F.col("file_date").isin(days)).join(latest.select(*LANDING), LANDING, "left_semi")
        landed_elements(of_days).write.parquet(f"{work_folder}/elements")
        elements = tables.spark.read.parquet(f"{work_folder}/elements")
        unreadable = sorted({r["archive"] for r in elements.where("not readable").select("archive").collect()})
        if unreadable:
            raise ArchiveError(f"landed archives that can't be read: {', '.join(unreadable)}")
        attributes = [F.col("attributes")[name].alias(name) for name in ("nom", "id", "maj", "valeur")]
        readings = elements.where("attributes is not null").select("file_date", "station_id", *attributes)
        return stamp_lineage(checked_reading_prices(readings, days, work_folder), ctx)

    def replace_days(new_rows: DataFrame) -> None:
        if days:
            stored = tables.target.read()
            outdated = (F.col("source_id") == ctx.source_id) & F.col("date").isin(days)
            tables.target.replace(stored.where(~outdated).unionByName(new_rows))

    return run_logged(tables, ctx, compute, commit=replace_days)


def withdraw_failed_runs(tables: LoadTables) -> DataFrame:
    """Take the prices of runs logged as failed out of the target, atomically; returns what remains.

    A row belongs to the runs of its source that started at its execution
    time.  It goes if there are such runs and all of them failed.
    """
    runs = run_state(tables.ledger.read()).groupBy("source_id", F.col("start_date_time").alias("execution_date_time"))
    failed = runs.agg(F.bool_and(F.coalesce(F.col("status") == "FAILED", F.lit(False))).alias("_failed")).where("_failed")
    tables.target.replace(tables.target.read().join(failed, ["source_id", "execution_date_time"], "left_anti"))
    return tables.target.read()


def close_orphaned_runs(ledger: CatalogTable, now: datetime, stale_age: timedelta) -> None:
    """Append a FAILED closing event ('abandoned') for every run that only ever opened."""
    events = ledger.read()
    cutoff = R.ntz_literal(now - stale_age)
    runs = events.groupBy("run_id").agg(
        F.bool_and(F.col("status") == "WIP").alias("_open"),
        F.min("source_id").alias("source_id"),
        F.min("trigger_date_time").alias("trigger_date_time"),
        F.min("start_date_time").alias("start_date_time"),
    )
    closing = runs.where(F.col("_open") & (F.col("start_date_time") < cutoff)).select(
        "run_id",
        F.lit(1).cast("int").alias("seq"),
        "source_id",
        "trigger_date_time",
        "start_date_time",
        R.ntz_literal(now).alias("end_date_time"),
        F.lit("FAILED").alias("status"),
        F.lit(0).cast("bigint").alias("nb_rows"),
        F.lit("abandoned").alias("error_message"),
        F.lit("RunAbandoned").alias("error_type"),
    )
    ledger.append(closing)


def resume_after_stop(
    stations: DataFrame, tables: LoadTables, ctx: RunContext, today: date, stale_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Close runs that were killed, then catch up loading only keys not stored yet."""
    close_orphaned_runs(tables.ledger, ctx.start_date_time, stale_age)
    return incremental_load(stations, tables, ctx, today, skip_existing=True)


def merge_into_target(target: CatalogTable, new_rows: DataFrame) -> None:
    """Replace stored rows sharing a (source, fuel, day) key with ``new_rows``, atomically."""
    current = target.read()
    kept = current.join(new_rows.select(*TARGET_KEY).distinct(), TARGET_KEY, "left_anti")
    target.replace(kept.unionByName(new_rows.select(*TARGET_COLUMNS)))


def upsert_daily_prices(stations: DataFrame, tables: LoadTables, ctx: RunContext, days: list[date]) -> DataFrame:
    """Compute the days' prices and merge them into the target; returns the whole merged table."""
    run_logged(tables, ctx, lambda work_folder: prices_for_days(stations, days, ctx, work_folder), commit="merge")
    return tables.target.read()


def compact_target(target: CatalogTable) -> DataFrame:
    """Keep one row per (source, fuel, day), the latest run's, replacing the table atomically."""
    target.replace(target_dedup_latest(target.read()))
    return target.read()


def land_raw_readings(stations: DataFrame, path: str) -> DataFrame:
    """Write the daily feed flat, partitioned by archive day; only the days written are replaced."""
    raw = flatten_feed(stations).select("period_key", "file_date", "station_id", "nom", "id", "maj", "valeur")
    (
        raw.hint("rebalance", "file_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_date")
        .parquet(path)
    )
    return raw.sparkSession.read.parquet(path).select(*raw.columns)


def validate_and_quarantine(readings: DataFrame, path: str) -> DataFrame:
    """Classify every reading, writing usable ones to ``path/valid`` and the rest to ``path/quarantine``.

    One pass: the classified rows are written once, partitioned by their table.
    """
    classified = classify_readings(readings)
    table = F.when(F.col("reason") == "ok", F.lit("valid")).otherwise(F.lit("quarantine"))
    classified.withColumn("table", table).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table").parquet(path)
    return classified.sparkSession.read.parquet(path).select(*classified.columns)


def mean_of_all_copies(day_readings: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the daily means over every archive copy; returns them and the number of malformed readings left out.

    Malformed are complete readings whose time or price text can't be read.
    They are counted during the same write.
    """
    ok = R.is_valid_timestamp() & (R.is_decimal() | R.is_no_value())
    left_out = Observation("mean_of_all_copies")
    malformed = F.count_if(R.is_complete() & ~F.coalesce(ok, F.lit(False)))
    observed = day_readings.observe(left_out, malformed.alias("left_out"))
    daily_mean_all_copies(observed).write.mode("overwrite").parquet(path)
    return day_readings.sparkSession.read.parquet(path), int(left_out.get["left_out"])


def typed_year_store(year_readings: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Type the annual readings once into a de-duplicated table partitioned by year.

    Returns the table as read back and the number of rows left out as invalid,
    which is counted during the same write.
    """
    ts = R.parse_timestamp()
    ok = R.is_complete() & ts.isNotNull() & (R.is_decimal() | R.is_no_value())
    left_out = Observation("typed_year_store")
    observed = year_readings.observe(left_out, F.count_if(~F.coalesce(ok, F.lit(False))).alias("left_out"))
    kept = observed.where(ok).withColumn("maj_ts", ts)
    priced = kept.withColumn("price", R.in_euros(R.parse_price_text(), "maj_ts"))
    table = priced.groupBy(
        F.col("period_key").try_cast("int").alias("year"), "station_id", "nom", "id", F.col("maj_ts").alias("maj"), "price"
    ).agg(F.count(F.lit(1)).alias("copies"))
    even = table.hint("rebalance", "year")  # few files for small years, several for large ones
    even.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
    n_left_out = int(left_out.get["left_out"])
    back = year_readings.sparkSession.read.parquet(path)
    return back.select("year", "station_id", "nom", "id", "maj", "price", "copies"), n_left_out
