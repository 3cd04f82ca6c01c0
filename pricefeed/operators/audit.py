"""Audits of the target table and the run ledger.

Both tables are small (one row per fuel, day and run; two events per run),
but the operators are written as ordinary aggregates so they need no
driver-side logic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.readings import ntz_literal
from pricefeed.operators.daily import backfill_prices
from pricefeed.operators.series import latest_per_key, stored_series
from pricefeed.sources.tables import LEDGER_COLUMNS, TARGET_COLUMNS


def high_water_mark(target: DataFrame) -> DataFrame:
    """Newest stored date over every source and fuel (null when empty) and the row count."""
    return target.agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).alias("rows"))


def high_water_mark_by_source_fuel(target: DataFrame) -> DataFrame:
    """Newest date, stored days and lag behind the global mark per (source, fuel)."""
    overall = target.agg(F.max("date")).scalar()
    per = target.groupBy("source_id", "fuel_type").agg(
        F.max("date").alias("latest_date"), F.countDistinct("date").alias("days_stored")
    )
    return per.withColumn("lag_days", F.datediff(overall, F.col("latest_date")))


def target_duplicate_keys(target: DataFrame) -> DataFrame:
    """(source, fuel, day) keys stored more than once, with how far their values disagree."""
    return (
        target.groupBy("source_id", "fuel_type", "date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("execution_date_time").alias("runs"),
            F.min("average_price").alias("min_price"),
            F.max("average_price").alias("max_price"),
        )
        .where(F.col("copies") > 1)
    )


def target_dedup_latest(target: DataFrame) -> DataFrame:
    """One row per (source, fuel, day): the row of the latest run; idempotent."""
    return latest_per_key(target).select(*TARGET_COLUMNS)


def run_state(ledger: DataFrame) -> DataFrame:
    """Each run's event with the highest seq: what in-place log updates would leave."""
    others = [c for c in LEDGER_COLUMNS if c != "run_id"]
    picked = ledger.groupBy("run_id").agg(F.max_by(F.struct(*others), "seq").alias("_e"))
    return picked.select("run_id", *[F.col("_e")[c].alias(c) for c in others])


def run_durations(ledger: DataFrame) -> DataFrame:
    """Duration in seconds, outcome and rows of every run that has a closing event."""
    closing = ledger.where((F.col("seq") == 1) & F.col("status").isin("OK", "FAILED"))
    state = run_state(closing)
    micros = F.timestamp_diff("MICROSECOND", F.col("start_date_time"), F.col("end_date_time"))
    return state.select(
        "run_id", "source_id", "start_date_time", "status", "nb_rows", (micros / F.lit(1e6)).alias("duration_s")
    )


def run_failure_summary(ledger: DataFrame) -> DataFrame:
    """Runs, rows written and latest start per (source, final status, error type)."""
    return run_state(ledger).groupBy("source_id", "status", "error_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("nb_rows").alias("rows_written"),
        F.max("start_date_time").alias("last_start"),
    )


def orphan_runs(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Runs whose only events are WIP, started before ``as_of``, with their age in hours."""
    as_of_col = ntz_literal(as_of)
    runs = ledger.groupBy("run_id").agg(
        F.bool_and(F.col("status") == "WIP").alias("_open"),
        F.min("source_id").alias("source_id"),
        F.min("start_date_time").alias("start_date_time"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("start_date_time"), as_of_col)
    return runs.where(F.col("_open") & (F.col("start_date_time") < as_of_col)).select(
        "run_id", "source_id", "start_date_time", (micros / F.lit(3.6e9)).alias("age_hours")
    )


def ledger_table_reconcile(ledger: DataFrame, target: DataFrame) -> DataFrame:
    """Logged row counts against the rows each run left in the target table.

    Runs are matched to rows by (source_id, run start = execution_date_time).
    """
    logged = run_state(ledger).groupBy("source_id", "start_date_time").agg(
        F.sum("nb_rows").alias("logged_rows"),
        F.min("status").alias("_smin"),
        F.max("status").alias("_smax"),
    )
    stored = target.groupBy("source_id", F.col("execution_date_time").alias("start_date_time")).agg(
        F.count(F.lit(1)).alias("stored_rows")
    )
    both = logged.join(stored, ["source_id", "start_date_time"], "full_outer")
    status = F.when(F.col("_smin") != F.col("_smax"), F.lit("MIXED")).otherwise(F.col("_smin"))
    logged_rows = F.coalesce("logged_rows", F.lit(0).cast("bigint"))
    stored_rows = F.coalesce("stored_rows", F.lit(0).cast("bigint"))
    return both.select(
        "source_id",
        "start_date_time",
        status.alias("status"),
        logged_rows.alias("logged_rows"),
        stored_rows.alias("stored_rows"),
        (logged_rows != stored_rows).alias("mismatch"),
    )


def stored_vs_recomputed(target: DataFrame, year_readings: DataFrame) -> DataFrame:
    """Stored daily prices of the feed next to a fresh backfill computation, per fuel and day."""
    stored = stored_series(target).withColumnRenamed("average_price", "stored_price")
    fresh = backfill_prices(year_readings).withColumnRenamed("average_price", "recomputed_price")
    both = stored.join(fresh, ["fuel_type", "date"], "full_outer")
    return both.select(
        "fuel_type",
        "date",
        "stored_price",
        "recomputed_price",
        (F.col("stored_price") - F.col("recomputed_price")).alias("diff"),
    )


def ledger_run_gaps(ledger: DataFrame, target: DataFrame) -> DataFrame:
    """Days inside each source's stored span that no successful run covered, with the failures around them.

    A day is covered when the target holds a row of that source written by a
    run whose current state is ``OK`` (rows are matched to runs by source and
    run start).  For every uncovered day between the first and last covered
    day, ``gap_start`` and ``gap_end`` are the covered days around the gap and
    ``failed_runs`` counts the source's runs that started after ``gap_start``
    and no later than ``gap_end`` and did not end ``OK`` (failed or never
    closed).  Everything is an aggregate over the small target and ledger.
    """
    runs = run_state(ledger)
    ok = runs.where(F.col("status") == "OK").select("source_id", F.col("start_date_time").alias("execution_date_time"))
    covered = target.join(ok, ["source_id", "execution_date_time"], "left_semi").select("source_id", "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy("source_id").orderBy("date"))
    gaps = (
        covered.withColumn("gap_end", nxt)
        .where(F.datediff("gap_end", "date") > 1)
        .select("source_id", F.col("date").alias("gap_start"), "gap_end")
    )
    failures = runs.where(F.col("status") != "OK").select("source_id", F.to_date("start_date_time").alias("_started"))
    counted = (
        gaps.join(failures, "source_id", "left")
        .groupBy("source_id", "gap_start", "gap_end")
        .agg(F.count_if((F.col("_started") > F.col("gap_start")) & (F.col("_started") <= F.col("gap_end"))).alias("failed_runs"))
    )
    return counted.select(
        "source_id",
        F.explode(F.sequence(F.date_add("gap_start", 1), F.date_sub("gap_end", 1))).alias("missing_date"),
        "gap_start",
        "gap_end",
        "failed_runs",
    )


def stored_price_versions(target: DataFrame) -> DataFrame:
    """Every price the target table has held, from the run that wrote it to the run that replaced it.

    Of rows that one run wrote for a key, the one with the latest trigger time
    counts, then the highest price.  ``valid_to`` is null for the newest
    version; see :func:`prices_as_of`.
    """
    key = ["source_id", "fuel_type", "date"]
    written = target.groupBy(*key, "execution_date_time").agg(F.max(F.struct("trigger_date_time", "average_price"))["average_price"].alias("average_price"))
    runs = Window.partitionBy(*key).orderBy("execution_date_time")
    return written.select(
        *key,
        F.row_number().over(runs).cast("long").alias("version"),
        "average_price",
        F.col("execution_date_time").alias("valid_from"),
        F.lead("execution_date_time").over(runs).alias("valid_to"),
    )


def prices_as_of(versions: DataFrame, moment: datetime) -> DataFrame:
    """The prices that the target table held at a moment, one per source, fuel and day."""
    at = ntz_literal(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
