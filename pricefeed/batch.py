"""Ready-to-run queries over a folder of landed feed tables.

Each function takes a session and the folder holding ``year_readings``,
``day_feed``, ``archives``, ``daily_prices``, ``run_ledger``, ``station_sites``
and ``landed_files`` as Parquet, reads the whole tables it needs and returns a lazy DataFrame.  Parameters
such as ``today`` or the chosen days are keyword arguments; their defaults fit
a feed whose daily archives run from December 2021 to February 2022.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.operators import audit, cleaning, competition, daily, history, influence, landings, models, quality, series, stations, summaries
from pricefeed.plans import jobs, windows
from pricefeed.plans.store import RunContext, stamp_lineage, store_by_station
from pricefeed.session import scratch_path
from pricefeed.sources import tables as S

log = logging.getLogger(__name__)

# Defaults: the catch-up runs on the morning after the last daily archive.
TODAY = date(2022, 3, 1)
AS_OF = datetime(2022, 3, 1, 0, 0, 0)
TRIGGER_TIME = datetime(2022, 3, 1, 5, 0, 0)
START_TIME = datetime(2022, 3, 1, 5, 0, 7)
# Daily archives around the change of unit, all loadable.
UNIT_CHANGE_DAYS = [date(2021, 12, 23) + timedelta(days=i) for i in range(27)]
# Daily archives that overlap the stored series' last days and extend it.
UPSERT_DAYS = [date(2022, 2, 4) + timedelta(days=i) for i in range(10)]
BACKFILL_YEARS = (2019, 2022)
MANIFEST_YEARS = (2018, 2023)
FEED_SPAN = (date(2021, 12, 1), date(2022, 2, 28))


# Cleaning and typing ------------------------------------------------------


def complete_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop incomplete readings, then the redundant fuel code; text stays unchanged."""
    return cleaning.complete_readings(S.day_readings(spark, folder))


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, non-empty-time readings typed, prices not yet unit-corrected."""
    return cleaning.typed_readings(S.day_readings(spark, folder))


def same_day_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete readings with a well-formed time dated on their archive's day; price text kept."""
    return cleaning.same_day_readings(S.day_readings(spark, folder))


def normalised_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every used annual reading with its day and euro price ('nan' gives null); repeats kept."""
    return cleaning.normalised_prices(S.year_readings(spark, folder))


def reading_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Classify every daily reading; usable ones go to a valid table, the rest to quarantine."""
    output = output or scratch_path(spark, "reading_validation")
    return jobs.validate_and_quarantine(S.day_readings(spark, folder), output)


def raw_readings_landing(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land the daily feed as a flat raw readings table partitioned by archive day."""
    output = output or scratch_path(spark, "raw_readings")
    return jobs.land_raw_readings(S.day_feed(spark, folder), output)


def report_left_out(spark: SparkSession, output: str, left_out: int) -> None:
    """Log how many incomplete or malformed readings a table lacks, and note it in a table beside it."""
    log.warning("%s: %d readings left out as incomplete or malformed", output, left_out)
    noted = spark.range(1).select(F.current_timestamp().alias("written_at"), F.lit(left_out).cast("long").alias("left_out"))
    noted.write.mode("append").parquet(f"{output.rstrip('/')}-left-out")


def typed_year_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Type and de-duplicate the annual readings into a year-partitioned table."""
    output = output or scratch_path(spark, "typed_year_store")
    table, left_out = jobs.typed_year_store(S.year_readings(spark, folder), output)
    report_left_out(spark, output, left_out)
    return table


# Daily and monthly prices --------------------------------------------------


def backfill_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean per fuel over every annual reading (the backfill's computation, not written)."""
    return daily.backfill_prices(S.year_readings(spark, folder))


def daily_means_for_days(spark: SparkSession, folder: str, days: list[date] = UNIT_CHANGE_DAYS) -> DataFrame:
    """Daily means from the chosen days' archives; fails on a missing, empty or malformed archive."""
    return jobs.checked_day_prices(S.day_feed(spark, folder), days, scratch_path(spark, "daily_means"))


def lineage_stamp(
    spark: SparkSession,
    folder: str,
    days: list[date] = UNIT_CHANGE_DAYS,
    trigger_time: datetime = TRIGGER_TIME,
    start_time: datetime = START_TIME,
    source_id: int = series.FEED_SOURCE_ID,
) -> DataFrame:
    """The chosen days' daily means in target-table shape, with the source id and run times fixed once."""
    ctx = RunContext(source_id, trigger_time, start_time)
    return stamp_lineage(daily_means_for_days(spark, folder, days), ctx)


def daily_mean_all_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means over every copy in every daily archive (no same-day filter), with reading counts."""
    output = scratch_path(spark, "daily_mean_all_copies")
    means, left_out = jobs.mean_of_all_copies(S.day_readings(spark, folder), output)
    report_left_out(spark, output, left_out)
    return means


def daily_vs_all_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day mean next to the all-copies mean per fuel and day; malformed readings skipped."""
    return daily.daily_vs_all_copies(S.day_readings(spark, folder))


def daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, unrounded mean and sample standard deviation per fuel and day."""
    return daily.daily_price_stats(S.year_readings(spark, folder))


def daily_median_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per fuel and day, with the number of readings."""
    return daily.daily_median_exact(S.year_readings(spark, folder))


def daily_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per fuel and day, with an exact count."""
    return daily.daily_quantiles_approx(S.year_readings(spark, folder))


def monthly_mean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per fuel per calendar month, each reading weighing the same."""
    return daily.monthly_mean_prices(S.year_readings(spark, folder))


def station_weighted_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per fuel and day, each station weighing the same."""
    return daily.station_weighted_daily_mean(S.year_readings(spark, folder))


def fuel_spread_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gaps SP98 - E10 and E10 - Gazole between unrounded daily means."""
    return daily.fuel_spread_daily(S.year_readings(spark, folder))


def stations_reporting_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations and readings per fuel per day, same-day readings only."""
    return daily.stations_reporting_daily(S.day_readings(spark, folder))


def stations_reporting_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct stations per fuel per month from mergeable HLL sketches."""
    return daily.stations_reporting_approx(S.year_readings(spark, folder))


def cheapest_stations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ``top`` cheapest stations per fuel and day by their lowest same-day price."""
    return daily.cheapest_stations_daily(S.day_readings(spark, folder))


def robust_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per fuel and day, the mean left after repeatedly discarding readings beyond k standard deviations."""
    return stations.robust_daily_mean(S.year_readings(spark, folder))


# Stored series -------------------------------------------------------------


def daily_price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored day with a column per main fuel (null when absent)."""
    return series.daily_price_pivot(S.daily_prices(spark, folder))


def moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7-calendar-day mean of each fuel's stored price, missing days skipped."""
    return series.moving_average_7d(S.daily_prices(spark, folder))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each valued stored day with the previous valued day of the same fuel and the change."""
    return series.day_over_day_change(S.daily_prices(spark, folder))


def monthly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per fuel and month: number of day-to-day changes, mean absolute change, their spread."""
    return series.monthly_volatility(S.daily_prices(spark, folder))


def ewma_price_series(spark: SparkSession, folder: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed stored price per fuel, in date order, gaps ignored."""
    return series.ewma_price_series(S.daily_prices(spark, folder), alpha)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days missing strictly inside each (source, fuel) series."""
    return series.series_gaps(S.daily_prices(spark, folder))


def series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day of each fuel's stored span, carrying the last valued price forward."""
    return series.series_gap_fill(S.daily_prices(spark, folder))


# Target table and ledger audits --------------------------------------------


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored date over every source and fuel (null when empty) and the row count."""
    return audit.high_water_mark(S.daily_prices(spark, folder))


def high_water_mark_by_source_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Newest date, stored days and lag behind the global mark per (source, fuel)."""
    return audit.high_water_mark_by_source_fuel(S.daily_prices(spark, folder))


def target_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(source, fuel, day) keys stored more than once, with how far their values disagree."""
    return audit.target_duplicate_keys(S.daily_prices(spark, folder))


def target_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The compacted table (one row per key, latest run); see :func:`jobs.compact_target` to apply it."""
    return audit.target_dedup_latest(S.daily_prices(spark, folder))


def stored_vs_recomputed(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily prices of the feed next to a fresh backfill computation, per fuel and day."""
    return audit.stored_vs_recomputed(S.daily_prices(spark, folder), S.year_readings(spark, folder))


def ledger_run_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days no successful run covered inside each source's stored span, with the failed runs around them."""
    return audit.ledger_run_gaps(S.run_ledger(spark, folder), S.daily_prices(spark, folder))


def run_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's event with the highest seq: what in-place log updates would leave."""
    return audit.run_state(S.run_ledger(spark, folder))


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Duration in seconds, outcome and rows of every run that has a closing event."""
    return audit.run_durations(S.run_ledger(spark, folder))


def run_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, rows written and latest start per (source, final status, error type)."""
    return audit.run_failure_summary(S.run_ledger(spark, folder))


def orphan_runs(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Runs whose only events are WIP, started before ``as_of``, with their age in hours."""
    return audit.orphan_runs(S.run_ledger(spark, folder), as_of)


def ledger_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Logged row counts against the rows each run left in the target table."""
    return audit.ledger_table_reconcile(S.run_ledger(spark, folder), S.daily_prices(spark, folder))


def stored_price_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every price the target table has held, from the run that wrote it to the run that replaced it."""
    return audit.stored_price_versions(S.daily_prices(spark, folder))


# Planning -----------------------------------------------------------------


def catchup_window(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Days from max(newest stored date, today - lookback) to yesterday, both included."""
    return windows.catchup_window(S.daily_prices(spark, folder), today)


def day_archive_manifest(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """For each catch-up day: period key, URL, ZIP name, XML member, and whether it was landed."""
    return windows.day_archive_manifest(S.daily_prices(spark, folder), S.archives(spark, folder), today)


def year_archive_manifest(spark: SparkSession, folder: str, years: tuple[int, int] = MANIFEST_YEARS) -> DataFrame:
    """For each year of a backfill: period key, URL, ZIP name, XML member, and whether it was landed."""
    return windows.year_archive_manifest(S.archives(spark, folder), *years)


def period_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing's period key read back as a day or a year and checked against kind, date and name."""
    return windows.period_key_check(S.archives(spark, folder))


# Feed quality --------------------------------------------------------------


def archive_landing_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive name: landings, first/last landing, unsafe or unexpected member names."""
    return quality.archive_landing_checks(S.archives(spark, folder))


def archive_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily archive: stations, readings and defect counts, and whether it can be loaded."""
    return quality.archive_quality_profile(S.day_feed(spark, folder))


def missing_archives(spark: SparkSession, folder: str, span: tuple[date, date] = FEED_SPAN) -> DataFrame:
    """Days of a range whose daily archive was not landed, has no rows, or has no readings."""
    return quality.missing_archives(S.archives(spark, folder), S.day_feed(spark, folder), *span)


def stale_readings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per (archive day, days between the reading's date and the archive day)."""
    return quality.stale_readings_profile(S.day_readings(spark, folder))


def carried_over_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings found unchanged in two or more daily archives."""
    return quality.carried_over_readings(S.day_readings(spark, folder))


def exact_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings repeated identically within one archive and station, with their copy count."""
    return quality.exact_duplicate_readings(S.day_readings(spark, folder))


def year_archive_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Annual-archive readings dated in another year, per archive and reading year."""
    return quality.year_archive_leakage(S.year_readings(spark, folder))


def fuel_code_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (name, code) pairs across both feeds and whether names and codes map one to one."""
    return quality.fuel_code_consistency(S.year_readings(spark, folder), S.day_readings(spark, folder))


def fuel_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fuel names that fold (trim white space, lower-case) to a form shared by another name."""
    return quality.fuel_name_variants(S.year_readings(spark, folder), S.day_readings(spark, folder))


def unit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose price text looks like the wrong unit for its time, per archive and fuel."""
    return quality.unit_anomalies(S.year_readings(spark, folder))


def feed_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes that appear in or vanish from the readings of each landed file, and files that can't be read."""
    return landings.feed_attribute_drift(S.landed_files(spark, folder))


def relanding_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that a re-landed archive added or removed since its previous landing."""
    return landings.relanding_changes(S.landed_files(spark, folder))


# Prices over time -----------------------------------------------------------


def daily_vs_annual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Beside each reading of the daily archives, the price the annual archives had in force then."""
    return history.daily_vs_annual_readings(S.day_readings(spark, folder), S.year_readings(spark, folder))


def station_price_history(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Periods of unchanged price per station and fuel from both feeds, stored in buckets by station."""
    columns = ["station_id", "nom", "id", "maj", "valeur"]
    both = S.year_readings(spark, folder).select(*columns).unionByName(S.day_readings(spark, folder).select(*columns))
    path = scratch_path(spark, "station-price-history")
    name = name or f"station_price_history_{path.rsplit('/', 1)[-1]}"
    # A power of two, so that tables of other sizes can share their buckets; each holds a million periods at most.
    buckets = max(64, 1 << (both.count() // 1_000_000).bit_length())
    return store_by_station(history.price_periods(both), name, path, buckets, ("station_id", "fuel_type", "valid_from"))


def price_span_summaries(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Price quantiles and stations per month and for all days, from stored summaries of the archive days."""
    stored = summaries.store_day_summaries(S.day_readings(spark, folder), output or scratch_path(spark, "day-summaries"))
    return summaries.price_spans(stored)


def reporting_spells(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading of every time a station reported a fuel without a break of over 14 days."""
    return history.reporting_spells(S.year_readings(spark, folder))


def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index per fuel that compares each station only with itself."""
    return history.matched_price_index(S.year_readings(spark, folder))


# Stations -------------------------------------------------------------------


def station_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading time and its price per (station, exact fuel name); ties take the highest price."""
    return stations.station_latest_prices(S.year_readings(spark, folder))


def station_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every actual price change per station and fuel, in time order."""
    return stations.station_price_changes(S.year_readings(spark, folder))


def station_update_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, active days, share of all readings and busyness rank per station."""
    return stations.station_update_frequency(S.year_readings(spark, folder))


def station_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading time, fuels sold (sorted) and readings per station across both feeds."""
    return stations.station_activity_span(S.year_readings(spark, folder), S.day_readings(spark, folder))


def station_deviation_from_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's mean gap to the national daily mean of the same fuel."""
    return stations.station_deviation_from_mean(S.year_readings(spark, folder))


def fuel_offer_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct fuel names each station offered in each annual archive."""
    return stations.fuel_offer_by_station(S.year_readings(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings priced above ``high`` or below ``low`` times their fuel's median that day."""
    return stations.price_outliers(S.year_readings(spark, folder))


def heavy_hitter_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations producing the most readings: up to ``top`` stations holding at least ``min_share`` of all rows."""
    return stations.heavy_hitter_stations(S.year_readings(spark, folder))


# Competition ------------------------------------------------------------------


def price_in_force_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per fuel and day, weighing each station's price by how long it stood."""
    return competition.price_in_force_daily(S.year_readings(spark, folder))


def station_price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of the stations' latest prices per fuel and day, by area and for the country."""
    return competition.station_price_dispersion(S.year_readings(spark, folder), S.station_sites(spark, folder))


def cheapest_station_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """For every station and fuel, the cheapest other station within ten kilometres."""
    return competition.cheapest_station_nearby(S.year_readings(spark, folder), S.station_sites(spark, folder))


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other stations of every station, however far."""
    return competition.nearest_stations(S.station_sites(spark, folder))


def local_price_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """For every station and fuel, how often nearby stations follow its price cuts within a day."""
    return competition.local_price_leaders(S.year_readings(spark, folder), S.station_sites(spark, folder))


def station_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by how far their price cuts spread, per fuel."""
    return influence.station_influence(S.year_readings(spark, folder), S.station_sites(spark, folder))


# Models ----------------------------------------------------------------------

# Annual archives from this year on are scored by the anomaly model; earlier
# ones train it.
SCORE_FROM = "2022"


def price_forecast(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Forecast each fuel's average price for the ``horizon`` days after its last stored day."""
    return models.price_forecast(S.daily_prices(spark, folder), horizon)


def reading_anomaly_model(spark: SparkSession, folder: str, score_from: str = SCORE_FROM) -> DataFrame:
    """Score readings of archives ``score_from`` onward against what each station usually charges."""
    return models.reading_anomaly_scores(S.year_readings(spark, folder), score_from)


def price_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Days where a fuel's stored series shifts its level or its trend."""
    return models.price_change_points(S.daily_prices(spark, folder))
