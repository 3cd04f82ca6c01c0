"""Feed quality checks: landing, archive fitness, duplicates, names, codes and units.

Every check is a single aggregation over the readings (or the small archive
list); the wide reading-level tables are scanned once and combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions import readings as R


def archive_landing_checks(archives: DataFrame) -> DataFrame:
    """Per archive name: landings, first/last landing, unsafe or unexpected member names."""
    parts = F.split(F.col("member"), "/")
    unsafe = F.col("member").startswith("/") | F.array_contains(parts, "..")
    expected = F.col("member") == F.regexp_replace(F.col("archive"), r"\.zip$", ".xml")
    return archives.groupBy("archive").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.bool_or(unsafe).alias("unsafe_member"),
        F.bool_and(expected).alias("expected_member"),
    )


def archive_quality_profile(stations: DataFrame) -> DataFrame:
    """Per daily archive: stations, readings and defect counts, and whether it can be loaded.

    ``posexplode_outer`` keeps one row for an empty station so station rows and
    readings are counted in the same single pass.
    """
    rows = stations.select("file_date", "station_id", F.posexplode_outer("prix").alias("pos", "p"))
    nom, id_, maj, val = (F.col("p._nom"), F.col("p._id"), F.col("p._maj"), F.col("p._valeur"))
    is_reading = F.col("pos").isNotNull()
    complete = is_reading & R.is_complete(nom, id_, maj, val)
    ts = R.parse_timestamp(maj)
    bad_maj = (maj != "") & ts.isNull()
    bad_val = ~R.is_decimal(val) & ~R.is_no_value(val)
    malformed = complete & (bad_maj | bad_val)
    same_day = complete & ts.isNotNull() & (F.to_date(ts) == F.col("file_date"))
    prof = rows.groupBy("file_date").agg(
        F.countDistinct("station_id").alias("stations"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("station_rows"),
        F.count_if(F.col("pos").isNull()).alias("empty_stations"),
        F.count("pos").alias("readings"),
        F.count_if(is_reading & ~complete).alias("incomplete"),
        F.count_if(malformed).alias("malformed"),
        F.count_if(same_day).alias("same_day"),
    )
    return prof.withColumn("loadable", (F.col("readings") > 0) & (F.col("malformed") == 0))


def missing_archives(archives: DataFrame, stations: DataFrame, first_day, last_day) -> DataFrame:
    """Days of a range whose daily archive was not landed, has no rows, or has no readings."""
    spark = archives.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day")
    )
    landed = archives.where(F.col("kind") == "day").select(F.col("file_date").alias("day")).distinct().withColumn("_landed", F.lit(True))
    feed = stations.where(F.col("file_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    per_day = feed.groupBy(F.col("file_date").alias("day")).agg(F.sum(F.size("prix")).alias("_readings"))
    joined = days.join(landed, "day", "left").join(per_day, "day", "left")
    problem = (
        F.when(F.col("_landed").isNull(), F.lit("not_landed"))
        .when(F.col("_readings").isNull(), F.lit("no_rows"))
        .when(F.col("_readings") == 0, F.lit("no_readings"))
    )
    return joined.select("day", problem.alias("problem")).where(F.col("problem").isNotNull())


def stale_readings_profile(day_readings: DataFrame) -> DataFrame:
    """Readings per (archive day, days between the reading's date and the archive day)."""
    day = R.parse_day_prefix("maj")
    return (
        day_readings.where(F.col("maj").isNotNull())
        .withColumn("_day", day)
        .where(F.col("_day").isNotNull())
        .groupBy("file_date", F.datediff("file_date", "_day").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def carried_over_readings(day_readings: DataFrame) -> DataFrame:
    """Readings found unchanged in two or more daily archives."""
    return (
        day_readings.where(F.col("maj").isNotNull())
        .groupBy("station_id", "nom", "id", "maj", "valeur")
        .agg(
            F.countDistinct("file_date").alias("archives"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
        .where(F.col("archives") >= 2)
    )


def exact_duplicate_readings(day_readings: DataFrame) -> DataFrame:
    """Readings repeated identically within one archive and station, with their copy count."""
    return (
        day_readings.groupBy("file_date", "station_id", "nom", "id", "maj", "valeur")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def year_archive_leakage(year_readings: DataFrame) -> DataFrame:
    """Annual-archive readings dated in another year, per archive and reading year."""
    reading_year = F.substring("maj", 1, 4).cast("int")
    return (
        year_readings.where(F.col("maj").rlike(r"^[0-9]{4}"))
        .withColumn("reading_year", reading_year)
        .where(F.col("reading_year") != F.col("period_key").try_cast("int"))
        .groupBy("period_key", "reading_year")
        .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("station_id").alias("stations"))
    )


def fuel_code_consistency(year_readings: DataFrame, day_readings: DataFrame) -> DataFrame:
    """Distinct (name, code) pairs across both feeds and whether names and codes map one to one.

    Pairs are counted map-side first; the windows then run over the small
    table of distinct pairs.
    """
    pairs = (
        year_readings.select("nom", "id")
        .unionByName(day_readings.select("nom", "id"))
        .where(F.col("nom").isNotNull() & F.col("id").isNotNull())
        .groupBy("nom", "id")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    codes = F.count(F.lit(1)).over(Window.partitionBy("nom"))
    names = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return pairs.select(
        "nom", "id", "readings", codes.alias("codes_for_name"), names.alias("names_for_code")
    ).withColumn("conflict", (F.col("codes_for_name") > 1) | (F.col("names_for_code") > 1))


def fuel_name_variants(year_readings: DataFrame, day_readings: DataFrame) -> DataFrame:
    """Exact fuel names that fold (trim white space, lower-case) to a form shared by another name."""
    names = (
        year_readings.select("nom")
        .unionByName(day_readings.select("nom"))
        .where(F.col("nom").isNotNull())
        .groupBy("nom")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    folded = F.lower(F.regexp_replace("nom", r"(?U)^\s+|\s+$", ""))
    shared = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        names.withColumn("folded", folded)
        .withColumn("_names", shared)
        .where(F.col("_names") >= 2)
        .select("folded", "nom", "readings")
    )


def unit_anomalies(year_readings: DataFrame) -> DataFrame:
    """Readings whose price text looks like the wrong unit for its time, per archive and fuel."""
    ts = R.parse_timestamp()
    kept = year_readings.where(R.is_complete() & ts.isNotNull() & R.is_decimal())
    old = F.col("_ts") < F.lit(R.UNIT_CUTOFF).cast("timestamp_ntz")
    has_dot = F.col("valeur").contains(".")
    kind = F.when(old & has_dot, F.lit("decimal_before_cutoff")).when(~old & ~has_dot, F.lit("integer_after_cutoff"))
    return (
        kept.withColumn("_ts", ts)
        .select("period_key", "nom", old.alias("old_unit"), kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("period_key", "nom", "old_unit", "kind")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
