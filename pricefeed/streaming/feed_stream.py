"""Streaming loads over daily archives landed as files.

The source is a folder where each daily archive's station rows land as
Parquet files (``day_feed`` layout: period_key, file_date, station_id, prix),
oldest archive first.  Spark's file source picks new files up by age and the
checkpoint records which files were processed, so a restarted query resumes
exactly where it stopped.

Three jobs:

* :func:`start_daily_prices` - the daily job as a stream: each archive day's
  means are written as one partition, replaced if more of the day lands;
* :func:`start_station_latest` - the latest price of every fuel at every
  station, upserted into a state table after each archive;
* :func:`start_event_time_prices` - daily means by reading time, each
  distinct reading counted once, readings more than the allowed lateness
  before their archive's day dropped and counted per archive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricefeed.functions import readings as R
from pricefeed.operators.cleaning import price_readings
from pricefeed.operators.daily import exact_mean
from pricefeed.plans.store import CatalogTable
from pricefeed.sources.tables import DAY_FEED_SCHEMA, flatten_feed


def archive_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Station rows of the landed daily archives, as a stream, oldest file first."""
    return (
        spark.readStream.schema(DAY_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def archive_day_totals(stations: DataFrame) -> DataFrame:
    """Per archive day and fuel: sum and count of same-day prices, same-day readings, and a defect if there is one."""
    used = flatten_feed(stations).where(R.is_complete() & (F.col("maj") != ""))
    defect = F.when(~R.is_valid_timestamp(), F.concat(F.lit("malformed update time: "), F.col("maj"))).when(
        ~(R.is_decimal() | R.is_no_value()), F.concat(F.lit("malformed price: "), F.col("valeur"))
    )
    typed = used.withColumns({"defect": defect, "ts": R.parse_timestamp(), "raw": R.parse_price_text()})
    typed = typed.withColumn("price", R.in_euros("raw", "ts"))
    dated = F.to_date("ts") == F.col("file_date")
    value = F.when(dated, R.millionths("price"))
    return typed.groupBy("file_date", "nom").agg(
        F.sum(value).alias("total"), F.count(value).alias("valued"), F.count_if(dated).alias("readings"), F.max("defect").alias("defect")
    )


def start_daily_prices(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily prices from a stream of daily archives, one partition of ``output_dir`` per archive day.

    The stream only tells which days have new files.  Each such day is read
    whole from the landing folder and its partition is replaced, so a day may
    land in any number of files and a repeated trigger changes nothing.

    Same rules as the batch daily job, except that an archive with a malformed
    reading is rejected whole and recorded with its reason in
    ``rejected_dir``, while the stream goes on.  Read both with
    :func:`daily_prices`.
    """

    def replace_days(batch: DataFrame, batch_id: int) -> None:
        days = [r["file_date"] for r in batch.select("file_date").distinct().collect()]  # of a trigger's files
        landed = batch.sparkSession.read.schema(DAY_FEED_SCHEMA).parquet(landing_dir)
        totals = archive_day_totals(landed.where(F.col("file_date").isin(days))).persist()
        defects = totals.groupBy("file_date").agg(F.max("defect").alias("reason")).where("reason is not null")
        means = totals.where("readings > 0").select(
            F.col("nom").alias("fuel_type"),
            F.col("file_date").alias("date"),
            R.rounded_mean_of_millionths("total", "valued").alias("average_price"),
        )
        for table, day, path in ((defects, "file_date", rejected_dir), (means, "date", output_dir)):
            writer = table.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(day).parquet(path)
        totals.unpersist()

    days = archive_stream(spark, landing_dir, files_per_trigger).select("file_date")
    writer = days.writeStream.foreachBatch(replace_days).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def daily_prices(spark: SparkSession, output_dir: str, rejected_dir: str) -> DataFrame:
    """What :func:`start_daily_prices` has written so far, without rejected days."""
    prices = spark.read.schema("fuel_type string, average_price double, date date").parquet(output_dir)
    rejected = spark.read.schema("reason string, file_date date").parquet(rejected_dir)
    kept = prices.join(rejected, prices["date"] == rejected["file_date"], "left_anti")
    return kept.select("fuel_type", "date", "average_price")


def start_station_latest(
    spark: SparkSession,
    landing_dir: str,
    state_table: CatalogTable,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Latest price of every fuel at every station, upserted into ``state_table`` per archive.

    Only well-formed, valued readings count; others are skipped, never fatal.
    The latest reading wins, ties go to the higher price, and ``seen_in`` is
    the earliest archive that held the chosen reading, so a stale copy
    arriving later never replaces a newer one.  The running maximum lives in
    the stream's state store; each trigger's updated keys replace their rows
    in the table in one atomic swap, which makes a replayed trigger harmless;
    only the three newest versions this run wrote are kept.
    """
    priced = price_readings(flatten_feed(archive_stream(spark, landing_dir, files_per_trigger)), strict=False, keep_no_value=False)
    best = priced.groupBy("station_id", "nom").agg(
        F.max(F.struct("ts", "price", (-F.unix_date("file_date")).alias("first_archive"))).alias("best")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "station_id",
            F.col("nom").alias("fuel_type"),
            F.col("best.ts").alias("maj"),
            F.col("best.price").alias("price"),
            F.date_from_unix_date(-F.col("best.first_archive")).alias("seen_in"),
        ).persist()
        kept = state_table.read().join(updates.select("station_id", "fuel_type"), ["station_id", "fuel_type"], "left_anti")
        state_table.replace(kept.unionByName(updates), keep_versions=3)
        updates.unpersist()

    writer = best.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


EVENT_TIME_SCHEMA = T.StructType(
    [
        T.StructField("fuel_type", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("readings", T.LongType()),
    ]
)

# Accepted readings of the days still open; ``open_from`` is the first such day.
ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("nom", T.StringType()),
        T.StructField("maj", T.StringType()),
        T.StructField("valeur", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("open_from", T.DateType()),
    ]
)


def event_time_table(spark: SparkSession, name: str, root: str, **kw) -> CatalogTable:
    """The result of :func:`start_event_time_prices`: fuel_type, date, average_price, readings."""
    return CatalogTable(spark, name, root, EVENT_TIME_SCHEMA, **kw)


def accepted_table(spark: SparkSession, name: str, root: str, **kw) -> CatalogTable:
    """What :func:`start_event_time_prices` remembers: the distinct readings of days still open."""
    return CatalogTable(spark, name, root, ACCEPTED_SCHEMA, **kw)


def start_event_time_prices(
    spark: SparkSession,
    landing_dir: str,
    output_table: CatalogTable,
    accepted: CatalogTable,
    late_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 2,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily means by reading time, from daily archives that land in day order.

    A reading is accepted from an archive only when the archive's day is at
    most ``lateness_days`` after the reading's day.  Identical readings
    (station, fuel, time text, price text) count once.

    Once an archive of day F has come, days before F - ``lateness_days`` are
    closed: their means are final and their readings are forgotten.  Only
    archive days close them, so a reading dated in the future affects its own
    day alone.  A day may land in several files.  Readings that come too late
    are counted per archive; read them with :func:`late_readings`.

    The remembered readings are replaced before the means that are computed
    from them, and a repeated trigger finds its own readings there, so it
    changes nothing.  Of both tables, the three newest versions that this run
    wrote are kept.
    """

    def take_in(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first = batch.agg(F.min("file_date")).first()[0]
        if first is None:
            batch.unpersist()
            return
        known = accepted.read()
        before = known.agg(F.max("open_from")).first()[0]
        open_from = max(filter(None, [before, first - timedelta(days=lateness_days)]))
        in_time = (F.col("file_date") <= F.date_add("day", lateness_days)) & (F.col("day") >= F.lit(open_from))

        late = batch.where(~in_time).groupBy("file_date").agg(F.count(F.lit(1)).alias("late_readings"))
        late.coalesce(1).write.mode("overwrite").parquet(f"{late_dir}/batch={batch_id}")

        columns = [c for c in ACCEPTED_SCHEMA.names if c != "open_from"]
        still_open = known.where(F.col("day") >= F.lit(open_from)).select(*columns)
        distinct = still_open.unionByName(batch.where(in_time).select(*columns)).dropDuplicates(["station_id", "nom", "maj", "valeur"])
        accepted.replace(distinct.withColumn("open_from", F.lit(open_from)), keep_versions=3)

        means = exact_mean(accepted.read(), ["nom", "day"]).withColumnsRenamed({"nom": "fuel_type", "day": "date", "n_readings": "readings"})
        closed = output_table.read().where(F.col("date") < F.lit(open_from))
        output_table.replace(closed.unionByName(means), keep_versions=3)
        batch.unpersist()

    valid = price_readings(flatten_feed(archive_stream(spark, landing_dir, files_per_trigger)), strict=False, keep_no_value=True)
    writer = valid.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def late_readings(spark: SparkSession, late_dir: str) -> DataFrame:
    """Readings per archive that :func:`start_event_time_prices` left out as too late."""
    counted = spark.read.schema("file_date date, late_readings long").parquet(late_dir)
    return counted.groupBy("file_date").agg(F.sum("late_readings").alias("late_readings"))
