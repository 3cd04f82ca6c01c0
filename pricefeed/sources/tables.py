"""Readers for the feed's landed tables.

The feed is kept as Parquet tables in one folder, one ``<name>.parquet`` per
table: ``year_readings`` (flat readings of the annual archives), ``day_feed``
(station elements of the daily archives, readings nested in ``prix``),
``archives`` (what was landed), ``daily_prices`` (the target table),
``run_ledger`` (run events), ``station_sites`` (where stations stand) and
``landed_files`` (the ZIP files behind the daily archives, each landing of each
piece).  Readers only declare the scan; Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIX_ELEMENT = T.StructType(
    [
        T.StructField("_nom", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_maj", T.StringType()),
        T.StructField("_valeur", T.StringType()),
    ]
)

DAY_FEED_SCHEMA = T.StructType(
    [
        T.StructField("period_key", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("prix", T.ArrayType(PRIX_ELEMENT)),
    ]
)

RAW_READING_SCHEMA = T.StructType(
    [
        T.StructField("period_key", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("nom", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("maj", T.StringType()),
        T.StructField("valeur", T.StringType()),
    ]
)

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("fuel_type", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("trigger_date_time", T.TimestampNTZType()),
        T.StructField("execution_date_time", T.TimestampNTZType()),
    ]
)
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("trigger_date_time", T.TimestampNTZType()),
        T.StructField("start_date_time", T.TimestampNTZType()),
        T.StructField("end_date_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("nb_rows", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("error_type", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def year_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "year_readings")


def day_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "day_feed")


def archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archives")


def daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_prices")


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_ledger")


def station_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_sites")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def flatten_feed(stations: DataFrame) -> DataFrame:
    """One row per ``prix`` element of each station row, attributes renamed.

    ``inline`` (not ``inline_outer``) makes stations without readings give no
    row; repeats and all-null elements stay.  Other station columns are kept.
    """
    keep = [c for c in stations.columns if c != "prix"]
    return stations.select(*keep, F.inline("prix")).withColumnsRenamed(
        {"_nom": "nom", "_id": "id", "_maj": "maj", "_valeur": "valeur"}
    )


def day_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The daily archives' readings, flat: period_key, file_date, station_id, nom, id, maj, valeur."""
    return flatten_feed(day_feed(spark, folder))
