"""The target table and the run ledger as catalog tables at explicit locations.

Parquet is the default format; any file format Spark can write works.  A
Parquet append is one write job: files are committed only when every task
succeeded, so a failed computation appends nothing.  Whole-table rewrites
(upsert, compaction) write a new version folder and then move the catalog
entry to it in one metadata operation, so readers resolving the table see
either the old or the new contents, never a mix.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefeed.functions.readings import ntz_literal
from pricefeed.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, TARGET_COLUMNS, TARGET_SCHEMA

EPOCH = datetime(1970, 1, 1)


def _split_name(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, name)


@dataclass
class CatalogTable:
    """A named table stored below ``root``; each full rewrite gets its own version folder."""

    spark: SparkSession
    name: str
    root: str
    schema: T.StructType
    fmt: str = "parquet"
    namespace_location: str | None = None
    made_versions: list[str] = field(default_factory=list, repr=False)

    def ensure_namespace(self) -> None:
        """Create the table's namespace if it is missing."""
        ns, _ = _split_name(self.name)
        if ns is None:
            return
        location = f" LOCATION '{self.namespace_location}'" if self.namespace_location else ""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{ns}`{location}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """The whole table, or an empty frame of the right schema before the first write."""
        if self.exists():
            return self.spark.table(self.name)
        return self.spark.createDataFrame([], self.schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table (at a fresh version folder) on first use."""
        self.ensure_namespace()
        writer = self._conform(df).write.format(self.fmt).mode("append")
        if self.exists():
            writer.insertInto(self.name)
        else:
            writer.option("path", self._new_version()).saveAsTable(self.name)

    def replace(self, df: DataFrame, keep_versions: int | None = None) -> None:
        """Replace the contents atomically: write a new version, then repoint the table.

        With ``keep_versions``, versions this object wrote earlier in the same
        run are deleted once more than that many newer ones exist, so readers
        still scanning a recent version are not cut off.  Versions written by
        anyone else are never touched.
        """
        self.ensure_namespace()
        location = self._new_version()
        self._conform(df).write.format(self.fmt).mode("overwrite").save(location)
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.catalog.createTable(self.name, path=location, source=self.fmt, schema=self.schema)
        if keep_versions is not None:
            while len(self.made_versions) > keep_versions:
                self._delete(self.made_versions.pop(0))

    def _new_version(self) -> str:
        location = f"{self.root.rstrip('/')}/v-{uuid.uuid4().hex}"
        self.made_versions.append(location)
        return location

    def _delete(self, location: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def target_table(spark: SparkSession, name: str, root: str, **kw) -> CatalogTable:
    """The daily prices table: fuel_type, date, average_price, source_id, trigger and execution times."""
    return CatalogTable(spark, name, root, TARGET_SCHEMA, **kw)


def ledger_table(spark: SparkSession, name: str, root: str, **kw) -> CatalogTable:
    """The append-only run ledger: a WIP event opens a run, an OK or FAILED event closes it."""
    return CatalogTable(spark, name, root, LEDGER_SCHEMA, **kw)


@dataclass
class RunContext:
    """Identity and fixed times of one run; every stamped row carries the same values."""

    source_id: int
    trigger_date_time: datetime
    start_date_time: datetime
    run_id: str = ""

    def __post_init__(self) -> None:
        self.trigger_date_time = self.trigger_date_time.replace(microsecond=0)
        self.start_date_time = self.start_date_time.replace(microsecond=0)
        if not self.run_id:
            self.run_id = uuid.uuid4().hex


def ledger_event(
    ctx: RunContext,
    seq: int,
    status: str,
    end: datetime = EPOCH,
    nb_rows: int = 0,
    error_message: str | None = None,
    error_type: str | None = None,
) -> tuple:
    return (
        ctx.run_id,
        seq,
        ctx.source_id,
        ctx.trigger_date_time,
        ctx.start_date_time,
        end,
        status,
        nb_rows,
        error_message,
        error_type,
    )


def append_events(ledger: CatalogTable, events: list[tuple]) -> None:
    """Append a few run events (one small local frame) to the ledger."""
    spark = ledger.spark
    ledger.append(spark.createDataFrame(events, LEDGER_SCHEMA).select(*LEDGER_COLUMNS))


def stamp_lineage(prices: DataFrame, ctx: RunContext) -> DataFrame:
    """Target-table shape: the computed prices plus source id and the run's two times."""
    return prices.select(
        "fuel_type",
        "date",
        "average_price",
        F.lit(ctx.source_id).cast("bigint").alias("source_id"),
        ntz_literal(ctx.trigger_date_time).alias("trigger_date_time"),
        ntz_literal(ctx.start_date_time).alias("execution_date_time"),
    ).select(*TARGET_COLUMNS)


def store_by_station(table: DataFrame, name: str, path: str, buckets: int = 64, sort_by: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """``table`` written as a new catalog table in buckets by station, and read back.

    Joins and groupings on ``station_id`` of tables with equal ``buckets``
    need no shuffle.  Every bucket is one sorted file; choose as many as keep
    a file within some hundred MB.
    """
    dealt = table.repartition(buckets, "station_id")
    dealt.write.bucketBy(buckets, "station_id").sortBy(*sort_by).option("path", path).saveAsTable(name)
    return table.sparkSession.table(name)
