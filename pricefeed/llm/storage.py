"""Intermediate tables in the shared folder, and joins that check a side's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.session import scratch_path

# Spark then deletes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows of an intermediate table that may be broadcast; with rows of at most
# about 100 bytes this bounds the broadcast to some 50 MB.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: later jobs neither repeat the work nor depend on
    the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Large intermediate tables, each of which is removed after its last reader."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`stored`, but the shuffle files of the work go when it is done."""
        before = self.spark.conf.get(FREE_SHUFFLES, None)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            path = self.paths[name] = scratch_path(self.spark, name)
            df.write.parquet(path)
        finally:
            self.spark.conf.unset(FREE_SHUFFLES) if before is None else self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove these tables, or all that are left."""
        for name in names or list(self.paths):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_small(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Join a :func:`stored` table of narrow rows: broadcast up to ``max_rows`` rows, else shuffled."""
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def set_aside(df: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with all but the ``needed`` columns under neutral names, and columns that select them as they were.

    An operator's own columns then can't clash with those it carries along.
    """
    used = {n.lower() for n in needed}
    names = [c if c.lower() in used else f"_carried_{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(f"`{n}`").alias(c) for n, c in zip(names, df.columns)]


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add (in any case)."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])
