"""Session settings and the shared folder that jobs write scratch tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zone-free times read as written, ANSI casts,
# and adaptive execution to coalesce small shuffles and split skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster: many initial shuffle partitions that
# adaptive execution coalesces to ~128 MiB each, and 256 MiB scan splits.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str | None = None, app_name: str = "pricefeed", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; extra settings override it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints there.  On a cluster it
    must be set: a machine-local temporary folder would break on executor
    loss.  Only a local-mode session, whose executors share one machine, gets
    a fresh temporary folder when the setting is missing.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path below the shared folder."""
    return "/".join([shared_folder(spark), "pricefeed", *parts, uuid.uuid4().hex])


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Spark then knows its size, so a join broadcasts it only if it is small,
    and later steps don't repeat the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Readings that one task holds at a time; sorted, they take some 100 to 300 MB.
ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many parts to deal ``rows`` readings into, so that a task's memory does not grow with them.

    Left to itself, adaptive execution joins parts by their compressed size,
    which says little about the memory that sorting them takes.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in executors' Python workers, once per application.

    Operators that run Python on executors (pandas UDFs, ``mapInPandas``)
    refer to their helpers by module, so the workers must be able to import
    the package.  Where it is not installed on the cluster, this zips the
    package into the shared folder and adds it with ``addPyFile``.
    Defaults to this package.
    """
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    target = scratch_path(spark, "python") + f"/{name}.zip"
    local = target[len("file:") :] if target.startswith("file:") else target
    if "://" in local:
        staging = tempfile.mkdtemp(prefix="run-")
        archive = os.path.join(staging, f"{name}.zip")
    else:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        archive = local
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
