"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: partition names and epoch conversions are
# computed in UTC, and timestamps are written as INT64 microseconds so that
# Parquet keeps min/max statistics for them (INT96 has none).  The JVM never
# compiles a method of over 8,000 bytes, and plans that parse or check many
# columns exceed that when fused into one, so these run operator by operator.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to the session and return it.

    Partition discovery of a table with many partitions lists files in a
    Spark job; it is given as many tasks as the cluster has cores rather
    than one per partition folder."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(spark.sparkContext.defaultParallelism))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Tables, checkpoints and exported files live below it, so that every
    executor sees them and they survive the loss of any one machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
    )


@dataclass(frozen=True)
class Workspace:
    """A database whose tables live in one folder under the shared folder.

    Jobs create their tables inside a workspace so that runs never collide:
    each run gets its own database name and location.
    """

    database: str
    location: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, *parts: str) -> str:
        return "/".join([self.location, *parts])

    def table_location(self, name: str) -> str:
        return self.path("tables", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write rows once to a Parquet folder of the workspace and read them
        back.  Several outputs then share one computation of an expensive
        plan (such as parsing text), the lineage is cut, and the staged rows
        survive the loss of any executor."""
        path = self.path("staging", f"{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)


def workspace(spark: SparkSession, name: Optional[str] = None, root: Optional[str] = None) -> Workspace:
    """Create (or reuse) a workspace database.

    Without a name a fresh one is made.  ``root`` defaults to the shared
    folder of the session.
    """
    name = name or f"tidemark_{uuid.uuid4().hex[:16]}"
    base = (root or shared_dir(spark)).rstrip("/")
    location = f"{base}/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}/db'")
    return Workspace(name, location)


def spread(df: DataFrame, min_partitions: Optional[int] = None) -> DataFrame:
    """Spread rows round-robin over at least the cluster's parallelism when
    the input has fewer partitions, so CPU-heavy per-row work (parsing,
    escaping long texts) keeps every core busy.  An input that already has
    enough partitions, as large inputs do, is returned as it is: no shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
