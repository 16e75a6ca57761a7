"""Shared pieces of the named jobs: inputs, models and run settings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.model import TableModel
from tidemark.session import Workspace, prepare, workspace
from tidemark.sources import declarations

# Logical run time used when a job is given none.  Jobs are deterministic
# given their inputs and run time, so a rerun of the same run writes the
# same rows; pass ``now=None`` to the library functions for wall-clock time.
RUN_TIME = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def declarations_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_models")


def model(spark: SparkSession, data_dir: str, name: str) -> TableModel:
    """A valid declared model by record type name."""
    return declarations.model_named(declarations_of(spark, data_dir), name)


def start(spark: SparkSession) -> Workspace:
    """Prepare the session and open a fresh workspace for one job run."""
    prepare(spark)
    return workspace(spark)
