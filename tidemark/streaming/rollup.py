"""An hourly summary of a stream, kept in a table.

Each micro-batch adds its own partial summary: counts, least, greatest and
total value of every hour it touches.  Partial summaries of one hour add up,
so a late row simply corrects its own hour, whenever it comes, and nothing has
to be kept in memory between batches.  A batch sent again after a stop is
found to be there (see ``sources.commits``) and counts once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.model import Field, TableModel
from tidemark.operators.conform import Now, bind_json_types, conform
from tidemark.session import Workspace
from tidemark.sources import tables
from tidemark.sources.compaction import compact
from tidemark.sources.ingest import ensure_table
from tidemark.streaming.ingest import start_query


def rollup_model(name: str, keys: Sequence[str]) -> TableModel:
    counts = [Field(c, c, "long", keep_zero=True) for c in ("rows", "measured")]
    values = [Field(c, c, "double", keep_zero=True) for c in ("min_value", "max_value", "total")]
    return TableModel(name, (*[Field(k, k, "symbol") for k in keys], *counts, *values, Field("hour", "hour", "timestamp", designated=True)),
                      table=name, partition_by="MONTH")


def partial_summary(rows: DataFrame, keys: Sequence[str], value: str, time: str) -> DataFrame:
    """Rows, and the measured ones (neither NULL, NaN nor infinite), of each hour."""
    v = F.col(value)
    measured = F.when(~F.isnan(v) & ~v.isin(float("inf"), float("-inf")), v)
    return rows.groupBy(*keys, F.date_trunc("HOUR", time).alias("hour")).agg(
        F.count("*").alias("rows"), F.count(measured).alias("measured"), F.min(measured).alias("min_value"),
        F.max(measured).alias("max_value"), F.sum(measured).alias("total"))


def added_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys, "hour").agg(
        F.sum("rows").alias("rows"), F.sum("measured").alias("measured"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.sum("total").alias("total"))


def summarize_stream(spark: SparkSession, sdf: DataFrame, model: TableModel, ws: Workspace, name: str, keys: Sequence[str], value: str,
                     now: Now = None, available_now: bool = False, source: str = "records") -> StreamingQuery:
    """Keep table ``name`` up to date with the hours of a stream of records."""
    model, summary = bind_json_types(model, sdf.schema), rollup_model(name, keys)
    fq = ensure_table(spark, ws, summary)

    def write(batch: DataFrame, batch_id: int) -> None:
        part = partial_summary(conform(batch, model, now), keys, value, model.time_column)
        part = tables.partition_by_time(part, "hour", summary.partition_by)
        tables.append(batch.sparkSession, part, summary, fq, source=source, batch=batch_id)

    return start_query(sdf, write, ws.checkpoint(f"{source}-{name}"), model, available_now, name)


def hourly_summary(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The summary as of now, also while the stream runs."""
    return added_up(tables.rows(spark, table), keys).withColumn(
        "mean_value", F.when(F.col("measured") > 0, F.col("total") / F.col("measured"))).drop("total")


def compact_summary(spark: SparkSession, table: str, keys: Sequence[str]) -> bool:
    """Add up the partial summaries so far, so that each hour has one row."""
    summary = tables.model_of(spark, table)
    return compact(spark, table, combine=lambda rows: tables.partition_by_time(
        added_up(rows, keys), "hour", summary.partition_by).select(*rows.columns))
