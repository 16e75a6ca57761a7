"""Lookups, newest rows and SQL over model tables.

Lookups are plain equality filters plus projections; Catalyst pushes the
symbol filter into the Parquet scan (row-group statistics, dictionaries
and bloom filters of the indexed symbols skip data) and the derived
``ts_part`` bounds prune whole partitions before any file is opened.
"""

from __future__ import annotations

import datetime as _dt
from typing import Any, Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import PARTITION_COLUMN, TableModel
from tidemark.operators.conform import now_column
from tidemark.operators.records import by_position
from tidemark.sources import tables

Instant = _dt.datetime


def _utc(t: Instant) -> Instant:
    return t.replace(tzinfo=_dt.timezone.utc) if t.tzinfo is None else t.astimezone(_dt.timezone.utc)


def _part_name(t: Instant, pattern: str) -> str:
    """The partition an instant falls in, named as ``date_format`` names it
    (the patterns are year, month, day and hour joined by '-')."""
    t = _utc(t)
    parts = [f"{t.year:04d}", f"{t.month:02d}", f"{t.day:02d}", f"{t.hour:02d}"]
    return "-".join(parts[: pattern.count("-") + 1])


def time_range_filter(model: TableModel, start: Optional[Instant], end: Optional[Instant],
                      partitioned: bool = True) -> Column:
    """``start <= time < end`` on the event time, plus the implied bounds
    on ``ts_part`` so that partition pruning applies."""
    t = F.col(model.time_column)
    cond = F.lit(True)
    pattern = model.partition_pattern if partitioned else None
    if start is not None:
        cond = cond & (t >= now_column(_utc(start)))
        if pattern:
            cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(_part_name(start, pattern)))
    if end is not None:
        cond = cond & (t < now_column(_utc(end)))
        if pattern:
            last = _utc(end) - _dt.timedelta(microseconds=1)
            cond = cond & (F.col(PARTITION_COLUMN) <= F.lit(_part_name(last, pattern)))
    return cond


def lookup(
    df: DataFrame,
    model: TableModel,
    where: Mapping[str, Any],
    columns: Optional[Sequence[str]] = None,
    start: Optional[Instant] = None,
    end: Optional[Instant] = None,
) -> DataFrame:
    """Rows whose columns equal ``where`` exactly (NULL never matches),
    optionally within ``start <= time < end``, projected to ``columns``."""
    cond = time_range_filter(model, start, end, partitioned=PARTITION_COLUMN in df.columns)
    for col, v in where.items():
        cond = cond & (F.col(col) == F.lit(v))
    out = df.where(cond)
    return out.select(*columns) if columns else out


def latest(df: DataFrame, model: TableModel, n: int = 1, tiebreak: Sequence[Column] = (),
           columns: Optional[Sequence[str]] = None) -> DataFrame:
    """The ``n`` newest rows by event time.  ``orderBy`` + ``limit`` plans as
    a top-k (each task keeps its best ``n``; one task merges them)."""
    order = [F.col(model.time_column).desc_nulls_last(), *tiebreak]
    out = df.orderBy(*order).limit(n)
    return out.select(*columns) if columns else out


def _age(partition: str) -> tuple[int, str]:
    """Sorts partition names by time, years of any length included."""
    year, _, rest = partition.lstrip("+").partition("-")
    return int(year), rest


def newest(spark: SparkSession, table: str, n: int = 1, tiebreak: Sequence[Column] = (), columns: Optional[Sequence[str]] = None,
           where: Optional[Column] = None) -> DataFrame:
    """The ``n`` newest rows of a table, at a cost that does not grow with its
    history: time partitions are read from the newest on, twice as many each
    time, until they hold enough rows."""
    model, rows = tables.model_of(spark, table), tables.rows(spark, table)
    rows = rows if where is None else rows.where(where)
    if model.partition_pattern:
        names = sorted({p[PARTITION_COLUMN] for p in tables.partitions(spark, table)}, key=_age, reverse=True)
        taken = 1
        while taken < len(names):
            recent = rows.where(F.col(PARTITION_COLUMN).isin(names[:taken]))
            if recent.select(F.lit(1)).limit(n).count() >= n:
                return latest(recent, model, n, tiebreak, columns)
            taken *= 2
    return latest(rows, model, n, tiebreak, columns)


def sql(spark: SparkSession, text: str, args: Optional[Mapping[str, Any]] = None,
        model: Optional[TableModel] = None) -> DataFrame:
    """Run Spark SQL with named parameters (``:name``; use
    ``IDENTIFIER(:name)`` for table names).  With a model, the result's
    leading columns are mapped to the model's records by position."""
    out = spark.sql(text, args=dict(args or {}))
    return by_position(out, model) if model is not None else out
