"""Commit settings of a model, carried into the settings of its writers.

A model may declare a bound on uncommitted rows and a commit lag (both
deprecated).  Here the bound caps the records in each written file (a
table option, so every later append honours it) and the lag becomes the
processing-time trigger of stream writers: a micro-batch commits at
least that often.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.model import TableModel
from tidemark.sources.declarations import broken_rule, resolved_table_name

# Units a commit lag may use, in microseconds.
LAG_UNITS_US = {"us": 1, "ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}
_LAG = re.compile(r"^\s*([0-9]+)\s*(us|ms|s|m|h|d)\s*$")


def lag_micros(lag: Optional[str]) -> Optional[int]:
    """A commit lag such as ``240s`` or ``5m`` in microseconds."""
    if lag is None:
        return None
    m = _LAG.match(lag)
    if not m:
        raise ValueError(f"commit lag {lag!r} is not <number><us|ms|s|m|h|d>")
    return int(m.group(1)) * LAG_UNITS_US[m.group(2)]


@dataclass(frozen=True)
class WritePolicy:
    max_records_per_file: Optional[int]
    trigger_interval: Optional[str]


def policy_for(model: TableModel) -> WritePolicy:
    us = lag_micros(model.commit_lag)
    interval = None if us is None else f"{us // 1000} milliseconds"
    rows = int(model.max_uncommitted_rows) if model.max_uncommitted_rows else None
    return WritePolicy(rows, interval)


def apply_policy(writer: DataStreamWriter, model: TableModel, available_now: bool = False) -> DataStreamWriter:
    """Set a stream writer's trigger from the model: every commit lag, or
    once over everything available when ``available_now``."""
    if available_now:
        return writer.trigger(availableNow=True)
    pol = policy_for(model)
    if pol.trigger_interval:
        return writer.trigger(processingTime=pol.trigger_interval)
    return writer


def lag_micros_column(lag: Column) -> Column:
    """``lag_micros`` as an expression over a column of lag texts."""
    num = F.regexp_extract(lag, r"^\s*([0-9]+)\s*(us|ms|s|m|h|d)\s*$", 1)
    unit = F.regexp_extract(lag, r"^\s*([0-9]+)\s*(us|ms|s|m|h|d)\s*$", 2)
    factor = None
    for u, f in LAG_UNITS_US.items():
        factor = F.when(unit == u, F.lit(f)) if factor is None else factor.when(unit == u, F.lit(f))
    return F.when(unit != "", num.cast("bigint") * factor)


def commit_policies(decls: DataFrame) -> DataFrame:
    """For every valid declared model: its table, the per-file record cap
    and the stream trigger interval its commit options turn into."""
    valid = decls.where(broken_rule(F.col("fields")).isNull())
    lag_us = lag_micros_column(F.col("commit_lag"))
    return valid.select(
        "model_name",
        resolved_table_name(F.col("model_name"), F.col("table_name")).alias("table_name"),
        F.col("max_uncommitted_rows").cast("int").alias("max_records_per_file"),
        "commit_lag",
        lag_us.alias("commit_lag_us"),
        F.when(lag_us.isNotNull(), F.concat((lag_us / 1000).cast("bigint").cast("string"),
                                            F.lit(" milliseconds"))).alias("trigger_interval"),
    )
