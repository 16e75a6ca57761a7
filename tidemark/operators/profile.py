"""Reports over ingested records: partitions, time bounds, symbol
cardinality, lateness, time anomalies, duplicates and retried messages.

All of them are aggregations with partial (map-side) aggregation, so a
hot key such as one device with a large share of the rows costs one
partial row per task, not one task holding the whole group.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import codecs, values
from tidemark.model import PARTITION_PATTERNS, TableModel

Duration = Union[int, float, _dt.timedelta]


def _micros(d: Duration) -> int:
    """A duration in microseconds (numbers are seconds)."""
    if isinstance(d, _dt.timedelta):
        return d // _dt.timedelta(microseconds=1)
    return int(round(d * 1_000_000))


def partition_counts(df: DataFrame, time_col: str, units: Sequence[str] = tuple(PARTITION_PATTERNS)) -> DataFrame:
    """Rows per partition for every unit, in one pass over the data:
    each row is expanded to one ``(unit, ts_part)`` pair per unit."""
    pairs = F.array(*[
        F.struct(F.lit(u).alias("unit"), F.date_format(F.col(time_col), PARTITION_PATTERNS[u]).alias("ts_part"))
        for u in units
    ])
    return (
        df.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.unit").alias("unit"), F.col("p.ts_part").alias("ts_part"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def time_bounds(df: DataFrame, time_col: str, name: str) -> DataFrame:
    """Row count and least and greatest event time of one table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time_col).alias("min_ts"),
        F.max(time_col).alias("max_ts"),
    ).select(F.lit(name).alias("table_name"), "rows", "min_ts", "max_ts")


def _symbol_values(df: DataFrame, model: TableModel, part_col: str) -> DataFrame:
    symbols = [lf.column for lf in model.symbols()]
    pairs = F.array(*[F.struct(F.lit(s).alias("column_name"), F.col(s).alias("value")) for s in symbols])
    return df.select(part_col, F.explode(pairs).alias("p")).select(
        part_col, F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))


def symbol_cardinality(df: DataFrame, model: TableModel, part_col: str = "ts_part") -> DataFrame:
    """Exact distinct non-NULL values of each symbol column per partition.

    Deduplication happens on ``(partition, column, value)`` first, with a
    partial aggregate on each task, then the distinct values are counted.
    """
    vals = _symbol_values(df, model, part_col)
    distinct = vals.groupBy(part_col, "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy(part_col, "column_name").agg(
        F.count("value").alias("distinct_values"))


def approx_symbol_cardinality(df: DataFrame, model: TableModel, part_col: str = "ts_part",
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values per partition and symbol column with a
    HyperLogLog++ sketch (relative standard deviation ``rsd``): a fixed
    sketch per group replaces the exact job's per-value shuffle."""
    vals = _symbol_values(df, model, part_col)
    return vals.groupBy(part_col, "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_estimate"))


def late_rows(df: DataFrame, lag: Duration, key: str, keep: Sequence[str], ts: str = "ts",
              received: str = "received_at") -> DataFrame:
    """Rows whose event time is further behind arrival than ``lag`` allows,
    with the microseconds by which they exceed it."""
    lag_us = _micros(lag)
    lateness = codecs.epoch_us(F.col(received)) - codecs.epoch_us(F.col(ts)) - F.lit(lag_us)
    return df.where(F.col(ts).isNotNull() & (lateness > 0)).select(
        key, *keep, ts, received, lateness.alias("lateness_us"))


def time_anomalies(df: DataFrame, source: str, key: str, oldest: _dt.datetime, ahead: Duration,
                   ts: str = "ts", received: str = "received_at") -> DataFrame:
    """Rows whose event time is missing, the zero time, before ``oldest`` or
    more than ``ahead`` past arrival."""
    ahead_us = _micros(ahead)
    oldest_us = (oldest - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    t = F.col(ts)
    anomaly = (
        F.when(t.isNull(), F.lit("missing"))
        .when(t == values.zero_time(), F.lit("zero_time"))
        .when(codecs.epoch_us(t) < F.lit(oldest_us), F.lit("too_old"))
        .when(codecs.epoch_us(t) > codecs.epoch_us(F.col(received)) + F.lit(ahead_us), F.lit("future"))
    )
    return df.select(F.lit(source).alias("source"), F.col(key).alias("record_key"),
                     anomaly.alias("anomaly"), t.alias("ts")).where(F.col("anomaly").isNotNull())


def duplicates(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, their number of rows, and whether
    all of those rows are equal in every column (NULL equal to NULL).

    Rows are first counted per ``(key, whole row)``, so a key with many
    identical copies shrinks to one partial row per task before the
    shuffle; the second aggregation counts copies and distinct variants.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != key])
    variants = df.select(key, row.alias("_row")).groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy(key)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("copies") > 1)
        .select(key, F.col("copies").cast("bigint"), (F.col("_variants") == 1).alias("identical"))
    )


def message_digests(messages: DataFrame, key: str = "message_id", group: str = "sender",
                    body: str = "body", at: str = "received_at") -> DataFrame:
    """One small row per message: key, arrival time, group, and the SHA-256
    digest and length of its body.  Bodies are read and hashed once here;
    everything after works on these rows."""
    return messages.select(key, at, group, F.sha2(F.col(body), 256).alias("_digest"),
                           F.length(F.col(body)).alias("_len"))


def repeated_bodies(digests: DataFrame, key: str = "message_id", group: str = "sender",
                    at: str = "received_at") -> DataFrame:
    """Messages whose body repeats an earlier message of the same group,
    from ``message_digests`` rows.

    Bodies are matched by SHA-256 digest and length.  The earliest message
    per ``(group, digest)`` is found by a partial aggregate (safe under a
    hot group), then joined back; adaptive execution splits a hot join key
    and broadcasts the earliest-message side only when its measured size
    is small.
    """
    order = F.struct(F.col(at), F.col(key))
    first = digests.groupBy(group, "_digest", "_len").agg(F.min(order).alias("_first"))
    joined = digests.join(first, [group, "_digest", "_len"])
    return joined.where(F.col(key) != F.col("_first")[key]).select(
        F.col(key),
        F.col("_first")[key].alias("first_message_id"),
        (codecs.epoch_us(F.col(at)) - codecs.epoch_us(F.col("_first")[at])).alias("delay_us"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """For each non-NULL key, the row greatest by ``order`` (later columns
    break ties), as one ``max`` of a struct: a partial aggregate, so a hot
    key never gathers its rows in one task."""
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])
    best = (
        df.where(_all_not_null(keys))
        .groupBy(*keys).agg(F.max(rank).alias("_best"))
    )
    return best.select(*keys, *[F.col("_best")[f"_v_{c}"].alias(c) for c in cols])


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
