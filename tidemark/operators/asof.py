"""Match rows with the last earlier row of another set."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(left: DataFrame, right: DataFrame, by: Sequence[str], time: str, ties: Sequence[str] = (), slice: str = "day",
                name: str = "last") -> DataFrame:
    """Each row of ``left`` with ``name``, the row of ``right`` (as a struct) that
    has the same ``by`` and the greatest ``time`` not after its own; NULL without
    one.  Among equal times the greatest ``ties`` win, NULL being the smallest.

    Both sets are put in order of time together, in slices of a day or another
    unit of ``date_trunc``, so that a busy key is spread over many tasks.  Each
    slice starts with the last row of the slices before it, which come from one
    partial maximum per key and slice.  A NULL key or time matches nothing."""
    rest = [c for c in right.columns if c not in (*by, time, *ties)]
    found = F.struct(*[F.col(f"`{c}`") for c in (time, *ties, *rest)])
    own = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    keys = [F.col(f"`{c}`").alias(f"_key{i}") for i, c in enumerate(by)]
    when = F.col(f"`{time}`")
    names = [f"_key{i}" for i in range(len(by))] + ["_slice"]

    right = right.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*by, time)))
    later = right.select(*keys, F.date_trunc(slice, when).alias("_slice"), when.alias("_time"), F.lit(1).alias("_side"), found.alias("_found"))
    asked = left.select(*keys, F.date_trunc(slice, when).alias("_slice"), when.alias("_time"), F.lit(2).alias("_side"), own.alias("_row"))
    events = later.unionByName(asked, allowMissingColumns=True)

    before = Window.partitionBy(*names[:-1]).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*names).agg(F.max("_found").alias("_last")).select(*names, F.last("_last", True).over(before).alias("_found"))
    events = events.unionByName(carried.where("_found IS NOT NULL").withColumn("_side", F.lit(0)), allowMissingColumns=True)

    so_far = Window.partitionBy(*names).orderBy(F.col("_time").asc_nulls_first(), "_side", F.col("_found").asc_nulls_first())
    out = events.withColumn("_found", F.last("_found", True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return out.where("_side = 2").select("_row.*", F.col("_found").alias(name))
