"""Removing passages that repeat across documents, line by line.

Every three consecutive lines with text, blank ones left out and outer blanks
ignored, form a window.  Windows are hashed, those that occur more than once
anywhere are found, and every occurrence but the first, in order of doc_id,
is removed.  Overlapping windows merge, so a passage goes as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stage


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row, however
    often and in whatever loops it is used."""
    return F.transform(F.array(value), use)[0]


def without_repeated_lines(docs: DataFrame, lines: int = 3) -> DataFrame:
    """One row for each document: doc_id, n_lines, n_removed and the text left.

    Shorter documents have no window and stay whole, as do null texts.
    Within one text a later window also counts where it overlaps the first, so
    that a run of equal lines shrinks to one.  Blank lines between two removed
    lines stay."""
    rows = stage(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row")), "texts")
    filled = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(F.trim(x).alias("line"), i.alias("at"))),
                      lambda x: x["line"] != "")

    def windows_of(filled):
        def window(i):
            parts = [F.get(filled, i + j) for j in range(lines)]
            return F.struct(F.xxhash64(*[p["line"] for p in parts]).alias("hash"), *[p["at"].alias(f"at{j}") for j, p in enumerate(parts)])

        return F.when(F.size(filled) >= lines, F.transform(F.sequence(F.lit(0), F.size(filled) - lines), window))

    windows = stage(rows.select("doc_id", "_row", F.explode(once(filled, windows_of)).alias("w")).select("doc_id", "_row", "w.*"), "line-windows")
    first = (windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "_row", "at0")).alias("first"))
             .where("n > 1").select("hash", F.col("first._row").alias("_first"), F.col("first.at0").alias("_at")))
    later = windows.join(first, "hash").where("_row <> _first or at0 <> _at")
    gone = later.groupBy("_row").agg(F.array_distinct(F.flatten(F.collect_set(F.array(*[f"at{j}" for j in range(lines)])))).alias("_gone"))
    numbers = lambda split: F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_gone"))
    left = once(F.split("text", "\n"), lambda split: F.transform(numbers(split), lambda i: F.get(split, i)))
    return rows.join(gone, "_row", "left").select(
        "doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"))
