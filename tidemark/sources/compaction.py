"""Merging the many small commits of a table into few files.

A merge first records which batches it takes, then writes their rows as one
new batch, and then replaces the record by one that hides the old batches and
shows the new one.  That last step is a single update of the table's
properties, so ``commits.rows`` gives the rows of before or of after.  Only
then do the old partitions leave the catalog; their files stay on disk.

After a stop at any step the next run goes on with the recorded batches.
Streams and appends may go on all the while, as their new batches are not
touched, and a stream that sends a merged batch again adds nothing.  Rows kept
by sender stay apart, so that they can still be withdrawn.  One merge of a table
may run at a time.
"""

from __future__ import annotations

import json
from typing import Any, Callable, Mapping, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import PARTITION_COLUMN
from tidemark.sources.commits import (
    APPEND, BATCH_COLUMN, MERGE_PROPERTY, MERGED, SENDER, SOURCE_COLUMN, described, hidden_batches, merge_record, partitions, register,
    spec_of, sql_string, visible, write_files)
from tidemark.sources.commits import rows as visible_rows

MAX_ROWS = 1_000_000


def _save(spark: SparkSession, table: str, record: Mapping[str, Any]) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({sql_string(MERGE_PROPERTY)} = {sql_string(json.dumps(record))})")


def _hidden(spark: SparkSession, table: str, record: Mapping[str, Any]) -> list[dict[str, str]]:
    """Partitions that a record takes out of view."""
    found = partitions(spark, table)
    if not found:
        return []
    specs = spark.createDataFrame([(i, p[SOURCE_COLUMN], int(p[BATCH_COLUMN]), p.get(PARTITION_COLUMN)) for i, p in enumerate(found)],
                                  f"i int, {SOURCE_COLUMN} string, {BATCH_COLUMN} long, {PARTITION_COLUMN} string")
    return [found[r.i] for r in specs.where(~visible(record, PARTITION_COLUMN in found[0])).collect()]


def _clean(spark: SparkSession, table: str, record: Mapping[str, Any]) -> None:
    gone = _hidden(spark, table, record)
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(spec_of, gone))}")
        spark.catalog.refreshTable(table.replace("`", ""))


def _next(spark: SparkSession, table: str, record: Mapping[str, Any], everything: bool) -> Optional[dict[str, Any]]:
    """The record after a merge of all partitions with batches of their own."""
    found = partitions(spark, table)
    hidden = hidden_batches(spark, table)
    found = [p for p in found if (p[SOURCE_COLUMN], int(p[BATCH_COLUMN])) not in hidden and not p[SOURCE_COLUMN].startswith(SENDER)]
    new = [p for p in found if p[SOURCE_COLUMN] != MERGED]
    if not new and not (everything and found):
        return None
    through = dict(record["through"])
    for p in new:
        if p[SOURCE_COLUMN] != APPEND:
            through[p[SOURCE_COLUMN]] = max(through.get(p[SOURCE_COLUMN], -1), int(p[BATCH_COLUMN]))
    return {"generation": record["generation"] + 1, "through": through,
            "appends": sorted({int(p[BATCH_COLUMN]) for p in new if p[SOURCE_COLUMN] == APPEND}),
            "parts": sorted({p[PARTITION_COLUMN] for p in (found if everything else new) if PARTITION_COLUMN in p})}


def compact(spark: SparkSession, table: str, max_rows: int = MAX_ROWS, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
            first: Callable[[DataFrame, int], None] = lambda rows, number: None, everything: bool = False) -> bool:
    """Merge all batches so far; False if there is nothing to merge.

    A time partition of up to ``max_rows`` rows gets one file, and a larger one
    at most twice as many files as it has times that number of rows; one
    that got no batch since the last merge stays as it is, unless ``everything``
    is asked for.  ``combine`` may turn the rows into fewer with the same
    columns.  ``first`` sees them, with the number of the merge, before the
    switch, and again after a stop."""
    record = merge_record(spark, table)
    if record["parts"] is not None:
        _clean(spark, table, record)
    plan = record.get("next") or _next(spark, table, record, everything)
    if plan is None:
        _save(spark, table, record | {"appends": [], "parts": None})
        return False
    record = record | {"appends": [], "parts": record["parts"] or [], "next": plan}
    _save(spark, table, record)
    about = described(spark, table)
    by = [c for c in about["partition_columns"] if c not in (SOURCE_COLUMN, BATCH_COLUMN)]
    rows = spark.table(table)
    rows = rows.where(visible(record, bool(by)) & ~visible(plan, bool(by))).drop(SOURCE_COLUMN, BATCH_COLUMN)
    first(rows, plan["generation"])
    about["storage_properties"] = about.get("storage_properties", {}) | {"maxRecordsPerFile": max_rows}
    _, found = write_files(_dealt(combine(rows), by, max_rows), about, by)
    name = {SOURCE_COLUMN: MERGED, BATCH_COLUMN: str(plan["generation"])}
    register(spark, table, [(name | dict(zip(by, values)), path) for values, path in found])
    _save(spark, table, plan)
    _clean(spark, table, plan)
    _save(spark, table, plan | {"appends": [], "parts": None})
    return True


def _dealt(rows: DataFrame, by: list[str], max_rows: int) -> DataFrame:
    """Rows of a time partition in one task for every ``max_rows`` of them."""
    spark = rows.sparkSession
    key = F.coalesce(F.col(by[0]), F.lit("")) if by else F.lit("")
    counts = [(r[0], -(-r[1] // max_rows)) for r in rows.groupBy(key).count().collect()]  # one row for each time partition
    files = F.broadcast(spark.createDataFrame(counts, "_part string, _files long"))
    order = [f.name for f in rows.schema.fields if f.dataType.typeName() != "binary"]
    dealt = rows.join(files, key == F.col("_part")).withColumn("_file", F.pmod(F.xxhash64(*order), F.col("_files")))
    return dealt.repartition("_part", "_file").sortWithinPartitions(*by, *[c for c in order if c not in by][:3]).select(*rows.columns)


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """How many rows and data files each time partition of a table has."""
    placed = visible_rows(spark, table).select(PARTITION_COLUMN, F.input_file_name().alias("_file"))
    return placed.groupBy(PARTITION_COLUMN, "_file").count().groupBy(PARTITION_COLUMN).agg(
        F.sum("count").alias("rows"), F.count("*").cast("int").alias("files"))
