"""Schema-on-write for line records of tables that have no declared model.

The kinds of each table's columns are taken from the records; from them a
model is made whose designated time is the trailer or the ingestion time,
partitioned by day.  Tables are created when absent and gain columns as new
ones appear; the records are then appended like any others.

Lines may use names of any form for tables and columns.  The model kept with
each table is the dictionary between them and the names in the catalog:
``Field.source`` and ``Field.key`` hold a column's exact name, and reading the
table as records gives the columns those names.  A column that holds integers
and later decimals becomes double, for which its table is rewritten once.
Values of other kinds under one name each get a column of their own, so no
record stops the others.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import IMPLICIT_TIMESTAMP, PARTITION_COLUMN, SPARK_TYPES, Field, TableModel
from tidemark.operators.conform import Now
from tidemark.session import Workspace
from tidemark.sources import linereader, tables
from tidemark.sources.ingest import ensure_table

RESERVED = {PARTITION_COLUMN, tables.SOURCE_COLUMN, tables.BATCH_COLUMN}


def new_table(name: str, partition_by: str = "DAY") -> TableModel:
    """The model of an unmodeled table without columns: only its time."""
    return TableModel(name, (Field("event_time", IMPLICIT_TIMESTAMP, "timestamp", designated=True),), name, partition_by)


def widened(model: TableModel, items: Iterable[tuple[str, str]]) -> tuple[TableModel, set[str]]:
    """The model with columns for all (name, kind) pairs, symbols first, and
    the columns that turn from long to double."""
    fields = list(model.fields)
    taken = RESERVED | {f.column.lower() for f in model.fields}
    promoted = set()
    for name, kind in sorted(items, key=lambda i: (i[1] != "symbol", *i)):
        at = {f.kind: i for i, f in enumerate(fields) if f.key == name}
        if kind in at or kind == "long" and "double" in at:
            continue
        if kind == "double" and "long" in at:
            f = fields[at["long"]]
            fields[at["long"]] = replace(f, kind="double")
            promoted.add(f.column)
            continue
        column = tables.safe_name(name, lambda own: own.lower() in taken)
        taken.add(column.lower())
        fields.append(Field(name, column, kind, key=name))
    return replace(model, fields=tuple(fields)), promoted


def prepare_table(spark: SparkSession, ws: Workspace, name: str, items: Iterable[tuple[str, str]]) -> tuple[str, TableModel]:
    """Create a table, or bring an existing one up to the given columns."""
    items = list(items)
    model, _ = widened(new_table(name), items)
    fq = ensure_table(spark, ws, model)
    current = tables.model_of(spark, fq)
    model, promoted = widened(current, items)
    if promoted:
        kinds = {lf.column: SPARK_TYPES[lf.kind] for lf in model.leaves()}

        def change(rows: DataFrame) -> DataFrame:
            new = {c: F.lit(None).cast(t) for c, t in kinds.items() if c not in rows.columns}
            return rows.withColumns({c: F.col(c).cast("double") for c in promoted} | new)

        tables.rebuild(spark, fq, model, ws.table_location(f"{fq.split('`')[-2]}-{uuid.uuid4().hex[:12]}"), change)
    elif model != current:
        tables.add_missing_columns(spark, spark.createDataFrame([], model.schema()), model, fq, current)
    return fq, model


def inferred_items(parsed: DataFrame, exclude_tables: Iterable[str]) -> dict[str, list[tuple[str, str]]]:
    """The (name, kind) pairs of each table; one row for each reaches the driver."""
    out: dict[str, list[tuple[str, str]]] = {}
    rows = linereader.good(parsed).where(~F.col("table_name").isin(list(exclude_tables))).select("table_name").distinct()
    for r in rows.collect():
        out[r[0]] = []
    for table, name, kind in linereader.item_kinds(parsed, exclude_tables).distinct().collect():
        out[table].append((name, kind))
    return out


def ingest_schemaless(spark: SparkSession, ws: Workspace, parsed: DataFrame, exclude_tables: Iterable[str],
                      now: Now = None, source: str = "append", batch: Optional[int] = None) -> dict[str, str]:
    """Create tables for the good records of unmodeled tables and append
    the records; returns table name to qualified name."""
    written = {}
    for name, items in sorted(inferred_items(parsed, exclude_tables).items()):
        fq, model = prepare_table(spark, ws, name, items)
        tables.append(spark, linereader.typed_rows(parsed, model, now), model, fq, False, source, batch)
        written[name] = fq
    return written
