"""Writes that go to many tables at once, and their withdrawal.

Records name the table they go to.  They are written in one pass, each to the
folder of its table, sender and time partition, and the folders are then added
to the tables.  So the input is read once for 3 tables as for 300.

Readers see such a write in all of its tables or in none: its batches are hidden
(see ``commits.hidden_batches``) until the last table has them, and then come
into view with one update of the catalog.  What a stopped write has left stays
hidden for good, and the write can simply be run again.

Rows may be kept by sender.  ``withdraw`` then takes all rows of one sender back
out of every table, by dropping partitions alone.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import PARTITION_COLUMN, ModelError, TableModel, merged_model
from tidemark.operators.conform import REJECT_COLUMN, Now, bind_json_types, check_source, conform, conform_all, reject_reason
from tidemark.session import Workspace
from tidemark.sources import tables
from tidemark.sources.commits import (
    APPEND, BATCH_COLUMN, BATCH_PARTITION, HIDDEN, SENDER, SOURCE_COLUMN, hidden_batches, partitions, register, spec_of, sql_string,
    write_files)
from tidemark.sources.ingest import ensure_table

PLACE = "_ingest_place"  # names the folder of a table and sender

Batch = tuple[str, int]


def hide(spark: SparkSession, ws: Workspace, batches: Sequence[Batch]) -> None:
    """Take batches out of view in all tables of a workspace, in one step."""
    fq, location = ws.table(HIDDEN), ws.table_location(HIDDEN)
    cols = ", ".join(f"`{n}` {t.simpleString()}" for n, t in BATCH_PARTITION)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {fq} (note string, {cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(n for n, _ in BATCH_PARTITION)}) LOCATION {sql_string(location)}")
    register(spark, fq, [(_spec(b), location) for b in batches])


def show(spark: SparkSession, ws: Workspace, batches: Sequence[Batch]) -> None:
    """Bring hidden batches into view in all tables, in one step."""
    if batches:
        spark.sql(f"ALTER TABLE {ws.table(HIDDEN)} DROP IF EXISTS {', '.join(spec_of(_spec(b)) for b in batches)}")


def _spec(batch: Batch) -> dict[str, str]:
    return {SOURCE_COLUMN: batch[0], BATCH_COLUMN: str(batch[1])}


def _place(target: Column, source: Column) -> Column:
    return F.sha2(F.concat(target, F.lit("\0"), source), 256)


def append_to_many(spark: SparkSession, ws: Workspace, members: Sequence[tuple[DataFrame, TableModel, Column]], now: Now = None,
                   sender: Optional[Column] = None) -> dict[str, str]:
    """Append record sets, each with its model and the name of the table that
    each record goes to, as one write; return the tables by name.

    Missing tables are created, from all models whose records they get, and
    tables grow by the columns they lack.  Records that cannot be stored are left
    out.  The inputs are read twice, first for the names alone.  With ``sender``
    (not NULL), the rows are kept by sender."""
    source = F.lit(APPEND) if sender is None else F.concat(F.lit(SENDER), sender)
    members = [(df, bind_json_types(model, df.schema), target) for df, model, target in members]
    named = [[tuple(r) for r in df.select(target, source).distinct().collect()] for df, _, target in members]  # one row per table and sender
    models: dict[str, list[TableModel]] = {}
    for (_, model, _), pairs in zip(members, named):
        for name in sorted({name for name, _ in pairs}):
            models.setdefault(name, []).append(model)
    found = {name: ensure_table(spark, ws, merged_model(name, group), name) for name, group in models.items()}

    first = (uuid.uuid4().int >> 72) * len(members)
    batches = {(source, first + i) for i, pairs in enumerate(named) for _, source in pairs}
    folders: dict[str, list[tuple[dict[str, str], str]]] = {}
    for i, ((df, model, target), pairs) in enumerate(zip(members, named)):
        places = {hashlib.sha256(f"{name}\0{source}".encode()).hexdigest(): (name, source) for name, source in pairs}
        layouts: dict[tuple[str, Optional[str]], list[str]] = {}
        for name in sorted({name for name, _ in pairs}):
            owner = tables.model_of(spark, found[name])
            tables.add_missing_columns(spark, conform(df, model, now), model, found[name], owner)
            layouts.setdefault((owner.time_column, owner.partition_pattern), []).append(name)
        for (time, pattern), names in layouts.items():  # tables mostly share one
            part = df if len(layouts) == 1 else df.where(target.isin(names))
            by, path_of = _written(ws, part, model, now, _place(target, source), time, pattern)
            for (place, *values), path in path_of:
                name, own = places[place]
                folders.setdefault(name, []).append((_spec((own, first + i)) | dict(zip(by[1:], values)), path))
    hide(spark, ws, sorted(batches))
    for name, specs in sorted(folders.items()):
        register(spark, found[name], specs)
    show(spark, ws, sorted(batches))
    return found


def _written(ws: Workspace, df: DataFrame, model: TableModel, now: Now, place: Column, time: str,
             pattern: Optional[str]) -> tuple[list[str], list[tuple[tuple[str, ...], str]]]:
    """Write records by place and time partition; return the partition columns
    and the folder of each partition."""
    rows = conform_all(df, model, now, [place.alias(PLACE)]).where(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN, PARTITION_COLUMN)
    if time not in rows.columns:
        rows = rows.withColumn(time, F.col(f"`{model.time_column}`"))
    by = [PLACE]
    if pattern:
        rows, by = rows.withColumn(PARTITION_COLUMN, F.date_format(F.col(f"`{time}`"), pattern)), [PLACE, PARTITION_COLUMN]
    order = [F.col(f"`{c}`").asc_nulls_first() for c in [*by, *(lf.column for lf in model.indexed()), time]]
    rows = rows.hint("rebalance", *by).sortWithinPartitions(*order)
    return by, write_files(rows, {"location": ws.path("tables", "of_many"), "storage_properties": tables.table_options(model)}, by)[1]


def append_batch(spark: SparkSession, ws: Workspace, members: Sequence[tuple[DataFrame, TableModel]], table: Optional[str] = None,
                 now: Now = None) -> dict[str, str]:
    """Append several record sets, possibly of different models, as one batch:
    each to its own model's table, or all to ``table``.

    Everything is validated before anything is written: every source schema must
    fit its model and no record may be rejected; otherwise ``ModelError`` is
    raised and nothing is appended.  Returns the tables by name."""
    for df, model in members:
        check_source(df.schema, model)
    refused = [df.where(reject_reason(model, df.schema).isNotNull()).select(F.lit(1)) for df, model in members]
    if reduce(DataFrame.unionAll, refused).limit(1).count():
        raise ModelError("batch_refused", "a member has records that cannot be stored")
    return append_to_many(spark, ws, [(df, model, F.lit(table or model.table_name)) for df, model in members], now)


def withdraw(spark: SparkSession, ws: Workspace, sender: str) -> int:
    """Take every row that was kept for a sender out of all tables of a
    workspace; return the number of writes taken back.

    The rows go out of view everywhere with one update of the catalog, and then
    their partitions are dropped; files stay on disk.  A withdrawal that was
    stopped is finished by the next one.  No write of this sender may go on
    meanwhile."""
    source = SENDER + sender
    held: dict[str, list[dict[str, str]]] = {}
    for t in spark.catalog.listTables(ws.database):
        if t.name != HIDDEN and not t.isTemporary:
            held[ws.table(t.name)] = [p for p in partitions(spark, ws.table(t.name)) if p.get(SOURCE_COLUMN) == source]
    hidden = {b for b in hidden_batches(spark, ws.table(HIDDEN)) if b[0] == source}
    batches = {(source, int(p[BATCH_COLUMN])) for found in held.values() for p in found}
    if batches - hidden:
        hide(spark, ws, sorted(batches - hidden))
    for fq, found in held.items():
        if found:
            spark.sql(f"ALTER TABLE {fq} DROP IF EXISTS {', '.join(map(spec_of, found))}")
            spark.catalog.refreshTable(fq.replace("`", ""))
    show(spark, ws, sorted(batches | hidden))
    return len(batches | hidden)
