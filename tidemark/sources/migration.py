"""Move a filled table to a changed model.

Columns are followed by the field of the record that they come from, so a column
may get another name.  Kinds may only become wider, and no column may go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import PARTITION_COLUMN, SPARK_TYPES, ModelError, TableModel
from tidemark.session import Workspace
from tidemark.sources import tables
from tidemark.sources.commits import BATCH_COLUMN, SOURCE_COLUMN
from tidemark.sources.ingest import ensure_table

# Kinds that hold every value of another kind unchanged.
WIDER = {
    "byte": {"short", "int", "long", "float", "double"},
    "short": {"int", "long", "float", "double"},
    "int": {"long", "double"},
    "float": {"double"},
    "char": {"symbol", "string"},
    "symbol": {"string"},
    "uuid": {"symbol", "string"},
    "string": {"symbol"},
    "date": {"timestamp"},
}


def check_migration(old: TableModel, new: TableModel) -> None:
    """Raise ``ModelError`` unless every row under ``old`` fits ``new`` unchanged."""
    new.validate()
    kinds = {lf.path: lf.kind for lf in new.leaves()}
    for lf in old.leaves():
        if lf.path not in kinds:
            raise ModelError("column_lost", lf.column)
        if kinds[lf.path] != lf.kind and kinds[lf.path] not in WIDER.get(lf.kind, ()):
            raise ModelError("kind_narrowed", f"{lf.column}: {lf.kind} to {kinds[lf.path]}")
    if (old.designated and old.designated.path) != (new.designated and new.designated.path):
        raise ModelError("time_changed", f"{old.time_column} to {new.time_column}")


def migrate(spark: SparkSession, ws: Workspace, model: TableModel) -> bool:
    """Bring the table of ``model`` under it; False if it is already.

    A change that could alter a value is refused before any row is touched.
    Readers see the old table or the new one, and a migration that was stopped is
    finished by the next (see ``tables.rebuild``)."""
    fq = ensure_table(spark, ws, model)
    old, model = tables.model_of(spark, fq), model.with_table(model.table_name)
    if old == model:
        return False
    check_migration(old, model)
    columns = {lf.path: lf.column for lf in old.leaves()}

    def change(rows: DataFrame) -> DataFrame:
        moved = [(F.col(f"`{columns[lf.path]}`") if lf.path in columns else F.lit(None)).cast(SPARK_TYPES[lf.kind]).alias(lf.column)
                 for lf in model.leaves()]
        if model.designated is None:
            moved.append(F.col(f"`{model.time_column}`"))
        rows = rows.select(*moved, SOURCE_COLUMN, BATCH_COLUMN)
        if model.partition_pattern:
            rows = rows.withColumn(PARTITION_COLUMN, F.date_format(F.col(f"`{model.time_column}`"), model.partition_pattern))
        return rows

    tables.rebuild(spark, fq, model, ws.table_location(f"{fq.split('`')[-2]}-{uuid.uuid4().hex[:12]}"), change)
    return True
