"""Bring quarantined records back into their table once a corrected model
accepts them."""

from __future__ import annotations

from dataclasses import replace
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.model import SPARK_TYPES, ModelError, TableModel
from tidemark.operators.conform import RECORD_JSON, Now, conform, reject_reason
from tidemark.session import Workspace
from tidemark.sources import tables
from tidemark.sources.compaction import compact
from tidemark.sources.ingest import ensure_table, quarantine_table

SOURCE = "reload"


def correct_kinds(spark: SparkSession, table: str, model: TableModel) -> TableModel:
    """Record the kinds of ``model`` with a table whose columns are stored alike
    under both kinds, such as ``char`` and ``string``; no row is touched."""
    owner, kinds = tables.model_of(spark, table), {lf.column: lf.kind for lf in model.leaves()}

    def corrected(fields, prefix=""):
        for f in fields:
            kind = kinds.get(f"{prefix}{f.column}", f.kind) if f.stored else f.kind
            if f.stored and SPARK_TYPES[kind] != SPARK_TYPES[f.kind]:
                raise ModelError("kind_conflict", f"{prefix}{f.column}: stored {f.kind}, now {kind}")
            yield replace(f, kind=kind, fields=tuple(corrected(f.fields, f.prefix or "")))

    owner = replace(owner, fields=tuple(corrected(owner.fields)))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({tables.sql_string(tables.MODEL_PROPERTY)} = {tables.sql_string(tables.model_text(owner))})")
    return owner


def reload_quarantined(spark: SparkSession, ws: Workspace, model: TableModel, schema: T.StructType, now: Now = None,
                       table: Optional[str] = None) -> str:
    """Append the typed records that the quarantine holds for the model's table
    and that the model now accepts, and take them out of the quarantine; the
    others stay.  ``schema`` is that of the records as they were sent.

    The move is a merge of the quarantine that leaves the accepted records out,
    and which appends them first under its own number.  Stopped at any step and
    run again, it neither loses nor repeats a record."""
    name = table or model.table_name
    fq, kept = ensure_table(spark, ws, model, name), quarantine_table(spark, ws)
    correct_kinds(spark, fq, model)

    def judged(rows: DataFrame) -> DataFrame:
        """Quarantined rows, each as a whole and as the record it holds."""
        both = rows.select(F.struct("*").alias("_kept"), F.from_json("record", schema, RECORD_JSON).alias("_record"))
        both = both.select("*", "_record.*")
        typed = (F.col("_kept.table_name") == name) & F.col("_kept.message_id").isNull() & F.col("_kept.origin").isNull()
        return both.withColumn("_accepted", F.coalesce(typed & reject_reason(model, both.schema).isNull(), F.lit(False)))

    def append(rows: DataFrame, number: int) -> None:
        good = judged(rows).where("_accepted").select("_record.*")
        tables.append(spark, conform(good, model, now), model, fq, True, SOURCE, number)

    compact(spark, kept, combine=lambda rows: judged(rows).where("not _accepted").select("_kept.*"), first=append, everything=True)
    return fq
