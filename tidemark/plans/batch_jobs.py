"""Batch envelopes: write each batch's members, all or nothing per batch.

A batch's members are the typed records that carry its ``batch_id``, in
any of the record tables.  A batch with any member that cannot be stored
writes nothing; otherwise each member goes to the batch's override table
(when non-empty) or to its own model's table.

Validity is decided before anything is written: the invalid members are
counted per batch with a partial aggregate, and members of batches with
any invalid member are removed by a left anti join on ``batch_id``
(adaptive execution splits a batch that holds a large share of rows).
The override of each batch arrives by an equi-join on ``batch_id``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import Field, TableModel
from tidemark.operators.conform import Now, check_source, reject_reason
from tidemark.plans.common import RUN_TIME, model, read_table, start
from tidemark.session import Workspace
from tidemark.sources import tables
from tidemark.sources.ingest import ensure_table
from tidemark.sources.manytables import append_to_many, withdraw

# Record tables that take part in batches: source table, model, record key.
BATCH_SOURCES = (
    ("sensor_readings", "Reading", "reading_id"),
    ("user_records", "User", "record_id"),
)


def _members(spark: SparkSession, data_dir: str) -> list[tuple[str, TableModel, str, DataFrame]]:
    out = []
    for source, model_name, key in BATCH_SOURCES:
        df = read_table(spark, data_dir, source).where(F.col("batch_id").isNotNull())
        out.append((source, model(spark, data_dir, model_name), key, df))
    return out


def member_validity(members: Sequence[tuple[str, TableModel, str, DataFrame]]) -> DataFrame:
    """``batch_id``, ``source``, ``record_key`` and ``invalid`` per member."""
    parts = []
    for source, m, key, df in members:
        check_source(df.schema, m)
        parts.append(df.select(
            "batch_id", F.lit(source).alias("source"), F.col(key).alias("record_key"),
            reject_reason(m, df.schema).isNotNull().alias("invalid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejection_counts(validity: DataFrame) -> DataFrame:
    """Batches with at least one invalid member, with their counts."""
    return (
        validity.groupBy("batch_id")
        .agg(F.count_if("invalid").alias("invalid_members"), F.count(F.lit(1)).alias("members"))
        .where(F.col("invalid_members") > 0)
    )


def batch_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches the batch writer refuses, with invalid and total members."""
    start(spark)
    return rejection_counts(member_validity(_members(spark, data_dir)))


def _targets(batches: DataFrame) -> DataFrame:
    override = F.col("table_override")
    return batches.select(
        "batch_id",
        F.coalesce("sender", F.lit("")).alias("_sender"),
        F.when(override.isNotNull() & (override != ""), override).alias("override"))


# What became of each member: written with the members, kept by sender like them.
RECEIPTS = TableModel("IngestMember", (
    Field("batch_id", "batch_id", "long", keep_zero=True),
    Field("source", "source", "string", keep_zero=True),
    Field("record_key", "record_key", "long", keep_zero=True),
    Field("target_table", "target_table", "string", keep_zero=True),
))


def receipts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """One row per batch member that the tables of a workspace hold:
    ``batch_id``, ``source``, ``record_key`` and ``target_table``."""
    return tables.rows(spark, ensure_table(spark, ws, RECEIPTS)).select(*[lf.column for lf in RECEIPTS.leaves()])


def apply_batches(spark: SparkSession, ws: Workspace, batches: DataFrame,
                  members: Sequence[tuple[str, TableModel, str, DataFrame]], now: Now = None) -> DataFrame:
    """Write the members of every fully valid batch to their targets, with a
    receipt for each, and return the receipts.  Members are kept by the sender of
    their batch; all of them come into view at once."""
    refused = rejection_counts(member_validity(members)).select("batch_id")
    targets = _targets(batches)
    written, kept = [], []
    for source, m, key, df in members:
        accepted = df.join(refused, "batch_id", "left_anti").join(targets, "batch_id")
        # Stage the accepted members once, so that the validity joins run once.
        accepted = ws.stage(accepted.withColumn("_target", F.coalesce("override", F.lit(m.table_name))), f"batch_members_{source}")
        written.append((accepted, m, F.col("_target")))
        kept.append(accepted.select("batch_id", "_sender", F.lit(source).alias("source"), F.col(key).alias("record_key"),
                                    F.col("_target").alias("target_table")))
    written.append((reduce(DataFrame.unionAll, kept), RECEIPTS, F.lit(RECEIPTS.table_name)))
    append_to_many(spark, ws, written, now, F.col("_sender"))
    return receipts(spark, ws)


def apply_ingest_batches(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Write each batch's members to their model tables or the batch's
    override table, only for batches whose members are all valid."""
    ws = start(spark)
    return apply_batches(spark, ws, read_table(spark, data_dir, "ingest_batches"),
                         _members(spark, data_dir), now)


FAULTY_SENDER = "edge-relay-02"


def withdraw_ingest_batches(spark: SparkSession, data_dir: str, sender: str = FAULTY_SENDER, now: Now = RUN_TIME) -> DataFrame:
    """Write all batches, then take those of one faulty sender back out of every
    table; return the receipts of the members that remain."""
    ws = start(spark)
    apply_batches(spark, ws, read_table(spark, data_dir, "ingest_batches"), _members(spark, data_dir), now)
    withdraw(spark, ws, sender)
    return receipts(spark, ws)
