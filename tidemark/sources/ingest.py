"""Append records to model tables, with a quarantine for rejects.

``ingest`` is the typed write path: check the source schema, create the
table if it is absent, conform every record, append the storable rows
and send the rest, with a reason, to a quarantine table.  Nothing is
overwritten, merged or deduplicated.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.model import TableModel
from tidemark.operators.conform import Now, bind_json_types, check_source, conform, now_column, rejects
from tidemark.session import Workspace
from tidemark.sources import tables
from tidemark.sources.commits import APPEND, BATCH_PARTITION, commit

QUARANTINE = "quarantine"

# Where a record came from: typed records have none of these, records of line
# messages a message and their place in it, those of files a file and a byte.
ORIGIN = {"message_id": T.LongType(), "seq": T.IntegerType(), "origin": T.StringType(), "start": T.LongType()}
QUARANTINE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ORIGIN.items()] + [
    T.StructField("table_name", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])


def quarantine_table(spark: SparkSession, ws: Workspace) -> str:
    """Create the workspace's quarantine unless it exists; return its qualified
    name.  All writers share it."""
    fq = ws.table(QUARANTINE)
    if not tables.table_exists(spark, fq):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*QUARANTINE_SCHEMA.fields, *(T.StructField(*p) for p in BATCH_PARTITION)])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {fq} ({cols}) USING parquet PARTITIONED BY ({', '.join(n for n, _ in BATCH_PARTITION)}) "
                  f"LOCATION {tables.sql_string(ws.table_location(QUARANTINE))}")
    return fq


def quarantine(spark: SparkSession, ws: Workspace, bad: DataFrame, now: Now = None, source: str = APPEND, batch: Optional[int] = None) -> str:
    """Keep refused records (``table_name``, ``record``, ``reason`` and what is
    known of their origin) in the quarantine."""
    fq = quarantine_table(spark, ws)
    cols = [F.col(n) if n in bad.columns else F.lit(None).cast(t).alias(n) for n, t in ORIGIN.items()]
    commit(bad.select(*cols, "table_name", "record", "reason", now_column(now).alias("quarantined_at")), fq, source, batch)
    return fq


def ensure_table(spark: SparkSession, ws: Workspace, model: TableModel, name: Optional[str] = None) -> str:
    """Create the model's table in a workspace unless it exists; return its
    qualified name.  The table may have a name of any form (see
    ``tables.own_name``)."""
    name = name or model.table_name
    own = tables.own_name(spark, ws.database, name)
    fq = ws.table(own)
    tables.finish_rebuild(spark, fq)
    tables.create_table(spark, model.with_table(name), fq, ws.table_location(own))
    return fq


def ingest(
    spark: SparkSession,
    ws: Workspace,
    df: DataFrame,
    model: TableModel,
    table: Optional[str] = None,
    now: Now = None,
) -> str:
    """Append records to the model's table (created if absent) and their
    rejects to the record quarantine.  Returns the table's name."""
    check_source(df.schema, model)
    model = bind_json_types(model, df.schema)
    fq = ensure_table(spark, ws, model, table)
    tables.append(spark, conform(df, model, now), model, fq)
    bad = rejects(df, model.with_table(table))
    # Probe with a scan of only the columns that can reject a record; the
    # full-width quarantine scan runs only when there is something to keep.
    if bad.select(F.lit(1)).limit(1).count():
        quarantine(spark, ws, bad, now)
    else:
        quarantine_table(spark, ws)
    return fq
