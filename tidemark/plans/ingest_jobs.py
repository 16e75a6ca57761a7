"""Jobs that declare tables and append typed records to them.

Each job takes the Spark session and the folder holding the input tables
(``<data_dir>/<table>.parquet``), writes into a fresh workspace database
under the session's shared folder, and returns the resulting rows as a
lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.model import Field, TableModel
from tidemark.operators.conform import Now, bind_json_types, rejects, source_report
from tidemark.plans.common import RUN_TIME, declarations_of, model, read_table, start
from tidemark.session import Workspace
from tidemark.sources import declarations, tables
from tidemark.sources.ingest import QUARANTINE, ensure_table, ingest, quarantine
from tidemark.sources.manytables import append_to_many
from tidemark.sources.migration import migrate
from tidemark.sources.reload import reload_quarantined


def _ingest_job(spark: SparkSession, data_dir: str, source: str, model_name: str, now: Now,
                ws: Optional[Workspace] = None) -> DataFrame:
    ws = ws or start(spark)
    m = model(spark, data_dir, model_name)
    fq = ingest(spark, ws, read_table(spark, data_dir, source), m, now=now)
    return tables.rows(spark, fq)


def ingest_sensor_readings(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append ``sensor_readings`` to the day-partitioned ``readings`` table
    under the ``Reading`` model; records with an unusable grade go to the
    quarantine."""
    return _ingest_job(spark, data_dir, "sensor_readings", "Reading", now)


def ingest_user_records(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append ``user_records`` to the day-partitioned ``users`` table under
    the ``User`` model (options flattened, json_field as JSON text)."""
    return _ingest_job(spark, data_dir, "user_records", "User", now)


def ingest_events_by_day(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append the shared ``events`` table to ``events_ingested`` by day."""
    return _ingest_job(spark, data_dir, "events", "EventRow", now)


def ingest_orders_by_month(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append the shared ``orders`` table to ``orders_ingested`` by month."""
    return _ingest_job(spark, data_dir, "orders", "OrderRow", now)


def ingest_customers_untimed(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append ``customer`` under a model without a designated time: every
    row gets the implicit ``timestamp`` column, and there is no partition."""
    return _ingest_job(spark, data_dir, "customer", "CustomerRow", now)


def ingest_readings_hourly(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append ``sensor_readings`` to the hour-partitioned ``readings_hourly``."""
    return _ingest_job(spark, data_dir, "sensor_readings", "ReadingHourly", now)


def ingest_readings_untimed(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append ``sensor_readings`` where ``ts`` is an ordinary column; rows get
    the implicit timestamp and month partitions of it."""
    return _ingest_job(spark, data_dir, "sensor_readings", "ReadingNoTime", now)


def readings_table(spark: SparkSession, data_dir: str, now: Now = RUN_TIME,
                   ws: Optional[Workspace] = None) -> str:
    """Ingest ``sensor_readings`` and return the qualified readings table."""
    ws = ws or start(spark)
    m = model(spark, data_dir, "Reading")
    return ingest(spark, ws, read_table(spark, data_dir, "sensor_readings"), m, now=now)


def users_table(spark: SparkSession, data_dir: str, now: Now = RUN_TIME,
                ws: Optional[Workspace] = None) -> str:
    ws = ws or start(spark)
    m = model(spark, data_dir, "User")
    return ingest(spark, ws, read_table(spark, data_dir, "user_records"), m, now=now)


def events_table(spark: SparkSession, data_dir: str, now: Now = RUN_TIME,
                 ws: Optional[Workspace] = None) -> str:
    ws = ws or start(spark)
    m = model(spark, data_dir, "EventRow")
    return ingest(spark, ws, read_table(spark, data_dir, "events"), m, now=now)


def orders_table(spark: SparkSession, data_dir: str, now: Now = RUN_TIME,
                 ws: Optional[Workspace] = None) -> str:
    ws = ws or start(spark)
    m = model(spark, data_dir, "OrderRow")
    return ingest(spark, ws, read_table(spark, data_dir, "orders"), m, now=now)


# When the readings model gained its later fields.
GROWN_SINCE = datetime(2026, 2, 15, tzinfo=timezone.utc)


# -- declarations --------------------------------------------------------------

def validate_table_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared model with the first modeling rule it breaks."""
    start(spark)
    return declarations.validate_declarations(declarations_of(spark, data_dir))


def resolve_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table each declared model writes to."""
    start(spark)
    return declarations.resolve_table_names(declarations_of(spark, data_dir))


def create_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table for every valid model (twice, to show the second run
    changes nothing) and list each created column from the catalog."""
    ws = start(spark)
    models = declarations.load_models(declarations_of(spark, data_dir))
    for _ in range(2):
        for m in models.values():
            ensure_table(spark, ws, m)
    rows = []
    for m in sorted(models.values(), key=lambda x: x.table_name):
        columns = spark.catalog.listColumns(f"{ws.database}.{m.table_name}")
        for pos, c in enumerate((c for c in columns if c.name not in (tables.SOURCE_COLUMN, tables.BATCH_COLUMN)), start=1):
            rows.append((m.table_name, pos, c.name, T._parse_datatype_string(c.dataType).simpleString(),
                         bool(c.isPartition)))
    schema = "table_name string, position int, column_name string, spark_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


# Source tables of the models that describe a shared input table.
MODEL_SOURCES = {
    "Reading": "sensor_readings",
    "User": "user_records",
    "EventRow": "events",
    "OrderRow": "orders",
    "CustomerRow": "customer",
    "DocumentRow": "documents",
    "PageRow": "pages",
}


def check_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model with a source table: can every source column widen to
    its kind?  Reads only the source schemas."""
    start(spark)
    models = declarations.load_models(declarations_of(spark, data_dir), valid_only=False)
    rows = []
    for name, source in MODEL_SOURCES.items():
        if name not in models:
            continue
        schema = read_table(spark, data_dir, source).schema
        for path, tname, ok in source_report(schema, models[name]):
            rows.append((name, path, tname, ok))
    schema = "model_name string, source_column string, source_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


def recluster_by_symbols(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Ingest readings, then rewrite the table so each partition's files are
    ordered by the indexed symbols and time; rows are unchanged."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    tables.recluster(spark, fq, ws.path("recluster", "readings"))
    return tables.rows(spark, fq)


def grow_readings_model(spark: SparkSession, data_dir: str, since: datetime = GROWN_SINCE, now: Now = RUN_TIME) -> DataFrame:
    """Append readings received before ``since`` under a model without
    location, attributes and trace id, and the later ones to the same table
    once the model has gained them; earlier rows have NULL there."""
    ws = start(spark)
    full = model(spark, data_dir, "Reading")
    short = replace(full, fields=tuple(f for f in full.fields if f.source not in ("location", "attrs", "trace_id")))
    rows = read_table(spark, data_dir, "sensor_readings")
    early = F.col("received_at") < F.lit(since)
    ingest(spark, ws, rows.where(early), short, now=now)
    fq = ingest(spark, ws, rows.where(~early), full, now=now)
    return tables.rows(spark, fq).select(*[c for c, _ in full.stored_columns()])


def ingest_readings_by_site(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Append every reading to the table named exactly like its site, or to
    ``readings`` without one, and list the rows of all these tables."""
    ws = start(spark)
    m, records = model(spark, data_dir, "Reading"), read_table(spark, data_dir, "sensor_readings")
    site = F.when(F.col("site") != "", F.col("site"))
    found = append_to_many(spark, ws, [(records, m, F.coalesce(site, F.lit(m.table_name)))], now)
    quarantine(spark, ws, rejects(records, m), now)
    columns = [c for c, _ in m.stored_columns()]
    parts = [tables.rows(spark, fq).select(F.lit(name).alias("table_name"), *columns) for name, fq in sorted(found.items())]
    return reduce(DataFrame.unionAll, parts) if parts else tables.rows(spark, ensure_table(spark, ws, m)).select(
        F.lit(m.table_name).alias("table_name"), *columns)


def migrate_readings_table(spark: SparkSession, data_dir: str, since: datetime = GROWN_SINCE, now: Now = RUN_TIME) -> DataFrame:
    """Append readings received before ``since``, move their table to a model
    with wider numbers, ``site`` stored as ``place`` and partitions by month, and
    append the others under it."""
    ws = start(spark)
    records, early = read_table(spark, data_dir, "sensor_readings"), F.col("received_at") < F.lit(since)
    old = bind_json_types(model(spark, data_dir, "Reading"), records.schema)

    def changed(fields: tuple[Field, ...]) -> tuple[Field, ...]:
        return tuple(replace(f, fields=changed(f.fields), kind="long" if f.source in ("status", "alt_m") else f.kind,
                             column="place" if f.source == "site" else f.column) for f in fields)

    new = replace(old, fields=changed(old.fields), partition_by="MONTH")
    ingest(spark, ws, records.where(early), old, now=now)
    migrate(spark, ws, new)
    fq = ingest(spark, ws, records.where(~early), new, now=now)
    return tables.rows(spark, fq).select(*[c for c, _ in new.stored_columns()])


def reload_quarantined_readings(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Ingest readings, then let grades be texts of any length and bring back
    the records that were refused for theirs."""
    ws = start(spark)
    records = read_table(spark, data_dir, "sensor_readings")
    m = bind_json_types(model(spark, data_dir, "Reading"), records.schema)
    ingest(spark, ws, records, m, now=now)
    m = replace(m, fields=tuple(replace(f, kind="string") if f.column == "grade" else f for f in m.fields))
    return tables.rows(spark, reload_quarantined(spark, ws, m, records.schema, now))


def commit_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The write settings each valid model's commit options turn into."""
    from tidemark.streaming.policy import commit_policies

    start(spark)
    return commit_policies(declarations_of(spark, data_dir))


def quarantine_record_summary(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Ingest readings and users, then count the records the typed write
    path refused, per target table and reason, to watch what clients send
    that cannot be stored."""
    ws = start(spark)
    readings_table(spark, data_dir, now, ws)
    users_table(spark, data_dir, now, ws)
    return tables.rows(spark, ws.table(QUARANTINE)).groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("records"))
