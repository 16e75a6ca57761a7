"""Model tables: create, append, lay out by time and symbols, recluster.

A model table is a Parquet table in the session catalog.  It is split
into time partitions by the string column ``ts_part`` (``yyyy``,
``yyyy-MM``, ``yyyy-MM-dd`` or ``yyyy-MM-dd-HH`` in UTC), and its model,
kinds, indexed symbols and commit settings are kept in the table
properties so that any later reader can map rows back to records.

Writer settings that must hold for every later append (bloom filters on
indexed symbols, the per-file record bound) are table ``OPTIONS``:
the writers in ``commits``, which all rows pass, take them from there.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.model import PARTITION_COLUMN, ModelError, TableModel, merged_model
from tidemark.sources.commits import (
    BATCH_COLUMN, BATCH_PARTITION, MERGE_PROPERTY, SOURCE_COLUMN, commit, commit_each, described, hidden_batches, merge_record, partitions, register,
    rows, spec_of, sql_string, stored, write_files, written_partitions)

MODEL_PROPERTY = "tidemark.model"
READY_PROPERTY = "tidemark.ready"  # set on a rebuilt table once it is whole


def table_properties(model: TableModel) -> dict[str, str]:
    """Properties recording the model with its table."""
    props = {
        MODEL_PROPERTY: model_text(model),
        "tidemark.kinds": ",".join(f"{lf.column}:{lf.kind}" for lf in model.leaves()),
        "tidemark.indexed": ",".join(lf.column for lf in model.indexed()),
        "tidemark.designated": model.designated.column if model.designated else "",
        "tidemark.partition_by": (model.partition_by or "NONE").upper(),
    }
    if model.max_uncommitted_rows is not None:
        props["tidemark.max_uncommitted_rows"] = str(model.max_uncommitted_rows)
    if model.commit_lag is not None:
        props["tidemark.commit_lag"] = model.commit_lag
    return props


# Distinct values a bloom filter of an indexed symbol is sized for, per
# written row group.  Without it Parquet sizes every filter at its 1 MB
# maximum, which dwarfs the data of small files (one per hour partition).
BLOOM_EXPECTED_DISTINCT = 10_000


def table_options(model: TableModel) -> dict[str, str]:
    """Writer options bound to the table: bloom filters on indexed symbols
    and, from the commit bound, a cap on records per file."""
    opts = {}
    for lf in model.indexed():
        opts[f"parquet.bloom.filter.enabled#{lf.column}"] = "true"
        opts[f"parquet.bloom.filter.expected.ndv#{lf.column}"] = str(BLOOM_EXPECTED_DISTINCT)
    if model.max_uncommitted_rows:
        opts["maxRecordsPerFile"] = str(int(model.max_uncommitted_rows))
    return opts


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def create_table(
    spark: SparkSession,
    model: TableModel,
    table: str,
    location: Optional[str] = None,
) -> bool:
    """Create the model's table unless it exists; return whether it was made.
    Partition columns for the batch of each row come before ``ts_part``."""
    model.validate()
    if table_exists(spark, table):
        return False
    cols = model.stored_columns()
    parts = [n for n, _ in BATCH_PARTITION]
    if model.partition_pattern:
        parts.append(PARTITION_COLUMN)
    data_cols = [(n, t) for n, t in cols if n != PARTITION_COLUMN]
    ordered = data_cols + BATCH_PARTITION
    if model.partition_pattern:
        ordered.append((PARTITION_COLUMN, T.StringType()))
    ddl_cols = ", ".join(f"`{n}` {t.simpleString()}" for n, t in ordered)
    opts = table_options(model)
    sql = f"CREATE TABLE IF NOT EXISTS {table} ({ddl_cols}) USING parquet"
    if opts:
        sql += " OPTIONS (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in opts.items()) + ")"
    sql += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in parts) + ")"
    if location:
        sql += f" LOCATION {sql_string(location)}"
    props = table_properties(model)
    sql += " TBLPROPERTIES (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items()) + ")"
    spark.sql(sql)
    return True


def model_text(model: TableModel) -> str:
    """The model as hexadecimal JSON: Spark hides property values in which it
    sees a word such as "url", which "hourly" holds too."""
    return model.to_json().encode().hex()


def model_of(spark: SparkSession, table: str) -> TableModel:
    """The model recorded with a table."""
    text = described(spark, table)["table_properties"].get(MODEL_PROPERTY)
    if not text:
        raise ModelError("no_model", table)
    return TableModel.from_json(text if text.startswith("{") else bytes.fromhex(text).decode())  # early tables hold plain JSON


def recorded_name(spark: SparkSession, table: str) -> Optional[str]:
    """The table name in the model recorded with a table, None without one."""
    try:
        return model_of(spark, table).table_name
    except ModelError:
        return None


def safe_name(name: str, taken: Callable[[str], bool]) -> str:
    """A name that the catalog takes for one of any form, numbered until it is
    free.  The catalog ignores case."""
    base = re.sub(r"[^A-Za-z0-9_]", "_", name)[:100]
    base = base if base[:1].isalpha() or base[:1] == "_" else f"_{base}"
    return next(own for own in itertools.chain([base], (f"{base}_{n}" for n in itertools.count(1))) if not taken(own))


def own_name(spark: SparkSession, database: str, name: str) -> str:
    """The catalog's name for the table that records call ``name``.  Each table
    records its exact name, so those that differ in case, blanks or marks alone
    stay apart."""
    def taken(own: str) -> bool:
        fq = f"`{database}`.`{own}`"
        return table_exists(spark, fq) and recorded_name(spark, fq) != name

    return safe_name(name, taken)


def layout(df: DataFrame, model: TableModel, first: Sequence[str] = ()) -> DataFrame:
    """Arrange rows for writing.

    Partitioned tables are rebalanced on ``ts_part`` (adaptive execution
    splits a hot partition and merges small ones, so file sizes stay even),
    then sorted within each task by partition, indexed symbols and event
    time, so that Parquet statistics on the symbols are selective.  Partition
    columns that go before ``ts_part`` are given as ``first``.
    """
    keys = [*first, *([PARTITION_COLUMN] if model.partition_pattern else [])]
    if keys:
        df = df.hint("rebalance", *keys)
    keys += [lf.column for lf in model.indexed()]
    if keys:
        keys.append(model.time_column)
        df = df.sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
    return df


def partition_by_time(df: DataFrame, ts: str, unit: str) -> DataFrame:
    """Add ``ts_part``, the partition of ``ts`` for ``unit`` (YEAR, MONTH,
    DAY or HOUR; NONE adds nothing), formatted in the session zone (UTC)."""
    from tidemark.model import PARTITION_PATTERNS

    pattern = PARTITION_PATTERNS.get(unit.upper())
    return df.withColumn(PARTITION_COLUMN, F.date_format(F.col(ts), pattern)) if pattern else df


def cluster_by_symbols(df: DataFrame, model: TableModel) -> DataFrame:
    """Rows arranged for writing so each file covers a narrow range of the
    indexed symbols (see ``layout``)."""
    return layout(df, model)


def add_missing_columns(spark: SparkSession, df: DataFrame, model: TableModel, table: str, owner: TableModel) -> None:
    """Add the columns of ``df`` that the table lacks, as when a model has
    gained a field.  A column stored as another kind is an error."""
    merged = merged_model(owner.table_name, [owner, model])
    have = {c.lower() for c in spark.table(table).columns}
    new = [f for f in df.schema.fields if f.name.lower() not in have and f.name not in (PARTITION_COLUMN, BATCH_COLUMN)]
    if not new:
        return
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({sql_string(MODEL_PROPERTY)} = {sql_string(model_text(merged))})")


def fitted(spark: SparkSession, df: DataFrame, model: TableModel, table: str, fill_missing: bool = False, first: Sequence[str] = ()) -> DataFrame:
    """Rows conformed to ``model`` with the columns of the table.

    The table grows by the columns it lacks.  Event time and partition follow
    the table's own model: records with another time column give that time, and
    with another partition unit are still filed under the table's.  With
    ``fill_missing`` columns that ``df`` lacks become NULL.  The ``first`` columns
    are kept beside them (see ``layout``)."""
    owner = model_of(spark, table)
    if owner != model:
        add_missing_columns(spark, df, model, table, owner)
    target = spark.table(table).drop(SOURCE_COLUMN, BATCH_COLUMN)
    if owner.time_column not in df.columns:
        df = df.withColumn(owner.time_column, F.col(f"`{model.time_column}`"))
    if owner.partition_pattern and (owner.partition_pattern, owner.time_column) != (model.partition_pattern, model.time_column):
        df = df.withColumn(PARTITION_COLUMN, F.date_format(F.col(f"`{owner.time_column}`"), owner.partition_pattern))
    missing = [f for f in target.schema.fields if f.name not in df.columns]
    if missing and not fill_missing:
        raise ModelError("missing_columns", ", ".join(f.name for f in missing))
    for f in missing:
        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return layout(df, owner, first).select(*[F.col(f"`{c}`") for c in target.columns], *first)


def append(spark: SparkSession, df: DataFrame, model: TableModel, table: str, fill_missing: bool = False,
           source: str = "append", batch: Optional[int] = None) -> None:
    """Append rows conformed to ``model`` to a table: no overwrite, merge or
    dedup, and no column lost (see ``fitted``).  Any number of appends and
    streams may run at once (see ``commits.commit``)."""
    commit(fitted(spark, df, model, table, fill_missing), table, source, batch)


def append_each(spark: SparkSession, df: DataFrame, model: TableModel, table: str, source: str) -> None:
    """Append the rows of many batches at once, which ``ingest_batch`` numbers;
    columns that ``df`` lacks become NULL (see ``commits.commit_each``)."""
    commit_each(fitted(spark, df, model, table, True, (BATCH_COLUMN,)), table, source)


def put_in_place(spark: SparkSession, built: str, table: str) -> None:
    """Give a finished table the name of another, which then goes by a name of
    its own and keeps its files.  Both are catalog updates; after a stop between
    them both tables are still whole under their own names."""
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} RENAME TO {table[:-1]}_before_{uuid.uuid4().hex[:12]}`")
    spark.sql(f"ALTER TABLE {built} RENAME TO {table}")


def _next(table: str) -> str:
    return f"{table[:-1]}__next`"


def finish_rebuild(spark: SparkSession, table: str) -> None:
    """Settle what a stopped ``rebuild`` left: a finished new table takes its
    place, an unfinished one is set aside."""
    built = _next(table)
    if table_exists(spark, built):
        if READY_PROPERTY in described(spark, built)["table_properties"]:
            put_in_place(spark, built, table)
        else:
            spark.sql(f"ALTER TABLE {built} RENAME TO {table[:-1]}_unfinished_{uuid.uuid4().hex[:12]}`")


def rebuild(spark: SparkSession, table: str, model: TableModel, location: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Bring the rows of a table under a changed model, as ``change`` turns the
    old columns into the new ones; each row stays in its batch.

    The new table is written in full beside the old one, marked as ready and
    only then put in its place.  After a stop at any step, ``ensure_table``
    and the next ``rebuild`` go on from there.  Batches that arrive meanwhile
    stop the rebuild (``table_changed``), which leaves the table as it was."""
    finish_rebuild(spark, table)
    built, before = _next(table), partitions(spark, table)
    if hidden_batches(spark, table) & {(p[SOURCE_COLUMN], int(p[BATCH_COLUMN])) for p in before}:
        raise ModelError("table_changed", f"{table}: a batch of several tables is being written or withdrawn")
    create_table(spark, model, built, location)
    about = described(spark, built)
    by = about["partition_columns"]
    _, found = write_files(change(stored(spark, table)).select(*[F.col(f"`{c}`") for c in spark.table(built).columns]), about, by)
    register(spark, built, [(dict(zip(by, values)), path) for values, path in found])
    if partitions(spark, table) != before:
        raise ModelError("table_changed", f"{table}: rows were written during the rebuild")
    record = json.dumps(merge_record(spark, table) | {"appends": [], "parts": None})
    spark.sql(f"ALTER TABLE {built} SET TBLPROPERTIES ({sql_string(MERGE_PROPERTY)} = {sql_string(record)}, {sql_string(READY_PROPERTY)} = 'true')")
    finish_rebuild(spark, table)


def recluster(spark: SparkSession, table: str, staging: str, model: Optional[TableModel] = None) -> None:
    """Rewrite a table so each partition's files are ordered by indexed
    symbols and event time, without changing any row.

    Rows are dealt out by ranges of partition, symbols and time, so where a
    partition needs several files, each covers its own range of symbols.  The
    new files are written in full to ``staging`` first; batches committed
    meanwhile are partitions of their own and stay as they are.  Then each
    catalog partition switches to its new folder, one atomic catalog update
    per partition, so readers see either the old or the new files of a
    partition and never a mix.  The old files are left in place.
    """
    model = model or model_of(spark, table)
    part_cols = described(spark, table)["partition_columns"]
    order = [F.col(f"`{k}`").asc_nulls_first() for k in part_cols + [lf.column for lf in model.indexed()] + [model.time_column]]
    out = stored(spark, table).repartitionByRange(*order).sortWithinPartitions(*order)
    out.write.options(**table_options(model)).partitionBy(*part_cols).parquet(staging)
    for values, path in written_partitions(spark, staging, len(part_cols)):
        spark.sql(f"ALTER TABLE {table} {spec_of(dict(zip(part_cols, values)))} SET LOCATION {sql_string(path)}")
    spark.catalog.refreshTable(table.replace("`", ""))
