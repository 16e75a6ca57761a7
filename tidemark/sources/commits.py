"""Commits: how rows get into a table that many writers feed at once.

Every table has two leading partition columns, ``ingest_source`` and
``ingest_batch``, which say who wrote a row and in which of its batches.  A
write puts its files into a folder of its own and then registers all of its
partitions with the catalog in one call.  So writers never touch each other's
files, readers see a batch whole or not at all, and a batch written again
after a stop (as streams do) is found in the catalog and left as it is.

Merged batches (see ``compaction``) are taken out of view by a record in the
table's properties, which changes in one step.  ``rows`` honours it.

Batches that go to several tables at once, or are taken back from them, are
out of view in all tables of their database while one small table, ``HIDDEN``,
has a partition for them (see ``manytables``).
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import Any, Mapping, Optional, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.model import PARTITION_COLUMN

SOURCE_COLUMN, BATCH_COLUMN = "ingest_source", "ingest_batch"
BATCH_PARTITION = [(SOURCE_COLUMN, T.StringType()), (BATCH_COLUMN, T.LongType())]
APPEND, MERGED = "append", "merged"  # sources of batch writes and of merged batches
SENDER = "sender:"  # begins the sources of rows that are kept by sender
MERGE_PROPERTY = "tidemark.merged"
HIDDEN = "ingest_hidden"  # its partitions name the batches that no reader may see
NO_MERGE: dict[str, Any] = {"generation": 0, "through": {}, "appends": [], "parts": None}


def sql_string(text: str) -> str:
    """A SQL string literal of ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def described(spark: SparkSession, table: str) -> dict[str, Any]:
    """The catalog's description of a table: location, columns, properties."""
    return {"table_properties": {}} | json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def merge_record(spark: SparkSession, table: str, about: Optional[Mapping[str, Any]] = None) -> dict[str, Any]:
    """Which batches the merged ones stand for: of each stream all up to a
    number (``through``), and single appends.  While their partitions are
    being taken out of the catalog, ``parts`` holds the times merged anew."""
    text = (about or described(spark, table))["table_properties"].get(MERGE_PROPERTY)
    return json.loads(text) if text else dict(NO_MERGE)


def visible(record: Mapping[str, Any], by_time: bool) -> Column:
    """Whether a row counts, as a condition on partition columns alone."""
    source, batch = F.col(SOURCE_COLUMN), F.col(BATCH_COLUMN)
    older = (batch < record["generation"]) & (F.col(PARTITION_COLUMN).isin(record["parts"]) if by_time else F.lit(True))
    gone = [(source == MERGED) & ((batch > record["generation"]) | older)]
    gone += [(source == name) & (batch <= last) for name, last in record["through"].items()]
    if record["appends"]:
        gone.append((source == APPEND) & batch.isin(record["appends"]))
    return ~reduce(Column.__or__, gone)


def hidden_table(table: str) -> str:
    """The table of hidden batches in the database of ``table``."""
    database, dot, _ = table.rpartition(".")
    return f"{database}{dot}`{HIDDEN}`"


def hidden_batches(spark: SparkSession, table: str) -> set[tuple[str, int]]:
    """Source and number of the batches that are out of view in a database."""
    names = hidden_table(table)
    found = partitions(spark, names) if spark.catalog.tableExists(names.replace("`", "")) else []
    return {(p[SOURCE_COLUMN], int(p[BATCH_COLUMN])) for p in found}


def stored(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table with the columns that name their batch."""
    record = merge_record(spark, table)
    rows = spark.table(table)
    if record["parts"] is not None:
        rows = rows.where(visible(record, PARTITION_COLUMN in rows.columns))
    hidden = hidden_batches(spark, table)
    for source in sorted({name for name, _ in hidden}):
        rows = rows.where((F.col(SOURCE_COLUMN) != source) | ~F.col(BATCH_COLUMN).isin([n for name, n in hidden if name == source]))
    return rows


def rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table, without the columns that name their batch."""
    return stored(spark, table).drop(SOURCE_COLUMN, BATCH_COLUMN)


def partitions(spark: SparkSession, table: str, source: Optional[str] = None, batch: Optional[int] = None) -> list[dict[str, str]]:
    """Partition specs of a table, of one source or batch if given."""
    given = [(SOURCE_COLUMN, source), (BATCH_COLUMN, batch)]
    spec = ", ".join(f"`{k}` = {sql_string(str(v))}" for k, v in given if v is not None)
    found = spark.sql(f"SHOW PARTITIONS {table}" + (f" PARTITION ({spec})" if spec else "")).collect()
    return [{k: unquote(v) for k, v in (part.split("=", 1) for part in row[0].split("/"))} for row in found]


def spec_of(values: Mapping[str, str]) -> str:
    return "PARTITION (" + ", ".join(f"`{k}` = {sql_string(str(v))}" for k, v in values.items()) + ")"


def written_partitions(spark: SparkSession, path: str, depth: int) -> list[tuple[tuple[str, ...], str]]:
    """Partition values under a freshly written folder, with the folder of each
    (from the file listing, not the data)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [((), root)]
    for _ in range(depth):
        below = [(values, status) for values, folder in found for status in fs.listStatus(folder) if status.isDirectory()]
        found = [(values + (unquote(status.getPath().getName().split("=", 1)[1]),), status.getPath())
                 for values, status in below if "=" in status.getPath().getName()]
    return [(values, folder.toString()) for values, folder in found]


def write_files(df: DataFrame, about: Mapping[str, Any], by: Sequence[str]) -> tuple[str, list[tuple[tuple[str, ...], str]]]:
    """Write rows to a new folder of the table, with its storage options;
    return the folder and its partitions."""
    spark = df.sparkSession
    path = f"{about['location'].rstrip('/')}/{SOURCE_COLUMN}={uuid.uuid4().hex}/{BATCH_COLUMN}=0"
    options = {k: v for k, v in about.get("storage_properties", {}).items() if k not in ("path", "serialization.format")}
    df.write.options(**options).partitionBy(*by).parquet(path)
    return path, written_partitions(spark, path, len(by))


def register(spark: SparkSession, table: str, found: Sequence[tuple[Mapping[str, str], str]]) -> bool:
    """Add partitions, each a spec and a folder, to a table in one step.  False
    if they are there already, as after a second run of the same batch."""
    if not found:
        return True
    try:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{spec_of(spec)} LOCATION {sql_string(path)}" for spec, path in found))
    except AnalysisException as e:
        if e.getCondition() != "PARTITIONS_ALREADY_EXIST":
            raise
        return False
    spark.catalog.refreshTable(table.replace("`", ""))
    return True


def is_committed(spark: SparkSession, table: str, source: str, batch: int, about: Optional[Mapping[str, Any]] = None) -> bool:
    through = merge_record(spark, table, about)["through"]
    return batch <= through.get(source, -1) or bool(partitions(spark, table, source, batch))


def commit(df: DataFrame, table: str, source: str = APPEND, batch: Optional[int] = None) -> None:
    """Add rows, which have the table's own columns, as one batch of a source.

    Streams number their batches and may send one again, which then changes
    nothing; each needs a ``source`` of its own.  Without a number the batch
    is new.  Commits of one batch may run side by side: the first one counts."""
    spark = df.sparkSession
    about = described(spark, table)
    if batch is None:
        batch = uuid.uuid4().int >> 65
    elif is_committed(spark, table, source, batch, about):
        return
    by = [c for c in about["partition_columns"] if c not in (SOURCE_COLUMN, BATCH_COLUMN)]
    path, found = write_files(df.drop(SOURCE_COLUMN, BATCH_COLUMN), about, by)
    name = {SOURCE_COLUMN: source, BATCH_COLUMN: str(batch)}
    register(spark, table, [(name | dict(zip(by, values)), folder) for values, folder in found])


AT_ONCE = 100  # partitions that the catalog adds in one step


def commit_each(df: DataFrame, table: str, source: str) -> None:
    """Add the rows of many batches of a source, which ``ingest_batch`` numbers,
    with one write.  Each batch comes into view whole, and those that are there
    already stay as they are."""
    spark = df.sparkSession
    about = described(spark, table)
    by = [c for c in about["partition_columns"] if c not in (SOURCE_COLUMN, BATCH_COLUMN)]
    through = merge_record(spark, table, about)["through"].get(source, -1)
    there = {int(p[BATCH_COLUMN]) for p in partitions(spark, table, source)}
    new = [n for n, in df.select(BATCH_COLUMN).distinct().collect() if n > through and n not in there]
    if not new:
        return
    _, found = write_files(df.where(F.col(BATCH_COLUMN).isin(new)), about, [BATCH_COLUMN, *by])
    batches: dict[str, list[tuple[dict[str, str], str]]] = {}
    for (number, *values), folder in found:
        batches.setdefault(number, []).append(({SOURCE_COLUMN: source, BATCH_COLUMN: number} | dict(zip(by, values)), folder))
    steps: list[list[list[tuple[dict[str, str], str]]]] = [[]]
    for number in sorted(batches, key=int):
        if steps[-1] and sum(map(len, steps[-1])) + len(batches[number]) > AT_ONCE:
            steps.append([])
        steps[-1].append(batches[number])
    for step in steps:
        if not register(spark, table, [part for batch in step for part in batch]):
            for batch in step:  # another run of this source was faster with some of them
                register(spark, table, batch)
