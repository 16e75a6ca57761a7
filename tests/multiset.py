"""Compare a Spark DataFrame with DuckDB SQL output as multisets of rows."""

from __future__ import annotations

import collections
import json
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "sensor_readings", "user_records", "line_messages", "ingest_batches", "table_models",
    "events", "orders", "customer", "documents", "pages",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for c, t in zip(cols, types):
        q = '"' + c.replace('"', '""') + '"'
        exprs.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    con.execute(f"CREATE TEMP VIEW result_view AS {sql}")
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM result_view").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(v, json_text: bool):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v) if v % 1 else int(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, str) and json_text:
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def counter(rows: list[tuple], json_cols: set[int]) -> collections.Counter:
    return collections.Counter(
        tuple(_norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows)


def compare(df: DataFrame, data_dir: str, sql: str, json_columns=("attrs", "json_field")) -> tuple[int, int, list]:
    """(spark rows, sql rows, up to 5 differing rows); equal when the list is empty."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    jc = {i for i, c in enumerate(s_cols) if c in json_columns}
    a, b = counter(s_rows, jc), counter(d_rows, jc)
    diff = list(((a - b) + (b - a)).items())[:5]
    return len(s_rows), len(d_rows), diff
