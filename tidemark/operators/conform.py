"""Conform records to a model: the typed rows a table stores.

``conform`` is one ``select`` of built-in expressions: it picks each leaf
from its source (flattening embedded structs), treats zero values as
absent unless the field keeps zeros, widens types, converts JSON, binary
and epoch values, fills the event time and derives the partition value.
Records that cannot be stored (a ``char`` value that is not a single safe
character) are split off with a reason instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt
from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import codecs, values
from tidemark.model import (
    ACCEPTED_SOURCES,
    IMPLICIT_TIMESTAMP,
    PARTITION_COLUMN,
    SPARK_TYPES,
    Leaf,
    ModelError,
    TableModel,
)

Now = Union[None, str, _dt.datetime, Column]

REJECT_COLUMN = "reject_reason"
# How refused records are written as JSON, so that every value can be read back.
RECORD_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def now_column(now: Now) -> Column:
    """The ingestion time as a column: a literal instant, or the current
    time when ``now`` is None.  Strings are read as UTC."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    micros = (now - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _source_type(schema: T.StructType, path: tuple[str, ...]) -> Optional[T.DataType]:
    dtype: T.DataType = schema
    for name in path:
        if not isinstance(dtype, T.StructType) or name not in dtype.fieldNames():
            return None
        dtype = dtype[name].dataType
    return dtype


def _source_col(path: tuple[str, ...]) -> Column:
    c = F.col(f"`{path[0]}`")
    for name in path[1:]:
        c = c.getField(name)
    return c


def type_name(dtype: Optional[T.DataType]) -> Optional[str]:
    return None if dtype is None else dtype.simpleString()


def accepts(kind: str, dtype: Optional[T.DataType]) -> bool:
    """Whether a source of ``dtype`` can widen to ``kind``."""
    if dtype is None:
        return False
    allowed = ACCEPTED_SOURCES.get(kind)
    return True if allowed is None else dtype.simpleString() in allowed


def source_report(schema: T.StructType, model: TableModel) -> list[tuple[str, Optional[str], bool]]:
    """For each leaf: dotted source path, source type name and whether it
    can widen to the leaf's kind.  Reads only the schema."""
    out = []
    for lf in model.leaves():
        dtype = _source_type(schema, lf.path)
        out.append((lf.source, type_name(dtype), accepts(lf.kind, dtype)))
    return out


def check_source(schema: T.StructType, model: TableModel) -> None:
    """Raise ``ModelError`` naming the first leaf whose source is missing or
    cannot widen to its kind."""
    for lf in model.leaves():
        dtype = _source_type(schema, lf.path)
        if not accepts(lf.kind, dtype):
            found = type_name(dtype) or "missing"
            raise ModelError("type_mismatch", f"{model.name}.{lf.source}: {found} cannot widen to {lf.kind}")


def bind_json_types(model: TableModel, schema: T.StructType) -> TableModel:
    """Record the source type of each ``json`` leaf as its read type."""
    for lf in model.leaves():
        if lf.kind == "json" and lf.field.json_schema is None:
            dtype = _source_type(schema, lf.path)
            if dtype is not None:
                model = model.with_json_schema(lf.column, dtype)
    return model


def _zero_test(leaf: Leaf, src: Column, dtype: T.DataType) -> Column:
    kind = leaf.kind
    if kind == "binary" and isinstance(dtype, T.BinaryType):
        return F.lit(False)  # empty bytes are kept
    if kind == "json":
        return values.json_is_zero(src, dtype)
    return values.is_zero(src, dtype)


def _convert(leaf: Leaf, val: Column, dtype: T.DataType) -> Column:
    kind = leaf.kind
    target = SPARK_TYPES[kind]
    if kind in ("byte", "short", "int", "long", "float", "double", "boolean"):
        return val.cast(target)
    if kind == "char":
        if isinstance(dtype, T.StringType):
            return val
        return F.format_string("%c", val)
    if kind in ("symbol", "string", "uuid"):
        return val
    if kind == "date":
        ts = codecs.timestamp_from(val, dtype, "ms")
        return ts if isinstance(dtype, T.LongType) else F.timestamp_millis(F.unix_millis(ts))
    if kind == "timestamp":
        return codecs.timestamp_from(val, dtype, "us")
    if kind == "binary":
        return val if isinstance(dtype, T.BinaryType) else F.encode(val, "UTF-8")
    if kind == "json":
        return codecs.to_json_text(val, dtype)
    raise ModelError("unsupported_kind", kind)


def leaf_column(leaf: Leaf, schema: T.StructType, now: Now = None) -> Column:
    """The stored value of one leaf, computed from the source row."""
    dtype = _source_type(schema, leaf.path)
    src = _source_col(leaf.path)
    val = src if leaf.field.keep_zero else F.when(~_zero_test(leaf, src, dtype), src)
    out = _convert(leaf, val, dtype)
    if leaf.field.designated:
        out = F.coalesce(out, now_column(now))
    return out.alias(leaf.column)


def partition_value(ts: Column, pattern: str) -> Column:
    """Partition name of an instant, formatted in the session zone (UTC)."""
    return F.date_format(ts, pattern)


def reject_reason(model: TableModel, schema: T.StructType) -> Column:
    """Why a record cannot be stored, or null.  Only ``char`` leaves can
    reject a record: their value must be one character that is not a line
    delimiter, or absent."""
    reasons = []
    for lf in model.leaves():
        if lf.kind != "char":
            continue
        dtype = _source_type(schema, lf.path)
        src = _source_col(lf.path)
        text = src if isinstance(dtype, T.StringType) else F.format_string("%c", src)
        reasons.append(F.when(~values.char_is_valid(text), F.lit(f"invalid char value in {lf.column}")))
    return F.coalesce(*reasons) if reasons else F.lit(None).cast("string")


def conform_all(df: DataFrame, model: TableModel, now: Now = None, keep: Sequence[Column] = ()) -> DataFrame:
    """Every record conformed, plus ``reject_reason`` (null for storable
    rows) and the columns to ``keep``.  The source schema is checked first, on
    the driver."""
    schema = df.schema
    check_source(schema, model)
    cols = [leaf_column(lf, schema, now) for lf in model.leaves()]
    time_col = None
    if model.designated is None:
        time_col = now_column(now)
        cols.append(time_col.alias(IMPLICIT_TIMESTAMP))
    else:
        time_col = F.col(model.designated.column)
    out = df.select(*cols, reject_reason(model, schema).alias(REJECT_COLUMN), *keep)
    if model.partition_pattern:
        tc = F.col(IMPLICIT_TIMESTAMP) if model.designated is None else time_col
        out = out.withColumn(PARTITION_COLUMN, partition_value(tc, model.partition_pattern))
    return out


def conform(df: DataFrame, model: TableModel, now: Now = None) -> DataFrame:
    """Storable records as typed rows in the model's stored column order."""
    names = [n for n, _ in model.stored_columns()]
    return conform_all(df, model, now).where(F.col(REJECT_COLUMN).isNull()).select(*names)


def rejects(df: DataFrame, model: TableModel) -> DataFrame:
    """Records ``conform`` leaves out: table, reason and the record as JSON."""
    schema = df.schema
    check_source(schema, model)
    reason = reject_reason(model, schema)
    return (
        df.where(reason.isNotNull())
        .select(
            F.lit(model.table_name).alias("table_name"),
            reason.alias("reason"),
            F.to_json(F.struct(*[F.col(f"`{n}`") for n in df.columns]), RECORD_JSON).alias("record"),
        )
    )
