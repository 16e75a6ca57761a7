"""Column-wise steps of the record model, usable on their own.

``conform`` runs all of them in one projection; these functions expose
each step for pipelines that need only one: flattening embedded records,
dropping zero values, assigning the event time, and converting binary,
JSON and time columns to and from their transport forms.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import codecs, values
from tidemark.model import TableModel
from tidemark.operators.conform import Now, _source_col, now_column


def flatten(df: DataFrame, model: TableModel) -> DataFrame:
    """Embedded records as prefixed flat columns, in model order; values
    are passed through unchanged.  A null struct makes all its leaves null."""
    return df.select(*[_source_col(lf.path).alias(lf.column) for lf in model.leaves()])


def elide_zeros(df: DataFrame, model: TableModel) -> DataFrame:
    """Flat model columns with zero values replaced by NULL, unless the field
    keeps zeros.  Empty bytes and NaN are kept."""
    cols = []
    for lf in model.leaves():
        c = F.col(lf.column)
        dtype = df.schema[lf.column].dataType
        if lf.field.keep_zero or isinstance(dtype, T.BinaryType):
            cols.append(c)
        elif lf.kind == "json":
            cols.append(F.when(~values.json_is_zero(c, dtype), c).alias(lf.column))
        else:
            cols.append(F.when(~values.is_zero(c, dtype), c).alias(lf.column))
    others = [F.col(c) for c in df.columns if c not in {lf.column for lf in model.leaves()}]
    return df.select(*cols, *others)


def with_event_time(df: DataFrame, model: TableModel, now: Now = None) -> DataFrame:
    """The designated time, or the implicit ``timestamp`` column for models
    without one, filled with ``now`` where missing or the zero time."""
    if model.designated is None:
        return df.withColumn("timestamp", now_column(now))
    c = model.designated.column
    t = F.col(c)
    return df.withColumn(c, F.when(t.isNull() | (t == values.zero_time()), now_column(now)).otherwise(t))


def _of_kind(model: TableModel, kind: str, columns: Optional[list[str]]) -> list[str]:
    names = [lf.column for lf in model.leaves() if lf.kind == kind]
    return [n for n in names if columns is None or n in columns]


def pack_binary(df: DataFrame, model: TableModel, columns: Optional[list[str]] = None) -> DataFrame:
    """Binary columns of the model as padded base64 text without line breaks."""
    out = df
    for c in _of_kind(model, "binary", columns):
        out = out.withColumn(c, codecs.to_base64_text(F.col(c)))
    return out


def unpack_binary(df: DataFrame, model: TableModel, columns: Optional[list[str]] = None,
                  strict: bool = True) -> DataFrame:
    """Base64 text back to bytes.  Text that is not valid padded base64
    fails the job when ``strict``, else becomes NULL; binary input passes
    through."""
    out = df
    for c in _of_kind(model, "binary", columns):
        col = F.col(c)
        if isinstance(df.schema[c].dataType, T.BinaryType):
            continue
        decoded = codecs.from_base64_text(col)
        if strict:
            decoded = F.when(col.isNotNull() & decoded.isNull(),
                             F.raise_error(F.concat(F.lit(f"{c} is not base64: "), col.substr(1, 40)))
                             ).otherwise(decoded)
        out = out.withColumn(c, decoded)
    return out


def pack_json(df: DataFrame, model: TableModel, b64: bool = False, columns: Optional[list[str]] = None) -> DataFrame:
    """JSON columns as JSON text (null members written as null), or as
    base64 of that text with ``b64``."""
    out = df
    for c in _of_kind(model, "json", columns):
        dtype = df.schema[c].dataType
        text = F.col(c) if isinstance(dtype, T.StringType) else codecs.to_json_text(F.col(c), dtype)
        out = out.withColumn(c, codecs.to_base64_text(F.encode(text, "UTF-8")) if b64 else text)
    return out


def unpack_json(df: DataFrame, model: TableModel, b64: bool = False, columns: Optional[list[str]] = None,
                strict: bool = True) -> DataFrame:
    """JSON text (or base64 of it) back to the field's declared read type;
    bad text fails the job when ``strict``."""
    out = df
    for lf in model.leaves():
        if lf.kind != "json" or (columns is not None and lf.column not in columns):
            continue
        text = F.col(lf.column)
        if b64:
            text = codecs.utf8_text(codecs.from_base64_text(text))
        schema = lf.field.json_schema or T.MapType(T.StringType(), T.StringType())
        out = out.withColumn(lf.column, codecs.parse_json(text, schema, strict))
    return out


def normalize_times(df: DataFrame, model: TableModel) -> DataFrame:
    """``date`` columns from epoch milliseconds and ``timestamp`` columns
    from epoch microseconds (instants pass through)."""
    out = df
    for lf in model.leaves():
        if lf.kind in ("date", "timestamp") and lf.column in df.columns:
            dtype = df.schema[lf.column].dataType
            out = out.withColumn(lf.column, codecs.timestamp_from(
                F.col(lf.column), dtype, "ms" if lf.kind == "date" else "us"))
    return out


def to_epochs(df: DataFrame, model: TableModel) -> DataFrame:
    """Time columns as the integers lines carry: milliseconds for ``date``,
    microseconds for ``timestamp`` and nanoseconds for the designated time
    (NULL outside the 64-bit range)."""
    out = df
    for lf in model.leaves():
        if lf.column not in df.columns:
            continue
        c = F.col(lf.column)
        if lf.field.designated:
            out = out.withColumn(lf.column, codecs.epoch_ns(c))
        elif lf.kind == "date":
            out = out.withColumn(lf.column, codecs.epoch_ms(c))
        elif lf.kind == "timestamp":
            out = out.withColumn(lf.column, codecs.epoch_us(c))
    return out

