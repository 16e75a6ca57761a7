"""Read rows back as typed, nested records.

The inverse of ``conform``: select the model's columns in order, name
them by their source fields, rebuild embedded records as structs, parse
JSON text into its declared type and apply any per-column decoders.
The implicit ``timestamp`` column and the partition column are left out.
"""

from __future__ import annotations

from typing import Callable, Iterable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import codecs
from tidemark.model import Field, TableModel


def _leaf_value(f: Field, column: str, strict: bool) -> Column:
    c = F.col(f"`{column}`")
    if f.kind == "json" and f.json_schema is not None:
        c = codecs.parse_json(c, f.json_schema, strict)
    if f.decoder is not None:
        c = f.decoder(c)
    return c


def record_columns(model: TableModel, strict_json: bool = True) -> list[Column]:
    """Columns of a record in model order, named by source field.

    An embedded record is a struct of its leaves; it is never NULL itself,
    only its leaves can be.
    """

    def build(fields: Iterable[Field], prefix: Optional[str]) -> list[Column]:
        out = []
        for f in fields:
            if f.kind == "embedded":
                out.append(F.struct(*build(f.fields, f.prefix)).alias(f.source))
            elif f.stored:
                name = (prefix or "") + f.column if prefix is not None else f.column
                out.append(_leaf_value(f, name, strict_json).alias(f.source))
        return out

    return build(model.fields, None)


def as_records(df: DataFrame, model: TableModel, strict_json: bool = True) -> DataFrame:
    """Stored rows as nested records of the model."""
    return df.select(*record_columns(model, strict_json))


def by_position(df: DataFrame, model: TableModel) -> DataFrame:
    """Map a query result to the model's stored columns by position (the
    first columns of the result, in order), then to records."""
    names = [lf.column for lf in model.leaves()]
    if len(df.columns) < len(names):
        raise ValueError(f"result has {len(df.columns)} columns, model {model.name} needs {len(names)}")
    return as_records(df.select(*df.columns[: len(names)]).toDF(*names), model)


def checked(decoder: Callable[[Column], Column], message: str) -> Callable[[Column], Column]:
    """Wrap a decoder so that a NULL result from a non-NULL input fails the
    read with ``message``."""

    def run(c: Column) -> Column:
        out = decoder(c)
        return F.when(c.isNotNull() & out.isNull(), F.raise_error(F.lit(message))).otherwise(out)

    return run
