"""Model declarations kept as a table.

A declaration row has ``model_name``, ``table_name`` (or null),
``fields`` (an array of ``struct<source, column, kind, parent, prefix,
designated, keep_zero, indexed>`` in declaration order, where ``parent``
names the embedded field a leaf belongs to), ``partition_by``,
``max_uncommitted_rows`` and ``commit_lag``.

The rule checks and name resolution here are Spark expressions over the
``fields`` array, so a declaration table of any size is checked in
parallel.  ``load_models`` turns declarations into ``TableModel``
objects on the driver; a model is a few hundred bytes of catalog
metadata, needed there to issue DDL.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model import IMPLICIT_TIMESTAMP, SUPPORTED_KINDS, TableModel, model_from_declaration


def resolved_table_name(model_name: Column, table_name: Column) -> Column:
    """Explicit table name when non-empty, else snake case of the record
    type name plus ``s``."""
    snake = F.regexp_replace(model_name, r"(.)([A-Z][a-z]+)", "$1_$2")
    snake = F.regexp_replace(snake, r"([a-z0-9])([A-Z])", "$1_$2")
    derived = F.concat(F.lower(snake), F.lit("s"))
    return F.when(table_name.isNotNull() & (table_name != ""), table_name).otherwise(derived)


def stored_columns(fields: Column) -> Column:
    """Names of stored leaves: innermost embedded prefix plus column.

    Embedded fields and ignored fields are not stored.  Prefixes do not
    accumulate: a leaf takes the prefix of its own parent only.
    """
    leaves = F.filter(fields, lambda f: ~F.coalesce(f["kind"].isin("embedded", "ignored"), F.lit(False)))

    def name(f: Column) -> Column:
        parent = F.try_element_at(
            F.filter(fields, lambda g: (g["source"] == f["parent"]) & (g["kind"] == F.lit("embedded"))),
            F.lit(1),
        )
        return F.concat(F.coalesce(parent["prefix"], F.lit("")), f["column"])

    return F.transform(leaves, name)


def broken_rule(fields: Column) -> Column:
    """The first modeling rule a declaration breaks, or NULL."""
    kinds = F.array(*[F.lit(k) for k in SUPPORTED_KINDS])
    names = stored_columns(fields)
    designated = F.filter(fields, lambda f: F.coalesce(f["designated"], F.lit(False)))
    return (
        F.when(F.exists(fields, lambda f: f["kind"].isNull()), F.lit("untagged_field"))
        .when(F.exists(fields, lambda f: (f["kind"] == "embedded")
                       & (f["prefix"].isNull() | (f["prefix"] == ""))), F.lit("embedded_without_prefix"))
        .when(F.exists(fields, lambda f: ~F.array_contains(kinds, f["kind"])), F.lit("unsupported_kind"))
        .when(F.exists(fields, lambda f: F.coalesce(f["designated"], F.lit(False))
                       & (f["kind"] != "timestamp")), F.lit("designated_not_timestamp"))
        .when(F.exists(fields, lambda f: F.coalesce(f["indexed"], F.lit(False))
                       & (f["kind"] != "symbol")), F.lit("index_not_symbol"))
        .when(F.size(designated) > 1, F.lit("two_designated"))
        .when(F.size(F.array_distinct(names)) != F.size(names), F.lit("duplicate_column"))
        .when((F.size(designated) == 0) & F.array_contains(names, F.lit(IMPLICIT_TIMESTAMP)),
              F.lit("implicit_timestamp_clash"))
    )


def validate_declarations(decls: DataFrame) -> DataFrame:
    """``model_name``, ``valid``, ``error`` for every declaration."""
    return decls.select(
        "model_name",
        broken_rule(F.col("fields")).alias("error"),
    ).select("model_name", F.col("error").isNull().alias("valid"), "error")


def resolve_table_names(decls: DataFrame) -> DataFrame:
    """``model_name`` and the ``table_name`` it writes to."""
    return decls.select(
        "model_name",
        resolved_table_name(F.col("model_name"), F.col("table_name")).alias("table_name"),
    )


def load_models(decls: DataFrame, valid_only: bool = True) -> dict[str, TableModel]:
    """Models by record type name.  With ``valid_only`` (the default) models
    that break a rule are left out, as judged by ``broken_rule``."""
    rows = decls
    if valid_only:
        rows = rows.where(broken_rule(F.col("fields")).isNull())
    out = {}
    for r in rows.collect():
        d = r.asDict(recursive=True)
        out[d["model_name"]] = model_from_declaration(d)
    return out


def model_named(decls: DataFrame, name: str) -> TableModel:
    """One valid model by record type name."""
    models = load_models(decls.where(F.col("model_name") == name))
    if name not in models:
        raise KeyError(f"no valid model named {name}")
    return models[name]


def models_for_tables(decls: DataFrame, tables: Optional[list[str]] = None) -> dict[str, TableModel]:
    """Valid models keyed by the table they write to."""
    models = load_models(decls)
    by_table = {m.table_name: m for m in models.values()}
    if tables is not None:
        by_table = {t: by_table[t] for t in tables if t in by_table}
    return by_table


def all_table_names(decls: DataFrame) -> DataFrame:
    """Tables of every declaration, valid or not."""
    return resolve_table_names(decls).select("table_name").distinct()
