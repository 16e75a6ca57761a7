"""Table models: the declared shape of a time-series table.

A ``TableModel`` names a table, lists its fields in declaration order and
says which one is the designated event time and how the table is split
into time partitions.  Everything else in the package derives from it:
the stored schema, the conforming expressions, the line layout and the
read-back shape.

Fields form a tree: an ``embedded`` field holds child fields that are
stored flat, each named by the innermost embedded prefix plus its column
name.  ``ignored`` fields are read from nowhere and stored nowhere.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field, replace
from typing import Callable, Iterable, Optional

from pyspark.sql import Column
from pyspark.sql import types as T

# Kinds a field may store, in the order the line format documents them.
STORED_KINDS = (
    "boolean", "byte", "short", "int", "long", "float", "double", "char",
    "symbol", "string", "uuid", "date", "timestamp", "binary", "json",
)
# Kinds that shape a model without storing a value themselves.
STRUCTURAL_KINDS = ("embedded", "ignored")
# Kinds that exist in the wire vocabulary but are refused.
UNSUPPORTED_KINDS = ("long256", "geohash", "encoded")

SUPPORTED_KINDS = STORED_KINDS + STRUCTURAL_KINDS

# Spark type each stored kind is kept as.
SPARK_TYPES: dict[str, T.DataType] = {
    "boolean": T.BooleanType(),
    "byte": T.ByteType(),
    "short": T.ShortType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "char": T.StringType(),
    "symbol": T.StringType(),
    "string": T.StringType(),
    "uuid": T.StringType(),
    "json": T.StringType(),
    "date": T.TimestampType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}

# Source types (Spark simple strings) each kind accepts.  Conversion only
# widens; ``None`` means any type is accepted.
ACCEPTED_SOURCES: dict[str, Optional[frozenset]] = {
    "boolean": frozenset({"boolean"}),
    "byte": frozenset({"tinyint"}),
    "short": frozenset({"tinyint", "smallint"}),
    "int": frozenset({"tinyint", "smallint", "int"}),
    "long": frozenset({"tinyint", "smallint", "int", "bigint"}),
    "float": frozenset({"float"}),
    "double": frozenset({"float", "double"}),
    "char": frozenset({"string", "int"}),
    "symbol": frozenset({"string"}),
    "string": frozenset({"string"}),
    "uuid": frozenset({"string"}),
    "date": frozenset({"bigint", "timestamp", "timestamp_ntz"}),
    "timestamp": frozenset({"bigint", "timestamp", "timestamp_ntz"}),
    "binary": frozenset({"binary", "string"}),
    "json": None,
}

# Partition units and the UTC pattern that names a partition.
PARTITION_PATTERNS = {
    "YEAR": "yyyy",
    "MONTH": "yyyy-MM",
    "DAY": "yyyy-MM-dd",
    "HOUR": "yyyy-MM-dd-HH",
}

IMPLICIT_TIMESTAMP = "timestamp"
PARTITION_COLUMN = "ts_part"

# Rule codes, in the order a model is checked; the first that applies is
# the one reported.
RULES = (
    "untagged_field",
    "embedded_without_prefix",
    "unsupported_kind",
    "designated_not_timestamp",
    "index_not_symbol",
    "two_designated",
    "duplicate_column",
    "implicit_timestamp_clash",
)

_SAFE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class ModelError(ValueError):
    """A model breaks a modeling rule, or data does not fit a model."""

    def __init__(self, rule: str, detail: str = ""):
        super().__init__(f"{rule}: {detail}" if detail else rule)
        self.rule = rule


def table_name_for(record_name: str) -> str:
    """Table name derived from a record type name: snake case plus ``s``.

    ``User`` gives ``users``, ``HTTPRequest`` gives ``http_requests`` and
    ``Status`` gives ``statuss``; there is no other plural rule.
    """
    s = re.sub(r"(.)([A-Z][a-z]+)", r"\1_\2", record_name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower() + "s"


@dataclass(frozen=True)
class Field:
    """One declared field.

    ``source`` is the input column (or struct member) the value comes
    from, ``column`` the stored name.  ``fields`` holds the children of an
    ``embedded`` field.  ``json_schema`` is the Spark type a ``json`` value
    is parsed into on read.  ``decoder`` optionally converts the stored
    column on read; it maps a ``Column`` to a ``Column``.  ``key`` is the
    value's name in lines where that differs from the column's.
    """

    source: str
    column: Optional[str]
    kind: Optional[str]
    designated: bool = False
    keep_zero: bool = False
    index: bool = False
    prefix: Optional[str] = None
    fields: tuple["Field", ...] = ()
    json_schema: Optional[T.DataType] = None
    decoder: Optional[Callable[[Column], Column]] = field(default=None, compare=False)
    key: Optional[str] = None

    @property
    def stored(self) -> bool:
        return self.kind not in STRUCTURAL_KINDS and self.kind is not None


@dataclass(frozen=True)
class Leaf:
    """A stored column of a model, with the path of its source value."""

    path: tuple[str, ...]
    column: str
    field: Field

    @property
    def kind(self) -> str:
        return self.field.kind

    @property
    def key(self) -> str:
        """The value's name in lines."""
        return self.column if self.field.key is None else self.field.key

    @property
    def source(self) -> str:
        return ".".join(self.path)


@dataclass(frozen=True)
class TableModel:
    """A record type bound to a time-series table.

    ``partition_by`` is ``NONE``, ``YEAR``, ``MONTH``, ``DAY``, ``HOUR`` or
    ``None``.  ``max_uncommitted_rows`` and ``commit_lag`` are the
    deprecated commit settings; they are carried into the table's write
    settings (see ``tidemark.streaming.commit_policy``).
    """

    name: str
    fields: tuple[Field, ...]
    table: Optional[str] = None
    partition_by: Optional[str] = None
    max_uncommitted_rows: Optional[int] = None
    commit_lag: Optional[str] = None

    # -- naming ------------------------------------------------------------
    @property
    def table_name(self) -> str:
        return self.table if self.table else table_name_for(self.name)

    def with_table(self, table: Optional[str]) -> "TableModel":
        """The same model writing to another table (empty means no change)."""
        return replace(self, table=table) if table else self

    # -- structure ---------------------------------------------------------
    def leaves(self) -> list[Leaf]:
        """Stored columns in declaration order, embedded leaves in place."""
        out: list[Leaf] = []

        def walk(fields: Iterable[Field], path: tuple[str, ...], prefix: Optional[str]):
            for f in fields:
                if f.kind == "embedded":
                    walk(f.fields, path + (f.source,), f.prefix)
                elif f.stored:
                    name = (prefix or "") + f.column if prefix is not None else f.column
                    out.append(Leaf(path + (f.source,), name, f))

        walk(self.fields, (), None)
        return out

    def leaf(self, column: str) -> Leaf:
        for lf in self.leaves():
            if lf.column == column:
                return lf
        raise KeyError(column)

    @property
    def designated(self) -> Optional[Leaf]:
        marked = [lf for lf in self.leaves() if lf.field.designated]
        return marked[0] if marked else None

    @property
    def time_column(self) -> str:
        """The column holding each row's event time."""
        d = self.designated
        return d.column if d else IMPLICIT_TIMESTAMP

    @property
    def partition_pattern(self) -> Optional[str]:
        return PARTITION_PATTERNS.get((self.partition_by or "NONE").upper())

    def symbols(self) -> list[Leaf]:
        return [lf for lf in self.leaves() if lf.kind == "symbol"]

    def indexed(self) -> list[Leaf]:
        return [lf for lf in self.leaves() if lf.field.index]

    def value_fields(self) -> list[Leaf]:
        """Leaves written in a line's field section (not symbols, not the time)."""
        return [lf for lf in self.leaves() if lf.kind != "symbol" and not lf.field.designated]

    def stored_columns(self) -> list[tuple[str, T.DataType]]:
        """Every stored column with its Spark type, partition column last."""
        cols = [(lf.column, SPARK_TYPES[lf.kind]) for lf in self.leaves()]
        if self.designated is None:
            cols.append((IMPLICIT_TIMESTAMP, T.TimestampType()))
        if self.partition_pattern:
            cols.append((PARTITION_COLUMN, T.StringType()))
        return cols

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.stored_columns()])

    # -- rules -------------------------------------------------------------
    def broken_rule(self) -> Optional[str]:
        """The first modeling rule this model breaks, or ``None``."""
        flat: list[Field] = []

        def walk(fields):
            for f in fields:
                flat.append(f)
                walk(f.fields)

        walk(self.fields)
        if any(f.kind is None for f in flat):
            return "untagged_field"
        if any(f.kind == "embedded" and not f.prefix for f in flat):
            return "embedded_without_prefix"
        if any(f.kind not in SUPPORTED_KINDS for f in flat):
            return "unsupported_kind"
        if any(f.designated and f.kind != "timestamp" for f in flat):
            return "designated_not_timestamp"
        if any(f.index and f.kind != "symbol" for f in flat):
            return "index_not_symbol"
        if sum(1 for f in flat if f.designated) > 1:
            return "two_designated"
        names = [lf.column for lf in self.leaves()]
        if len(set(names)) != len(names):
            return "duplicate_column"
        if not any(f.designated for f in flat) and IMPLICIT_TIMESTAMP in names:
            return "implicit_timestamp_clash"
        return None

    def validate(self) -> "TableModel":
        """Raise ``ModelError`` when a rule is broken; return the model."""
        rule = self.broken_rule()
        if rule:
            raise ModelError(rule, f"model {self.name}")
        unit = (self.partition_by or "NONE").upper()
        if unit != "NONE" and unit not in PARTITION_PATTERNS:
            raise ModelError("unknown_partition_unit", unit)
        for lf in self.leaves():
            if not _SAFE_NAME.match(lf.column):
                raise ModelError("unsafe_name", lf.column)
        return self

    # -- persistence -------------------------------------------------------
    def to_json(self) -> str:
        """The model as JSON text, kept in the table's properties."""

        def enc(f: Field) -> dict:
            d = {
                "source": f.source, "column": f.column, "kind": f.kind,
                "designated": f.designated, "keep_zero": f.keep_zero,
                "index": f.index, "prefix": f.prefix,
                "fields": [enc(c) for c in f.fields],
            }
            if f.json_schema is not None:
                d["json_schema"] = f.json_schema.json()
            if f.key is not None:
                d["key"] = f.key
            return d

        return json.dumps({
            "name": self.name, "table": self.table,
            "partition_by": self.partition_by,
            "max_uncommitted_rows": self.max_uncommitted_rows,
            "commit_lag": self.commit_lag,
            "fields": [enc(f) for f in self.fields],
        })

    @staticmethod
    def from_json(text: str) -> "TableModel":
        d = json.loads(text)

        def dec(x: dict) -> Field:
            js = T._parse_datatype_json_string(x["json_schema"]) if x.get("json_schema") else None
            return Field(
                x["source"], x["column"], x["kind"], x["designated"], x["keep_zero"],
                x["index"], x["prefix"], tuple(dec(c) for c in x["fields"]), js, key=x.get("key"),
            )

        return TableModel(
            d["name"], tuple(dec(f) for f in d["fields"]), d["table"], d["partition_by"],
            d["max_uncommitted_rows"], d["commit_lag"],
        )

    def with_json_schema(self, column: str, schema: T.DataType) -> "TableModel":
        """The same model with a read type for one ``json`` column."""

        def fix(fields):
            return tuple(
                replace(f, json_schema=schema) if f.stored and f.column == column and f.kind == "json"
                else replace(f, fields=fix(f.fields))
                for f in fields
            )

        return replace(self, fields=fix(self.fields))

    def with_decoders(self, decoders: dict[str, Callable[[Column], Column]]) -> "TableModel":
        """The same model with read-side decoders keyed by stored column."""
        prefixes = {lf.column: lf for lf in self.leaves()}
        unknown = set(decoders) - set(prefixes)
        if unknown:
            raise ModelError("unknown_column", ", ".join(sorted(unknown)))

        def fix(fields, prefix):
            out = []
            for f in fields:
                if f.kind == "embedded":
                    out.append(replace(f, fields=fix(f.fields, f.prefix)))
                elif f.stored:
                    name = (prefix or "") + f.column
                    out.append(replace(f, decoder=decoders.get(name, f.decoder)))
                else:
                    out.append(f)
            return tuple(out)

        return replace(self, fields=fix(self.fields, None))


def model_from_declaration(row: dict) -> TableModel:
    """Build a model from a declaration row.

    The row has ``model_name``, ``table_name``, ``fields`` (a flat list in
    declaration order where ``parent`` names a leaf's embedded field),
    ``partition_by``, ``max_uncommitted_rows`` and ``commit_lag``.  The
    model is returned as declared, even when it breaks a rule; call
    ``validate`` to enforce the rules.
    """
    flat = [dict(f) for f in row["fields"]]

    def children(parent: Optional[str]) -> tuple[Field, ...]:
        out = []
        for f in flat:
            if f.get("parent") == parent:
                kids = children(f["source"]) if f.get("kind") == "embedded" else ()
                out.append(Field(
                    source=f["source"], column=f.get("column"), kind=f.get("kind"),
                    designated=bool(f.get("designated")), keep_zero=bool(f.get("keep_zero")),
                    index=bool(f.get("indexed")), prefix=f.get("prefix"), fields=kids,
                ))
        return tuple(out)

    return TableModel(
        name=row["model_name"],
        fields=children(None),
        table=row.get("table_name") or None,
        partition_by=row.get("partition_by"),
        max_uncommitted_rows=row.get("max_uncommitted_rows"),
        commit_lag=row.get("commit_lag"),
    )


def merged_model(name: str, models: list[TableModel]) -> TableModel:
    """One model holding the columns of several, for a table that receives
    records of more than one model.  The first model's fields come first
    and decide the time column and partitioning; later models add the fields,
    and members of embedded records, whose columns are new.  A column declared
    with two kinds is an error."""
    kinds = {lf.column: lf.kind for lf in models[0].leaves()}

    def merged(fields: tuple[Field, ...], more: tuple[Field, ...], prefix: str) -> tuple[Field, ...]:
        out = list(fields)
        for f in more:
            if f.kind == "embedded":
                at = next((i for i, x in enumerate(out) if x.kind == "embedded" and (x.source, x.prefix) == (f.source, f.prefix)), None)
                inner = merged(out[at].fields if at is not None else (), f.fields, f.prefix)
                if at is not None:
                    out[at] = replace(out[at], fields=inner)
                elif inner:
                    out.append(replace(f, fields=inner))
            elif f.stored:
                column = prefix + f.column
                if kinds.setdefault(column, f.kind) != f.kind:
                    raise ModelError("kind_conflict", column)
                if column not in known:
                    known.add(column)
                    out.append(replace(f, designated=False))
        return tuple(out)

    known = set(kinds)
    fields = models[0].fields
    for m in models[1:]:
        fields = merged(fields, m.fields, "")
    return replace(models[0], name=name, table=name, fields=fields)
