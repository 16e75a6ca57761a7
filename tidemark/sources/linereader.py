"""Read line-protocol text: frame records, parse, check, type, infer.

Framing splits text at line feeds that are not escaped; a backslash
escapes exactly the next character, so an escaped LF stays inside its
record.  A CR right before the terminating LF is dropped, a last record
without LF still counts, and empty records are skipped.

Parsing follows the grammar::

    table[,key=value...][ key=value[,key=value...]][ epoch-ns]

A backslash makes the next character literal in names, symbols and bare
values; a quoted value ends at the first unescaped quote.  All of it runs
as JVM regular expressions and higher-order array functions.  The
patterns use possessive quantifiers only, so matching is linear and does
not recurse per character, which keeps very long values (tens of
thousands of characters) off the JVM stack limit.

Each parsed record carries ``reason``: NULL for a good record, else a
short text saying why it is malformed or does not fit its table's model.
Bad records are routed to a quarantine, never failing the job.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codecs, values
from tidemark.model import IMPLICIT_TIMESTAMP, PARTITION_COLUMN, Leaf, TableModel
from tidemark.operators.conform import Now, now_column, partition_value

# One record: text up to an unescaped LF (a CR right before it is dropped).
FRAME = r"(?s)((?:[^\\\n\r]++|\\.|\\\z|\r(?!\n))++)(?:\r?\n|\z)"
# Table name plus symbols: everything before the first unescaped space.
HEAD = r"(?s)^((?:[^\\ ]++|\\.)*+)"
# A space-separated part after the head; quotes may hold spaces.
PART = r'(?s) ((?:[^\\ "]++|\\.|"(?:[^"\\]++|\\.)*+")++)'
# The table name: the head up to its first unescaped comma.
TABLE = r"(?s)^((?:[^\\,]++|\\.)*+)"
# One symbol item after its comma: key, '=' (empty when missing), value.
SYMBOL_KV = r"(?s),((?:[^\\=,]++|\\.)*+)(=?)((?:[^\\,]++|\\.)*+)"
# One field item: key, '=' (empty when missing), value; a quoted value may
# hold commas.
FIELD_KV = r'(?s)(?:^|,)((?:[^\\=,"]++|\\.)*+)(=?)((?:[^\\,"]++|\\.|"(?:[^"\\]++|\\.)*+")*+)'
# Text whose last quoted value never closes.
UNCLOSED = r'(?s)^(?:[^\\"]++|\\.|"(?:[^"\\]++|\\.)*+")*+"(?:[^"\\]++|\\.)*+\\?\z'

# Value forms.  They end in \z: $ would also match before a last line break.
QUOTED = r'(?s)^"(?:[^"\\]++|\\.)*+"\z'
BARE = r"(?s)^(?:[^\\\"]++|\\.)*+\z"
INTEGER = r"^-?[0-9]+\z"
INTEGER_I = r"^-?[0-9]+i\z"
INTEGER_T = r"^-?[0-9]+t\z"
DECIMAL = r"^(?:[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|\+Inf|-Inf)\z"
BOOLEAN = r"^(?:t|true|f|false)\z"

MAX_MILLIS = (2 ** 63 - 1) // 1000

# Integer ranges of the integer kinds.
INT_RANGES = {
    "byte": (-(2 ** 7), 2 ** 7 - 1),
    "short": (-(2 ** 15), 2 ** 15 - 1),
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "long": (-(2 ** 63), 2 ** 63 - 1),
}

RECORD_COLUMNS = ["table_name", "sym_keys", "sym_raw", "fld_keys", "fld_raw", "trailer",
                  "structural_reason", "bad_values", "reason"]


# -- framing -------------------------------------------------------------------

def frame(text: Column) -> Column:
    """The records of a text, in order, as an array of strings."""
    return F.regexp_extract_all(text, F.lit(FRAME), 1)


def frame_records(df: DataFrame, text_col: str = "body", keep: Sequence[str] = ("message_id",)) -> DataFrame:
    """One row per record: the kept columns, ``seq`` (1, 2, ... in text
    order) and ``record``."""
    return df.select(
        *keep, F.posexplode(frame(F.col(text_col))).alias("pos", "record")
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("seq"), "record")


def record_table_name(record: Column) -> Column:
    """A record's table name: text up to the first unescaped comma or
    space, escapes removed.  An empty name stays ''."""
    return values.unescape(F.regexp_extract(record, r"(?s)^((?:[^\\, ]++|\\.)*+)", 1))


# -- parsing -------------------------------------------------------------------

def _inner(raw: Column) -> Column:
    """The text of a quoted value, escapes removed."""
    return values.unescape(F.substring(raw, F.lit(2), F.length(raw) - 2))


def generic_form_ok(raw: Column) -> Column:
    """Field value forms of tables without a model: quoted string,
    integer with ``i`` or ``t``, boolean word, decimal number, NaN, ±Inf."""
    int_ok = (F.regexp_replace(raw, r"[it]\z", "")).try_cast("bigint").isNotNull()
    return (
        raw.rlike(QUOTED)
        | ((raw.rlike(INTEGER_I) | raw.rlike(INTEGER_T)) & int_ok)
        | raw.rlike(BOOLEAN)
        | raw.rlike(DECIMAL)
    )


def generic_kind(raw: Column) -> Column:
    """The kind a bare line implies for a value of an unmodeled table."""
    return (
        F.when(raw.rlike(QUOTED), F.lit("string"))
        .when(raw.rlike(INTEGER_I), F.lit("long"))
        .when(raw.rlike(INTEGER_T), F.lit("timestamp"))
        .when(raw.rlike(BOOLEAN), F.lit("boolean"))
        .when(raw.rlike(DECIMAL), F.lit("double"))
    )


def _in_range(num: Column, kind: str) -> Column:
    lo, hi = INT_RANGES[kind]
    return num.isNotNull() & (num >= F.lit(lo)) & (num <= F.lit(hi))


def kind_form_ok(leaf: Leaf, raw: Column) -> Column:
    """Whether a raw field value has the line form of the leaf's kind."""
    kind = leaf.kind
    if kind in ("short", "int", "long"):
        num = (F.regexp_replace(raw, r"i\z", "")).try_cast("bigint")
        return raw.rlike(INTEGER_I) & _in_range(num, kind)
    if kind == "byte":
        return raw.rlike(INTEGER) & _in_range((raw).try_cast("bigint"), kind)
    if kind in ("float", "double"):
        return raw.rlike(DECIMAL)
    if kind == "boolean":
        return raw.rlike(BOOLEAN)
    if kind == "char":
        text = values.unescape(raw)
        return raw.rlike(BARE) & (F.length(text) == 1) & values.char_is_valid(text)
    if kind == "symbol":
        return F.lit(True)
    if kind in ("string", "uuid"):
        return raw.rlike(QUOTED)
    if kind == "date":
        ms = raw.try_cast("bigint")  # stored as microseconds, which must fit too
        return raw.rlike(INTEGER) & ms.isNotNull() & ms.between(-MAX_MILLIS, MAX_MILLIS)
    if kind == "timestamp":
        return raw.rlike(INTEGER_T) & (F.regexp_replace(raw, r"t\z", "")).try_cast("bigint").isNotNull()
    if kind == "binary":
        return raw.rlike(QUOTED) & F.coalesce(codecs.is_base64_text(_inner(raw)), F.lit(False))
    if kind == "json":
        text = _inner(raw)
        decoded = codecs.utf8_text(codecs.from_base64_text(text))
        return raw.rlike(QUOTED) & F.coalesce(codecs.is_json_object(decoded), F.lit(False))
    return F.lit(False)


def kind_value(leaf: Leaf, raw: Column) -> Column:
    """The typed value of a raw field value known to have the right form."""
    kind = leaf.kind
    if kind in ("short", "int", "long", "byte"):
        target = {"byte": "tinyint", "short": "smallint", "int": "int", "long": "bigint"}[kind]
        return (F.regexp_replace(raw, r"i\z", "")).try_cast(target)
    if kind in ("float", "double"):
        # A column inferred as double may also have received integers (``5i``).
        number = F.when(raw.rlike(INTEGER_I), F.regexp_replace(raw, r"i\z", "")).otherwise(raw)
        d = (
            F.when(raw == "+Inf", F.lit(float("inf")))
            .when(raw == "-Inf", F.lit(float("-inf")))
            .otherwise(number.try_cast("double"))
        )
        return d.cast("float") if kind == "float" else d
    if kind == "boolean":
        return raw.isin("t", "true")
    if kind in ("char", "symbol"):
        return values.unescape(raw)
    if kind in ("string", "uuid"):
        return _inner(raw)
    if kind == "date":
        return F.timestamp_millis((raw).try_cast("bigint"))
    if kind == "timestamp":
        return F.timestamp_micros((F.regexp_replace(raw, r"t\z", "")).try_cast("bigint"))
    if kind == "binary":
        return codecs.from_base64_text(_inner(raw))
    if kind == "json":
        return codecs.utf8_text(codecs.from_base64_text(_inner(raw)))
    raise ValueError(kind)


def _position_value(keys: Column, raws: Column, key: str) -> Column:
    pos = F.array_position(keys, F.lit(key))
    return F.when(pos > 0, F.element_at(raws, pos.cast("int")))


def field_raw(key: str) -> Column:
    """Raw text of field ``key`` of a parsed record, or null when absent."""
    return _position_value(F.col("fld_keys"), F.col("fld_raw"), key)


def symbol_raw(key: str) -> Column:
    """Raw text of symbol ``key`` of a parsed record, or null when absent."""
    return _position_value(F.col("sym_keys"), F.col("sym_raw"), key)


def _unescaped_keys(raw_keys: Column) -> Column:
    """Keys with escapes removed; the per-key work runs only for the rare
    records whose keys hold a backslash."""
    return F.when(F.array_join(raw_keys, "").contains("\\"),
                  F.transform(raw_keys, values.unescape)).otherwise(raw_keys)


def _string_array(cols: list[str]) -> Column:
    return F.array(*[F.lit(c) for c in cols]) if cols else F.array().cast("array<string>")


def _value_column(column: str) -> str:
    return f"_v_{column}"


def _model_bad_values(m: TableModel) -> Column:
    """Field keys of the model whose values lack their kind's form.  Each
    column is checked by its own expression on its staged raw value (no
    per-item lambda), so the checks stay in generated code."""
    checks = []
    for lf in m.value_fields():
        raw = F.col(_value_column(lf.key))
        checks.append(F.when(raw.isNotNull() & ~F.coalesce(kind_form_ok(lf, raw), F.lit(False)), F.lit(lf.key)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def _generic_bad_values() -> Column:
    pairs = F.arrays_zip(F.col("fld_keys"), F.col("fld_raw"))
    return F.transform(F.filter(pairs, lambda x: ~generic_form_ok(x["fld_raw"])), lambda x: x["fld_keys"])


def parse_records(
    records: DataFrame,
    models: Sequence[TableModel] = (),
    record_col: str = "record",
) -> DataFrame:
    """Parse each record and judge it.

    Adds ``table_name``; ``sym_keys`` and ``sym_raw``, ``fld_keys`` and
    ``fld_raw`` (keys with escapes removed, values as written);
    ``trailer``; ``structural_reason`` (NULL when the record is well formed
    and its keys fit); ``bad_values`` (keys whose values lack the form
    their kind needs) and ``reason`` (NULL for a good record).  Records of
    a table in ``models`` are checked against that model; other tables get
    the generic value forms.
    """
    rec = F.col(record_col)
    df = records.withColumn("_head", F.regexp_extract(rec, HEAD, 1))
    df = df.withColumn("_rest", F.substr(rec, F.length("_head") + 1))
    df = df.withColumn("_parts", F.regexp_extract_all(F.col("_rest"), F.lit(PART), 1))
    df = df.withColumn("_table_raw", F.regexp_extract(F.col("_head"), TABLE, 1))
    df = df.withColumn("_sym_text", F.substr(F.col("_head"), F.length("_table_raw") + 1))
    n_parts = F.size("_parts")
    first_is_trailer = (n_parts == 1) & F.col("_parts")[0].rlike(INTEGER)
    df = df.withColumn(
        "_field_text",
        F.when((n_parts == 2) | ((n_parts == 1) & ~first_is_trailer), F.col("_parts")[0]),
    ).withColumn(
        "trailer",
        F.when(n_parts == 2, F.col("_parts")[1]).when(first_is_trailer, F.col("_parts")[0]),
    )
    sym = F.col("_sym_text")
    fld = F.col("_field_text")
    none = F.array().cast("array<string>")

    def fields_group(i: int) -> Column:
        return F.when(fld.isNotNull(), F.regexp_extract_all(fld, F.lit(FIELD_KV), i)).otherwise(none)

    df = df.select(
        "*",
        values.unescape(F.col("_table_raw")).alias("table_name"),
        _unescaped_keys(F.regexp_extract_all(sym, F.lit(SYMBOL_KV), 1)).alias("sym_keys"),
        F.regexp_extract_all(sym, F.lit(SYMBOL_KV), 2).alias("_sym_eq"),
        F.regexp_extract_all(sym, F.lit(SYMBOL_KV), 3).alias("sym_raw"),
        _unescaped_keys(fields_group(1)).alias("fld_keys"),
        fields_group(2).alias("_fld_eq"),
        fields_group(3).alias("fld_raw"),
    )

    # Each match of PART is a space plus a part, so the parts cover the
    # rest of the record exactly when their joined length accounts for it.
    whole = (n_parts <= 2) & (F.length("_rest") == F.when(
        n_parts > 0, F.length(F.array_join("_parts", " ")) + 1).otherwise(0))
    # Quotes only delimit values after the head; symbol values may hold them.
    unclosed = F.col("_rest").rlike(UNCLOSED)
    trailer_ok = F.col("trailer").isNull() | (
        F.col("trailer").rlike(INTEGER) & F.col("trailer").try_cast("bigint").isNotNull())
    keys = F.concat(F.col("sym_keys"), F.col("fld_keys"))

    structural = (
        F.when(~whole & unclosed, F.lit("unclosed quote"))
        .when(~whole, F.lit("malformed record"))
        .when(F.col("table_name") == "", F.lit("empty table name"))
        .when(F.array_contains("_sym_eq", "") | F.array_contains("_fld_eq", ""),
              F.lit("symbol or field without '='"))
        .when(F.array_contains(keys, ""), F.lit("symbol or field without a key"))
        .when(F.size(F.array_distinct(keys)) != F.size(keys), F.lit("repeated key"))
        .when(~trailer_ok, F.lit("trailer is not an integer"))
    )
    for m in models:
        is_m = F.col("table_name") == F.lit(m.table_name)
        bad_sym = F.array_except(F.col("sym_keys"), _string_array([lf.key for lf in m.symbols()]))
        bad_fld = F.array_except(F.col("fld_keys"), _string_array([lf.key for lf in m.value_fields()]))
        structural = structural.when(
            is_m & (F.size(bad_sym) > 0),
            F.concat(F.lit("not a symbol of the model: "), F.array_join(bad_sym, ",")),
        ).when(
            is_m & (F.size(bad_fld) > 0),
            F.concat(F.lit("not a field of the model: "), F.array_join(bad_fld, ",")),
        )
    # Raw values of every modeled field, each looked up once.
    modeled = sorted({lf.key for m in models for lf in m.value_fields()})
    df = df.select("*", structural.alias("structural_reason"),
                   *[field_raw(c).alias(_value_column(c)) for c in modeled])

    bad_values = _generic_bad_values()
    for m in models:
        bad_values = F.when(F.col("table_name") == F.lit(m.table_name), _model_bad_values(m)).otherwise(bad_values)
    df = df.select("*", F.when(F.col("structural_reason").isNull(), bad_values)
                   .otherwise(F.array().cast("array<string>")).alias("bad_values"))
    df = df.select(
        "*",
        F.coalesce(
            F.col("structural_reason"),
            F.when(F.size("bad_values") > 0,
                   F.concat(F.lit("bad value for "), F.array_join("bad_values", ","))),
        ).alias("reason"),
    )
    return df.drop("_head", "_rest", "_parts", "_table_raw", "_sym_text", "_field_text", "_sym_eq", "_fld_eq",
                   *[_value_column(c) for c in modeled])


def values_judged(parsed: DataFrame) -> DataFrame:
    """Parsed records whose structure is fine, with the value checks of
    their table: what the value-level jobs start from."""
    return parsed.where(F.col("structural_reason").isNull())


def good(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def bad(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def typed_rows(parsed: DataFrame, model: TableModel, now: Now = None, keep: Sequence[str] = ()) -> DataFrame:
    """Good records of the model's table as rows of its stored columns.

    Absent keys are NULL; present values are kept as written, zeros too.
    The event time is the trailer floored to microseconds, else ``now``.
    """
    rows = good(parsed).where(F.col("table_name") == F.lit(model.table_name))
    cols: list[Column] = [F.col(k) for k in keep]
    trailer_ts = codecs.timestamp_from_nanos(F.col("trailer").try_cast("bigint"))
    event_time = F.coalesce(trailer_ts, now_column(now))
    for lf in model.leaves():
        if lf.field.designated:
            cols.append(event_time.alias(lf.column))
            continue
        raw = symbol_raw(lf.key) if lf.kind == "symbol" else field_raw(lf.key)
        if lf.field.key is not None and lf.kind != "symbol":  # an inferred column takes values of its own kind
            raw = F.when(generic_kind(raw).isin(["long", "double"] if lf.kind == "double" else [lf.kind]), raw)
        cols.append(kind_value(lf, raw).alias(lf.column))
    if model.designated is None:
        cols.append(event_time.alias(IMPLICIT_TIMESTAMP))
    out = rows.select(*cols)
    if model.partition_pattern:
        out = out.withColumn(PARTITION_COLUMN, partition_value(F.col(model.time_column), model.partition_pattern))
    return out


def item_kinds(parsed: DataFrame, exclude_tables: Sequence[str] = ()) -> DataFrame:
    """``(table_name, column_name, kind)`` for every symbol and field of the
    good records of tables not in ``exclude_tables``."""
    rows = good(parsed)
    if exclude_tables:
        rows = rows.where(~F.col("table_name").isin(list(exclude_tables)))
    syms = rows.select("table_name", F.explode(F.col("sym_keys")).alias("column_name")).select(
        "table_name", "column_name", F.lit("symbol").alias("kind"))
    flds = rows.select("table_name", F.explode(F.arrays_zip("fld_keys", "fld_raw")).alias("x")).select(
        "table_name", F.col("x.fld_keys").alias("column_name"), generic_kind(F.col("x.fld_raw")).alias("kind"))
    return syms.unionByName(flds)


def infer_schemas(parsed: DataFrame, exclude_tables: Sequence[str] = ()) -> DataFrame:
    """The column kinds implied by good records of unmodeled tables.

    A column seen as both ``long`` and ``double`` is ``double``; any other
    conflict fails the job.  Every table also gets ``timestamp``.
    Aggregation is partial on each executor, so only one row per
    ``(table, column, kind)`` and task crosses the shuffle.
    """
    kinds = item_kinds(parsed, exclude_tables)
    tables = kinds.select("table_name").distinct()
    implicit = tables.select("table_name", F.lit(IMPLICIT_TIMESTAMP).alias("column_name"),
                             F.lit("timestamp").alias("kind"))
    grouped = kinds.unionByName(implicit).groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"))
    resolved = (
        F.when(F.size("kinds") == 1, F.col("kinds")[0])
        .when(F.col("kinds") == F.array(F.lit("double"), F.lit("long")), F.lit("double"))
        .otherwise(F.raise_error(F.concat(
            F.lit("conflicting kinds for "), F.col("table_name"), F.lit("."), F.col("column_name"),
            F.lit(": "), F.array_join("kinds", ","))).cast("string"))
    )
    return grouped.select("table_name", "column_name", resolved.alias("kind"))


def from_lines(df: DataFrame, model: TableModel, now: Now = None, text_col: str = "body",
               keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the model's table from a DataFrame of line text (one
    or more records per row).  Bad records are left out; use
    ``parse_records`` and ``bad`` to keep them."""
    recs = frame_records(df, text_col, keep=tuple(keep))
    return typed_rows(parse_records(recs, [model]), model, now, keep=tuple(keep) + ("seq",))
