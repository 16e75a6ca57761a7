"""Column conversions for binary, JSON and time values.

Binary and JSON values travel in lines as padded base64 text; on the table
they are stored as bytes and as JSON text.  Time values travel as epoch
integers: milliseconds for ``date``, microseconds for ``timestamp`` and
nanoseconds for a line's trailer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard padded base64: groups of four from A-Z a-z 0-9 + /, with '='
# only as final padding.  Length is checked separately (multiple of four).
_B64_BODY = r"^[A-Za-z0-9+/]*+={0,2}+\z"

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_base64_text(b: Column) -> Column:
    """Padded standard base64 without line breaks (Spark's ``base64`` wraps
    its output every 76 characters)."""
    return F.replace(F.base64(b), F.lit("\r\n"), F.lit(""))


def is_base64_text(s: Column) -> Column:
    """True when ``s`` is standard padded base64; null stays null."""
    return (F.length(s) % 4 == 0) & s.rlike(_B64_BODY)


def from_base64_text(s: Column) -> Column:
    """Decode padded base64; null when the text is not valid base64."""
    return F.when(is_base64_text(s), F.unbase64(s))


def to_json_text(c: Column, dtype: T.DataType) -> Column:
    """JSON text of any value; struct members that are null are written as
    null rather than dropped."""
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c, _JSON_OPTIONS)
    if isinstance(dtype, T.BinaryType):
        return F.to_json(to_base64_text(c).cast("variant"))
    return F.to_json(c.cast("variant"))


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def is_json_object(s: Column) -> Column:
    """True when the whole of ``s`` is one JSON object (null when ``s`` is null).

    The parser stops at the end of a value, so the text is read once as the
    only element of an array and once as the only member of an object: nothing
    but blanks can follow a value in both.  Repeated keys and any length pass."""
    element = F.json_array_length(F.concat(F.lit("["), s, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), s, F.lit("}")))) == 1
    return s.rlike(r"^[ \t\r\n]*+\{") & F.when(s.isNotNull(), F.coalesce(element & member, F.lit(False)))


def parse_json(s: Column, schema: T.DataType, strict: bool = True) -> Column:
    """Parse JSON text into a typed value.  ``strict`` fails on bad text."""
    return F.from_json(s, schema, {"mode": "FAILFAST"} if strict else {})


def timestamp_from(c: Column, dtype: T.DataType, unit: str) -> Column:
    """A timestamp from an instant or an epoch integer in ``unit`` (ms, us)."""
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return c.cast("timestamp")
    if unit == "ms":
        return F.timestamp_millis(c)
    return F.timestamp_micros(c)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch, rounded toward negative infinity."""
    return F.unix_millis(ts)


def epoch_us(ts: Column) -> Column:
    return F.unix_micros(ts)


def epoch_ns(ts: Column) -> Column:
    """Nanoseconds since the epoch; null outside the signed 64-bit range."""
    return F.try_multiply(F.unix_micros(ts), F.lit(1000))


def micros_from_nanos(n: Column) -> Column:
    """Floor epoch nanoseconds to microseconds (toward negative infinity),
    with exact decimal arithmetic."""
    return F.floor(n.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")


def timestamp_from_nanos(n: Column) -> Column:
    return F.timestamp_micros(micros_from_nanos(n))


def json_integer_member(s: Column, name: str) -> Column:
    """Member ``name`` of a JSON object text as a bigint; NULL when the text
    is not an object, the member is absent or null, or it is not an
    integer that fits 64 bits."""
    member = F.try_variant_get(F.try_parse_json(s), f"$.{name}", "variant")
    shape = F.schema_of_variant(member)
    integral = shape.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | shape.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(is_json_object(s) & integral, F.try_variant_get(member, "$", "bigint"))
