"""Column expressions for values: zero tests, escaping and validity.

All of these are built-in Spark expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The zero time of the record model: 0001-01-01 00:00:00 UTC, not the epoch.
ZERO_TIME = _dt.datetime(1, 1, 1, tzinfo=_dt.timezone.utc)

# Characters a string value escapes with a backslash: LF, CR, backslash, quote.
STRING_ESCAPES = r'([\n\r\\"])'
# Characters a symbol value escapes: LF, CR, backslash, space, comma, equals.
SYMBOL_ESCAPES = r"([\n\r\\ ,=])"
# Characters a one-character (char) value may not hold, since a bare value
# cannot carry them: space, comma, double quote, backslash, LF and CR.
CHAR_FORBIDDEN = (" ", ",", '"', "\\", "\n", "\r")


def zero_time() -> Column:
    """The zero time as a timestamp literal (independent of the session zone)."""
    return F.timestamp_micros(F.lit(-62135596800000000))


def is_zero(c: Column, dtype: T.DataType) -> Column:
    """True when ``c`` holds the zero value of its type.

    Zero is ``false``, numeric 0 (also -0.0), the empty string and the zero
    time.  NaN, empty bytes, empty arrays and maps are not zero.  A struct
    is zero when every member is zero or null.  Null is not zero; callers
    treat null as absent anyway.
    """
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c == 0
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c == 0
    if isinstance(dtype, T.StringType):
        return c == ""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c == zero_time().cast(dtype)
    if isinstance(dtype, T.DateType):
        return c == F.lit(_dt.date(1, 1, 1))
    if isinstance(dtype, T.StructType):
        parts = [
            c.getField(f.name).isNull() | F.coalesce(is_zero(c.getField(f.name), f.dataType), F.lit(False))
            for f in dtype.fields
        ]
        out = F.lit(True)
        for p in parts:
            out = out & p
        return out
    if isinstance(dtype, T.ArrayType):
        # A struct member that is an empty list counts as empty.
        return F.size(c) == 0
    return F.lit(False)


def json_is_zero(c: Column, dtype: T.DataType) -> Column:
    """Zero test for a value stored as JSON: a struct whose members are all
    null, empty or zero; otherwise the zero of the value's own type."""
    if isinstance(dtype, T.ArrayType) or isinstance(dtype, T.MapType):
        return F.lit(False)
    return is_zero(c, dtype)


def escape_string(c: Column) -> Column:
    """Backslash before LF, CR, backslash and double quote."""
    return F.regexp_replace(c, STRING_ESCAPES, r"\\$1")


def escape_symbol(c: Column) -> Column:
    """Backslash before LF, CR, backslash, space, comma and equals."""
    return F.regexp_replace(c, SYMBOL_ESCAPES, r"\\$1")


def unescape(c: Column) -> Column:
    """Drop each escaping backslash, keeping the character it escapes."""
    return F.regexp_replace(c, r"(?s)\\(.)", "$1")


def char_is_valid(c: Column) -> Column:
    """A char value is null, empty, or one code point that is not a delimiter."""
    forbidden = F.array(*[F.lit(x) for x in CHAR_FORBIDDEN])
    return c.isNull() | (c == "") | ((F.length(c) == 1) & ~F.array_contains(forbidden, c))
