"""A slow, plain-Python reading of line-protocol text, for tests only.

It walks each record character by character (no regular expressions) so
that it checks the Spark parser's patterns independently.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re

MAX_LONG = 2 ** 63 - 1
MIN_LONG = -(2 ** 63)
DECIMAL = re.compile(r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|\+Inf|-Inf")
CHAR_FORBIDDEN = {" ", ",", '"', "\\", "\n", "\r"}
INT_RANGES = {"byte": (-128, 127), "short": (-32768, 32767), "int": (-(2 ** 31), 2 ** 31 - 1),
              "long": (MIN_LONG, MAX_LONG)}


def frame(body: str) -> list[str]:
    """Records of a text, split at unescaped LF."""
    out, cur, i, n = [], [], 0, len(body)
    last_plain_cr = False
    while i < n:
        c = body[i]
        if c == "\\":
            cur.append(body[i:i + 2])
            i += 2
            last_plain_cr = False
            continue
        if c == "\n":
            rec = "".join(cur)
            if last_plain_cr:
                rec = rec[:-1]
            if rec:
                out.append(rec)
            cur, last_plain_cr = [], False
        else:
            cur.append(c)
            last_plain_cr = c == "\r"
        i += 1
    rec = "".join(cur)
    if rec:
        out.append(rec)
    return out


def unescape(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        if s[i] == "\\" and i + 1 < len(s):
            out.append(s[i + 1])
            i += 2
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def _split(s: str, sep: str, quotes: bool) -> list[str] | None:
    """Split at unescaped ``sep`` outside quotes; None if a quote is open
    or a lone backslash ends the text."""
    parts, cur, i, inq = [], [], 0, False
    while i < len(s):
        c = s[i]
        if c == "\\":
            if i + 1 >= len(s):
                return None
            cur.append(s[i:i + 2])
            i += 2
            continue
        if quotes and c == '"':
            inq = not inq
        if c == sep and not inq:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    if inq:
        return None
    parts.append("".join(cur))
    return parts


def _key_value(item: str):
    """(key, raw value) split at the first unescaped '=', or None."""
    i = 0
    while i < len(item):
        if item[i] == "\\":
            i += 2
            continue
        if item[i] == "=":
            return unescape(item[:i]), item[i + 1:]
        i += 1
    return None


def _int(s: str):
    if re.fullmatch(r"-?[0-9]+", s):
        v = int(s)
        if MIN_LONG <= v <= MAX_LONG:
            return v
    return None


def _quoted(raw: str) -> bool:
    if len(raw) < 2 or raw[0] != '"' or raw[-1] != '"':
        return False
    body, i = raw[1:-1], 0
    while i < len(body):
        if body[i] == "\\":
            if i + 1 >= len(body):
                return False
            i += 2
            continue
        if body[i] == '"':
            return False
        i += 1
    return True


def _b64(text: str):
    if len(text) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", text):
        return None
    try:
        return base64.b64decode(text, validate=True)
    except binascii.Error:
        return None


def parse(record: str):
    """(table, symbols, fields, trailer) or a reason string."""
    # Head: up to the first unescaped space.
    i = 0
    while i < len(record) and record[i] != " ":
        if record[i] == "\\":
            if i + 1 >= len(record):
                return "malformed"
            i += 2
        else:
            i += 1
    head, rest = record[:i], record[i:]
    parts = []
    if rest:
        pieces = _split(rest[1:], " ", quotes=True)
        if pieces is None or any(p == "" for p in pieces) or len(pieces) > 2:
            return "malformed"
        parts = pieces
    fields_text, trailer = None, None
    if len(parts) == 2:
        fields_text, trailer = parts
    elif len(parts) == 1:
        if re.fullmatch(r"-?[0-9]+", parts[0]):
            trailer = parts[0]
        else:
            fields_text = parts[0]
    head_items = _split(head, ",", quotes=False)
    if head_items is None:
        return "malformed"
    table = unescape(head_items[0])
    sym_items = head_items[1:]
    fld_items = _split(fields_text, ",", quotes=True) if fields_text is not None else []
    if fld_items is None:
        return "malformed"
    if table == "":
        return "empty table"
    symbols, fields = [], []
    for item, out in [(x, symbols) for x in sym_items] + [(x, fields) for x in fld_items]:
        kv = _key_value(item)
        if kv is None or kv[0] == "":
            return "no key or ="
        out.append(kv)
    keys = [k for k, _ in symbols + fields]
    if len(set(keys)) != len(keys):
        return "repeated key"
    if trailer is not None and _int(trailer) is None:
        return "bad trailer"
    return table, symbols, fields, trailer


def generic_ok(raw: str) -> bool:
    if _quoted(raw):
        return True
    if raw and raw[-1] in "it" and _int(raw[:-1]) is not None:
        return True
    if raw in ("t", "true", "f", "false"):
        return True
    return DECIMAL.fullmatch(raw) is not None


def generic_kind(raw: str) -> str:
    if _quoted(raw):
        return "string"
    if raw.endswith("i"):
        return "long"
    if raw.endswith("t") and raw not in ("t",):
        return "timestamp"
    if raw in ("t", "true", "f", "false"):
        return "boolean"
    return "double"


def kind_ok(kind: str, raw: str) -> bool:
    if kind in ("short", "int", "long"):
        if not raw.endswith("i"):
            return False
        v = _int(raw[:-1])
        lo, hi = INT_RANGES[kind]
        return v is not None and lo <= v <= hi
    if kind in ("double", "float"):
        return DECIMAL.fullmatch(raw) is not None
    if kind == "boolean":
        return raw in ("t", "true", "f", "false")
    if kind == "char":
        if '"' in raw.replace('\\"', ""):
            return False
        text = unescape(raw)
        return len(text) == 1 and text not in CHAR_FORBIDDEN
    if kind in ("string", "uuid"):
        return _quoted(raw)
    if kind == "date":
        return _int(raw) is not None
    if kind == "timestamp":
        return raw.endswith("t") and _int(raw[:-1]) is not None
    if kind == "binary":
        return _quoted(raw) and _b64(unescape(raw[1:-1])) is not None
    if kind == "json":
        if not _quoted(raw):
            return False
        data = _b64(unescape(raw[1:-1]))
        if data is None:
            return False
        try:
            return isinstance(json.loads(data.decode("utf-8")), dict)
        except (UnicodeDecodeError, ValueError):
            return False
    return False


def judge(record: str, models: dict[str, dict], skip=frozenset()):
    """None for a good record, else a reason.  ``models`` maps a table to
    ``{"symbols": set, "fields": {column: kind}}``; values of keys in
    ``skip`` are not checked for their form."""
    p = parse(record)
    if isinstance(p, str):
        return p
    table, symbols, fields, _ = p
    m = models.get(table)
    if m is None:
        return None if all(generic_ok(v) for _, v in fields) else "bad value"
    if any(k not in m["symbols"] for k, _ in symbols):
        return "not a symbol"
    if any(k not in m["fields"] for k, _ in fields):
        return "not a field"
    if not all(kind_ok(m["fields"][k], v) for k, v in fields if k not in skip):
        return "bad value"
    return None


def typed_value(kind: str, raw: str):
    """A parsed value in a comparable form (timestamps as epoch µs)."""
    if kind in ("short", "int", "long", "byte"):
        return int(raw.rstrip("i"))
    if kind in ("double", "float"):
        if raw == "NaN":
            return "nan"
        if raw == "+Inf":
            return float("inf")
        if raw == "-Inf":
            return float("-inf")
        return round(float(raw), 6)
    if kind == "boolean":
        return raw in ("t", "true")
    if kind in ("char", "symbol"):
        return unescape(raw)
    if kind in ("string", "uuid"):
        return unescape(raw[1:-1])
    if kind == "date":
        return int(raw) * 1000
    if kind == "timestamp":
        return int(raw[:-1])
    if kind == "binary":
        return _b64(unescape(raw[1:-1]))
    if kind == "json":
        return json.dumps(json.loads(_b64(unescape(raw[1:-1])).decode("utf-8")), sort_keys=True)
    raise ValueError(kind)


def event_micros(trailer, now_us: int) -> int:
    if trailer is None:
        return now_us
    return int(trailer) // 1000


def day_of(us: int) -> str:
    d = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
    return f"{d.year:04d}-{d.month:02d}-{d.day:02d}"
