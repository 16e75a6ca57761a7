"""Framing, parsing, quarantine and typing of line records, checked
against a plain-Python reading of the same text, plus golden cases."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import lineref
from tidemark.model import Field, TableModel
from tidemark.plans import line_jobs
from tidemark.plans.common import RUN_TIME, model
from tidemark.sources import linereader

FOLDERS = ["sf0.001", "odd"]
NOW_US = int(RUN_TIME.timestamp() * 1_000_000)


def messages(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/line_messages.parquet")


def plain_records(spark, data_dir):
    out = []
    for r in messages(spark, data_dir).select("message_id", "body").collect():
        for seq, rec in enumerate(lineref.frame(r["body"]), start=1):
            out.append((r["message_id"], seq, rec))
    return out


def model_shapes(spark, data_dir):
    shapes = {}
    for m in line_jobs.line_models(spark, data_dir):
        shapes[m.table_name] = {
            "symbols": {lf.column for lf in m.symbols()},
            "fields": {lf.column: lf.kind for lf in m.value_fields()},
        }
    return shapes


@pytest.mark.parametrize("folder", FOLDERS)
def test_framing_matches_plain_reading(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = line_jobs.frame_line_messages(spark, d).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_records(spark, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_plain_reading(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    shapes = model_shapes(spark, d)
    expected = {(m, s) for m, s, rec in plain_records(spark, d) if lineref.judge(rec, shapes)}
    got = {(r["message_id"], r["seq"]) for r in line_jobs.quarantine_bad_lines(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("model_name,job", [("Reading", "load_reading_lines"), ("User", "load_user_lines")])
@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_lines_match_plain_reading(spark, data_root, folder, model_name, job):
    d = os.path.join(data_root, folder)
    m = model(spark, d, model_name)
    shapes = model_shapes(spark, d)
    kinds = {lf.column: lf.kind for lf in m.leaves()}
    expected = collections.Counter()
    for mid, seq, rec in plain_records(spark, d):
        if lineref.judge(rec, shapes) is not None:
            continue
        table, symbols, fields, trailer = lineref.parse(rec)
        if table != m.table_name:
            continue
        vals = dict(symbols + fields)
        ts = lineref.event_micros(trailer, NOW_US)
        row = [mid, seq]
        for lf in m.leaves():
            if lf.field.designated:
                row.append(ts)
            else:
                raw = vals.get(lf.column)
                row.append(None if raw is None else lineref.typed_value(kinds[lf.column], raw))
        row.append(lineref.day_of(ts))
        expected[tuple(row)] += 1

    df = getattr(line_jobs, job)(spark, d)
    cols = [F.unix_micros(c).alias(n) if n in ("ts", "sampled_ms", "birthday") else c
            for n, c in ((n, F.col(n)) for n in df.columns)]
    got = collections.Counter()
    for r in df.select(*cols).collect():
        row = []
        for n, v in zip(df.columns, r):
            if isinstance(v, float):
                v = "nan" if v != v else round(v, 6)
            elif isinstance(v, (bytes, bytearray)):
                v = bytes(v)
            elif n in ("attrs", "json_field") and v is not None:
                v = lineref.json.dumps(lineref.json.loads(v), sort_keys=True)
            row.append(v)
        got[tuple(row)] += 1
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_kinds_match_plain_reading(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    shapes = model_shapes(spark, d)
    declared = set(r[0] for r in line_jobs.declarations.all_table_names(
        line_jobs.declarations_of(spark, d)).collect())
    kinds = collections.defaultdict(set)
    for _, _, rec in plain_records(spark, d):
        if lineref.judge(rec, shapes) is not None:
            continue
        table, symbols, fields, _ = lineref.parse(rec)
        if table in declared:
            continue
        kinds[(table, "timestamp")].add("timestamp")
        for k, _ in symbols:
            kinds[(table, k)].add("symbol")
        for k, v in fields:
            kinds[(table, k)].add(lineref.generic_kind(v))
    expected = {}
    for key, ks in kinds.items():
        expected[key] = "double" if ks == {"long", "double"} else ks.pop()
    got = {(r[0], r[1]): r[2] for r in line_jobs.infer_line_schemas(spark, d).collect()}
    assert got == expected


# -- golden cases --------------------------------------------------------------

def test_raw_line_then_lookup(spark):
    # A record made up for this test, of a table that no model declares.
    body = "berth_log,quay=north\\ 7 draught_cm=612i,moored=t,left=1773030600000000t 1773032400000000000\n"
    msgs = spark.createDataFrame([(1, body)], "message_id bigint, body string")
    parsed = linereader.parse_records(linereader.frame_records(msgs))
    kinds = {r["column_name"]: r["kind"] for r in linereader.infer_schemas(parsed).collect()}
    assert kinds == {"quay": "symbol", "draught_cm": "long", "moored": "boolean",
                     "left": "timestamp", "timestamp": "timestamp"}
    from tidemark.sources.schemaless import new_table, widened
    m, _ = widened(new_table("berth_log"), linereader.item_kinds(parsed).select("column_name", "kind").collect())
    row = linereader.typed_rows(parsed, m).where(F.col("quay") == "north 7").select("draught_cm", "moored").collect()
    assert [tuple(r) for r in row] == [(612, True)]


def vessel_model():
    return TableModel("Vessel", (
        Field("scratch", None, "ignored"),
        Field("call_sign", "call_sign", "symbol"),
        Field("title", "title", "string"),
        Field("decks", "decks", "short"),
        Field("gross_kg", "gross_kg", "long"),
        Field("launched", "launched", "timestamp"),
        Field("log", "log", "binary"),
        Field("hull", "hull", "embedded", prefix="hull_", fields=(
            Field("length_cm", "length_cm", "long"), Field("paint", "paint", "string"))),
        Field("crew", "crew", "json"),
        Field("seen", "seen", "timestamp", designated=True),
    ), partition_by="DAY")


@pytest.mark.parametrize("text,expected", [
    ("a\nb\n", ["a", "b"]),
    ("a\\\nb\n", ["a\\\nb"]),
    ("a\\\\\nb", ["a\\\\", "b"]),
    ("a\r\nb\r\n", ["a", "b"]),
    ("\n\na\n\n", ["a"]),
    ("last", ["last"]),
    ("x\\", ["x\\"]),
])
def test_framing_cases(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "message_id bigint, body string")
    got = [r["record"] for r in linereader.frame_records(df).orderBy("seq").collect()]
    assert got == expected == lineref.frame(text)


@pytest.mark.parametrize("record,bad", [
    ("t,k=v f=1i 123", False),
    ("t,k=v", False),
    ("t", False),
    ("t 123", False),
    ('t s="a b, c=d"', False),
    (',k=v f=1i', True),
    ('t s="open', True),
    ("t f=1i,f=2i", True),
    ("t k 1", True),
    ("t f=1i 12x", True),
    ("t =1i", True),
    ("t,k f=1i", True),
    ("t f=abc", True),
    ("t  f=1i", True),
    ('t,site=a"b f=1i', False),
])
def test_record_judgement(spark, record, bad):
    df = spark.createDataFrame([(1, 1, record)], "message_id bigint, seq int, record string")
    reason = linereader.parse_records(df).collect()[0]["reason"]
    assert (reason is not None) == bad == (lineref.judge(record, {}) is not None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_error_and_routing_reports_match_plain_reading(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    shapes = model_shapes(spark, d)
    by_sender = collections.Counter()
    bad_by_sender = collections.Counter()
    by_table = collections.Counter()
    bad_by_table = collections.Counter()
    for r in messages(spark, d).select("sender", "received_at", "body").collect():
        day = r["received_at"].astimezone(dt.timezone.utc).date() if r["received_at"].tzinfo else \
            r["received_at"].date()
        for rec in lineref.frame(r["body"]):
            bad = lineref.judge(rec, shapes) is not None
            head = rec
            i, name = 0, []
            while i < len(head) and head[i] not in ", ":
                if head[i] == "\\" and i + 1 < len(head):
                    name.append(head[i + 1])
                    i += 2
                else:
                    name.append(head[i])
                    i += 1
            table = "".join(name)
            by_sender[(r["sender"], day)] += 1
            bad_by_sender[(r["sender"], day)] += bad
            by_table[(table, day)] += 1
            bad_by_table[(table, day)] += bad
    got = {(x["sender"], x["day"]): (x["records"], x["bad_records"])
           for x in line_jobs.line_error_summary(spark, d).collect()}
    assert got == {k: (v, bad_by_sender[k]) for k, v in by_sender.items()}
    got = {(x["table_name"], x["day"]): (x["records"], x["bad_records"])
           for x in line_jobs.records_per_table_per_day(spark, d).collect()}
    assert got == {k: (v, bad_by_table[k]) for k, v in by_table.items()}
