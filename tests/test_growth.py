"""Tables that grow with their models, take several writers, and value forms
at their edges.  All records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import Field, TableModel
from tidemark.model import ModelError
from tidemark.functions import codecs
from tidemark.session import prepare, workspace
from tidemark.plans import ingest_jobs
from tidemark.sources import linereader, schemaless, tables
from tidemark.sources.ingest import ingest
from tidemark.sources.manytables import append_batch
from tidemark.streaming.ingest import await_all, ingest_line_stream, ingest_stream


def model(*extra, unit="DAY", name="Pump"):
    return TableModel(name, (Field("unit", "unit", "symbol", index=True), *extra,
                             Field("at", "at", "timestamp", designated=True)), partition_by=unit)


def at(day, hour=0):
    return dt.datetime(2026, 2, day, hour)


def test_new_field_is_stored(spark):
    ws = workspace(prepare(spark))
    ingest(spark, ws, spark.createDataFrame([("p1", at(1))], "unit string, at timestamp"), model())
    grown = model(Field("n", "n", "long"))
    fq = ingest(spark, ws, spark.createDataFrame([("p2", 7, at(2))], "unit string, n long, at timestamp"), grown)
    assert {(r.unit, r.n) for r in spark.table(fq).collect()} == {("p1", None), ("p2", 7)}


def test_other_kind_is_refused(spark):
    ws = workspace(prepare(spark))
    fq = ingest(spark, ws, spark.createDataFrame([("p1", 7, at(1))], "unit string, n long, at timestamp"), model(Field("n", "n", "long")))
    with pytest.raises(ModelError, match="kind_conflict"):
        ingest(spark, ws, spark.createDataFrame([("p2", "x", at(1))], "unit string, n string, at timestamp"), model(Field("n", "n", "string")))
    assert spark.table(fq).count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_readings_model_grows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    later = ["loc_lat", "loc_lon", "loc_alt_m", "attrs", "trace_id"]
    whole = ingest_jobs.ingest_sensor_readings(spark, path)
    arrived = spark.read.parquet(f"{path}/sensor_readings.parquet").groupBy("reading_id").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    since = F.lit(ingest_jobs.GROWN_SINCE)
    one_side = arrived.where((F.col("first") >= since) | (F.col("last") < since))  # copies may lie on both
    expected = whole.join(one_side, "reading_id").select(
        *[F.when(F.col("first") >= since, F.col(c)).alias(c) if c in later else F.col(c) for c in whole.columns])
    grown = ingest_jobs.grow_readings_model(spark, path)
    assert grown.columns == whole.columns and grown.count() == whole.count()
    got = grown.join(one_side.select("reading_id"), "reading_id").select(*whole.columns)
    assert not got.exceptAll(expected).count() and not expected.exceptAll(got).count()


def test_rewrite_gives_files_narrow_ranges(spark):
    ws = workspace(prepare(spark))
    rows = spark.range(4000).selectExpr("concat('p', id % 97) unit", "timestamp'2026-02-01' + make_interval(0, 0, 0, 0, 0, 0, id) at")
    fq = ingest(spark, ws, rows, model())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.recluster(spark, fq, ws.path("recluster", "pumps"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.table(fq).groupBy(F.input_file_name(), "ts_part").agg(F.min("unit").alias("low"), F.max("unit").alias("high")).collect()
    ranges = sorted((r.ts_part, r.low, r.high) for r in files)
    assert len(ranges) > 2 and spark.table(fq).count() == 4000
    assert all(a[2] <= b[1] for a, b in zip(ranges, ranges[1:]) if a[0] == b[0])


def test_table_names_that_differ_in_case_stay_apart(spark):
    ws = workspace(prepare(spark))
    for again in range(2):
        lines = spark.createDataFrame([(f"Meter,k=a v=1i {again}",), (f"meter,k=b v=2i {again}",)], "record string")
        found = schemaless.ingest_schemaless(spark, ws, linereader.parse_records(lines, []), [])
    assert {n: [(r.k, r.v) for r in spark.table(t).collect()] for n, t in found.items()} == {
        "Meter": [("a", 1)] * 2, "meter": [("b", 2)] * 2}


def test_shared_table_keeps_its_own_partition_unit(spark):
    ws = workspace(prepare(spark))
    day = spark.createDataFrame([("p1", at(5))], "unit string, at timestamp")
    month = spark.createDataFrame([("q1", at(6))], "unit string, at timestamp")
    append_batch(spark, ws, [(day, model())], table="all_pumps")
    fq = append_batch(spark, ws, [(month, model(unit="MONTH", name="Quay"))], table="all_pumps")["all_pumps"]
    assert {r.ts_part for r in spark.table(fq).collect()} == {"2026-02-05", "2026-02-06"}


def test_streams_and_appends_feed_one_table(spark, tmp_path):
    ws = workspace(prepare(spark))
    m = model(Field("grade", "grade", "char"))
    schema = "unit string, grade string, at timestamp"
    for name, rows in {"a": [("p1", "x", at(1)), ("bad", "xy", at(1))], "b": [("p2", "x", at(1)), ("worse", "xy", at(1))]}.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / name))
        for _ in range(2):  # the second start finds nothing new
            await_all(ingest_stream(spark, stream, m, ws, available_now=True, source=name))
    spark.createDataFrame([(1, f"{m.table_name},unit=p3 grade=x\n")], "message_id long, body string").write.parquet(str(tmp_path / "l"))
    lines = spark.readStream.schema("message_id long, body string").parquet(str(tmp_path / "l"))
    await_all(ingest_line_stream(spark, lines, [m], ws, available_now=True, targets=("models",)))
    fq = ingest(spark, ws, spark.createDataFrame([("p4", "x", at(3)), ("worst", "xy", at(3))], schema), m)
    assert sorted(r.unit for r in spark.table(fq).collect()) == ["p1", "p2", "p3", "p4"]
    rejected = spark.table(ws.table("quarantine")).collect()
    assert sorted(w for r in rejected for w in ("bad", "worse", "worst") if f'"{w}"' in r.record) == ["bad", "worse", "worst"]


@pytest.mark.parametrize("text, ok", [
    ('{"a":1}', True), (' {"a":{"b":[1]}}\n', True), ('{"a":1,"a":2}', True), ("{}", True), ('{"a":1} x', False),
    ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1}] }', False), ('{"a":1},{"b":2}', False), ('{"a":1},"b":2', False),
    ("[1]", False), ("1", False), ("", False), (None, None)])
def test_json_object(spark, text, ok):
    row = spark.createDataFrame([(text,)], "s string").select(codecs.is_json_object(F.col("s"))).first()
    assert row[0] is ok


def test_long_json_object(spark):
    long = spark.range(1).select(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 140_000_000), F.lit('"}')).alias("s"))
    assert long.select(codecs.is_json_object(F.col("s"))).first()[0]


def test_value_forms_reach_to_the_end(spark):
    m = model(Field("n", "n", "long"), Field("o", "o", "boolean"), Field("d", "d", "date"), Field("b", "b", "binary"))
    t = m.table_name
    records = {f"{t} n=5i\r": False, f"{t} o=t\r": False, f'{t} b="YWJj\n"': False, f"{t} n=5i 123\t": False,
               f"{t} d=9223372036854775807": False, f"{t} n=5i 123": True, f"{t} o=t": True, f"{t} d=1000": True, f'{t} b="YWJj"': True}
    parsed = linereader.parse_records(spark.createDataFrame([(r,) for r in records], "record string"), [m])
    assert {r.record: r.reason is None for r in parsed.select("record", "reason").collect()} == records
    assert linereader.typed_rows(parsed, m).count() == 4
