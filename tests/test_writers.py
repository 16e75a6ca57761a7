"""Several writers of one table, names of any form, and changes that are
stopped midway.  All records are made up for the tests."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from tidemark import Field, TableModel
from tidemark.model import ModelError
from tidemark.operators import query, records
from tidemark.session import prepare, workspace
from tidemark.sources import commits, linereader, schemaless, tables
from tidemark.sources import compaction, reload
from tidemark.sources.ingest import ingest
from tidemark.streaming.ingest import await_all, ingest_line_stream, ingest_stream

SCHEMA = "unit string, n long, grade string, at timestamp"


def model(*extra):
    return TableModel("Pump", (Field("unit", "unit", "symbol", index=True), Field("n", "n", "long", keep_zero=True), Field("grade", "grade", "char"),
                               *extra, Field("at", "at", "timestamp", designated=True)), partition_by="DAY")


def rows(spark, unit, n):
    at = F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id") * 40_000)
    return spark.range(n).select(F.lit(unit).alias("unit"), F.col("id").alias("n"), F.when(F.col("id") % 7 == 3, "xy").alias("grade"), at.alias("at"))


def counts(spark, fq):
    return {r.unit: (r["count"], r.s) for r in tables.rows(spark, fq).groupBy("unit").agg(F.count("*").alias("count"), F.count_distinct("n").alias("s")).collect()}


def test_writers_at_the_same_moment(spark, tmp_path):
    """Two record streams, a line stream and two appends, all started together."""
    m = model()
    for name in ("a", "b"):
        rows(spark, name, 60).repartition(3).write.parquet(str(tmp_path / name))
    spark.range(30).select(F.col("id").alias("message_id"), F.concat(F.lit("pumps,unit=l n="), F.col("id"), F.lit("i 1770000000000000000\n")).alias("body")
                           ).repartition(3).write.parquet(str(tmp_path / "l"))
    for attempt in range(4):
        ws = workspace(prepare(spark))
        one_file = lambda name, schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
        jobs = [lambda name=name: await_all(ingest_stream(spark, one_file(name, SCHEMA), m, ws, available_now=True, source=name)) for name in ("a", "b")]
        jobs.append(lambda: await_all(ingest_line_stream(spark, one_file("l", "message_id long, body string"), [m], ws, available_now=True, targets=("models", "quarantine"))))
        jobs += [lambda name=name: ingest(spark, ws, rows(spark, name, 60), m) for name in ("c", "d")]
        failed = []

        def run(job):
            try:
                job()
            except Exception as e:
                failed.append(e)

        threads = [threading.Thread(target=run, args=(job,)) for job in jobs]
        [t.start() for t in threads]
        [t.join() for t in threads]
        assert not failed
        assert counts(spark, ws.table("pumps")) == {"a": (51, 51), "b": (51, 51), "c": (51, 51), "d": (51, 51), "l": (30, 30)}
        assert tables.rows(spark, ws.table("quarantine")).count() == 4 * 9


def test_batch_sent_again_changes_nothing(spark):
    ws = workspace(prepare(spark))
    fq = ingest(spark, ws, rows(spark, "a", 5), model())
    for _ in range(2):
        tables.append(spark, tables.rows(spark, fq).where("n < 3").withColumn("unit", F.lit("b")), model(), fq, source="s", batch=4)
    assert counts(spark, fq) == {"a": (4, 4), "b": (3, 3)}


NAMES = ["weather-station", "two words", "dock 4", "Dock 4", " dock 4 ", "é=,\\", "1st", "a.b`c", "quarantine"]


def test_names_of_any_form(spark):
    ws = workspace(prepare(spark))
    for wave in range(2):
        lines = [(commit_name(n) + f",k=a Temp={wave}i,temp=2.5,timestamp=7i,ts_part=t,my\\ field=\"x\",v={'1i' if wave else 'f'} {wave}",) for n in NAMES]
        found = schemaless.ingest_schemaless(spark, ws, linereader.parse_records(spark.createDataFrame(lines, "record string"), []), [])
    assert set(found) == set(NAMES) and len(set(found.values())) == len(NAMES)
    for name, fq in found.items():
        back = records.as_records(tables.rows(spark, fq), tables.model_of(spark, fq))
        assert sorted(set(back.columns)) == ["Temp", "event_time", "k", "my field", "temp", "timestamp", "ts_part", "v"]
        assert back.columns.count("v") == 2  # one for each kind
        at = back.columns.index
        got = sorted(back.collect(), key=lambda r: r[at("Temp")])
        assert [(r[at("Temp")], r[at("temp")], r[at("timestamp")], r[at("ts_part")], r[at("my field")]) for r in got] == [(w, 2.5, 7, True, "x") for w in range(2)]
        assert tables.model_of(spark, fq).table_name == name


def commit_name(name):
    return "".join("\\" + c if c in " ,=\\" else c for c in name)


def test_embedded_record_gains_a_member(spark):
    ws = workspace(prepare(spark))
    place = lambda *members: Field("loc", None, "embedded", prefix="loc_", fields=tuple(Field(x, x, "long") for x in members))
    ingest(spark, ws, spark.sql("select 'u' unit, 1L n, null grade, struct(1L a) loc, now() at").withColumn("grade", F.lit("g")), model(place("a")))
    fq = ingest(spark, ws, spark.sql("select 'v' unit, 2L n, 'g' grade, struct(3L a, 4L b) loc, now() at"), model(place("a", "b")))
    back = records.as_records(tables.rows(spark, fq), tables.model_of(spark, fq))
    assert {(r.unit, r["loc"].a, r["loc"].b) for r in back.collect()} == {("u", 1, None), ("v", 3, 4)}


@pytest.mark.parametrize("step", ["write_files", "register", "finish_rebuild", "put_in_place", "rename"])
def test_kind_change_survives_a_stop(spark, monkeypatch, step):
    ws = workspace(prepare(spark))

    def load(value, batch):
        lines = spark.createDataFrame([(f"meter,k={batch} v={value} {batch}",)], "record string")
        return schemaless.ingest_schemaless(spark, ws, linereader.parse_records(lines, []), [], source="s", batch=batch)["meter"]

    fq = load("1i", 0)
    with monkeypatch.context() as m:
        real, calls = getattr(tables, step, None), []

        def stop(*args):
            calls.append(1)
            if step == "finish_rebuild" and len(calls) < 3:  # the calls before the new table is ready
                return real(*args)
            if step == "rename":  # between the two names
                args[0].sql(f"ALTER TABLE {args[2]} RENAME TO {args[2][:-1]}_gone`")
            raise RuntimeError("stopped")

        m.setattr(tables, "put_in_place" if step == "rename" else step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load("2.5", 1)
    for _ in range(2):
        assert load("2.5", 1) == fq
    assert {(r.k, r.v) for r in tables.rows(spark, fq).collect()} == {("0", 1.0), ("1", 2.5)}
    assert tables.rows(spark, fq).count() == 2


STEPS = ["_save", "write_files", "register", "_clean"]


def stopped_at(monkeypatch, module, step, call, job):
    """Run a job and stop it before the given call of a function."""
    with monkeypatch.context() as m:
        real, calls = getattr(module, step), []

        def stop(*args):
            calls.append(1)
            if len(calls) == call:
                raise RuntimeError("stopped")
            return real(*args)

        m.setattr(module, step, stop)
        try:
            job()
        except RuntimeError:
            return True
    return False


@pytest.mark.parametrize("step", STEPS)
def test_compaction_stopped_midway(spark, monkeypatch, step):
    ws = workspace(prepare(spark))
    for batch in range(3):
        fq = ingest(spark, ws, rows(spark, "a", 20), model())
        tables.append(spark, tables.rows(spark, fq).where("unit = 'a' and n < 5").withColumn("unit", F.lit(f"s{batch}")), model(), fq, source="s", batch=batch)
    want = counts(spark, fq)
    for call in (1, 2, 3):
        stopped_at(monkeypatch, compaction, step, call, lambda: compaction.compact(spark, fq))
        assert counts(spark, fq) == want
        more = tables.rows(spark, fq).where("unit = 'a'").limit(2).withColumn("unit", F.lit(f"t{call}"))
        tables.append(spark, more, model(), fq, source="t", batch=call)  # arrives between the stop and the next run
        want = counts(spark, fq)
    while compaction.compact(spark, fq):
        assert counts(spark, fq) == want
    tables.append(spark, tables.rows(spark, fq).limit(3), model(), fq, source="s", batch=2)  # sent again
    assert counts(spark, fq) == want and {r.files for r in compaction.partition_files(spark, fq).collect()} == {1}
    assert compaction.compact(spark, fq, everything=True, max_rows=5) and counts(spark, fq) == want
    assert max(r.files for r in compaction.partition_files(spark, fq).collect()) > 1


@pytest.mark.parametrize("step", STEPS)
def test_reload_stopped_midway(spark, monkeypatch, step):
    ws, source = workspace(prepare(spark)), rows(spark, "a", 40)
    wide = source.withColumn("grade", F.when(F.col("n") == 10, ",").otherwise(F.col("grade")))
    fq = ingest(spark, ws, wide, model())
    text = TableModel("Pump", tuple(Field("grade", "grade", "string") if f.column == "grade" else f for f in model().fields), partition_by="DAY")
    other = TableModel("Quay", model().fields, partition_by="DAY")
    ingest(spark, ws, wide, other)
    kept = tables.rows(spark, ws.table("quarantine")).where("table_name = 'quays'").count()
    again = lambda: reload.reload_quarantined(spark, ws, text, wide.schema)
    for call in (1, 2, 3):
        stopped_at(monkeypatch, compaction, step, call, again)
    again()
    again()
    got = sorted((r.n, r.grade, r.at) for r in tables.rows(spark, fq).collect())
    assert got == sorted((r.n, r.grade, r.at) for r in wide.collect())
    left = tables.rows(spark, ws.table("quarantine")).collect()
    assert kept == len(left) > 0 and {r.table_name for r in left} == {"quays"}


def test_newest_rows_read_the_last_partitions_only(spark):
    ws = workspace(prepare(spark))
    fq = ingest(spark, ws, rows(spark, "a", 400), model())
    found = query.newest(spark, fq, 3, columns=["n"])
    assert [r.n for r in found.collect()] == [399, 398, 397]
    assert len({f.rsplit("/", 2)[1] for f in found.inputFiles()}) <= 4 < len(tables.partitions(spark, fq))
    assert [r.n for r in query.newest(spark, fq, 2, columns=["n"], where=F.col("n") < 5).collect()] == [4, 2]
    assert query.newest(spark, fq, 1000).count() == tables.rows(spark, fq).count()


def test_a_micro_batch_of_one_file_is_parsed_on_every_core(spark, tmp_path, monkeypatch):
    found, parse, schema = [], linereader.parse_records, "message_id long, body string"
    monkeypatch.setattr(linereader, "parse_records", lambda records, *a: found.append(records.rdd.getNumPartitions()) or parse(records, *a))
    # messages made up for the test
    spark.createDataFrame([(i, f"spread_out n={i}i\n") for i in range(100)], schema).coalesce(1).write.parquet(f"{tmp_path}/lines")
    ws = workspace(prepare(spark))
    await_all(ingest_line_stream(spark, spark.readStream.schema(schema).parquet(f"{tmp_path}/lines"), [model()], ws, available_now=True))
    assert found and min(found) >= spark.sparkContext.defaultParallelism
    assert tables.rows(spark, ws.table("spread_out")).count() == 100
