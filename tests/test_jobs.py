"""Jobs without reference SQL: checked against brute-force versions,
round trips and plan shape."""

import base64
import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark import session
from tidemark.plans import batch_jobs, ingest_jobs, line_jobs, read_jobs, stream_jobs
from tidemark.plans.common import RUN_TIME
from tidemark.sources import tables


def d(data_root, folder="sf0.001"):
    return os.path.join(data_root, folder)


def plan_of(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["line_round_trip_check", "document_line_round_trip"])
def test_round_trips_are_exact(spark, data_root, name):
    for folder in ("sf0.001", "odd"):
        r = getattr(line_jobs, name)(spark, d(data_root, folder)).collect()[0]
        assert r["rows_in"] == r["rows_out"] and r["unmatched"] == 0, (folder, r)


def test_export_matches_stream_export(spark, data_root):
    batch = collections.Counter(r[0] for r in line_jobs.export_readings_as_lines(spark, d(data_root)).collect())
    stream = collections.Counter(r[0] for r in stream_jobs.stream_export_lines(spark, d(data_root)).collect())
    assert batch == stream


def test_lookup_prunes_partitions_and_pushes_symbol(spark, data_root):
    df = read_jobs.lookup_device_readings(spark, d(data_root))
    plan = plan_of(df)
    assert "PartitionFilters" in plan and "ts_part" in plan
    assert "PartitionFilters: [isnotnull(ts_part" in plan
    assert "EqualTo(device,sn-0a17-c0de42)" in plan.split("PushedFilters:")[1].split("\n")[0]


def test_newest_is_top_k(spark, data_root):
    assert "TakeOrderedAndProject" in plan_of(read_jobs.newest_readings(spark, d(data_root)))


@pytest.mark.parametrize("job", [
    ingest_jobs.ingest_sensor_readings, line_jobs.load_reading_lines, read_jobs.read_back_readings,
    line_jobs.export_readings_as_lines,
])
def test_no_python_in_data_path(spark, data_root, job):
    plan = plan_of(job(spark, d(data_root)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_read_back_restores_records(spark, data_root):
    src = spark.read.parquet(os.path.join(d(data_root), "user_records.parquet"))
    back = read_jobs.read_back_users(spark, d(data_root))
    assert back.count() == src.count()
    assert back.schema["options"].dataType.simpleString() == "struct<max_age:bigint,length_max:string>"
    assert back.schema["json_field"].dataType.simpleString() == "struct<abc:bigint,xyz:string>"
    assert back.where(F.col("options").isNull()).count() == 0


def test_decoder_failure_fails_the_read(spark, data_root):
    from tidemark.operators import records
    fq = ingest_jobs.users_table(spark, d(data_root))
    m = tables.model_of(spark, fq).with_decoders({
        "name": records.checked(lambda c: F.when(F.length(c) < 0, c), "name rejected")})
    with pytest.raises(Exception, match="name rejected"):
        records.as_records(spark.table(fq), m).collect()


def test_batches_against_brute_force(spark, data_root):
    folder = d(data_root, "odd")
    sr = spark.read.parquet(os.path.join(folder, "sensor_readings.parquet")).select(
        "batch_id", "reading_id", "grade").collect()
    ur = spark.read.parquet(os.path.join(folder, "user_records.parquet")).select("batch_id", "record_id").collect()
    env = {r["batch_id"]: r["table_override"] for r in
           spark.read.parquet(os.path.join(folder, "ingest_batches.parquet")).collect()}

    def invalid(g):
        return g not in (None, "") and (len(g) != 1 or g in " ,\"\\\n\r")

    bad = {r["batch_id"] for r in sr if r["batch_id"] is not None and invalid(r["grade"])}
    expected = collections.Counter()
    for source, rows, key, default in (("sensor_readings", sr, "reading_id", "readings"),
                                       ("user_records", ur, "record_id", "users")):
        for r in rows:
            b = r["batch_id"]
            if b is None or b in bad or b not in env:
                continue
            target = env[b] if env[b] else default
            expected[(b, source, r[key], target)] += 1
    got = collections.Counter(tuple(r) for r in batch_jobs.apply_ingest_batches(spark, folder).collect())
    assert got == expected


def test_pack_json_round_trips(spark, data_root):
    rows = read_jobs.pack_json_columns(spark, d(data_root)).collect()
    for r in rows:
        if r["attrs_json"] is None:
            assert r["attrs_b64"] is None
            continue
        obj = json.loads(r["attrs_json"])
        assert set(obj) == {"firmware", "battery", "flags"}
        assert json.loads(base64.b64decode(r["attrs_b64"])) == obj


def test_unpack_binary_against_brute_force(spark, data_root):
    import lineref
    folder = d(data_root, "odd")
    msgs = spark.read.parquet(os.path.join(folder, "line_messages.parquet")).select("message_id", "body").collect()
    shapes = {m.table_name: {"symbols": {lf.column for lf in m.symbols()},
                             "fields": {lf.column: lf.kind for lf in m.value_fields()}}
              for m in line_jobs.line_models(spark, folder)}
    expected = {}
    for r in msgs:
        for seq, rec in enumerate(lineref.frame(r["body"]), start=1):
            p = lineref.parse(rec)
            if isinstance(p, str) or p[0] != "readings" or "payload" not in dict(p[2]):
                continue
            if lineref.judge(rec, shapes, skip={"payload"}) is not None:
                continue
            raw = dict(p[2])["payload"]
            ok = lineref.kind_ok("binary", raw)
            expected[(r["message_id"], seq)] = (ok, lineref._b64(lineref.unescape(raw[1:-1])) if ok else None)
    got = {(r["message_id"], r["seq"]): (r["valid"], bytes(r["payload"]) if r["payload"] is not None else None)
           for r in line_jobs.unpack_binary_columns(spark, folder).collect()}
    assert got == expected


def test_approx_cardinality_within_bound(spark, data_root):
    exact = {(r[0], r[1]): r[2] for r in read_jobs.symbol_cardinality(spark, d(data_root, "odd")).collect()}
    approx = {(r[0], r[1]): r[2] for r in read_jobs.approx_symbol_cardinality(spark, d(data_root, "odd")).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= -(-v * 5 // 100), (k, v, approx[k])


def test_recluster_keeps_rows_and_orders_files(spark, data_root):
    before = collections.Counter(tuple(r) for r in ingest_jobs.ingest_sensor_readings(spark, d(data_root))
                                 .select("reading_id", "device", "metric", "value").collect())
    out = ingest_jobs.recluster_by_symbols(spark, d(data_root))
    after = collections.Counter(tuple(r) for r in out.select("reading_id", "device", "metric", "value").collect())
    assert before == after
    files = out.select(F.input_file_name().alias("f"), "ts_part", "device", "metric", "ts")
    per_file = files.groupBy("f").agg(F.collect_list(F.struct("device", "metric", "ts")).alias("rows")).collect()
    for r in per_file:
        keys = [(x["device"] is not None, x["device"] or "", x["metric"] is not None, x["metric"] or "", x["ts"])
                for x in r["rows"]]
        assert keys == sorted(keys)


def test_quarantine_record_summary_counts_bad_grades(spark, data_root):
    folder = d(data_root, "odd")
    src = spark.read.parquet(os.path.join(folder, "sensor_readings.parquet")).select("grade").collect()
    bad = sum(1 for r in src if r["grade"] not in (None, "") and (len(r["grade"]) != 1 or r["grade"] in " ,\"\\\n\r"))
    rows = {(r["table_name"], r["reason"]): r["records"]
            for r in ingest_jobs.quarantine_record_summary(spark, folder).collect()}
    assert rows == ({("readings", "invalid char value in grade"): bad} if bad else {})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_read_back_users_against_brute_force(spark, data_root, folder):
    """Ingest then read back gives each source user with zero values absent,
    options as a struct and json_field parsed."""
    path = os.path.join(d(data_root, folder), "user_records.parquet")
    src = spark.read.parquet(path).select(
        "name", "email", "email_me_2", "age", "long_number",
        F.unix_micros("birthday").alias("birthday"), F.unix_micros("ts").alias("ts"), "body",
        "options", "json_field").collect()
    zero_time, now_us = -62135596800000000, int(RUN_TIME.timestamp() * 1_000_000)

    def nz(v):
        return None if v in (0, "") else v

    expected = collections.Counter()
    for r in src:
        ts = now_us if r["ts"] in (None, zero_time) else r["ts"]
        birthday = None if r["birthday"] == zero_time else r["birthday"]
        opts = r["options"]
        options = (nz(opts["max_age"]) if opts else None, nz(opts["length_max"]) if opts else None)
        jf = r["json_field"]
        jf = None if jf is None or (nz(jf["abc"]) is None and nz(jf["xyz"]) is None) else (jf["abc"], jf["xyz"])
        body = bytes(r["body"]) if r["body"] is not None else None
        expected[(nz(r["name"]), nz(r["email"]), nz(r["email_me_2"]), nz(r["age"]), nz(r["long_number"]),
                  birthday, ts, body, options, jf)] += 1
    back = read_jobs.read_back_users(spark, d(data_root, folder))
    got = collections.Counter()
    for r in back.select("name", "email", "email_me_2", "age", "long_number",
                         F.unix_micros("birthday").alias("birthday"), F.unix_micros("ts").alias("ts"),
                         "body", "options", "json_field").collect():
        o, j = r["options"], r["json_field"]
        got[(r["name"], r["email"], r["email_me_2"], r["age"], r["long_number"], r["birthday"], r["ts"],
             bytes(r["body"]) if r["body"] is not None else None,
             (o["max_age"], o["length_max"]), None if j is None else (j["abc"], j["xyz"]))] += 1
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_read_back_readings_against_brute_force(spark, data_root, folder):
    """Ingest then read back gives each storable reading with zero values
    absent, location as a struct and attrs parsed (zeros inside kept)."""
    path = os.path.join(d(data_root, folder), "sensor_readings.parquet")
    src = spark.read.parquet(path).select(
        "reading_id", "device", "site", "metric", "value", "raw_count", "status", "ok", "grade",
        F.unix_micros("ts").alias("ts"), "sampled_ms", "location", "payload", "attrs", "trace_id").collect()
    zero_time, now_us = -62135596800000000, int(RUN_TIME.timestamp() * 1_000_000)

    def nz(v):
        return None if v in (0, "") or v is False else v

    def num(v):
        return "nan" if isinstance(v, float) and v != v else v

    def storable(g):
        return g in (None, "") or (len(g) == 1 and g not in " ,\"\\\n\r")

    expected = collections.Counter()
    for r in src:
        if not storable(r["grade"]):
            continue
        loc = r["location"]
        location = tuple(nz(loc[k]) if loc else None for k in ("lat", "lon", "alt_m"))
        a = r["attrs"]
        empty = a is None or (nz(a["firmware"]) is None and nz(a["battery"]) is None and not a["flags"])
        attrs = None if empty else (a["firmware"], num(a["battery"]), tuple(a["flags"]) if a["flags"] is not None else None)
        expected[(nz(r["reading_id"]), nz(r["device"]), nz(r["site"]), nz(r["metric"]), num(nz(r["value"])),
                  nz(r["raw_count"]), r["status"], nz(r["ok"]), nz(r["grade"]),
                  now_us if r["ts"] in (None, zero_time) else r["ts"],
                  None if r["sampled_ms"] in (None, 0) else r["sampled_ms"] * 1000, location,
                  bytes(r["payload"]) if r["payload"] is not None else None, attrs, nz(r["trace_id"]))] += 1
    back = read_jobs.read_back_readings(spark, d(data_root, folder))
    got = collections.Counter()
    cols = [F.unix_micros(c).alias(c) if c in ("ts", "sampled_ms") else F.col(c) for c in back.columns]
    for r in back.select(*cols).collect():
        o, a = r["location"], r["attrs"]
        got[(r["reading_id"], r["device"], r["site"], r["metric"], num(r["value"]), r["raw_count"], r["status"],
             r["ok"], r["grade"], r["ts"], r["sampled_ms"], (o["lat"], o["lon"], o["alt_m"]),
             bytes(r["payload"]) if r["payload"] is not None else None,
             None if a is None else (a["firmware"], num(a["battery"]),
                                     tuple(a["flags"]) if a["flags"] is not None else None),
             r["trace_id"])] += 1
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuilt_readings_hold_no_retries(spark, data_root, folder):
    from tidemark.session import prepare, workspace

    path, ws = d(data_root, folder), workspace(prepare(spark))
    count = lambda df: collections.Counter(r[0] for r in df.select(F.to_json(F.struct("*"))).collect())
    typed = ingest_jobs.ingest_sensor_readings(spark, path)
    retried = {r.message_id for r in line_jobs.retried_message_report(spark, path).collect()}
    lines = line_jobs.load_reading_lines(spark, path)
    kept = lines.where(~F.coalesce(F.col("message_id").isin(list(retried)), F.lit(False))).select(*typed.columns)
    expected = collections.Counter(set(count(typed))) + count(kept)
    for _ in range(2):  # the second run replaces the table of the first
        assert count(line_jobs.rebuild_readings_without_retries(spark, path, ws=ws).select(*typed.columns)) == expected


def test_no_method_is_too_large_to_be_compiled(spark):
    assert int(session.prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000  # the JVM's own limit
