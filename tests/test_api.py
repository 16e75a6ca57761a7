"""The column-wise operators, line reading and batch append on small
rows built here, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.model import Field, ModelError, TableModel
from tidemark.operators import columns
from tidemark.session import prepare, workspace
from tidemark.sources import linereader, manytables, tables

UTC = dt.timezone.utc
MODEL = TableModel("Probe", (
    Field("k", "k", "symbol", index=True),
    Field("n", "n", "long"),
    Field("z", "z", "long", keep_zero=True),
    Field("b", "b", "binary"),
    Field("j", "j", "json"),
    Field("d", "d", "date"),
    Field("c", "c", "char"),
    Field("loc", "loc", "embedded", prefix="p_", fields=(Field("x", "x", "double"),)),
    Field("t", "t", "timestamp", designated=True),
), table="probe", partition_by="DAY")
SCHEMA = ("k string, n bigint, z bigint, b binary, j struct<a:bigint,s:string>, d bigint, c string, "
          "loc struct<x:double>, t timestamp")
ROWS = [
    ("a b", 0, 0, bytearray(b"\x00\xff"), (1, "x"), 1704067200123, "A", (1.5,),
     dt.datetime(2024, 1, 1, tzinfo=UTC)),
    ("", 5, None, bytearray(b""), (0, ""), 0, "", None, None),
]


@pytest.fixture()
def df(spark):
    prepare(spark)
    return spark.createDataFrame(ROWS, SCHEMA)


def test_flatten_and_elide(df):
    flat = columns.flatten(df, MODEL)
    assert flat.columns == ["k", "n", "z", "b", "j", "d", "c", "p_x", "t"]
    out = columns.elide_zeros(flat.withColumn("j", F.to_json("j")), MODEL).collect()
    assert out[0]["n"] is None and out[0]["z"] == 0 and out[0]["p_x"] == 1.5
    assert out[1]["k"] is None and out[1]["b"] == bytearray(b"") and out[1]["p_x"] is None


def test_event_time_and_epochs(df):
    now = dt.datetime(2026, 4, 1, tzinfo=UTC)
    out = columns.with_event_time(columns.flatten(df, MODEL), MODEL, now)
    assert [r["t"].replace(tzinfo=None) for r in out.collect()] == [dt.datetime(2024, 1, 1), dt.datetime(2026, 4, 1)]
    ep = columns.to_epochs(columns.normalize_times(out, MODEL), MODEL).collect()
    assert ep[0]["d"] == 1704067200123 and ep[0]["t"] == 1704067200000000000


def test_pack_and_unpack(df):
    flat = columns.flatten(df, MODEL)
    packed = columns.pack_json(columns.pack_binary(flat, MODEL), MODEL, b64=True)
    bound = MODEL.with_json_schema("j", df.schema["j"].dataType)
    back = columns.unpack_json(columns.unpack_binary(packed, bound), bound, b64=True).collect()
    assert back[0]["b"] == bytearray(b"\x00\xff") and back[0]["j"]["s"] == "x"
    assert back[1]["b"] == bytearray(b"")
    # Made-up bad transport text for the test.
    bad = packed.withColumn("b", F.lit("not base64!"))
    with pytest.raises(Exception, match="not base64"):
        columns.unpack_binary(bad, bound).collect()


def test_append_batch_is_all_or_nothing(spark, df):
    ws = workspace(prepare(spark))
    other = TableModel("Other", (Field("k", "k", "symbol"), Field("t", "t", "timestamp", designated=True)),
                       partition_by="DAY")
    good = df.where(F.col("c") != "")
    written = manytables.append_batch(spark, ws, [(good, MODEL), (good.select("k", "t"), other)], table="shared")
    assert spark.table(written["shared"]).count() == 2
    # A two-character grade cannot be stored, so nothing of this batch is written.
    refused = df.withColumn("c", F.lit("AB"))
    with pytest.raises(ModelError):
        manytables.append_batch(spark, ws, [(good, MODEL), (refused, MODEL)], table="refused")
    assert not tables.table_exists(spark, ws.table("refused"))


def test_partition_and_cluster(df):
    out = tables.partition_by_time(df, "t", "HOUR")
    assert "ts_part" in out.columns
    assert tables.partition_by_time(df, "t", "NONE").columns == df.columns


def test_schema_on_write_widens_long_to_double(spark):
    from tidemark.sources import schemaless

    ws = workspace(prepare(spark))
    # Made-up meter records: kwh first arrives as an integer, later as a decimal.
    waves = ["meter,m=a kwh=5i 1704067200000000000\n", "meter,m=b kwh=2.5,volts=230i 1704067300000000000\n"]
    for batch_id, body in enumerate(waves):
        msgs = spark.createDataFrame([(batch_id, body)], "message_id bigint, body string")
        parsed = linereader.parse_records(linereader.frame_records(msgs))
        for _ in range(2):  # the second time the batch is there already
            schemaless.ingest_schemaless(spark, ws, parsed, [], source="lines", batch=batch_id)
    rows = sorted((r["m"], r["kwh"], r["volts"]) for r in spark.table(ws.table("meter")).collect())
    assert rows == [("a", 5.0, None), ("b", 2.5, 230)]
    assert dict(spark.table(ws.table("meter")).dtypes)["kwh"] == "double"
