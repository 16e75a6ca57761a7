"""Model rules, table naming, table creation and commit settings."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.model import Field, ModelError, TableModel, model_from_declaration, table_name_for
from tidemark.plans import ingest_jobs
from tidemark.session import workspace
from tidemark.sources import declarations, tables
from tidemark.streaming.policy import lag_micros, policy_for


@pytest.mark.parametrize("name,table", [
    ("User", "users"), ("HTTPRequest", "http_requests"), ("Status", "statuss"),
    ("TwoClocks", "two_clockss"), ("Reading", "readings"),
])
def test_table_names(name, table):
    assert table_name_for(name) == table


def test_python_and_spark_rules_agree(spark, data_root):
    decls = spark.read.parquet(os.path.join(data_root, "sf0.001", "table_models.parquet"))
    spark_rules = {r["model_name"]: r["error"] for r in declarations.validate_declarations(decls).collect()}
    for row in decls.collect():
        m = model_from_declaration(row.asDict(recursive=True))
        assert m.broken_rule() == spark_rules[row["model_name"]], row["model_name"]
    assert spark_rules["TwoClocks"] == "two_designated"
    assert spark_rules["Clash"] == "implicit_timestamp_clash"
    assert spark_rules["Nested"] is None


def test_rules_in_order():
    ts = Field("t", "t", "timestamp", designated=True)
    assert TableModel("A", (Field("a", "a", None), Field("b", "b", "long256"))).broken_rule() == "untagged_field"
    assert TableModel("A", (Field("o", "o", "embedded"),)).broken_rule() == "embedded_without_prefix"
    assert TableModel("A", (Field("g", "g", "geohash"),)).broken_rule() == "unsupported_kind"
    assert TableModel("A", (Field("a", "a", "long", designated=True),)).broken_rule() == "designated_not_timestamp"
    assert TableModel("A", (Field("a", "a", "string", index=True), ts)).broken_rule() == "index_not_symbol"
    assert TableModel("A", (ts, Field("u", "u", "timestamp", designated=True))).broken_rule() == "two_designated"
    assert TableModel("A", (Field("a", "x", "long"), Field("b", "x", "long"))).broken_rule() == "duplicate_column"
    assert TableModel("A", (Field("a", "timestamp", "long"),)).broken_rule() == "implicit_timestamp_clash"
    with pytest.raises(ModelError):
        TableModel("A", (ts, Field("u", "u", "timestamp", designated=True))).validate()


def test_prefixes_do_not_accumulate():
    m = TableModel("N", (
        Field("outer", "outer", "embedded", prefix="a_", fields=(
            Field("inner", "inner", "embedded", prefix="b_", fields=(Field("x", "x", "long"),)),)),
        Field("t", "t", "timestamp", designated=True)), partition_by="DAY")
    assert [lf.column for lf in m.leaves()] == ["b_x", "t"]
    assert [n for n, _ in m.stored_columns()] == ["b_x", "t", "ts_part"]


def test_create_model_tables_is_idempotent_and_typed(spark, data_root):
    out = ingest_jobs.create_model_tables(spark, os.path.join(data_root, "sf0.001"))
    rows = {(r["table_name"], r["position"]): r for r in out.collect()}
    assert rows[("customers_ingested", 6)]["column_name"] == "timestamp"
    assert rows[("readings", 11)]["spark_type"] == "timestamp"      # sampled_ms, kind date
    last = max(p for t, p in rows if t == "readings")
    assert rows[("readings", last)]["column_name"] == "ts_part"
    assert rows[("readings", last)]["is_partition"] is True
    assert not any(t == "two_clockss" for t, _ in rows)
    assert rows[("nested_t", 1)]["column_name"] == "b_x"


def test_table_keeps_model_and_options(spark, data_root):
    decls = spark.read.parquet(os.path.join(data_root, "sf0.001", "table_models.parquet"))
    m = declarations.model_named(decls, "User")
    ws = workspace(spark)
    fq = ws.table("users")
    tables.create_table(spark, m, fq, ws.table_location("users"))
    assert tables.model_of(spark, fq).table_name == "users"
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {fq}").collect()}
    assert props["tidemark.commit_lag"] == "240s"
    assert props["tidemark.max_uncommitted_rows"] == "40000"
    assert not tables.create_table(spark, m, fq, ws.table_location("users"))


def test_commit_policy():
    assert lag_micros("240s") == 240_000_000
    assert lag_micros("5m") == 300_000_000
    m = TableModel("U", (Field("t", "t", "timestamp", designated=True),),
                   max_uncommitted_rows=40000, commit_lag="240s")
    p = policy_for(m)
    assert p.max_records_per_file == 40000 and p.trigger_interval == "240000 milliseconds"


def test_source_types_checked(spark, data_root):
    out = {(r["model_name"], r["source_column"]): r for r in
           ingest_jobs.check_source_types(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert out[("Reading", "location.lat")]["ok"] is True
    assert out[("Reading", "sampled_ms")]["source_type"] == "bigint"
    assert out[("EventRow", "ts")]["source_type"] == "timestamp_ntz"
    assert all(r["ok"] for r in out.values())


def test_narrowing_is_rejected(spark):
    from tidemark.operators.conform import conform
    m = TableModel("T", (Field("a", "a", "int"),), table="t")
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(ModelError):
        conform(df, m)
