"""Writes to several tables at once, their withdrawal, changed models and
matches in time.  All records are made up for the tests."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark import Field, TableModel
from tidemark.model import ModelError
from tidemark.operators.asof import last_before
from tidemark.operators.conform import conform
from tidemark.session import prepare, workspace
from tidemark.sources import manytables, migration, tables
from tidemark.sources.compaction import compact
from tidemark.sources.ingest import ingest

PUMP = TableModel("Pump", (Field("unit", "unit", "symbol", index=True), Field("n", "n", "int", keep_zero=True),
                           Field("at", "at", "timestamp", designated=True)), partition_by="DAY")
VALVE = TableModel("Valve", (Field("unit", "unit", "symbol"), Field("open", "open", "boolean")))
NAMES = ["dock 4", " dock 4", "Dock 4", "é=,\\\t'\"", "pumps"]


def pumps(spark, n=20):
    at = F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id") * 40_000)
    to = F.element_at(F.array(*map(F.lit, NAMES)), (F.col("id") % 5 + 1).cast("int"))
    return spark.range(n).select(F.lit("a").alias("unit"), F.col("id").cast("int").alias("n"), at.alias("at"), to.alias("to"),
                                 F.when(F.col("id") % 2 == 0, "x").otherwise("it's y").alias("who"))


def write(spark, ws):
    valves = spark.createDataFrame([("v", True, "x"), ("w", True, "it's y")], "unit string, open boolean, who string")
    return manytables.append_to_many(spark, ws, [(pumps(spark), PUMP, F.col("to")), (valves, VALVE, F.lit("pumps"))], sender=F.col("who"))


def expected(keep=lambda n: True):
    return {name: [n for n in range(i, 20, 5) if keep(n)] for i, name in enumerate(NAMES)}


def test_rows_reach_the_table_they_name(spark):
    ws = workspace(prepare(spark))
    found = write(spark, ws)
    for name, want in expected().items():
        rows = tables.rows(spark, found[name]).collect()
        assert sorted(r.n for r in rows if r.n is not None) == want
        assert tables.recorded_name(spark, found[name]) == name
    assert sorted(r.unit for r in tables.rows(spark, found["pumps"]).where("open").collect()) == ["v", "w"]
    assert manytables.append_to_many(spark, ws, [(pumps(spark, 0), PUMP, F.col("to"))]) == {}


def test_stop_between_two_tables_shows_nothing(spark, monkeypatch):
    ws = workspace(prepare(spark))
    found = write(spark, ws)
    before, register, calls = {n: tables.rows(spark, t).count() for n, t in found.items()}, manytables.register, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return register(*args)

    monkeypatch.setattr(manytables, "register", stopping)
    with pytest.raises(KeyboardInterrupt):
        write(spark, ws)
    monkeypatch.undo()
    assert {n: tables.rows(spark, t).count() for n, t in found.items()} == before
    write(spark, ws)
    assert {n: tables.rows(spark, t).count() for n, t in found.items()} == {n: 2 * c for n, c in before.items()}


def test_withdrawal_stopped_at_each_step(spark, monkeypatch):
    """Other rows stay, even those that equal a withdrawn one."""
    for stop in (1, 2, 3, 5, None):
        ws = workspace(prepare(spark))
        found = write(spark, ws)
        tables.append(spark, conform(pumps(spark, 1), PUMP), PUMP, found["pumps"], True)  # the same row as the first one of x, without a sender
        compact(spark, found["pumps"])
        drop, calls = manytables.spec_of, []

        def stopping(spec):
            calls.append(spec)
            if len(calls) == stop:
                raise KeyboardInterrupt
            return drop(spec)

        monkeypatch.setattr(manytables, "spec_of", stopping)
        if stop:
            with pytest.raises(KeyboardInterrupt):
                manytables.withdraw(spark, ws, "x")
        monkeypatch.undo()
        if not stop:
            assert manytables.withdraw(spark, ws, "x") > 0
        for again in range(2):
            left = {name: sorted(r.n for r in tables.rows(spark, fq).collect() if r.n is not None) for name, fq in found.items()}
            want = expected(lambda n: n % 2 == 1)
            assert left == want | {"pumps": sorted(want["pumps"] + [0])}
            manytables.withdraw(spark, ws, "x")
        assert manytables.withdraw(spark, ws, "x") == 0


def test_migration(spark):
    ws = workspace(prepare(spark))
    fq = ingest(spark, ws, pumps(spark), PUMP)
    wide = replace(PUMP, partition_by="MONTH", fields=(replace(PUMP.fields[0], column="pump"), replace(PUMP.fields[1], kind="long"), PUMP.fields[2]))
    want = sorted((r.unit, r.n, r.at) for r in tables.rows(spark, fq).collect())
    assert migration.migrate(spark, ws, wide) and not migration.migrate(spark, ws, wide)
    rows = tables.rows(spark, fq)
    assert sorted((r.pump, r.n, r.at) for r in rows.collect()) == want
    assert dict(rows.dtypes)["n"] == "bigint" and {len(r.ts_part) for r in rows.collect()} == {7}
    for refused, rule in ((PUMP, "kind_narrowed"), (replace(wide, fields=wide.fields[1:]), "column_lost")):
        with pytest.raises(ModelError) as e:
            migration.migrate(spark, ws, refused)
        assert e.value.rule == rule
    assert tables.rows(spark, fq).count() == len(want)
    ingest(spark, ws, pumps(spark, 3), wide)
    assert tables.rows(spark, fq).count() == len(want) + 3


def test_last_before_against_brute_force(spark):
    rng = random.Random(5)
    sets = [[(rng.choice(["a", "A", "b", None]), rng.choice([None, *range(0, 400_000, 9_000)]), rng.choice([None, 1, 2, 3]), i) for i in range(150)]
            for _ in range(2)]
    left, right = (spark.createDataFrame(rows, "k string, s long, tie int, v int").select("k", F.timestamp_seconds("s").alias("t"), "tie", "v")
                   for rows in sets)
    got = {r.v: r.last and r.last.v for r in last_before(left, right, ["k"], "t", ["tie"]).collect()}
    want = {}
    for k, s, _, v in sets[0]:
        fit = [(s2, tie or 0, v2) for k2, s2, tie, v2 in sets[1] if None not in (k, s, s2) and k2 == k and s2 <= s]
        want[v] = max(fit)[2] if fit else None
    assert got == want
    assert last_before(left.limit(0), right, ["k"], "t").count() == 0
    assert {r.last for r in last_before(left, right.limit(0), ["k"], "t").collect()} == {None}
