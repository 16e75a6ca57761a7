"""Commits cut by rows and time.  All records are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark import Field, TableModel
from tidemark.session import prepare, workspace
from tidemark.sources import commits, tables
from tidemark.streaming import bounded

MODEL = TableModel("Pump", (Field("n", "n", "long", keep_zero=True), Field("grade", "grade", "char"), Field("at", "at", "timestamp", designated=True)))
SCHEMA = "n long, grade string, at timestamp, came long"


def cut(times, max_rows, lag):
    """The commits of ordered times, one row after another."""
    out = []
    for t in times:
        if not out or len(out[-1]) == max_rows or t >= out[-1][0] + lag:
            out.append([])
        out[-1].append(t)
    return [(i, len(c), c[0], c[-1]) for i, c in enumerate(out, 1)]


@pytest.mark.parametrize("stop", [None, 2])
def test_commits_are_the_same_after_a_stop(spark, tmp_path, monkeypatch, stop):
    rng = random.Random(3)
    times = sorted(rng.choice(range(1, 4000)) for _ in range(60)) + [9000, 9001]
    rows = spark.createDataFrame([(i, "xy" if i % 9 == 4 else None, None, t) for i, t in enumerate(times)], SCHEMA)
    rows = rows.withColumn("came", F.timestamp_seconds("came"))
    ws, path = workspace(prepare(spark)), str(tmp_path / "feed")
    feed = bounded.BoundedCommits(ws, MODEL, "came", 13, dt.timedelta(seconds=700), ["n"])
    run = lambda: feed.start(spark, spark.readStream.schema(rows.schema).parquet(path), True).awaitTermination()
    rows.where("n < 35").repartition(3).write.parquet(path)
    if stop:
        append, calls = tables.append, []

        def stopping(spark, df, model, *rest):
            calls.append(model.name)
            if calls.count("IngestCommit") == stop:
                raise RuntimeError("stopped")
            append(spark, df, model, *rest)

        monkeypatch.setattr(tables, "append", stopping)
        with pytest.raises(Exception):
            run()
        monkeypatch.undo()
    run()
    rows.where("n >= 35").repartition(2).write.mode("append").parquet(path)
    run()
    for _ in range(2):
        feed.close(spark, rows.schema)
    got = [(r.commit, r.rows, r.f, r.l) for r in feed.commits(spark).orderBy("commit").select(
        "commit", "rows", F.unix_seconds("first_received_at").alias("f"), F.unix_seconds("last_received_at").alias("l")).collect()]
    good = [t for i, t in enumerate(times) if i % 9 != 4]
    assert got == cut(good, 13, 700)
    assert sorted(r.n for r in tables.rows(spark, ws.table("pumps")).collect()) == [i for i in range(62) if i % 9 != 4]


def test_full_commits_are_stored_together(spark, tmp_path, monkeypatch):
    ws, path, writes = workspace(prepare(spark)), str(tmp_path / "feed"), []
    rows = spark.range(60).selectExpr("id as n", "string(null) as grade", "timestamp(null) as at", "timestamp_seconds(id) as came")
    rows.repartition(3).write.parquet(path)
    write_files = commits.write_files
    monkeypatch.setattr(commits, "write_files", lambda *a: writes.append(1) or write_files(*a))
    feed = bounded.BoundedCommits(ws, MODEL, "came", 2, dt.timedelta(days=1), ["n"])
    feed.start(spark, spark.readStream.schema(rows.schema).parquet(path), True).awaitTermination()
    assert [tuple(r) for r in feed.commits(spark).select("commit", "rows").orderBy("commit").collect()] == [(i, 2) for i in range(1, 31)]
    assert sorted(r.n for r in tables.rows(spark, ws.table("pumps")).collect()) == list(range(60))
    assert len(writes) < 15
