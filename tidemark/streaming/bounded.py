"""Stream commits that end at a number of rows or at a time lag.

Where consumers want commits of an even size, the micro-batches of a stream do
not fit: they follow the files that arrive.  Here each micro-batch is put in
order behind the rows that the one before left over, and cut into commits.  A
commit takes the oldest rows, at most ``max_rows`` of them, and only those that
came less than ``lag`` after its first one.  Rows that may still get company wait
for the next micro-batch, or for ``close``.

Full commits that follow one another are stored with one write, each still whole
or not at all, so the number of jobs hardly grows with the number of commits.

Commits are numbered, and each micro-batch notes where it stopped, so one that is
sent again after a stop makes the same commits and changes nothing.  Rows must
come in order from one micro-batch to the next; within one they may not.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.model import Field, TableModel
from tidemark.operators.conform import Now, REJECT_COLUMN, bind_json_types, check_source, conform, conform_all, reject_reason, rejects
from tidemark.session import Workspace
from tidemark.sources import tables
from tidemark.sources.commits import BATCH_COLUMN
from tidemark.sources.ingest import ensure_table, quarantine
from tidemark.streaming.ingest import start_query

# What each commit holds, and where each micro-batch stopped.
COMMITS = TableModel("IngestCommit", (
    Field("feed", "feed", "symbol"), Field("commit", "commit", "long"), Field("rows", "rows", "long"),
    Field("first", "first_received_at", "timestamp"), Field("last", "last_received_at", "timestamp")))
STOPS = TableModel("IngestStop", (
    Field("feed", "feed", "symbol"), Field("batch", "batch", "long", keep_zero=True),
    Field("commits", "commits", "long", keep_zero=True), Field("waiting", "waiting", "string")))


TOGETHER = 256  # commits stored with one write, at most


@dataclass(frozen=True)
class BoundedCommits:
    """A feed of records into the table of ``model``, with ``clock`` as the time
    that orders them (not NULL) and ``ties`` to order those of one instant."""

    ws: Workspace
    model: TableModel
    clock: str
    max_rows: int
    lag: dt.timedelta
    ties: Sequence[str] = ()
    feed: str = "bounded"
    now: Now = None

    def start(self, spark: SparkSession, sdf: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Commit a stream of records as they fill up commits."""
        check_source(sdf.schema, self.model)
        return start_query(sdf, self._take, self.ws.checkpoint(self.feed), None, available_now, self.feed)

    def close(self, spark: SparkSession, schema) -> None:
        """Commit the rows that still wait, as when a feed has ended."""
        stop = self._stop(spark, None)
        if stop is not None and stop.waiting:
            self._cut(spark.read.schema(schema).parquet(stop.waiting), stop.batch + 1, stop.commits, True)

    def commits(self, spark: SparkSession) -> DataFrame:
        """One row per commit: ``commit``, ``rows``, ``first_received_at`` and
        ``last_received_at``."""
        made = tables.rows(spark, ensure_table(spark, self.ws, COMMITS)).where(F.col("feed") == self.feed)
        return made.select("commit", "rows", "first_received_at", "last_received_at")

    def _stop(self, spark: SparkSession, before: Optional[int]):
        """Where the last micro-batch stopped, or the last one before a number."""
        stops = tables.rows(spark, ensure_table(spark, self.ws, STOPS)).where(F.col("feed") == self.feed)
        stops = stops if before is None else stops.where(F.col("batch") < before)
        return stops.orderBy(F.desc("batch")).first()

    def _take(self, batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        quarantine(spark, self.ws, rejects(batch, self.model), self.now, self.feed, number)
        rows, stop = batch.where(reject_reason(self.model, batch.schema).isNull()), self._stop(spark, number)
        if stop is not None and stop.waiting:
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(stop.waiting))
        self._cut(rows, number, stop.commits if stop else 0, False)

    def _cut(self, rows: DataFrame, number: int, done: int, closing: bool) -> None:
        """Store all full commits of ``rows``, and the last one when closing."""
        spark, clock = rows.sparkSession, F.unix_micros(F.col(self.clock).cast("timestamp"))
        model = bind_json_types(self.model, rows.schema)
        fq = ensure_table(spark, self.ws, model)
        order = [clock, *[F.col(c).asc_nulls_first() for c in self.ties], F.xxhash64(*rows.columns)]
        # In a sorted frame this id is the number of the task and then that of the
        # row within it, so a count per task turns it into the row's position.
        placed = self.ws.stage(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), f"{self.feed}_{number}")
        task = F.shiftright("_id", 33)
        starts, total = [], 0
        for r in placed.groupBy(task.alias("task")).count().orderBy("task").collect():  # one row per task
            starts.append((r.task, total))
            total += r["count"]

        def id_at(position: int) -> int:
            part, start = next((t, s) for t, s in reversed(starts) if s <= position)
            return (part << 33) + position - start

        def between(first: int, end: int) -> DataFrame:
            part = placed.where(F.col("_id") >= id_at(first))
            return part if end >= total else part.where(F.col("_id") < id_at(end))

        lag, places = self.lag // dt.timedelta(microseconds=1), F.broadcast(spark.createDataFrame(starts, "_task long, _start long"))

        def numbered(first: int, end: int) -> DataFrame:
            """Rows with the number of the commit they are in if all are full."""
            place = F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1) - first
            part = between(first, end).join(places, task == F.col("_task"))
            return part.withColumn(BATCH_COLUMN, F.floor(place / self.max_rows).cast("long") + done + 1).drop("_task", "_start")

        at, ahead = 0, 1
        while at < total:
            end = min(at + ahead * self.max_rows, total)
            found = (numbered(at, end).groupBy(BATCH_COLUMN).agg(F.count("*").alias("n"), F.min(clock).alias("first"), F.max(clock).alias("last"))
                     .orderBy(BATCH_COLUMN).collect())  # one row per commit
            made = [(r.n, r.first, r.last) for r in itertools.takewhile(lambda r: r.n == self.max_rows and r.last < r.first + lag, found)]
            ahead = min(2 * ahead, TOGETHER) if made else 1
            if not made:
                begun = found[0].first
                fit = (between(at, at + self.max_rows).where(clock < begun + lag)
                       .agg(F.count("*").alias("n"), F.max(clock).alias("last")).first())
                if at + fit.n == total and not closing:
                    break
                made = [(fit.n, begun, fit.last)]
            taken = sum(n for n, _, _ in made)
            rows = conform_all(numbered(at, at + taken).drop("_id"), model, self.now, [F.col(BATCH_COLUMN)])
            tables.append_each(spark, rows.where(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN), model, fq, self.feed)
            self._note(spark, COMMITS, done + 1, [(self.feed, done + i, *commit) for i, commit in enumerate(made, 1)],
                       "feed string, commit long, rows long, first long, last long")
            done += len(made)
            at += taken
        waiting = None
        if at < total:
            waiting = self.ws.path("staging", f"{self.feed}-waiting-{number}-{done}-{placed.inputFiles()[0].split('/')[-2]}")
            between(at, total).drop("_id").write.parquet(waiting)
        self._note(spark, STOPS, number, [(self.feed, number, done, waiting)], "feed string, batch long, commits long, waiting string")

    def _note(self, spark: SparkSession, model: TableModel, number: int, rows: list[tuple], schema: str) -> None:
        note = conform(spark.createDataFrame(rows, schema), model, self.now)
        tables.append(spark, note, model, ensure_table(spark, self.ws, model), False, self.feed, number)
