"""Continuous ingestion with Structured Streaming.

Every stream writer uses ``foreachBatch`` and commits each micro-batch under
its own number (see ``sources.commits``).  A batch sent again after a stop is
found to be there and changes nothing, so one query may feed several tables:
those that got the batch before the stop skip it, the others get it now.  A
restart resumes from the query's checkpoint and adds no rows.

Records are neither deduplicated nor dropped for lateness: no watermark
is used, since a record's event time may lie years ahead of arrival.
"""

from __future__ import annotations

import uuid
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.model import TableModel
from tidemark.operators.conform import Now, bind_json_types, check_source, conform, rejects
from tidemark.session import Workspace, spread
from tidemark.sources import linereader, lines, schemaless, tables
from tidemark.sources.ingest import ensure_table, quarantine, quarantine_table
from tidemark.streaming.policy import apply_policy


def start_query(sdf: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, model: Optional[TableModel],
           available_now: bool, name: str) -> StreamingQuery:
    name = f"{name}_{uuid.uuid4().hex[:8]}"
    writer = sdf.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    if model is not None:
        writer = apply_policy(writer, model, available_now)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    sdf: DataFrame,
    model: TableModel,
    ws: Workspace,
    now: Now = None,
    available_now: bool = False,
    table: Optional[str] = None,
    source: str = "records",
) -> list[StreamingQuery]:
    """Append a stream of records to the model's table, and their rejects to
    the quarantine.

    Several streams may feed one table, each under its own ``source``, next to
    any number of appends."""
    check_source(sdf.schema, model)
    model = bind_json_types(model, sdf.schema)
    name = table or model.table_name
    fq = ensure_table(spark, ws, model, name)
    quarantine_table(spark, ws)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.append(batch.sparkSession, conform(batch, model, now), model, fq, True, source, batch_id)
        quarantine(batch.sparkSession, ws, rejects(batch, model.with_table(table)), now, f"{source} of {name}", batch_id)

    return [start_query(sdf, write, ws.checkpoint(f"{source}-{name}"), model, available_now, name)]


def ingest_line_stream(
    spark: SparkSession,
    messages: DataFrame,
    models: Sequence[TableModel],
    ws: Workspace,
    exclude_unmodeled: Sequence[str] = (),
    now: Now = None,
    available_now: bool = False,
    targets: Sequence[str] = ("models", "quarantine", "unmodeled"),
    source: str = "lines",
) -> list[StreamingQuery]:
    """Load a stream of line messages (``message_id``, ``body``) into the
    chosen targets: ``models`` (modeled records into their tables),
    ``quarantine`` (bad records into the quarantine) and ``unmodeled``
    (records of other tables into tables created and widened as their columns
    appear).  One query feeds them all, so each message is parsed once, on every
    core even where a micro-batch has few files."""
    found = {m.table_name: ensure_table(spark, ws, m) for m in (models if "models" in targets else ())}
    quarantine_table(spark, ws)
    excluded = [*exclude_unmodeled, *(m.table_name for m in models)]

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        records = linereader.frame_records(spread(batch), "body", keep=("message_id",))
        parsed = linereader.parse_records(records, models).persist()
        try:
            for m in models if found else ():
                tables.append(s, linereader.typed_rows(parsed, m, now), m, found[m.table_name], True, source, batch_id)
            if "quarantine" in targets:
                quarantine(s, ws, linereader.bad(parsed), now, source, batch_id)
            if "unmodeled" in targets:
                schemaless.ingest_schemaless(s, ws, parsed, excluded, now, source, batch_id)
        finally:
            parsed.unpersist()

    return [start_query(messages, write, ws.checkpoint(source), models[0] if models else None, available_now, source)]


def export_stream(
    spark: SparkSession,
    sdf: DataFrame,
    model: TableModel,
    path: str,
    checkpoint: str,
    max_records_per_file: int = 50_000,
    available_now: bool = False,
) -> StreamingQuery:
    """Render a stream of stored rows as line files under ``path``.  Each
    micro-batch overwrites its own folder ``batch=<id>``, so a replay writes
    no line twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines.write_lines(batch, model, f"{path}/batch={int(batch_id)}",
                          max_records_per_file=max_records_per_file, mode="overwrite")

    return start_query(sdf, write, checkpoint, None, available_now, "export_lines")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries to finish (an ``availableNow`` run ends by itself)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.stop()
