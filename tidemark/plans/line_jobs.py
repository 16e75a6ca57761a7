"""Jobs over line-protocol text: export, framing, loading, quarantine,
schema inference and traffic reports."""

from __future__ import annotations

import uuid
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import TableModel
from tidemark.operators import compare
from tidemark.operators.conform import Now, bind_json_types, conform, rejects
from tidemark.plans.common import RUN_TIME, declarations_of, model, read_table, start
from tidemark.plans.ingest_jobs import events_table, orders_table, readings_table, users_table
from tidemark.session import Workspace, spread
from tidemark.sources import declarations, linefiles, linereader, lines, tables
from tidemark.sources.ingest import ensure_table, quarantine

# Records per exported text file; a reader frames each file whole.
LINES_PER_FILE = 50_000

# Models whose tables receive line records.
LINE_MODELS = ("Reading", "User")


# -- export --------------------------------------------------------------------

def _export(spark: SparkSession, ws: Workspace, fq: str, m: TableModel, name: str) -> DataFrame:
    stored = tables.rows(spark, fq)
    lines.write_lines(stored, m, ws.path("lines", name), max_records_per_file=LINES_PER_FILE)
    return lines.to_lines(stored, m)


def export_readings_as_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Ingest readings, write every row as a line to text files, and return
    the lines (each with its LF)."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    return _export(spark, ws, fq, tables.model_of(spark, fq), "readings")


def export_users_as_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    fq = users_table(spark, data_dir, now, ws)
    return _export(spark, ws, fq, tables.model_of(spark, fq), "users")


def export_events_as_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    fq = events_table(spark, data_dir, now, ws)
    return _export(spark, ws, fq, tables.model_of(spark, fq), "events")


def export_orders_as_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    fq = orders_table(spark, data_dir, now, ws)
    return _export(spark, ws, fq, tables.model_of(spark, fq), "orders")


def _export_shared(spark: SparkSession, data_dir: str, source: str, model_name: str, now: Now) -> DataFrame:
    ws = start(spark)
    m = model(spark, data_dir, model_name)
    rows = conform(spread(read_table(spark, data_dir, source)), m, now)
    lines.write_lines(rows, m, ws.path("lines", source), max_records_per_file=LINES_PER_FILE)
    return lines.to_lines(rows, m)


def export_documents_as_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Render ``documents`` under ``DocumentRow``: long multi-line texts are
    escaped whole; there is no designated time, hence no trailer."""
    return _export_shared(spark, data_dir, "documents", "DocumentRow", now)


def export_pages_as_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    return _export_shared(spark, data_dir, "pages", "PageRow", now)


# -- framing and parsing -------------------------------------------------------

def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line messages, spread over every core before regex work."""
    return spread(read_table(spark, data_dir, "line_messages"))


def frame_line_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every message body, numbered within its message."""
    start(spark)
    return linereader.frame_records(messages(spark, data_dir), "body", keep=("message_id",))


def line_models(spark: SparkSession, data_dir: str, names: Sequence[str] = LINE_MODELS) -> list[TableModel]:
    models = declarations.load_models(declarations_of(spark, data_dir))
    return [models[n] for n in names if n in models]


def parsed_records(spark: SparkSession, data_dir: str, ws: Workspace,
                   keep: Sequence[str] = ("message_id",)) -> DataFrame:
    """Framed and judged records of all messages, staged once in the
    workspace so that every output of a job reads the same parse."""
    recs = linereader.frame_records(messages(spark, data_dir), "body", keep=keep)
    return ws.stage(linereader.parse_records(recs, line_models(spark, data_dir)), "parsed_records")


def _load(spark: SparkSession, data_dir: str, model_name: str, now: Now) -> DataFrame:
    ws = start(spark)
    parsed = parsed_records(spark, data_dir, ws)
    m = model(spark, data_dir, model_name)
    rows = linereader.typed_rows(parsed, m, now, keep=("message_id", "seq"))
    fq = ensure_table(spark, ws, m)
    tables.append(spark, rows.drop("message_id", "seq"), m, fq)
    quarantine(spark, ws, linereader.bad(parsed).where(F.col("table_name") == m.table_name), now)
    return rows


def load_reading_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Parse ``readings`` records of the line messages into typed rows,
    append them to ``readings`` and quarantine the rejected ones."""
    return _load(spark, data_dir, "Reading", now)


def load_user_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    return _load(spark, data_dir, "User", now)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Write every malformed or non-conforming record, raw, to the line
    quarantine and return them with a reason."""
    ws = start(spark)
    bad = linereader.bad(parsed_records(spark, data_dir, ws))
    fq = quarantine(spark, ws, bad, now)
    return tables.rows(spark, fq).select("message_id", "seq", "record", "reason")


def _unmodeled_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Every table named by a declaration, valid or not."""
    return [r[0] for r in declarations.all_table_names(declarations_of(spark, data_dir)).collect()]


def infer_line_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column kinds implied by good records of tables without a model."""
    ws = start(spark)
    return linereader.infer_schemas(parsed_records(spark, data_dir, ws), _unmodeled_tables(spark, data_dir))


def ingest_unmodeled_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Create a table per unmodeled line table from its inferred schema and
    append its records; returns each table's name, columns and row count."""
    from tidemark.sources.schemaless import ingest_schemaless

    ws = start(spark)
    parsed = parsed_records(spark, data_dir, ws)
    written = ingest_schemaless(spark, ws, parsed, _unmodeled_tables(spark, data_dir), now)
    out = None
    for name, fq in sorted(written.items()):
        t = tables.rows(spark, fq)
        one = t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(t.columns)).alias("columns"), "rows")
        out = one if out is None else out.unionByName(one)
    if out is None:
        return spark.createDataFrame([], "table_name string, columns int, rows bigint")
    return out


# -- reports -------------------------------------------------------------------

def ingest_volume_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, records and body bytes per sender and arrival day."""
    start(spark)
    m = messages(spark, data_dir)
    per_msg = m.select(
        "sender",
        F.to_date("received_at").alias("day"),
        F.size(linereader.frame(F.col("body"))).cast("bigint").alias("records"),
        F.octet_length("body").cast("bigint").alias("bytes"),
    )
    return per_msg.groupBy("sender", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("records").alias("records"),
        F.sum("bytes").alias("body_bytes"),
    )


def line_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bad records per sender and arrival day."""
    ws = start(spark)
    parsed = parsed_records(spark, data_dir, ws, keep=("sender", "received_at"))
    return parsed.groupBy("sender", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_records"),
    )


def records_per_table_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bad records per target table name and arrival day."""
    ws = start(spark)
    parsed = parsed_records(spark, data_dir, ws, keep=("received_at",))
    return parsed.groupBy(
        linereader.record_table_name(F.col("record")).alias("table_name"),
        F.to_date("received_at").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_records"),
    )


def retried_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose body repeats an earlier message of the same sender.
    Bodies are hashed once and the small digest rows staged, so the
    aggregate and the join both read them instead of the bodies."""
    from tidemark.operators.profile import message_digests, repeated_bodies

    ws = start(spark)
    digests = ws.stage(message_digests(messages(spark, data_dir)), "message_digests")
    return repeated_bodies(digests)


def unpack_binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the base64 ``payload`` of readings line records, flagging
    texts that are not valid padded base64."""
    from tidemark.functions import codecs

    ws = start(spark)
    parsed = parsed_records(spark, data_dir, ws)
    raw = linereader.field_raw("payload")
    others_ok = F.col("structural_reason").isNull() & F.forall(
        "bad_values", lambda k: k == F.lit("payload"))
    rows = parsed.where((F.col("table_name") == "readings") & raw.isNotNull() & others_ok)
    text = linereader._inner(raw)
    valid = raw.rlike(linereader.QUOTED) & F.coalesce(codecs.is_base64_text(text), F.lit(False))
    return rows.select(
        "message_id", "seq", valid.alias("valid"),
        F.when(valid, F.unbase64(text)).alias("payload"),
    )


# -- round trips and mixed feeds ----------------------------------------------

def line_round_trip_check(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Export the readings table as line files, read the files back, parse
    them and compare the two multisets of rows."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    m = tables.model_of(spark, fq)
    path = ws.path("lines", "readings")
    stored = tables.rows(spark, fq)
    lines.write_lines(stored, m, path, max_records_per_file=LINES_PER_FILE)
    parsed = ws.stage(linereader.parse_records(linefiles.records_of_files(spark, path), [m]), "parsed_lines")
    back = linereader.typed_rows(parsed, m, now)
    return compare.multiset_difference(stored, back, m)


def document_line_round_trip(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Export ``documents`` as line files, frame and parse them back, and
    compare with the documents whose zero values are NULL."""
    ws = start(spark)
    m = model(spark, data_dir, "DocumentRow")
    rows = conform(spread(read_table(spark, data_dir, "documents")), m, now)
    path = ws.path("lines", "documents")
    lines.write_lines(rows, m, path, max_records_per_file=LINES_PER_FILE)
    parsed = ws.stage(linereader.parse_records(linefiles.records_of_files(spark, path), [m]), "parsed_lines")
    back = linereader.typed_rows(parsed, m, now)
    cols = [lf.column for lf in m.leaves()]
    return compare.multiset_difference(rows.select(*cols), back.select(*cols), m)


def ingest_all_reading_feeds(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """One readings table fed by typed records and by line records."""
    from tidemark.sources.ingest import ingest

    ws = start(spark)
    m = model(spark, data_dir, "Reading")
    fq = ingest(spark, ws, read_table(spark, data_dir, "sensor_readings"), m, now=now)
    parsed = parsed_records(spark, data_dir, ws)
    tables.append(spark, linereader.typed_rows(parsed, m, now), m, fq)
    quarantine(spark, ws, linereader.bad(parsed).where(F.col("table_name") == m.table_name), now)
    return tables.rows(spark, fq)


def rebuild_readings_without_retries(spark: SparkSession, data_dir: str, now: Now = RUN_TIME,
                                     ws: Optional[Workspace] = None) -> DataFrame:
    """Rebuild the readings table of a workspace from both feeds without the
    copies that client retries left: records resent with their id, and messages
    whose body repeats an earlier one of their sender.

    The new table is written in full under a name of its own before it takes
    the place of the one there is."""
    from tidemark.operators.profile import message_digests, repeated_bodies

    ws = ws or start(spark)
    records = read_table(spark, data_dir, "sensor_readings").dropDuplicates(["reading_id"])
    m = bind_json_types(model(spark, data_dir, "Reading"), records.schema)
    name = f"{m.table_name}_{uuid.uuid4().hex[:12]}"
    built = ensure_table(spark, ws, m, name)
    tables.append(spark, conform(records, m, now), m, built)
    quarantine(spark, ws, rejects(records, m), now)
    digests = ws.stage(message_digests(messages(spark, data_dir)), "message_digests")
    first = messages(spark, data_dir).join(repeated_bodies(digests).select("message_id"), "message_id", "left_anti")
    framed = linereader.frame_records(first, "body", keep=("message_id",))
    parsed = ws.stage(linereader.parse_records(framed, line_models(spark, data_dir)), "parsed_records")
    tables.append(spark, linereader.typed_rows(parsed, m, now), m, built)
    quarantine(spark, ws, linereader.bad(parsed).where(F.col("table_name") == m.table_name), now)
    fq = ws.table(m.table_name)
    tables.put_in_place(spark, built, fq)
    return tables.rows(spark, fq)
