"""Stream jobs whose input is a table the library itself writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.conform import Now
from tidemark.plans.common import RUN_TIME, start
from tidemark.plans.ingest_jobs import readings_table
from tidemark.sources import linefiles, tables
from tidemark.streaming.ingest import await_all, export_stream

# Files of the readings table each micro-batch picks up.
FILES_PER_BATCH = 4


def stream_export_lines(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Ingest readings, then render the table's appended rows as line files
    with a stream; the stream is run, stopped and run again from its
    checkpoint.  Returns the lines found in the output folder."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    m = tables.model_of(spark, fq)
    path, checkpoint = ws.path("stream_lines", "readings"), ws.checkpoint("stream_lines")
    for _ in range(2):
        rows = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH).table(fq.replace("`", ""))
        await_all([export_stream(spark, rows, m, path, checkpoint, available_now=True)])
    return linefiles.records_of_files(spark, path).select(
        F.concat(F.col("record"), F.lit("\n")).alias("line"))
