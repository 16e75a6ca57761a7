"""Jobs that read ingested tables back, look rows up and report on them,
and the column conversion jobs over the input records."""

from __future__ import annotations

import datetime as _dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codecs
from tidemark.operators import profile, query, records
from tidemark.operators.asof import last_before
from tidemark.operators.conform import Now, conform
from tidemark.plans.common import RUN_TIME, model, read_table, start
from tidemark.plans.ingest_jobs import events_table, readings_table, users_table
from tidemark.sources import tables

UTC = _dt.timezone.utc


# -- read back -----------------------------------------------------------------

def read_back_users(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Ingest users, then read them back as nested ``User`` records."""
    ws = start(spark)
    fq = users_table(spark, data_dir, now, ws)
    return records.as_records(tables.rows(spark, fq), tables.model_of(spark, fq))


def read_back_readings(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    return records.as_records(tables.rows(spark, fq), tables.model_of(spark, fq))


def apply_column_decoders(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Read users back with per-column decoders: ``body`` as base64 text,
    ``email`` folded to lower case and ``birthday`` as epoch microseconds.
    A decoder that yields nothing for a stored value fails the read."""
    ws = start(spark)
    fq = users_table(spark, data_dir, now, ws)
    m = tables.model_of(spark, fq).with_decoders({
        "body": records.checked(codecs.to_base64_text, "body is not decodable"),
        "email": records.checked(lambda c: F.lower(F.trim(c)), "email is not decodable"),
        "birthday": records.checked(codecs.epoch_us, "birthday is out of range"),
    })
    return records.as_records(tables.rows(spark, fq), m)


# -- lookups -------------------------------------------------------------------

DEVICE = "sn-0a17-c0de42"
DEVICE_START = _dt.datetime(2026, 2, 1, tzinfo=UTC)
DEVICE_END = _dt.datetime(2026, 2, 8, tzinfo=UTC)
EMAIL = "ops.alerts@mail.test"


def lookup_device_readings(spark: SparkSession, data_dir: str, device: str = DEVICE,
                           start_at: Optional[_dt.datetime] = DEVICE_START,
                           end_at: Optional[_dt.datetime] = DEVICE_END, now: Now = RUN_TIME) -> DataFrame:
    """One device's readings with ``start <= ts < end``, reading only the
    partitions those bounds allow."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    m = tables.model_of(spark, fq)
    return query.lookup(tables.rows(spark, fq), m, {"device": device}, ["ts", "metric", "value"], start_at, end_at)


def lookup_user_by_email(spark: SparkSession, data_dir: str, email: str = EMAIL, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    fq = users_table(spark, data_dir, now, ws)
    return query.lookup(tables.rows(spark, fq), tables.model_of(spark, fq), {"email": email}, ["name", "email", "ts"])


def newest_readings(spark: SparkSession, data_dir: str, n: int = 10, now: Now = RUN_TIME) -> DataFrame:
    """The ``n`` readings with the greatest ``ts`` (ties: greater reading_id,
    NULL last)."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    return query.newest(spark, fq, n, [F.col("reading_id").desc_nulls_last()], ["reading_id", "device", "metric", "value", "ts"])


def match_readings_in_time(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Each voltage with the current last measured on the same device."""
    ws = start(spark)
    rows = tables.rows(spark, readings_table(spark, data_dir, now, ws))
    measured = rows.where("device IS NOT NULL AND NOT isnan(value) AND abs(value) < double('infinity')")
    voltages = measured.where("metric = 'voltage_v'").select("reading_id", "device", "ts", F.col("value").alias("voltage"))
    currents = measured.where("metric = 'current_a'").select("device", "ts", "reading_id", F.col("value").alias("current"))
    out = last_before(voltages, currents, ["device"], "ts", ["reading_id"])
    return out.select(*voltages.columns, F.col("last.ts").alias("current_ts"), "last.current")


def newest_purchase_event(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Ingest events by day and return the newest ``purchase`` event."""
    ws = start(spark)
    fq = events_table(spark, data_dir, now, ws)
    return query.newest(spark, fq, 1, [F.col("event_id").desc_nulls_last()], ["event_id", "ts", "user_id", "event_type", "value"],
                        F.col("event_type") == "purchase")


def latest_reading_per_device(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """The most recent reading of every (device, metric)."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    return profile.latest_per_key(tables.rows(spark, fq), ["device", "metric"], ["ts", "reading_id"],
                                  ["ts", "value", "reading_id"])


READINGS_SINCE_SQL = """
SELECT reading_id, device, site, metric, value, raw_count, status, ok, grade, ts,
       sampled_ms, loc_lat, loc_lon, loc_alt_m, payload, attrs, trace_id
FROM IDENTIFIER(:readings)
WHERE device = :device AND ts >= :since AND ts_part >= :since_part
"""


def run_sql_over_tables(spark: SparkSession, data_dir: str, device: str = DEVICE,
                        since: _dt.datetime = DEVICE_START, now: Now = RUN_TIME) -> DataFrame:
    """Run parameterized SQL over the ingested readings table and map the
    result to ``Reading`` records."""
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    users_table(spark, data_dir, now, ws)
    m = tables.model_of(spark, fq)
    args = {"readings": fq.replace("`", ""), "device": device, "since": since,
            "since_part": since.strftime("%Y-%m-%d")}
    return query.sql(spark, READINGS_SINCE_SQL, args, m)


# -- reports -------------------------------------------------------------------

def partition_row_counts(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    """Rows the readings table would hold per partition, for every unit."""
    start(spark)
    rows = conform(read_table(spark, data_dir, "sensor_readings"), model(spark, data_dir, "Reading"), now)
    return profile.partition_counts(rows, "ts")


def table_time_bounds(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    r = readings_table(spark, data_dir, now, ws)
    u = users_table(spark, data_dir, now, ws)
    return profile.time_bounds(tables.rows(spark, r), "ts", "readings").unionByName(
        profile.time_bounds(tables.rows(spark, u), "ts", "users"))


def symbol_cardinality(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    return profile.symbol_cardinality(tables.rows(spark, fq), tables.model_of(spark, fq))


def approx_symbol_cardinality(spark: SparkSession, data_dir: str, now: Now = RUN_TIME) -> DataFrame:
    ws = start(spark)
    fq = readings_table(spark, data_dir, now, ws)
    return profile.approx_symbol_cardinality(tables.rows(spark, fq), tables.model_of(spark, fq))


def late_rows_beyond_lag(spark: SparkSession, data_dir: str, lag_seconds: float = 240) -> DataFrame:
    start(spark)
    return profile.late_rows(read_table(spark, data_dir, "sensor_readings"), lag_seconds, "reading_id", ["device"])


OLDEST = _dt.datetime(2000, 1, 1, tzinfo=UTC)


def event_time_anomalies(spark: SparkSession, data_dir: str, oldest: _dt.datetime = OLDEST,
                         ahead: _dt.timedelta = _dt.timedelta(days=1)) -> DataFrame:
    start(spark)
    r = profile.time_anomalies(read_table(spark, data_dir, "sensor_readings"), "sensor_readings",
                               "reading_id", oldest, ahead)
    u = profile.time_anomalies(read_table(spark, data_dir, "user_records"), "user_records",
                               "record_id", oldest, ahead)
    return r.unionByName(u)


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    return profile.duplicates(read_table(spark, data_dir, "sensor_readings"), "reading_id")


# -- column conversions --------------------------------------------------------

def pack_binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    sr = read_table(spark, data_dir, "sensor_readings")
    return sr.select("reading_id", codecs.to_base64_text(F.col("payload")).alias("payload_b64"))


def pack_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    sr = read_table(spark, data_dir, "sensor_readings")
    text = codecs.to_json_text(F.col("attrs"), sr.schema["attrs"].dataType)
    return sr.select("reading_id", text.alias("attrs_json"),
                     codecs.to_base64_text(F.encode(text, "UTF-8")).alias("attrs_b64"))


def unpack_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    ev = read_table(spark, data_dir, "events")
    parsed = codecs.is_json_object(F.col("props"))
    return ev.select("event_id", codecs.json_integer_member(F.col("props"), "k").alias("k"),
                     F.coalesce(parsed, F.lit(False)).alias("parsed"))


def normalize_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    sr = read_table(spark, data_dir, "sensor_readings")
    return sr.select("reading_id", F.timestamp_millis("sampled_ms").alias("sampled_at"))


def time_columns_to_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    start(spark)
    sr = read_table(spark, data_dir, "sensor_readings")
    return sr.select(
        "reading_id",
        codecs.epoch_us(F.col("ts")).alias("ts_us"),
        codecs.epoch_ns(F.col("ts")).alias("ts_ns"),
        codecs.epoch_ms(F.col("received_at")).alias("received_ms"),
    )
