"""Streaming jobs: daily sales, void watch, bill-line landing and the reservation state.

Each ``*_stream`` function processes what has landed in its export folder and
returns when done (``availableNow``); calling it again later continues from
the checkpoint.  Each ``*_table`` function reads the current result, and each
``compact_*`` function merges the batches written so far to keep that read short;
streams whose tables are small against their input do so themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, norm, ratio, severity_level, sum0, zero_if_null
from mise.sources import landed
from mise.sources.ingest import INGEST_RECEIPT_LINES_SCHEMA, typed_lines
from mise.sources.schemas import RAW_SCHEMAS
from mise.streaming.common import (batch_writer, compact_batches, read_batches, read_stream, run_available,
                                   without_copies, write_batch)

VOID_ALERT_THRESHOLD = 0.02
#: A stream merges its batches when a run leaves this many of them.
BATCHES_TO_COMPACT = 8

# ---------------------------------------------------------------- daily sales

STREAMING_DAILY_SALES_SCHEMA = (
    "location_id bigint, business_date date, net_sales decimal(28,2), bills bigint, covers bigint"
)
_DAILY_DELTA = "location_id bigint, business_date date, net_sales decimal(28,2), bills bigint, covers bigint"


def daily_sales_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Keep per-(location, day) sales deltas current as receipt exports land."""
    s = read_stream(spark, folder, "receipts", files_per_batch)
    bills = without_copies(s.filter(norm("status") == "closed"), ["receipt_id"])

    def delta(batch: DataFrame) -> DataFrame:
        return batch.groupBy("location_id", F.to_date("opened_at").alias("business_date")).agg(
            F.sum("net_total").alias("net_sales"), F.count(F.lit(1)).alias("bills"),
            sum0(zero_if_null("covers")).alias("covers"))

    run_available(bills, batch_writer(out, delta), checkpoint)
    compact_daily_sales(spark, out, BATCHES_TO_COMPACT)


def _daily_totals(deltas: DataFrame) -> DataFrame:
    agg = deltas.groupBy("location_id", "business_date").agg(
        F.sum("net_sales").alias("net_sales"), F.sum("bills").alias("bills"), F.sum("covers").alias("covers"))
    return conform(agg, _DAILY_DELTA)


def daily_sales_table(spark: SparkSession, out: str) -> DataFrame:
    return conform(_daily_totals(read_batches(spark, out, _DAILY_DELTA)), STREAMING_DAILY_SALES_SCHEMA)


def compact_daily_sales(spark: SparkSession, out: str, least: int = 2) -> None:
    compact_batches(spark, out, _DAILY_DELTA, _daily_totals, least)


# ---------------------------------------------------------------- void watch

STREAMING_VOID_WATCH_SCHEMA = (
    "location_id bigint, window_start timestamp_ntz, bills bigint, voids bigint, void_rate double, level string"
)
_VOID_DELTA = "location_id bigint, window_start timestamp_ntz, bills bigint, voids bigint"


def void_watch_stream(spark: SparkSession, folder: str, out: str, alerts: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Per-(location, hour) bill and void counts as receipts land; windows at Alert are written to ``alerts``."""
    s = read_stream(spark, folder, "receipts", files_per_batch)
    bills = without_copies(s, ["receipt_id"])

    def delta(batch: DataFrame) -> DataFrame:
        return batch.groupBy("location_id", F.date_trunc("hour", "opened_at").cast("timestamp_ntz")
                             .alias("window_start")).agg(
            F.count(F.lit(1)).alias("bills"), F.count(F.when(norm("status") == "void", 1)).alias("voids"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = delta(batch).persist()  # the batch is read, and its copies are removed, once
        write_batch(counts, out, batch_id)
        keys = ["location_id", "window_start"]
        touched = read_batches(spark, out, _VOID_DELTA).join(counts.select(*keys), keys, "left_semi")
        write_batch(_with_void_level(touched).filter(F.col("level") == "Alert"), alerts, batch_id)
        counts.unpersist()

    run_available(bills, write, checkpoint)
    compact_void_watch(spark, out, BATCHES_TO_COMPACT)


def _hourly_totals(deltas: DataFrame) -> DataFrame:
    agg = deltas.groupBy("location_id", "window_start").agg(F.sum("bills").alias("bills"), F.sum("voids").alias("voids"))
    return conform(agg, _VOID_DELTA)


def _with_void_level(deltas: DataFrame) -> DataFrame:
    agg = _hourly_totals(deltas).withColumn("void_rate", ratio("voids", "bills"))
    return conform(agg.withColumn("level", severity_level("void_rate", VOID_ALERT_THRESHOLD)),
                   STREAMING_VOID_WATCH_SCHEMA)


def void_watch_table(spark: SparkSession, out: str) -> DataFrame:
    return _with_void_level(read_batches(spark, out, _VOID_DELTA))


def compact_void_watch(spark: SparkSession, out: str, least: int = 2) -> None:
    compact_batches(spark, out, _VOID_DELTA, _hourly_totals, least)


# ---------------------------------------------------------------- line landing


def line_ingest_stream(spark: SparkSession, folder: str, out: str, quarantine: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Land bill lines exactly once per line_id; lines whose money does not add up also go to quarantine.

    Lines are typed before their copies are looked for, so that only columns of the line table are read and shuffled.
    """
    s = read_stream(spark, folder, "receipt_lines", files_per_batch)
    lines = without_copies(typed_lines(s), ["line_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, out, batch_id)
        write_batch(batch.filter(~F.col("money_ok")), quarantine, batch_id)
        batch.unpersist()

    run_available(lines, write, checkpoint)


def line_table(spark: SparkSession, out: str) -> DataFrame:
    return conform(read_batches(spark, out, INGEST_RECEIPT_LINES_SCHEMA), INGEST_RECEIPT_LINES_SCHEMA)


def compact_lines(spark: SparkSession, out: str) -> None:
    compact_batches(spark, out, INGEST_RECEIPT_LINES_SCHEMA)


# ---------------------------------------------------------------- reservation state

STREAMING_RESERVATION_STATE_SCHEMA = (
    "reservation_id bigint, location_id bigint, updated_at timestamp_ntz, reserved_for timestamp_ntz, "
    "status string, versions bigint"
)


_BOOKING = RAW_SCHEMAS["reservation_versions"] + ", versions bigint"


def reservation_state_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Upsert each batch of the change feed: every booking that it touches gets its new current row.

    The state holds one row per booking and a hash of each version seen, so that copies count once
    however late they arrive.
    """
    feed = read_stream(spark, folder, "reservation_versions", files_per_batch)
    changed = feed.groupBy("reservation_id").agg(
        landed.latest_version_of(feed.columns).alias("cur"), F.size(F.collect_set(F.xxhash64(*feed.columns))).alias("versions"))
    run_available(changed, batch_writer(out, lambda b: conform(b.select("cur.*", "versions"), _BOOKING)), checkpoint, "update")
    compact_reservations(spark, out, BATCHES_TO_COMPACT)


def _newest_rows(bookings: DataFrame) -> DataFrame:
    """One row per booking: a row that has seen more versions was written later."""
    return bookings.groupBy("reservation_id").agg(F.max_by(F.struct(*bookings.columns), "versions").alias("cur")).select("cur.*")


def reservation_state_table(spark: SparkSession, out: str) -> DataFrame:
    """The current row of every booking."""
    cur = landed.with_reservation_parts(_newest_rows(read_batches(spark, out, _BOOKING)))
    return conform(cur.withColumn("status", F.col("status_n")), STREAMING_RESERVATION_STATE_SCHEMA)


def compact_reservations(spark: SparkSession, out: str, least: int = 2) -> None:
    compact_batches(spark, out, _BOOKING, _newest_rows, least)
