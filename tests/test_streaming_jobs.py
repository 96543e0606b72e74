"""Streaming jobs on made-up landing files: alerts, copies across batches and restarts."""

import os

from pyspark.sql import functions as F

from mise.sources.schemas import RAW_SCHEMAS
from mise.streaming import jobs
from mise.streaming.common import batch_paths, read_batches, without_copies, write_batch

RECEIPT_COLS = [f.split(" ")[0] for f in RAW_SCHEMAS["receipts"].split(", ")]


def _receipts(spark, rows):
    """Made-up receipts: (receipt_id, location_id, opened_at, status, net_total, loaded_at)."""
    df = spark.createDataFrame(rows, "receipt_id long, location_id long, opened_at string, status string, "
                                     "net_total string, loaded_at string")
    full = df.select(
        "receipt_id", "location_id", F.col("opened_at").cast("timestamp_ntz").alias("opened_at"),
        F.lit(None).cast("timestamp_ntz").alias("closed_at"), F.lit("Ann").alias("server_name"),
        F.lit(None).cast("string").alias("floor_name"), F.lit(None).cast("string").alias("table_name"),
        F.lit("Dine In").alias("order_type"), F.lit(2).alias("covers"),
        F.col("net_total").cast("decimal(18,2)").alias("gross_total"),
        F.lit(0).cast("decimal(18,2)").alias("discount_total"),
        F.col("net_total").cast("decimal(18,2)").alias("net_total"),
        F.lit(0).cast("decimal(18,2)").alias("tax_total"), F.lit(None).cast("decimal(18,2)").alias("tip"),
        F.lit(None).cast("decimal(18,2)").alias("auto_gratuity"), "status",
        F.lit(None).cast("long").alias("customer_id"), F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
    return full.select(*RECEIPT_COLS)


def test_void_watch_alerts_and_restart(spark, scratch):
    landing, out, alerts, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "alerts", "ckpt"))
    first = [(1, 7, "2025-01-01 18:10:00", "Closed", "10.00", "2025-01-01 23:00:00"),
             (2, 7, "2025-01-01 18:20:00", " VOID", "12.00", "2025-01-01 23:00:00"),
             (3, 7, "2025-01-01 19:05:00", "Closed", "8.00", "2025-01-01 23:00:00")]
    _receipts(spark, first).coalesce(1).write.mode("append").parquet(landing)
    jobs.void_watch_stream(spark, landing, out, alerts, ckpt)
    # second landing after a restart: a re-sent copy of bill 2 and a late bill for the 18 h window
    second = [(2, 7, "2025-01-01 18:20:00", " VOID", "12.00", "2025-01-01 23:00:00"),
              (4, 7, "2025-01-01 18:40:00", "closed", "5.00", "2025-01-12 09:00:00")]
    _receipts(spark, second).coalesce(1).write.mode("append").parquet(landing)
    jobs.void_watch_stream(spark, landing, out, alerts, ckpt)
    got = {str(r["window_start"]): (r["bills"], r["voids"], r["level"])
           for r in jobs.void_watch_table(spark, out).collect()}
    assert got == {"2025-01-01 18:00:00": (3, 1, "Alert"), "2025-01-01 19:00:00": (1, 0, "Normal")}
    alert_rows = read_batches(spark, alerts, jobs.STREAMING_VOID_WATCH_SCHEMA).collect()
    assert alert_rows and all(r["level"] == "Alert" for r in alert_rows)


def test_daily_sales_counts_copies_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    rows = [(1, 7, "2025-01-01 12:00:00", "Closed", "10.00", "2025-01-01 23:00:00"),
            (2, 7, "2025-01-01 13:00:00", "Refund", "4.00", "2025-01-01 23:00:00")]
    _receipts(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    jobs.daily_sales_stream(spark, landing, out, ckpt)
    _receipts(spark, rows[:1]).coalesce(1).write.mode("append").parquet(landing)
    jobs.daily_sales_stream(spark, landing, out, ckpt)
    r = jobs.daily_sales_table(spark, out).collect()
    assert [(x["bills"], float(x["net_sales"])) for x in r] == [(1, 10.0)]


def test_very_late_rows_count(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    # Made-up bills: the second lands two months after the first.
    _receipts(spark, [(1, 7, "2025-03-01 12:00:00", "Closed", "10.00", "2025-03-01 23:00:00")]).coalesce(1).write.parquet(landing)
    jobs.daily_sales_stream(spark, landing, out, ckpt)
    _receipts(spark, [(2, 7, "2025-01-01 12:00:00", "Closed", "4.00", "2025-03-02 23:00:00")]).coalesce(1).write.mode(
        "append").parquet(landing)
    jobs.daily_sales_stream(spark, landing, out, ckpt)
    assert sorted(float(r["net_sales"]) for r in jobs.daily_sales_table(spark, out).collect()) == [4.0, 10.0]


def test_compaction_keeps_the_tables(spark, scratch):
    landing, daily, voids, alerts = (os.path.join(scratch, n) for n in ("landing", "daily", "voids", "alerts"))

    def land(receipt_id, status):  # made-up bills of one hour
        row = (receipt_id, 7, "2025-01-01 12:00:00", status, "10.00", "2025-01-01 23:00:00")
        _receipts(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
        jobs.daily_sales_stream(spark, landing, daily, os.path.join(scratch, "daily-ckpt"))
        jobs.void_watch_stream(spark, landing, voids, alerts, os.path.join(scratch, "voids-ckpt"))

    def tables():
        return jobs.daily_sales_table(spark, daily).collect(), jobs.void_watch_table(spark, voids).collect()

    jobs.compact_daily_sales(spark, daily)  # nothing written yet
    land(1, "Closed")
    land(2, "Void")
    land(3, "Closed")
    before = tables()
    jobs.compact_daily_sales(spark, daily)
    jobs.compact_void_watch(spark, voids)
    assert len(batch_paths(spark, daily)) == len(batch_paths(spark, voids)) == 1
    assert tables() == before
    # The last batch is written again, as after a failure: it is already in the compacted table.
    write_batch(spark.read.parquet(batch_paths(spark, voids)[0]), voids, 2)
    assert tables() == before
    land(4, "Closed")
    (day,), (hour,) = tables()
    assert (day["bills"], float(day["net_sales"]), hour["bills"], hour["voids"]) == (3, 30.0, 4, 1)
    jobs.compact_void_watch(spark, voids)
    assert tables()[1] == [hour] and len(batch_paths(spark, voids)) == 1


def test_lines_land_once_with_the_columns_of_their_table(spark, scratch, monkeypatch):
    """Made-up lines: one sent again after a restart, one without id or quantity, one whose money does not add up."""
    landing, out, quarantine, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "quarantine", "ckpt"))
    shuffled = []
    monkeypatch.setattr(jobs, "without_copies", lambda rows, key: shuffled.append(rows.columns) or without_copies(rows, key))
    for lines in ([(1, " Soup", 2, 10, 10), (None, None, None, 5, 5)], [(1, " Soup", 2, 10, 10), (2, "Tea", -1, 4, 3)]):
        given = spark.createDataFrame(lines, "line_id long, item_name string, quantity int, gross int, net int").withColumn("discount", F.lit(0))
        typed = [column.split(" ") for column in RAW_SCHEMAS["receipt_lines"].split(", ")]
        given.select(*[(F.col(name) if name in given.columns else F.lit(None)).cast(kind).alias(name) for name, kind in typed]) \
            .coalesce(1).write.mode("append").parquet(landing)
        jobs.line_ingest_stream(spark, landing, out, quarantine, ckpt)
    landed = jobs.line_table(spark, out)
    assert all(columns == landed.columns for columns in shuffled)
    assert {(r.line_id, r.item, r.quantity, r.is_return, r.money_ok) for r in landed.collect()} == {
        (1, "Soup", 2, False, True), (None, None, 1, False, True), (2, "Tea", -1, True, False)}
    assert landed.count() == 3
    assert [r.line_id for r in read_batches(spark, quarantine, jobs.INGEST_RECEIPT_LINES_SCHEMA).collect()] == [2]
