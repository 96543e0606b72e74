"""Landing jobs write partitioned silver tables that a rerun replaces, with quarantine and quality metrics."""

import os

from pyspark.sql import functions as F

from mise.sources import ingest
from mise.sources.outputs import read_latest


def test_receipts_rerun_does_not_duplicate(spark, odd, scratch):
    out = os.path.join(scratch, "receipts")
    ingest.land_receipts(spark, odd, out)
    ingest.land_receipts(spark, odd, out)
    assert len([n for n in os.listdir(out) if n.startswith("v=")]) == 2
    landed = read_latest(spark, out)
    assert {"location_id", "month"} <= set(landed.columns)
    assert landed.count() == landed.select("receipt_id").distinct().count() == ingest.ingest_receipts(spark, odd).count()


def test_lines_quarantine_holds_bad_money(spark, odd, scratch):
    out, q = os.path.join(scratch, "lines"), os.path.join(scratch, "quarantine")
    ingest.land_receipt_lines(spark, odd, out, q)
    lines = read_latest(spark, out)
    bad = read_latest(spark, q, schema=ingest.INGEST_RECEIPT_LINES_SCHEMA + ", month string")
    assert lines.count() == lines.select("line_id").distinct().count()
    assert bad.count() == lines.filter(~F.col("money_ok")).count()


def test_shift_hours_metric(spark, odd, scratch):
    out, m = os.path.join(scratch, "shifts"), os.path.join(scratch, "hours_metric")
    ingest.land_shifts(spark, odd, out, m)
    metric = read_latest(spark, m).agg(F.sum("unparsable_hours")).first()[0]
    raw = spark.read.parquet(f"{odd}/shifts.parquet").dropDuplicates(["shift_id"])
    expect = raw.filter(~F.coalesce(F.trim("hours_worked").rlike(r"^\d+(:\d+)?$"), F.lit(False))).count()
    assert metric == expect > 0
