"""Schema check on a made-up export folder with a missing table, a missing column and nulls."""

import os

from mise.sources import ingest


def test_schema_check_reports_issues(spark, scratch):
    root = os.path.join(scratch, "exports")
    # Made-up receipts export: tax_total column left out, one null status.
    rows = [(1, 10, "2025-01-01 10:00:00", "Closed", "1.00", "0.00", "1.00", "2025-01-01 12:00:00"),
            (2, 10, "2025-01-01 11:00:00", None, "2.00", "0.00", "2.00", "2025-01-01 12:00:00")]
    df = spark.createDataFrame(rows, "receipt_id long, location_id long, opened_at string, status string, "
                                     "gross_total string, discount_total string, net_total string, loaded_at string")
    df = df.selectExpr("receipt_id", "location_id", "cast(opened_at as timestamp_ntz) as opened_at", "status",
                       "cast(gross_total as decimal(18,2)) as gross_total",
                       "cast(discount_total as decimal(18,2)) as discount_total",
                       "cast(net_total as decimal(18,2)) as net_total", "cast(loaded_at as timestamp_ntz) as loaded_at")
    df.write.parquet(os.path.join(root, "receipts.parquet"))
    got = {(r["table_name"], r["column_name"], r["issue"]): r for r in ingest.schema_check(spark, root).collect()}
    assert ("receipts", "tax_total", "missing_column") in got
    assert got[("receipts", "status", "nulls_in_required")]["detail"] == "1 null values"
    assert got[("receipts", None, "checked")]["detail"].startswith("2 rows")
    assert ("tenders", None, "missing_table") in got
