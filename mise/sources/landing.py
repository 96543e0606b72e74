"""Landing all exports once, so that reports read clean tables.

Raw exports hold rows that were sent again, and every report that reads them has to remove these first.
:func:`land_exports` does it once and writes each table by month; :func:`landed_exports` gives the newest
complete version of all tables as the input of any report.  A landing that fails leaves the one before in use.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mise.sources import landed
from mise.sources.ingest import ROW_COUNTS, table_row_counts, write_partitioned
from mise.sources.outputs import read_latest, write_version
from mise.sources.raw import Exports, exports_of, month_number, read_raw, without_copies
from mise.sources.schemas import PERIOD_COLUMNS

#: Names the version of each table that belongs to a landing, and the folder of the exports; written last.
CATALOG = "catalog"


def land_exports(spark: SparkSession, root: str | Exports, out: str) -> None:
    """Write the tables with a time of their own, without copies, and the row counts of the exports under ``out``.

    Bookings keep their current row only, with the number of its versions.  The other tables are small
    directories that hold each row once; they stay where they are.
    """
    written = []
    for name, when in PERIOD_COLUMNS.items():
        rows = read_raw(spark, root, name)
        rows = landed.current_versions(rows) if name == "reservation_versions" else without_copies(root, name, rows)
        by_month = rows.withColumn("month", F.coalesce(month_number(when), F.lit(0)))
        written.append((name, write_partitioned(by_month, os.path.join(out, name), "month")))
    written.append((ROW_COUNTS, write_version(table_row_counts(spark, root), os.path.join(out, ROW_COUNTS))))
    catalog = spark.createDataFrame(written, "name string, path string").withColumn("folder", F.lit(exports_of(root).folder))
    write_version(catalog, os.path.join(out, CATALOG))


def landed_exports(spark: SparkSession, out: str, start: datetime.date | None = None, end: datetime.date | None = None) -> Exports:
    """The newest landing under ``out``, optionally of a reporting period only, both ends included."""
    tables = read_latest(spark, os.path.join(out, CATALOG)).collect()  # one row per table
    return Exports(tables[0]["folder"], start, end, landed={r["name"]: r["path"] for r in tables})
