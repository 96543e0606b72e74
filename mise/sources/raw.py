"""The tables that reports read: raw exports or their landed copies, optionally of a reporting period."""

from __future__ import annotations

import datetime
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.sources.schemas import COPY_KEYS, PERIOD_COLUMNS, RAW_SCHEMAS


@dataclass(frozen=True)
class Exports:
    """Where a report's tables lie, and the days it is about.

    Every report takes it in place of the plain folder of raw exports.  With a period, rows count by their own
    time (:data:`mise.sources.schemas.PERIOD_COLUMNS`), both ends included; tables without one are read whole.
    """

    folder: str
    start: datetime.date | None = None
    end: datetime.date | None = None
    #: Tables that are read as empty.
    missing: frozenset[str] = frozenset()
    #: Folders of landed tables, which hold no copies and are partitioned by month.
    landed: Mapping[str, str] = field(default_factory=dict)

    def in_period(self, name: str) -> Column | None:
        """Whether a row of a table lies in the period; None if all do."""
        column, sides = PERIOD_COLUMNS.get(name), []
        if column and self.start:
            sides.append(F.col(column) >= F.lit(self.start))
        if column and self.end:
            sides.append(F.col(column) < F.lit(self.end + datetime.timedelta(days=1)))
        return sides[0] & sides[-1] if sides else None


def month_number(day) -> Column | int:
    """202503 for a day of March 2025."""
    if isinstance(day, datetime.date):
        return day.year * 100 + day.month
    return F.year(day) * 100 + F.month(day)


def exports_of(root: str | Exports) -> Exports:
    return root if isinstance(root, Exports) else Exports(root)


def table_path(root: str | Exports, name: str) -> str:
    exports = exports_of(root)
    return exports.landed.get(name) or os.path.join(exports.folder, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str | Exports, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference), and only the rows of the reporting period.

    A change feed is read whole, as only its current rows tell which ones belong to the period.
    """
    exports = exports_of(root)
    if name in exports.missing:
        return empty_raw(spark, name)
    schema, in_period = RAW_SCHEMAS[name], exports.in_period(name)
    if name not in exports.landed:
        rows = spark.read.schema(schema).parquet(table_path(exports, name))
        return rows if in_period is None or name == "reservation_versions" else rows.filter(in_period)
    if name == "reservation_versions":
        schema += ", versions bigint"
    rows = spark.read.schema(f"{schema}, month int").parquet(table_path(exports, name))
    if in_period is not None:
        first, last = month_number(exports.start or datetime.date.min), month_number(exports.end or datetime.date.max)
        rows = rows.filter(in_period & F.col("month").between(first, last))
    return rows.drop("month")


def without_copies(root: str | Exports, name: str, rows: DataFrame) -> DataFrame:
    """One row per row id of a table; landed tables are so already."""
    return rows if name in exports_of(root).landed else rows.dropDuplicates([COPY_KEYS[name]])


def empty_raw(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame of an export's schema, for optional domains that are absent."""
    return spark.createDataFrame([], RAW_SCHEMAS[name])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names (local, HDFS, object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def read_optional(spark: SparkSession, root: str | Exports, name: str) -> DataFrame:
    """Like :func:`read_raw`, but an absent export gives an empty frame."""
    if not path_exists(spark, table_path(root, name)):
        return empty_raw(spark, name)
    return read_raw(spark, root, name)
