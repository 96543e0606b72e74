"""Append-only, versioned outputs.

Jobs never delete or overwrite earlier output.  Each run writes a new version
folder ``<out>/v=<utc time>-<id>``; a version is complete once Spark has
written its ``_SUCCESS`` marker, and readers take the latest complete version.
A rerun therefore replaces what readers see without duplicating rows, and a
failed run leaves the previous version in place.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from mise.sources.raw import list_names, path_exists

MARKER = "_SUCCESS"


def new_version_path(out: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(out, f"v={stamp}-{uuid.uuid4().hex[:8]}")


def write_version(df: DataFrame, out: str, fmt: str = "parquet", partition_cols: tuple[str, ...] = (),
                  options: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version under ``out`` and return the version's path."""
    path = new_version_path(out)
    w: DataFrameWriter = df.write.mode("errorifexists")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.format(fmt).save(path)
    return path


def latest_version(spark: SparkSession, out: str) -> str | None:
    """The newest complete version under ``out`` (None when there is none)."""
    versions = sorted((n for n in list_names(spark, out) if n.startswith("v=")), reverse=True)
    for v in versions:
        path = os.path.join(out, v)
        if path_exists(spark, os.path.join(path, MARKER)):
            return path
    return None


def read_latest(spark: SparkSession, out: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """The rows of the newest complete version under ``out``."""
    path = latest_version(spark, out)
    if path is None:
        raise FileNotFoundError(f"no complete version under {out}")
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)
