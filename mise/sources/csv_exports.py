"""Typed reading of point-of-sale CSV exports.

Vendor exports arrive as CSV with header variants ('Net Sales ', 'net sales'),
currency text ('$1,234.50'), percent text ('30.1%'), several timestamp formats
and 'H:MM' hour text.  The file is read with every column as text (no schema
inference pass), headers are normalised, and each column is converted by a
declared policy with ``try_`` casts, so a bad cell becomes null (or the
policy's default) instead of failing the job.
"""

from __future__ import annotations

import csv
import io
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.session import ensure_checkpoint_dir
from mise.sources.landed import paid_hours

# Timestamp layouts tried in order for timestamp columns.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm", "MM/dd/yyyy HH:mm",
                     "MM/dd/yyyy hh:mm a", "yyyy-MM-dd")


def normalise_header(name: str) -> str:
    """'  Net Sales ' -> 'net_sales' (outer spaces removed, lower case, inner spaces to underscores)."""
    return re.sub(r"\s+", "_", name.strip().lower()).lstrip("﻿")


def money(c: Column, default_zero: bool = True) -> Column:
    """Currency text to decimal(18,2); '$' and thousands separators removed; bad or empty -> 0 (or null)."""
    v = F.regexp_replace(F.trim(c), r"[$,]", "").try_cast("decimal(18,2)")
    return F.coalesce(v, F.lit(0).cast("decimal(18,2)")) if default_zero else v


def number(c: Column, default=None) -> Column:
    v = F.regexp_replace(F.trim(c), ",", "").try_cast("double")
    return F.coalesce(v, F.lit(default)) if default is not None else v


def integer(c: Column, default=None) -> Column:
    v = F.trim(c).try_cast("int")
    return F.coalesce(v, F.lit(default)) if default is not None else v


def percent(c: Column) -> Column:
    """'30.1%' (or '30.1') -> 0.301."""
    return F.regexp_replace(F.trim(c), "%", "").try_cast("double") / 100.0


def timestamp(c: Column, formats=TIMESTAMP_FORMATS) -> Column:
    t = F.trim(c)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats]).cast("timestamp_ntz")


def yes_no(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)).isin("yes", "y", "true", "1"), F.lit(False))


POLICIES = {
    "text": lambda c: F.trim(c),
    "money": money,
    "money_or_null": lambda c: money(c, default_zero=False),
    "number": number,
    "number_or_zero": lambda c: number(c, 0.0),
    "count": lambda c: integer(c),
    "count_or_one": lambda c: integer(c, 1),
    "percent": percent,
    "timestamp": timestamp,
    "date": lambda c: timestamp(c).cast("date"),
    "hours": lambda c: paid_hours(c),
    "flag": yes_no,
}


# ---------------------------------------------------------------- large files


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """(file, record_no, record): the records of all CSV files under ``path``, also those with line breaks in quoted cells.

    Files are split over tasks at any line.  Whether a line begins a record depends on all quotes before it,
    so the quotes of each block of a file are counted first; a line break after an odd number of them belongs to a cell.
    A file with an odd number of quotes in all is damaged and read line by line.  ``encoding`` is UTF-8 or
    one that has a byte for each character.
    """
    ensure_checkpoint_dir(spark)
    value = F.make_valid_utf8("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), value.alias("value"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = lines.withColumn("quotes", quotes).withColumn("odd", (F.sum("quotes").over(in_block) - F.col("quotes")) % 2).checkpoint()
    # Lines that begin a record, if a block begins outside of a quoted cell or inside of one.
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.count(F.when(F.col("odd") == 0, 1)).alias("outside"), F.count(F.when(F.col("odd") == 1, 1)).alias("inside"))
    in_file = Window.partitionBy("file")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("damaged", F.sum("quotes").over(in_file) % 2 == 1)
              .withColumn("entry", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("begun", F.when(F.col("damaged"), F.col("outside") + F.col("inside"))
                          .when(F.col("entry") == 0, F.col("outside")).otherwise(F.col("inside")))
              .withColumn("before", F.coalesce(F.sum("begun").over(earlier), F.lit(0))).select("file", "block", "damaged", "entry", "before"))
    begins = F.col("damaged") | (F.col("odd") == F.col("entry"))
    numbered = lines.join(blocks, ["file", "block"]).withColumn(
        "record_no", F.col("before") + F.sum(begins.cast("int")).over(in_block))
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))["value"]
    return numbered.groupBy("file", "record_no").agg(F.regexp_replace(F.array_join(pieces, "\n"), "\r$", "").alias("record"))


def read_csv_export(spark: SparkSession, path: str, columns: dict[str, str], encoding: str = "UTF-8"
                    ) -> tuple[DataFrame, DataFrame]:
    """Read one CSV export and convert its columns by policy.

    ``columns`` maps a normalised header to a policy name of :data:`POLICIES`.
    Returns the typed rows (declared columns only; a declared column missing
    from the file is null) and the quality rows: missing declared columns and
    the number of rows holding the replacement character U+FFFD (text that was
    not in the declared encoding).  If ``path`` is a folder, its files share one
    layout.  A file of any size is read by many tasks.
    """
    records = csv_records(spark, path, encoding).checkpoint()
    first = records.filter("record_no = 1").orderBy("file").first()
    header = next(csv.reader(io.StringIO(first["record"], newline=""))) if first else []
    names = [normalise_header(name) for name in header]
    present = set(names)
    # Of columns with the same name the first counts.
    fields = [name if name not in names[:i] else f"{name}#{i}" for i, name in enumerate(names)]
    cells = F.from_csv("record", F.lit(T.StructType([T.StructField(f, T.StringType()) for f in fields]).toDDL()), {"escape": '"'})
    raw = records.filter("record_no > 1 and record <> ''").select(cells.alias("cells")).select("cells.*") if fields else records.select()
    typed = raw.select(*[
        (POLICIES[policy](F.col(name)) if name in present else F.lit(None)).alias(name)
        for name, policy in columns.items()])
    missing = [(path, name, "missing_column") for name in columns if name not in present]
    damaged = raw.select(F.lit(path).alias("file"), F.lit("*").alias("column"),
                         F.lit("undecodable_rows").alias("issue"),
                         F.count(F.when(F.concat_ws("\u0001", *[F.col(c) for c in raw.columns]).contains("�"),
                                        1)).alias("rows"))
    quality = spark.createDataFrame([(*m, 1) for m in missing], "file string, column string, issue string, rows bigint") \
        .unionByName(damaged)
    return typed, quality
