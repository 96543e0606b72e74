"""Landing of raw CSV exports from three point-of-sale vendors as canonical bills, lines and shifts.

An export is one row whose ``content`` is a whole CSV file.  Files are parsed
where they lie; the cells that a table needs travel on in the table's own order,
so that everything after the parsing is the same for all vendors.  A file that
lacks a needed column is left out whole and reported by :func:`missing_columns`.

When several files hold the same bill or shift, the newest file counts.
"""

from __future__ import annotations

import csv
import datetime
import io
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, is_yes
from mise.session import ship_package
from mise.sources.csv_exports import integer, money, normalise_header, number
from mise.sources.landed import paid_hours
from mise.sources.outputs import write_version
from mise.sources.raw import read_raw

Layouts = dict[str, tuple[str, ...]]

# The columns of each export, in one order for each table; "" where a vendor has no such column.
BILL_CELLS = ("bill_ref", "date", "time", "server", "covers", "net_sales", "tip", "kind", "is_void", "is_return")
BILL_LAYOUTS: Layouts = {
    "transactions": ("transaction_id", "date", "", "team_member", "", "net_sales", "tip", "event_type", "", ""),
    "receipts": ("receipt_id", "creation_date", "", "username", "number_of_seats", "net_total", "tip", "void_status", "", ""),
    "detailed_sales": ("bill_number", "date", "time", "waiter", "seats", "net_sales", "tip", "", "is_void", "is_return"),
}
LINE_CELLS = ("bill_ref", "item", "category", "quantity", "net_sales", "is_void")
LINE_LAYOUTS: Layouts = {
    "item_details": ("transaction_id", "item_name", "category", "quantity", "net_sales", ""),
    "receipt_items": ("receipt_id", "item_name", "category", "amount", "total_tax_excl_price", ""),
    "detailed_sales": ("bill_number", "menu_item", "menu_category", "quantity", "net_sales", "is_void"),
}
SHIFT_CELLS = ("employee", "job_title", "clock_in", "paid_hours", "hourly_rate", "labor_cost")
SHIFT_LAYOUTS: Layouts = {
    "timecards": ("team_member", "job_title", "clock_in", "paid_hours", "hourly_rate", "labor_cost"),
    "shift_report": ("staff_member", "job_title", "clock_in", "hours_worked", "hourly_rate", "pay"),
    "labor_shifts": ("employee_name", "role", "clock_in", "paid_hours", "hourly_rate", "labor_cost"),
}

ROWS_PER_BATCH = 10_000
CELL_ROWS = ("location_id bigint, export_name string, exported_at timestamp_ntz, export_id bigint, row_no bigint, "
             "cells array<string>, missing array<string>")


def file_rows(content: str | None, needed: tuple[str, ...]) -> Iterator[tuple[list[str | None] | None, list[str]]]:
    """(cells of a row, []) for every row of a CSV file, or one (None, missing columns) if it lacks a needed column."""
    reader = csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline=""))
    header = {normalise_header(name): i for i, name in reversed(list(enumerate(next(reader, []))))}
    missing = [name for name in needed if name and name not in header]
    if missing:
        yield None, missing
        return
    places = [header[name] if name else None for name in needed]
    for row in reader:
        if row:
            yield [row[i] if i is not None and i < len(row) else None for i in places], []


def _parse(layouts: Layouts):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        names = ["location_id", "export_name", "exported_at", "export_id", "row_no", "cells", "missing"]
        types = [pa.int64(), pa.string(), pa.timestamp("us"), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
        rows = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for i in range(batch.num_rows):
                *key, content = (column[i].as_py() for column in batch.columns)
                for row_no, (cells, missing) in enumerate(file_rows(content, layouts[key[1]])):
                    rows.append((*key, row_no, cells, missing))
                    if len(rows) == ROWS_PER_BATCH:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    return parse


def export_rows(exports: DataFrame, layouts: Layouts) -> DataFrame:
    """The rows of all files that ``layouts`` names; a row of the export table that is sent twice counts once."""
    ship_package(exports.sparkSession)
    wanted = exports.filter(F.col("export_name").isin(*layouts)).select(
        "location_id", "export_name", "exported_at", "export_id", "content")
    return wanted.distinct().mapInArrow(_parse(layouts), CELL_ROWS)


def typed_cells(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The cells of complete files as trimmed text columns (blank is null), with ``file``, which orders files by age."""
    return rows.filter(F.size("missing") == 0).select(
        "location_id", "export_name", F.struct("exported_at", "export_id").alias("file"), "row_no",
        *[F.nullif(F.trim(F.col("cells")[i]), F.lit("")).alias(name) for i, name in enumerate(names)])


def missing_columns(exports: DataFrame, layouts: Layouts) -> DataFrame:
    """(location_id, export_name, export_id, missing) of the files that lack a needed column."""
    return export_rows(exports, layouts).filter(F.size("missing") > 0).select(
        "location_id", "export_name", "export_id", "missing")


#: year-month-day or month/day/year, with a time of day or without.
CLOCK = (r"^(?:(\d{4})-(\d{1,2})-(\d{1,2})|(\d{1,2})/(\d{1,2})/(\d{4}))"
         r"(?:[T\s]+(\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d+)?))?)?$")


def clock(text: Column) -> Column:
    """The restaurant's local time that a text of the form :data:`CLOCK` names, else null."""
    part = lambda *groups: F.coalesce(*[F.nullif(F.regexp_extract(text, CLOCK, g), F.lit("")) for g in groups])
    number_or_zero = lambda g: F.coalesce(part(g), F.lit("0"))
    return F.try_make_timestamp_ntz(
        part(1, 6).cast("int"), part(2, 4).cast("int"), part(3, 5).cast("int"), number_or_zero(7).cast("int"),
        number_or_zero(8).cast("int"), number_or_zero(9).cast("decimal(16,6)"))


# ---------------------------------------------------------------- bills

POS_BILLS_SCHEMA = (
    "location_id bigint, bill_ref string, sold_at timestamp_ntz, server string, covers int, net_sales decimal(18,2), "
    "tip decimal(18,2), status string"
)


def pos_bills(exports: DataFrame, start: datetime.date | None = None, end: datetime.date | None = None) -> DataFrame:
    """One row per location and bill, optionally only those sold in a period, both ends included.

    A bill that a file lists line by line has the sums of its lines that are not void.  Rows without a bill number are
    left out.
    """
    rows = typed_cells(export_rows(exports, BILL_LAYOUTS), BILL_CELLS).filter(F.col("bill_ref").isNotNull())
    by_line = F.col("export_name") == "detailed_sales"
    counts = ~is_yes("is_void")
    flag = F.lower("kind")
    status = (F.when((F.col("export_name") == "transactions") & (flag == "refund"), "refund")
              .when((F.col("export_name") == "receipts") & (flag == "voided"), "void").otherwise("closed"))
    rows = rows.select(
        "location_id", "bill_ref", "file", "export_name", "row_no", clock(F.concat_ws(" ", "date", "time")).alias("sold_at"),
        "server", integer(F.col("covers")).alias("covers"), money(F.col("net_sales")).alias("net_sales"),
        money(F.col("tip")).alias("tip"), counts.alias("counts"), is_yes("is_return").alias("returned"), status.alias("status"))
    # Other files have a bill on one row; if one repeats it, the last row counts.
    last = F.struct("sold_at", "server", "covers", "net_sales", "tip", "status")
    bills = rows.groupBy("location_id", "bill_ref", "file", "export_name").agg(
        F.max_by(last, "row_no").alias("last"), F.min_by("sold_at", "row_no").alias("sold_at"),
        F.min_by("server", F.when(F.col("server").isNotNull(), F.col("row_no"))).alias("server"),
        F.max("covers").alias("covers"),
        F.sum(F.when(F.col("counts"), F.col("net_sales")).otherwise(0)).alias("net_sales"),
        F.sum(F.when(F.col("counts"), F.col("tip")).otherwise(0)).alias("tip"),
        F.when(~F.bool_or("counts"), "void").when(F.bool_and(~F.col("counts") | F.col("returned")), "refund")
        .otherwise("closed").alias("status"))
    values = ("sold_at", "server", "covers", "net_sales", "tip", "status")
    bills = bills.select("location_id", "bill_ref", "file", F.struct(
        *[F.when(by_line, F.col(v)).otherwise(F.col(f"last.{v}")).alias(v) for v in values]).alias("bill"))
    newest = bills.groupBy("location_id", "bill_ref").agg(F.max_by("bill", "file").alias("bill")).select(
        "location_id", "bill_ref", "bill.*")
    if start is not None:
        newest = newest.filter(F.to_date("sold_at") >= F.lit(start))
    if end is not None:
        newest = newest.filter(F.to_date("sold_at") <= F.lit(end))
    return conform(newest, POS_BILLS_SCHEMA)


def pos_csv_landing(spark: SparkSession, root: str) -> DataFrame:
    """The bills of all vendors' exports as one table."""
    return pos_bills(read_raw(spark, root, "pos_exports"))


# ---------------------------------------------------------------- lines

POS_LINES_SCHEMA = (
    "location_id bigint, bill_ref string, item string, category string, quantity int, net_sales decimal(18,2), is_void boolean"
)


def pos_lines(exports: DataFrame) -> DataFrame:
    """One row per line of the newest file that holds its bill; equal lines are separate sales."""
    rows = typed_cells(export_rows(exports, LINE_LAYOUTS), LINE_CELLS)
    bill = ["location_id", "export_name", "bill_ref"]
    newest = rows.groupBy(*bill).agg(F.max("file").alias("newest")).select(*[F.col(c).alias(f"_{c}") for c in bill], "newest")
    same = F.col("file") == F.col("newest")
    for c in bill:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return conform(rows.join(newest, same, "left_semi").select(
        "location_id", "bill_ref", "item", F.coalesce("category", F.lit("Unknown")).alias("category"),
        integer(F.col("quantity"), 1).alias("quantity"), money(F.col("net_sales")).alias("net_sales"),
        is_yes("is_void").alias("is_void")), POS_LINES_SCHEMA)


def line_csv_landing(spark: SparkSession, root: str) -> DataFrame:
    """The bill lines of all vendors' exports as one table."""
    return pos_lines(read_raw(spark, root, "pos_exports"))


# ---------------------------------------------------------------- shifts

POS_SHIFTS_SCHEMA = (
    "location_id bigint, employee string, job_title string, clock_in timestamp_ntz, paid_hours double, "
    "hourly_rate decimal(18,2), labor_cost decimal(18,2)"
)


def pos_shift_rows(exports: DataFrame) -> DataFrame:
    """Every time card of the exports; ``clock_in`` is null where it can't be read."""
    hours = F.when(F.col("export_name") == "shift_report", paid_hours("paid_hours")).otherwise(number(F.col("paid_hours"), 0.0))
    return typed_cells(export_rows(exports, SHIFT_LAYOUTS), SHIFT_CELLS).select(
        "location_id", "employee", "job_title", clock(F.col("clock_in")).alias("clock_in"), F.coalesce(hours, F.lit(0.0)).alias("paid_hours"),
        money(F.col("hourly_rate")).alias("hourly_rate"), money(F.col("labor_cost")).alias("labor_cost"), "file", "row_no",
        F.col("clock_in").alias("clock_in_text"))


def pos_shifts(rows: DataFrame) -> DataFrame:
    """One row per location, employee and clock-in: the last one of the newest file."""
    values = F.struct("job_title", "paid_hours", "hourly_rate", "labor_cost")
    return conform(rows.filter(F.col("clock_in").isNotNull()).groupBy("location_id", "employee", "clock_in").agg(
        F.max_by(values, F.struct("file", "row_no")).alias("v")).select("location_id", "employee", "clock_in", "v.*"),
        POS_SHIFTS_SCHEMA)


def timecard_csv_landing(spark: SparkSession, root: str) -> DataFrame:
    """The time cards of all vendors' exports as one table."""
    return pos_shifts(pos_shift_rows(read_raw(spark, root, "pos_exports")))


# ---------------------------------------------------------------- writing


def land_pos_exports(spark: SparkSession, root: str, out: str, start: datetime.date | None = None,
                     end: datetime.date | None = None) -> None:
    """Write bills, lines and shifts under ``out``, with the files left out and the time cards without a clock-in.

    Each run writes a new version of every table, so a rerun leaves readers with no row twice.  The period limits the bills.
    """
    exports = read_raw(spark, root, "pos_exports")
    write_version(pos_bills(exports, start, end), os.path.join(out, "bills"))
    write_version(pos_lines(exports), os.path.join(out, "lines"))
    shifts = pos_shift_rows(exports)
    write_version(pos_shifts(shifts), os.path.join(out, "shifts"))
    write_version(shifts.filter(F.col("clock_in").isNull()), os.path.join(out, "unreadable_shifts"))
    incomplete = missing_columns(exports, BILL_LAYOUTS)
    for layouts in (LINE_LAYOUTS, SHIFT_LAYOUTS):
        incomplete = incomplete.unionByName(missing_columns(exports, layouts))
    write_version(incomplete, os.path.join(out, "incomplete_files"))
