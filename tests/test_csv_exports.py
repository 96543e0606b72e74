"""CSV export conversion on a small made-up vendor file with odd cells."""

import csv
import datetime
import decimal
import io
import os
import random

from mise.sources import csv_exports


def test_typed_csv(spark, scratch):
    path = os.path.join(scratch, "payments.csv")
    # Made-up export: BOM, header variants, currency and percent text, two timestamp layouts, bad cells.
    text = ("﻿ Payment ID ,Net Sales,Tip %,Paid At,Hours,Qty,Voided\n"
            "1,\"$1,234.50\",30.1%,2025-01-03 18:30:00,7:30,,Yes\n"
            "2,abc,,01/04/2025 09:05,x:y,3,no\n"
            "3,$0.99,5%,2025-01-05,8,-1, YES \n")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    cols = {"payment_id": "count", "net_sales": "money", "tip_%": "percent", "paid_at": "timestamp",
            "hours": "hours", "qty": "count_or_one", "voided": "flag", "register": "text"}
    typed, quality = csv_exports.read_csv_export(spark, path, cols)
    rows = {r["payment_id"]: r for r in typed.collect()}
    assert rows[1]["net_sales"] == decimal.Decimal("1234.50")
    assert abs(rows[1]["tip_%"] - 0.301) < 1e-12
    assert rows[1]["paid_at"] == datetime.datetime(2025, 1, 3, 18, 30)
    assert rows[1]["hours"] == 7.5 and rows[1]["qty"] == 1 and rows[1]["voided"] is True
    assert rows[2]["net_sales"] == decimal.Decimal("0.00") and rows[2]["tip_%"] is None
    assert rows[2]["paid_at"] == datetime.datetime(2025, 1, 4, 9, 5) and rows[2]["hours"] == 0.0
    assert rows[3]["paid_at"] == datetime.datetime(2025, 1, 5) and rows[3]["voided"] is True
    issues = {(r["column"], r["issue"]): r["rows"] for r in quality.collect()}
    assert issues[("register", "missing_column")] == 1
    assert issues[("*", "undecodable_rows")] == 0


def test_large_file_with_quoted_line_breaks(spark, scratch):
    """Many tasks read one file; its rows are those that Python's reader finds."""
    rng = random.Random(11)
    cell = lambda: "".join(rng.choices(["a", "é", ",", '"', "\n", "\r\n", " ", "word"], k=rng.randint(1, 12))).strip() or "x"
    rows = [[str(i), cell(), cell()] for i in range(4000)]
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\r\n").writerows([["Id", "Notes", "More Notes"], *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        records = csv_exports.csv_records(spark, path).orderBy("record_no").collect()
        assert [next(csv.reader(io.StringIO(r["record"], newline=""))) for r in records][1:] == rows
        typed, quality = csv_exports.read_csv_export(spark, path, {"id": "count", "notes": "text", "more_notes": "text"})
        assert sorted(tuple(r) for r in typed.collect()) == [(int(i), a, b) for i, a, b in rows]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_damaged_file_is_read_by_line(spark, scratch):
    # Made-up file whose last quote is missing; the other file keeps its line break.
    for name, text in (("a.csv", 'n,t\n1,"one\n2,two\n'), ("b.csv", 'n,t\n3,"thr\nee"\n')):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    got = csv_exports.csv_records(spark, scratch).orderBy("file", "record_no").collect()
    assert [r["record"] for r in got] == ["n,t", '1,"one', "2,two", "n,t", '3,"thr\nee"']


def test_latin_text(spark, scratch):
    path = os.path.join(scratch, "latin.csv")
    with open(path, "w", encoding="latin-1") as f:
        f.write("name\ncafé\n")
    typed, quality = csv_exports.read_csv_export(spark, path, {"name": "text"}, "ISO-8859-1")
    assert [r["name"] for r in typed.collect()] == ["café"]
    _, wrong = csv_exports.read_csv_export(spark, path, {"name": "text"})
    assert [r["rows"] for r in wrong.filter("issue = 'undecodable_rows'").collect()] == [1]
