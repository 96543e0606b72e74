"""Landing of vendors' CSV exports: made-up files in each layout, and a plain-Python version over whole tables."""

import csv
import datetime
import io
import os
from decimal import Decimal

from mise.sources import pos_exports
from mise.sources.outputs import read_latest
from mise.sources.raw import read_raw
from mise.sources.schemas import RAW_SCHEMAS

# Made-up export files, with the odd headers, quotes and money that vendors send.
FILES = [
    (1, 7, "pos_s", "transactions", datetime.datetime(2025, 2, 1),
     '\ufeffDate, transaction id ,EVENT_TYPE,Team_Member,Net_Sales,Tip\r\n'
     '2025-01-05 12:30:00,T1,Payment," Ann ","$1,234.50",n/a\r\n01/06/2025 09:00:00,T2,Refund,,-$5.00,\r\n'),
    (2, 7, "pos_s", "transactions", datetime.datetime(2025, 2, 2),
     'Date,Transaction_ID,Event_Type,Team_Member,Net_Sales,Tip\n2025-01-05 12:30:00,T1,Payment,Ann,1234.50,3.00\n'),
    (3, 8, "pos_l", "receipts", datetime.datetime(2025, 2, 1),
     'Receipt_ID,Creation_Date,Username,Net_Total,Tip,Number_of_Seats,Void_Status\nR1,2025-01-07,Bo,10,1,4, Voided \n'),
    (4, 9, "pos_t", "detailed_sales", datetime.datetime(2025, 2, 1),
     'Bill Number,Date,Time,Waiter,Seats,Menu Item,Menu Category,Quantity,Net Sales,Tip,Is Void,Is Return,Notes\n'
     '5,01/08/2025,18:15:00,Cy,2,Soup,,x,8.00,1.00,No,No,"two\nlines, ""quoted"""\n'
     '5,01/08/2025,18:15:00,Cy,2,Soup,,x,8.00,0,No,No,\n5,01/08/2025,18:15:00,Cy,2,Tea,Drinks,3,2.00,0,YES,No,\n'),
    (5, 9, "pos_t", "detailed_sales", datetime.datetime(2025, 2, 3), 'Bill Number,Date\n5,01/08/2025\n'),
    (6, 9, "pos_t", "shift_report", datetime.datetime(2025, 2, 3),
     'Staff_Member,Job_Title,Clock_In,Hours_Worked,Hourly_Rate,Pay\nCy,Server,01/08/2025 10:00:00,7:30,20,150\n'
     'Cy,Server,soon,8,20,160\n'),
]


def exports(spark):
    rows = [(i, loc, system, name, at, text) for i, loc, system, name, at, text in FILES]
    return spark.createDataFrame([*rows, rows[0], rows[3]], RAW_SCHEMAS["pos_exports"])


def test_bills_of_three_layouts(spark):
    found = {(r.location_id, r.bill_ref): tuple(r)[2:] for r in pos_exports.pos_bills(exports(spark)).collect()}
    assert found == {
        (7, "T1"): (datetime.datetime(2025, 1, 5, 12, 30), "Ann", None, Decimal("1234.50"), Decimal("3.00"), "closed"),
        (7, "T2"): (datetime.datetime(2025, 1, 6, 9), None, None, Decimal("-5.00"), Decimal("0.00"), "refund"),
        (8, "R1"): (datetime.datetime(2025, 1, 7), "Bo", 4, Decimal("10.00"), Decimal("1.00"), "void"),
        (9, "5"): (datetime.datetime(2025, 1, 8, 18, 15), "Cy", 2, Decimal("16.00"), Decimal("1.00"), "closed"),
    }
    period = pos_exports.pos_bills(exports(spark), datetime.date(2025, 1, 6), datetime.date(2025, 1, 7)).collect()
    assert {r.bill_ref for r in period} == {"T2", "R1"}


def test_lines_and_shifts(spark):
    lines = sorted(tuple(r) for r in pos_exports.pos_lines(exports(spark)).collect())
    soup = (9, "5", "Soup", "Unknown", 1, Decimal("8.00"), False)
    assert lines == [soup, soup, (9, "5", "Tea", "Drinks", 3, Decimal("2.00"), True)]
    shifts = pos_exports.pos_shifts(pos_exports.pos_shift_rows(exports(spark))).collect()
    assert [tuple(r) for r in shifts] == [
        (9, "Cy", "Server", datetime.datetime(2025, 1, 8, 10), 7.5, Decimal("20.00"), Decimal("150.00"))]


def test_landing_writes_and_reports(spark, odd, scratch):
    for _ in range(2):
        pos_exports.land_pos_exports(spark, odd, scratch)
    bills = read_latest(spark, os.path.join(scratch, "bills"))
    assert bills.count() == bills.select("location_id", "bill_ref").distinct().count() > 0
    assert read_latest(spark, os.path.join(scratch, "incomplete_files")).count() > 0


def test_bills_of_whole_tables(spark, sf001):
    """Net sales and tip of every bill against dictionaries filled file by file, the newest last."""
    def amount(text):
        try:
            return Decimal(text.strip().replace("$", "").replace(",", ""))
        except ArithmeticError:
            return Decimal(0)

    table = read_raw(spark, sf001, "pos_exports").toPandas().sort_values(["exported_at", "export_id"])
    expected = {}
    for e in table.itertuples():
        if e.export_name not in pos_exports.BILL_LAYOUTS:
            continue
        rows = csv.reader(io.StringIO(e.content.lstrip("\ufeff"), newline=""))
        header = [h.strip().lower().replace(" ", "_") for h in next(rows)]
        if set(pos_exports.BILL_LAYOUTS[e.export_name]) - {""} - set(header):
            continue
        file = {}
        for cells in filter(None, rows):
            r = dict(zip(header, cells, strict=False))
            if e.export_name == "detailed_sales":
                net, tip = file.get(r["bill_number"].strip(), (0, 0))
                if r["is_void"].strip().lower() != "yes":
                    net, tip = net + amount(r["net_sales"]), tip + amount(r["tip"])
                file[r["bill_number"].strip()] = net, tip
            else:
                key, net = ("transaction_id", "net_sales") if e.export_name == "transactions" else ("receipt_id", "net_total")
                file[r[key].strip()] = amount(r[net]), amount(r["tip"])
        expected |= {(e.location_id, bill): values for bill, values in file.items()}
    found = {(r.location_id, r.bill_ref): (r.net_sales, r.tip) for r in pos_exports.pos_csv_landing(spark, sf001).collect()}
    assert found == expected
