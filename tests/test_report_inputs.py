"""Reports over landed tables and over a period: the same figures, less work."""

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from mise.operators import cross, delivery, integrity, labor, payments, reservations, sales
from mise.plans import location_report
from mise.sources import ingest, landed
from mise.sources.landing import land_exports, landed_exports
from mise.sources.raw import Exports, read_raw
from mise.sources.schemas import PERIOD_COLUMNS

REPORTS = [sales.sales_kpis, sales.category_performance, payments.tip_summary, labor.labor_kpis, delivery.delivery_kpis,
           reservations.merge_reservations, integrity.operational_flags, ingest.table_row_counts, cross.executive_summary]


@pytest.fixture(scope="module")
def landing(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("landing"))
    land_exports(spark, odd, out)
    return out


def same(a, b):
    """Equal rows; figures in floating point may be summed in another order."""
    rounded = lambda df: df.select([F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    a, b = rounded(a), rounded(b)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_landed_tables_give_the_same_report(spark, odd, landing, report):
    assert same(report(spark, odd), report(spark, landed_exports(spark, landing)))


def test_reports_over_landed_tables_remove_no_copies(spark, odd, landing):
    """Removing copies groups by the row id; over landed tables no such step is planned."""
    groups_by_id = lambda df: re.findall(r"Aggregate\(keys?=\[(?:receipt|line|payment|shift|order)_id#", df._jdf.queryExecution().executedPlan().toString())
    frames = (landed.receipts, landed.lines, landed.tenders, landed.shifts, landed.delivery)
    for frame in frames:
        assert groups_by_id(frame(spark, odd)) and not groups_by_id(frame(spark, landed_exports(spark, landing)))


def test_each_month_has_few_files(landing):
    """The tables are far smaller than a file should be, so a month has one file, however many tasks wrote it."""
    for name in PERIOD_COLUMNS:
        version, = os.listdir(os.path.join(landing, name))
        months = [m for m in os.listdir(os.path.join(landing, name, version)) if m.startswith("month=")]
        assert len(months) >= 6
        for month in months:
            assert len([f for f in os.listdir(os.path.join(landing, name, version, month)) if f.endswith(".parquet")]) == 1


def test_newest_landing_is_read(spark, odd, scratch):
    land_exports(spark, odd, scratch)
    first = landed_exports(spark, scratch)
    land_exports(spark, Exports(odd, end=datetime.date(2024, 12, 31)), scratch)
    second = landed_exports(spark, scratch)
    assert first.landed["receipts"] != second.landed["receipts"]
    assert landed.receipts(spark, first).count() > landed.receipts(spark, second).count() > 0
    with pytest.raises(FileNotFoundError):
        landed_exports(spark, os.path.join(scratch, "nothing"))


FIRST, LAST = datetime.date(2024, 12, 15), datetime.date(2025, 1, 10)


def in_period(column):
    day = F.to_date(column)
    return (day >= F.lit(FIRST)) & (day <= F.lit(LAST))


@pytest.mark.parametrize("over_landed", [False, True])
def test_both_ends_of_a_period_count(spark, odd, landing, over_landed):
    whole = landed_exports(spark, landing) if over_landed else odd
    part = landed_exports(spark, landing, FIRST, LAST) if over_landed else Exports(odd, FIRST, LAST)
    for frame, column in ((landed.receipts, "opened_at"), (landed.lines, "created_at"), (landed.tenders, "paid_at"),
                          (landed.shifts, "shift_date"), (landed.delivery, "ordered_at"), (landed.reservations, "reserved_for")):
        got, want = frame(spark, part), frame(spark, whole).filter(in_period(column))
        assert got.count() == want.count() > 0
        days = got.agg(F.to_date(F.min(column)), F.to_date(F.max(column))).first()
        assert tuple(days) == tuple(want.agg(F.to_date(F.min(column)), F.to_date(F.max(column))).first())
    busy = landed.receipts(spark, part).agg(F.min("business_date"), F.max("business_date")).first()
    assert tuple(busy) == (FIRST, LAST)
    open_end = Exports(odd, start=LAST)
    assert read_raw(spark, open_end, "receipts").agg(F.to_date(F.min("opened_at"))).first()[0] == LAST


@pytest.mark.parametrize("report", [sales.sales_kpis, sales.category_performance, payments.tender_mix, labor.labor_kpis, delivery.delivery_kpis])
def test_period_reaches_every_scan(spark, odd, landing, report):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")  # plans print whole filters
    plan = lambda root: report(spark, root)._jdf.queryExecution().executedPlan().toString()
    scans = lambda text: [line for line in text.split("\n") if "FileScan" in line and re.search("opened_at|created_at|paid_at|shift_date|ordered_at", line)]
    for scan in scans(plan(Exports(odd, FIRST, LAST))):
        assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(\w+,2024-12-15.*LessThan\(\w+,2025-01-11", scan), scan
    found = scans(plan(landed_exports(spark, landing, FIRST, LAST)))
    assert found and all(re.search(r"PartitionFilters: \[.*month#\d+ >= 202412.*month#\d+ <= 202501", scan) for scan in found)


def test_whole_run_over_landed_tables(spark, landing, scratch):
    exports = landed_exports(spark, landing, FIRST, LAST)
    assert location_report.run_location_reports(spark, exports, scratch).filter("status = 'fail'").count() == 0
    bills = location_report.written_summary(spark, scratch).agg(F.sum("total_transactions")).first()[0]
    assert bills == landed.closed_bills(spark, exports).count()
