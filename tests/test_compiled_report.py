"""The compiled report on values, and report runs over exports that are missing or damaged."""

import os

import pytest
from pyspark.sql import functions as F

from mise.plans import compiled_report, location_report, shared
from mise.sources.outputs import read_latest
from mise.sources.raw import read_raw, table_path
from tests.oracle import assert_same, duck_frame


@pytest.fixture(scope="module")
def report(spark, sf001):
    return compiled_report.compiled_report(spark, sf001).cache()


def test_figures_match_sql(report, sf001):
    joined = report.drop("findings", "insights", "recommendations").withColumns(
        {c: F.array_join(c, ",") for c in ("missed", "flags")})
    assert_same(joined, duck_frame(sf001, compiled_report.COMPILED_FIGURES_SQL), ["location_id"])


def test_odd_rows_keep_their_figures(spark, odd):
    """Missing labels and rows that were sent twice."""
    joined = compiled_report.compiled_report(spark, odd).drop("findings", "insights", "recommendations").withColumns(
        {c: F.array_join(c, ",") for c in ("missed", "flags")})
    assert_same(joined, duck_frame(odd, compiled_report.COMPILED_FIGURES_SQL), ["location_id"])


def test_parts_share_item_sales_and_bookings(spark, sf001, scratch):
    with shared.common_figures_cached(spark, sf001):
        rows = compiled_report.compiled_rows(spark, sf001, scratch)
        inputs = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [inputs.apply(i).output().mkString(" ") for i in range(inputs.size())
            if inputs.apply(i).nodeName() != "InMemoryRelation"]
    assert read and not [columns for columns in read if "line_id" in columns or "reservation_id" in columns]


def test_texts_state_the_figures(report):
    for r in report.collect():
        assert 1 <= len(r.findings) <= 5 and 1 <= len(r.recommendations) <= 5
        assert f"{r.bills} bills brought {r.net_sales} in net sales" in r.findings[0]
        assert f"{r.stars} Star and {r.dogs} Dog" in r.findings[-1]
        if not r.missed and not r.flags:
            assert r.recommendations == [compiled_report.NOTHING_TO_MEND]


def without(spark, root, scratch, missing, damaged):
    """A copy of the exports without one table and with another that is no Parquet file."""
    for name in ("receipts", *shared.OPTIONAL_EXPORTS):
        if name in damaged:
            with open(table_path(scratch, name), "w", encoding="utf-8") as file:
                file.write("made up for the test: not a table")
        elif name not in missing:
            read_raw(spark, root, name).write.parquet(table_path(scratch, name))
    return scratch


def test_unreadable_exports_become_empty(spark, odd, scratch):
    missing, damaged = shared.OPTIONAL_EXPORTS[::2], shared.OPTIONAL_EXPORTS[1::2]
    root = shared.readable_exports(spark, without(spark, odd, scratch, missing, damaged))
    assert all(read_raw(spark, root, name).count() == 0 for name in shared.OPTIONAL_EXPORTS)
    assert read_raw(spark, root, "receipts").count() == read_raw(spark, odd, "receipts").count()
    assert root.missing == {*shared.OPTIONAL_EXPORTS} and not shared.readable_exports(spark, odd).missing


def test_report_run_keeps_other_domains(spark, data_dir, scratch):
    whole = os.path.join(data_dir, "sf0.001")
    root = without(spark, whole, os.path.join(scratch, "in"), ["delivery_orders"], [])
    with open(table_path(root, "shifts") + "/part-damaged.parquet", "w", encoding="utf-8") as file:
        file.write("made up for the test: not a table")
    out = os.path.join(scratch, "out")
    assert location_report.run_location_reports(spark, root, out).filter("status = 'fail'").count() == 0
    documents = {name: read_latest(spark, os.path.join(out, name), "json") for name in location_report.DOCUMENTS}
    locations = read_raw(spark, whole, "receipts").select("location_id").distinct().count()
    assert {d.count() for d in documents.values()} == {locations}
    assert documents["delivery"].filter("kpis is not null").count() == 0
    assert documents["flags"].filter(F.size("flags") > 0).count() == locations


def test_bills_without_location_have_an_empty_report(spark, data_dir, scratch):
    """Made-up gaps: every third bill lacks its location."""
    whole = os.path.join(data_dir, "sf0.001")
    root = without(spark, whole, scratch, ["receipts"], [])
    read_raw(spark, whole, "receipts").withColumn("location_id", F.expr("if(receipt_id % 3 = 0, null, location_id)")).write.parquet(
        table_path(root, "receipts"))
    rows = compiled_report.compiled_report(spark, root).filter("location_id is null").collect()
    assert [(r.net_sales, r.period_start, r.stars, r.missed, r.flags, r.insights) for r in rows] == [(None, None, 0, [], [], [])]


def test_rerun_leaves_one_report_per_location(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        compiled_report.write_compiled_reports(spark, root, scratch)
    written = read_latest(spark, scratch, "json")
    locations = read_raw(spark, root, "receipts").select("location_id").distinct().count()
    assert written.count() == written.select("location_id").distinct().count() == locations
    assert written.filter(F.size("row_counts") > 0).count() == locations
