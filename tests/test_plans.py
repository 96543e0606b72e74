"""Report runs: documents validate, reruns replace rather than duplicate, statistics agree with the stages."""

import os
from decimal import Decimal

from pyspark.sql import functions as F
from mise.plans import location_report, validation
from mise.plans.shared import common_figures_cached, landed_inputs_cached
from mise.sources import landed
from mise.sources.outputs import latest_version, read_latest, write_version
from tests.oracle import assert_same, duck_frame


def test_location_documents_validate_and_rerun(spark, sf001, scratch):
    out = os.path.join(scratch, "docs")
    first = location_report.run_location_reports(spark, sf001, out)
    assert first.filter(F.col("status") == "fail").count() == 0
    location_report.run_location_reports(spark, sf001, out)
    for doc in validation.OUTPUT_CONTRACT:
        assert len([n for n in os.listdir(os.path.join(out, doc)) if n.startswith("v=")]) == 2
        d = read_latest(spark, os.path.join(out, doc), "json")
        assert d.count() == d.select("location_id").distinct().count() > 0
        # Each location has a line of its own, but not a file or folder: a chain of many would spend its time on them.
        assert not [n for n in os.listdir(latest_version(spark, os.path.join(out, doc))) if n.startswith("location_id=")]


def test_documents_add_up_bill_lines_once(spark, sf001):
    with landed_inputs_cached(spark, sf001):
        documents = location_report.build_documents(spark, sf001)
        del documents["metadata"]  # counts the rows of the exports, copies included
        for name, document in documents.items():
            inputs = document._jdf.queryExecution().optimizedPlan().collectLeaves()
            columns = [inputs.apply(i).output().mkString(" ") for i in range(inputs.size())]
            assert columns and not [c for c in columns if "line_id" in c], name


def test_documents_share_common_figures(spark, sf001):
    with landed_inputs_cached(spark, sf001), common_figures_cached(spark, sf001):
        documents = location_report.build_documents(spark, sf001)
        del documents["metadata"]  # counts the rows of the exports, copies included
        for name, document in documents.items():
            inputs = document._jdf.queryExecution().optimizedPlan().collectLeaves()
            read = [inputs.apply(i).output().mkString(" ") for i in range(inputs.size())
                    if inputs.apply(i).nodeName() != "InMemoryRelation"]
            assert not [columns for columns in read if "receipt_id" in columns], name
        flags = documents["flags"]._jdf.queryExecution().optimizedPlan().collectLeaves()
        assert all(flags.apply(i).nodeName() == "InMemoryRelation" for i in range(flags.size()))


def test_item_sales_count_every_line_once(spark, scratch):
    """Made-up lines: texts that are missing or differ in case, a line sent twice, a voided one and an open bill."""
    lines = [(1, 1, 7, "Soup ", "Food", 2, 10, None), (1, 1, 7, "Soup ", "Food", 2, 10, None), (2, 1, 7, "SOUP", "Food", None, 5, "No"),
             (3, 1, None, "x", None, 1, 3, None), (4, 1, None, None, "x", 1, 4, None), (5, 1, 7, "soup", "Food", 1, 9, "Yes"),
             (6, 2, 7, "soup", "Food", 1, 9, None)]
    for name, rows, columns in (
            ("receipt_lines", [(*r[:2], 1, *r[2:6], Decimal(r[6]), r[7]) for r in lines],
             "line_id long, receipt_id long, location_id long, product_id long, item_name string, category string, quantity int, net decimal(18,2), is_void string"),
            ("receipts", [(1, 1, " Closed"), (1, 1, " Closed"), (2, 1, "open")], "receipt_id long, location_id long, status string")):
        spark.createDataFrame(rows, columns).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    sold = landed.item_sales(spark, scratch).select("product_id", "line_category", "item", "lines", "quantity", "qty", "net")
    assert {tuple(r) for r in sold.collect()} == {
        (7, "Food", "soup", 2, 2, 3, 15), (None, None, "x", 1, 1, 1, 3), (None, "x", None, 1, 1, 1, 4)}
    assert sold.count() == 3


def test_validation_flags_broken_documents(spark, scratch):
    out = os.path.join(scratch, "bad")
    # Made-up broken summary document: counts missing and a null location.
    write_version(spark.createDataFrame([(None, "x")], "location_id long, metrics string"),
                  os.path.join(out, "summary"), "json")
    rows = validation.validate_documents(spark, out).collect()
    bad = {(r["document"], r["field"]) for r in rows if r["status"] == "fail"}
    assert ("summary", "metrics") in bad
    assert ("metadata", None) in bad


def test_summary_metrics_match_sql(spark, sf001):
    assert_same(location_report.location_report_run(spark, sf001),
                duck_frame(sf001, location_report.LOCATION_REPORT_RUN_SQL), ["location_id"])
