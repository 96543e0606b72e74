"""Properties that must hold whatever the data: shares, totals, counts, plan shape."""

import pytest
from pyspark.sql import functions as F

from mise.operators import cross, delivery, integrity, labor, menu, payments, reservations, reviews, sales


def by_loc(df, col):
    return {r["location_id"]: r[col] for r in df.collect()}


@pytest.mark.parametrize("fn,col,groups", [
    (sales.daypart_profile, "share", ["location_id"]),
    (sales.order_type_mix, "share", ["location_id"]),
    (sales.category_performance, "share", ["location_id"]),
    (payments.tender_mix, "count_share", ["location_id"]),
    (payments.tender_mix, "amount_share", ["location_id"]),
    (labor.labor_group_split, "cost_share", ["location_id"]),
    (delivery.delivery_customer_mix, "share", ["location_id", "platform"]),
    (reservations.party_size_distribution, "share", ["location_id"]),
])
def test_shares_sum_to_one(spark, odd, fn, col, groups):
    sums = fn(spark, odd).groupBy(*groups).agg(F.sum(col).alias("s")).collect()
    assert sums
    for r in sums:
        assert r["s"] is None or abs(r["s"] - 1.0) < 1e-9


def test_weekday_and_daily_totals_equal_kpi(spark, odd):
    kpi = by_loc(sales.sales_kpis(spark, odd), "net_sales")
    wk = by_loc(sales.weekday_profile(spark, odd).groupBy("location_id").agg(F.sum("net_sales").alias("n")), "n")
    day = by_loc(sales.daily_sales_trend(spark, odd).groupBy("location_id").agg(F.sum("net_sales").alias("n")), "n")
    assert kpi == wk == day


def test_first_moving_average_equals_value(spark, odd):
    first = sales.daily_sales_trend(spark, odd).groupBy("location_id").agg(
        F.min_by(F.struct("net_sales", "ma7_net"), "business_date").alias("f")).collect()
    for r in first:
        assert abs(float(r["f"]["net_sales"]) - r["f"]["ma7_net"]) < 1e-6


def test_quadrant_counts_add_up(spark, odd):
    items = by_loc(menu.menu_quadrants(spark, odd).groupBy("location_id").count(), "count")
    classes = by_loc(menu.menu_class_counts(spark, odd).groupBy("location_id").agg(F.sum("items").alias("n")), "n")
    assert items == classes


def test_waterfall_law(spark, odd):
    for r in delivery.delivery_waterfall(spark, odd).groupBy("location_id").pivot("step", [1, 2, 3]).agg(
            F.first("amount")).collect():
        assert r["1"] + r["2"] == r["3"]


def test_flags_one_ok_row_or_broken_rules(spark, odd):
    f = integrity.operational_flags(spark, odd)
    bad = f.groupBy("location_id").agg(F.sum((F.col("severity") == "OK").cast("int")).alias("ok"),
                                       F.count("*").alias("n")).filter((F.col("ok") > 0) & (F.col("n") > 1))
    assert bad.count() == 0


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas") if n in plan]


@pytest.mark.parametrize("fn", [sales.sales_kpis, sales.top_bottom_items, payments.tip_summary, labor.labor_kpis,
                                menu.menu_quadrants, integrity.operational_flags, cross.executive_summary,
                                reviews.review_sentiment, reviews.competitor_comparison])
def test_no_python_in_report_plans(spark, odd, fn):
    assert _python_nodes(fn(spark, odd)) == []


def test_scans_read_only_needed_columns(spark, odd):
    plan = sales.sales_kpis(spark, odd)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "server_name" not in scan and "loaded_at" not in scan and "net_total" in scan
