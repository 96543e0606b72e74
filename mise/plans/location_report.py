"""The per-location report run: every report, ten documents per location, validated.

Each document is one row per location with nested sections (arrays of
structs built by ``collect_list`` over already aggregated report rows, so a
section holds days, weekdays or items of one location, never raw rows).
Documents are written as JSON, a line for each location, so that a chain of many
locations needs no more files than its documents fill.  Each run is a new version
of every document (readers take the latest complete version), so a
rerun replaces what readers see without duplicating documents or deleting the
earlier run.  A domain whose exports are missing or damaged yields empty
sections instead of failing the run; the other domains keep theirs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform
from mise.operators import delivery, integrity, labor, menu, payments, reservations, sales
from mise.plans.shared import common_figures_cached, landed_inputs_cached, readable_exports
from mise.session import shared_dir
from mise.sources import ingest, landed
from mise.sources.outputs import read_latest, write_version
from mise.sources.raw import read_raw

DOCUMENTS = ("metadata", "summary", "sales", "menu", "labor", "payments", "flags", "delivery", "reservations",
             "customers")

SUMMARY_METRICS_SCHEMA = (
    "location_id bigint, total_net_revenue decimal(28,2), total_gross_revenue decimal(28,2), "
    "total_transactions bigint, avg_check double, total_covers bigint, total_tips decimal(28,2), "
    "avg_tip_pct double, total_discounts decimal(28,2), discount_rate double, avg_daily_revenue double, "
    "labor_pct double, splh double, total_labor_cost decimal(28,2), delivery_net_margin double, "
    "noshow_rate double, menu_stars_count bigint, menu_dogs_count bigint"
)

LOCATION_REPORT_RUN_SQL = f"""
WITH l AS (SELECT DISTINCT location_id FROM receipts), s AS ({sales.SALES_KPIS_SQL}), lk AS ({labor.LABOR_KPIS_SQL}),
dk AS ({delivery.DELIVERY_KPIS_SQL}), rk AS ({reservations.RESERVATION_KPIS_SQL}), mc AS ({menu.MENU_CLASS_COUNTS_SQL})
SELECT l.location_id, s.net_sales AS total_net_revenue, s.gross_sales AS total_gross_revenue,
  s.bills AS total_transactions, s.avg_check, s.covers AS total_covers, s.tips AS total_tips, s.tip_rate AS avg_tip_pct,
  s.discounts AS total_discounts, s.discount_rate, s.avg_daily_net AS avg_daily_revenue, lk.labor_pct, lk.splh,
  lk.labor_cost AS total_labor_cost, dk.net_margin AS delivery_net_margin, rk.no_show_rate AS noshow_rate,
  coalesce((SELECT items FROM mc WHERE mc.location_id = l.location_id AND menu_class = 'Star'), 0) AS menu_stars_count,
  coalesce((SELECT items FROM mc WHERE mc.location_id = l.location_id AND menu_class = 'Dog'), 0) AS menu_dogs_count
FROM l LEFT JOIN s USING (location_id) LEFT JOIN lk USING (location_id) LEFT JOIN dk USING (location_id)
  LEFT JOIN rk USING (location_id)
"""


def _safe(build: Callable[[], DataFrame]) -> DataFrame | None:
    """The section's frame, or None when its inputs are missing or it cannot be planned."""
    try:
        df = build()
        df.schema
        return df
    except (AnalysisException, FileNotFoundError):
        return None


def summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The summary-metrics document: one row per location present in receipts."""
    locs = read_raw(spark, root, "receipts").select("location_id").distinct()
    parts = [
        _safe(lambda: sales.sales_kpis(spark, root).select(
            "location_id", F.col("net_sales").alias("total_net_revenue"),
            F.col("gross_sales").alias("total_gross_revenue"), F.col("bills").alias("total_transactions"),
            "avg_check", F.col("covers").alias("total_covers"), F.col("tips").alias("total_tips"),
            F.col("tip_rate").alias("avg_tip_pct"), F.col("discounts").alias("total_discounts"), "discount_rate",
            F.col("avg_daily_net").alias("avg_daily_revenue"))),
        _safe(lambda: labor.labor_kpis(spark, root).select(
            "location_id", "labor_pct", "splh", F.col("labor_cost").alias("total_labor_cost"))),
        _safe(lambda: delivery.delivery_kpis(spark, root).select(
            "location_id", F.col("net_margin").alias("delivery_net_margin"))),
        _safe(lambda: reservations.reservation_kpis(spark, root).select(
            "location_id", F.col("no_show_rate").alias("noshow_rate"))),
        _safe(lambda: menu.menu_class_counts(spark, root).groupBy("location_id").agg(
            F.sum(F.when(F.col("menu_class") == "Star", F.col("items"))).alias("menu_stars_count"),
            F.sum(F.when(F.col("menu_class") == "Dog", F.col("items"))).alias("menu_dogs_count"))),
    ]
    out = locs
    for p in parts:
        if p is not None:
            out = out.join(p, "location_id", "left")
    for c in ("menu_stars_count", "menu_dogs_count"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0))) if c in out.columns else out.withColumn(c, F.lit(0))
    for name, _ in (p.split(" ", 1) for p in SUMMARY_METRICS_SCHEMA.split(", ")):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None))
    return conform(out, SUMMARY_METRICS_SCHEMA)


def nest(df: DataFrame | None, name: str) -> DataFrame | None:
    """Rows of a per-location report folded into one sorted array column per location."""
    if df is None:
        return None
    fields = [c for c in df.columns if c != "location_id"]
    return df.groupBy("location_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def one(df: DataFrame | None, name: str) -> DataFrame | None:
    """A one-row-per-location report as a struct column."""
    if df is None:
        return None
    fields = [c for c in df.columns if c != "location_id"]
    return df.select("location_id", F.struct(*fields).alias(name))


def document_sections(spark: SparkSession, root: str) -> dict[str, list[DataFrame | None]]:
    s = spark
    r = root
    return {
        "metadata": [
            _safe(lambda: landed.locations(s, r).select("location_id", F.struct(
                "location_name", "source_system", "city", "seats", "open_hours_per_day", "timezone").alias("location"))),
            _safe(lambda: landed.closed_bills(s, r).groupBy("location_id").agg(F.struct(
                F.min("business_date").alias("period_start"), F.max("business_date").alias("period_end"),
                F.count_distinct("business_date").alias("operating_days")).alias("period"))),
            nest(_safe(lambda: ingest.table_row_counts(s, r)), "row_counts"),
        ],
        "summary": [one(_safe(lambda: summary_metrics(s, r)), "metrics")],
        "sales": [
            nest(_safe(lambda: sales.daily_sales_trend(s, r)), "daily"),
            nest(_safe(lambda: sales.weekday_profile(s, r)), "weekdays"),
            nest(_safe(lambda: sales.daypart_profile(s, r)), "dayparts"),
            nest(_safe(lambda: sales.order_type_mix(s, r)), "order_types"),
            nest(_safe(lambda: sales.category_performance(s, r)), "categories"),
            nest(_safe(lambda: sales.top_bottom_items(s, r)), "items"),
            nest(_safe(lambda: sales.hourly_heatmap(s, r)), "heatmap"),
            nest(_safe(lambda: sales.weekly_sales_change(s, r)), "weeks"),
        ],
        "menu": [
            nest(_safe(lambda: menu.menu_quadrants(s, r)), "items"),
            nest(_safe(lambda: menu.menu_class_counts(s, r)), "classes"),
            nest(_safe(lambda: menu.food_cost_by_category(s, r)), "food_cost"),
            nest(_safe(lambda: menu.pricing_gap(s, r)), "pricing_gaps"),
        ],
        "labor": [
            one(_safe(lambda: labor.labor_kpis(s, r)), "kpis"),
            nest(_safe(lambda: labor.daily_labor_vs_sales(s, r)), "daily"),
            nest(_safe(lambda: labor.labor_group_split(s, r)), "groups"),
            nest(_safe(lambda: labor.labor_cost_by_role(s, r)), "roles"),
            nest(_safe(lambda: labor.overtime_by_employee(s, r)), "overtime"),
        ],
        "payments": [
            nest(_safe(lambda: payments.tender_mix(s, r)), "tenders"),
            nest(_safe(lambda: payments.tip_summary(s, r)), "tips"),
            one(_safe(lambda: payments.gift_card_usage(s, r)), "gift_cards"),
            one(_safe(lambda: payments.cash_handling(s, r)), "cash"),
        ],
        "flags": [
            nest(_safe(lambda: integrity.operational_flags(s, r)), "flags"),
            nest(_safe(lambda: integrity.void_analysis(s, r).filter(F.col("dimension") == "all")), "voids"),
            nest(_safe(lambda: integrity.refund_summary(s, r).filter(F.col("scope") == "all")), "refunds"),
            one(_safe(lambda: integrity.discount_rate(s, r)), "discounts"),
        ],
        "delivery": [
            one(_safe(lambda: delivery.delivery_kpis(s, r)), "kpis"),
            nest(_safe(lambda: delivery.delivery_platform_comparison(s, r)), "platforms"),
            nest(_safe(lambda: delivery.delivery_daily_trend(s, r)), "daily"),
        ],
        "reservations": [
            one(_safe(lambda: reservations.reservation_kpis(s, r)), "kpis"),
            nest(_safe(lambda: reservations.reservation_source_mix(s, r)), "sources"),
            nest(_safe(lambda: reservations.turn_time_quantiles(s, r)), "turn_times"),
            nest(_safe(lambda: reservations.revpash(s, r)), "revpash"),
        ],
        "customers": [one(_safe(lambda: ingest.customer_summary(s, r)), "guests")],
    }


def build_documents(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The ten documents as DataFrames, one row per location present in receipts."""
    locs = read_raw(spark, root, "receipts").select("location_id").distinct()
    docs = {}
    for name, sections in document_sections(spark, root).items():
        d = locs
        for sec in sections:
            if sec is not None:
                d = d.join(sec, "location_id", "left")
        docs[name] = d.withColumn("document", F.lit(name))
    return docs


# Documents are independent jobs of many small stages; a few run at once to keep the cluster busy.
CONCURRENT_WRITES = 4


def write_documents(docs: dict[str, DataFrame], out: str) -> None:
    """Write each document as a new version under ``out/<document>/``, one line for each location."""

    def write(item):
        name, df = item
        write_version(df, os.path.join(out, name), "json", options={"ignoreNullFields": "false"})

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(write, docs.items()))


def run_location_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Compute every report, write the ten documents per location to ``out``, validate them.

    Returns the validation rows; the summary-metrics document is
    :func:`summary_metrics`.
    """
    from mise.plans.validation import validate_documents

    root = readable_exports(spark, root)
    with landed_inputs_cached(spark, root), common_figures_cached(spark, root):
        write_documents(build_documents(spark, root), out)
    return validate_documents(spark, out)


def written_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary-metrics rows of the latest summary documents under ``out``."""
    metrics = SUMMARY_METRICS_SCHEMA.split(", ", 1)[1]
    documents = read_latest(spark, os.path.join(out, "summary"), "json", f"metrics struct<{metrics}>, location_id bigint")
    return conform(documents.select("location_id", "metrics.*"), SUMMARY_METRICS_SCHEMA)


def location_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run into a fresh folder under the checkpoint directory; returns the summary-metrics rows.

    The validation rows are written beside the documents (``validation``).
    """
    out = shared_dir(spark, "location-reports")
    write_version(run_location_reports(spark, root, out), os.path.join(out, "validation"))
    return written_summary(spark, out)
