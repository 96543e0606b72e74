"""The compiled report: one document per location with its figures, shortcomings, insights and advice."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform
from mise.operators import cross, integrity, sales
from mise.plans.shared import common_figures_cached
from mise.session import shared_dir
from mise.sources import ingest, landed
from mise.sources.outputs import write_version
from mise.sources.raw import read_raw

COMPILED_REPORT_SCHEMA = (
    "location_id bigint, restaurant string, period_start date, period_end date, net_sales decimal(28,2), bills bigint, "
    "avg_daily_net double, avg_check double, labor_pct double, splh double, delivery_net_margin double, no_show_rate double, "
    "stars bigint, dogs bigint, missed array<string>, flags array<string>, findings array<string>, insights array<string>, "
    "recommendations array<string>"
)

#: The figures and lists of the report; the texts are worded from them.  Lists are joined by commas.
COMPILED_FIGURES_SQL = f"""
WITH e AS ({cross.EXECUTIVE_SUMMARY_SQL}), k AS ({sales.SALES_KPIS_SQL}), b AS ({cross.BENCHMARK_FINDINGS_SQL}),
f AS ({integrity.OPERATIONAL_FLAGS_SQL}),
p AS (SELECT location_id, CAST(min(opened_at) AS DATE) AS period_start, CAST(max(opened_at) AS DATE) AS period_end
  FROM receipts GROUP BY 1)
SELECT e.location_id, l.location_name AS restaurant, period_start, period_end, e.net_sales, e.bills, k.avg_daily_net, e.avg_check,
  e.labor_pct, e.splh, e.delivery_net_margin, e.no_show_rate, e.stars, e.dogs,
  coalesce((SELECT string_agg(metric, ',' ORDER BY metric) FROM b WHERE b.location_id = e.location_id AND status = 'miss'), '') AS missed,
  coalesce((SELECT string_agg(rule, ',' ORDER BY rule) FROM f WHERE f.location_id = e.location_id AND severity <> 'OK'), '') AS flags
FROM e JOIN p USING (location_id) LEFT JOIN k USING (location_id) LEFT JOIN locations l USING (location_id)
"""

NOTHING_TO_MEND = "Every headline figure is within its target; keep the present course."


def finding_texts() -> Column:
    """One to five sentences on a location's figures; figures that it lacks have no sentence."""
    def say(text: str, *values: Column) -> Column:
        known = values[0].isNotNull()
        for v in values[1:]:
            known = known & v.isNotNull()
        return F.when(known, F.format_string(text, *values))

    percent = lambda name: F.col(name).cast("double") * 100
    return F.filter(F.array(
        say("%d bills brought %.2f in net sales, %.2f each on average.", F.col("bills"), F.col("net_sales").cast("double"),
            F.col("avg_check")),
        say("Labor cost %.1f%% of net sales.", percent("labor_pct")),
        say("Delivery platforms paid out %.1f%% of gross orders.", percent("delivery_net_margin")),
        say("Guests did not show up for %.1f%% of bookings.", percent("no_show_rate")),
        say("The menu has %d Star and %d Dog items.", F.col("stars"), F.col("dogs"))), lambda text: text.isNotNull())


def sorted_list(rows: DataFrame, order: str, text: str, name: str) -> DataFrame:
    """The texts of each location in one array; these are a few report rows per location."""
    pair = F.struct(F.col(order).alias("order"), F.col(text).alias("text"))
    return rows.groupBy("location_id").agg(F.array_sort(F.collect_list(pair))["text"].alias(name))


def compiled_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per location with its period, KPIs, missed benchmarks, broken rules, findings, insights and recommendations.

    It is written before it is returned, as the figures that its parts share are kept only until then.
    """
    work = shared_dir(spark, "compiled-report")
    with common_figures_cached(spark, root):
        return spark.read.parquet(write_version(compiled_rows(spark, root, work), os.path.join(work, "report")))


def compiled_rows(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The rows of the report; the KPI row and the flags are written once under ``work``, and advice is derived from them."""
    kpis = spark.read.parquet(write_version(cross.executive_summary(spark, root), os.path.join(work, "kpis")))
    flags = spark.read.parquet(write_version(integrity.operational_flags(spark, root), os.path.join(work, "flags")))
    benchmarks = cross.benchmark_rows(kpis)
    period = read_raw(spark, root, "receipts").groupBy("location_id").agg(
        F.to_date(F.min("opened_at")).alias("period_start"), F.to_date(F.max("opened_at")).alias("period_end"))
    parts = [
        landed.locations(spark, root).select("location_id", F.col("location_name").alias("restaurant")),
        period,
        sales.sales_kpis(spark, root).select("location_id", "avg_daily_net"),
        sorted_list(benchmarks.filter("status = 'miss'"), "metric", "metric", "missed"),
        sorted_list(flags.filter("severity <> 'OK'"), "rule", "rule", "flags"),
        sorted_list(cross.cross_domain_insights(spark, root), "insight_no", "detail", "insights"),
        sorted_list(cross.recommendations_of(flags, benchmarks), "priority", "recommendation", "recommendations"),
    ]
    report = kpis
    for part in parts:
        report = report.join(part, "location_id", "left")
    nothing = F.array().cast("array<string>")
    return conform(report.withColumns({
        "findings": finding_texts(), **{c: F.coalesce(c, nothing) for c in ("missed", "flags", "insights")},
        "recommendations": F.coalesce("recommendations", F.array(F.lit(NOTHING_TO_MEND)))}), COMPILED_REPORT_SCHEMA)


def write_compiled_reports(spark: SparkSession, root: str, out: str) -> str:
    """Write one JSON report per location, with the row counts of its tables, as a new version under ``out``."""
    counts = ingest.table_row_counts(spark, root).groupBy("location_id").agg(
        F.array_sort(F.collect_list(F.struct("table_name", "raw_rows", "distinct_rows"))).alias("row_counts"))
    report = compiled_report(spark, root).join(counts, "location_id", "left")
    return write_version(report, out, "json", ("location_id",), {"ignoreNullFields": "false"})
