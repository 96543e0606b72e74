"""Cross-domain views: executive KPI row, benchmark findings, chain ranking, insights and recommendations.

All inputs are one-row-per-location KPI frames, so the joins here are between
small aggregates keyed by ``location_id``.  Chain-wide ranking windows are
partitioned by metric and hold one row per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, ratio
from mise.functions.stats import exact_quantiles
from mise.operators.delivery import DELIVERY_KPIS_SQL, delivery_kpis, delivery_vs_dine_in
from mise.operators.integrity import operational_flags
from mise.operators.labor import LABOR_KPIS_SQL, labor_kpis, labor_misalignment_days
from mise.operators.menu import MENU_CLASS_COUNTS_SQL, menu_class_counts, top_star_item
from mise.operators.reservations import RESERVATION_KPIS_SQL, reservation_kpis
from mise.operators.sales import SALES_KPIS_SQL, sales_kpis
from mise.sources.raw import read_raw

# Industry benchmarks: (metric, target, direction).  'higher' passes at or above the target, 'lower' at or below.
BENCHMARKS = (
    ("avg_check", 45.00, "higher"),
    ("tip_rate", 0.18, "higher"),
    ("discount_rate", 0.05, "lower"),
    ("labor_pct", 0.28, "lower"),
    ("splh", 55.00, "higher"),
    ("food_cost_pct", 0.30, "lower"),
    ("delivery_net_margin", 0.60, "higher"),
    ("no_show_rate", 0.05, "lower"),
)
# Share of no-show revenue assumed recoverable with deposits and reminders.
RECOVERABLE_SHARE = 0.40

# ---------------------------------------------------------------- executive summary

EXECUTIVE_SUMMARY_SCHEMA = (
    "location_id bigint, net_sales decimal(28,2), bills bigint, avg_check double, tip_rate double, "
    "discount_rate double, labor_pct double, splh double, delivery_net_margin double, no_show_rate double, "
    "stars bigint, dogs bigint, food_cost_pct double"
)

EXECUTIVE_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT location_id FROM receipts), s AS ({SALES_KPIS_SQL}), lk AS ({LABOR_KPIS_SQL}),
dk AS ({DELIVERY_KPIS_SQL}), rk AS ({RESERVATION_KPIS_SQL}), mc AS ({MENU_CLASS_COUNTS_SQL})
SELECT l.location_id, s.net_sales, s.bills, s.avg_check, s.tip_rate, s.discount_rate, lk.labor_pct, lk.splh,
  dk.net_margin AS delivery_net_margin, rk.no_show_rate,
  coalesce((SELECT items FROM mc WHERE mc.location_id = l.location_id AND menu_class = 'Star'), 0) AS stars,
  coalesce((SELECT items FROM mc WHERE mc.location_id = l.location_id AND menu_class = 'Dog'), 0) AS dogs,
  (SELECT max(overall_food_cost_pct) FROM mc WHERE mc.location_id = l.location_id) AS food_cost_pct
FROM l LEFT JOIN s USING (location_id) LEFT JOIN lk USING (location_id) LEFT JOIN dk USING (location_id)
  LEFT JOIN rk USING (location_id)
"""


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One KPI row per location across sales, labor, delivery, reservations and menu."""
    locs = read_raw(spark, root, "receipts").select("location_id").distinct()
    s = sales_kpis(spark, root).select("location_id", "net_sales", "bills", "avg_check", "tip_rate", "discount_rate")
    lk = labor_kpis(spark, root).select("location_id", "labor_pct", "splh")
    dk = delivery_kpis(spark, root).select("location_id", F.col("net_margin").alias("delivery_net_margin"))
    rk = reservation_kpis(spark, root).select("location_id", "no_show_rate")
    mc = menu_class_counts(spark, root).groupBy("location_id").agg(
        F.sum(F.when(F.col("menu_class") == "Star", F.col("items"))).alias("stars"),
        F.sum(F.when(F.col("menu_class") == "Dog", F.col("items"))).alias("dogs"),
        F.first("overall_food_cost_pct").alias("food_cost_pct"))
    j = locs
    for part in (s, lk, dk, rk, mc):
        j = j.join(part, "location_id", "left")
    j = j.withColumn("stars", F.coalesce("stars", F.lit(0))).withColumn("dogs", F.coalesce("dogs", F.lit(0)))
    return conform(j, EXECUTIVE_SUMMARY_SCHEMA)


# ---------------------------------------------------------------- benchmarks

BENCHMARK_FINDINGS_SCHEMA = (
    "location_id bigint, metric string, value double, target double, direction string, status string"
)

BENCHMARK_FINDINGS_SQL = f"""
WITH e AS ({EXECUTIVE_SUMMARY_SQL}),
u AS ({" UNION ALL ".join(
    f"SELECT location_id, '{m}' AS metric, CAST({m} AS DOUBLE) AS value, {t} AS target, '{d}' AS direction FROM e"
    for m, t, d in BENCHMARKS)})
SELECT *, CASE WHEN value IS NULL THEN 'no data'
  WHEN (direction = 'higher' AND value >= target) OR (direction = 'lower' AND value <= target) THEN 'pass'
  ELSE 'miss' END AS status FROM u
"""


def benchmark_rows(summary: DataFrame) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                              F.lit(t).cast("double").alias("target"), F.lit(d).alias("direction"))
                     for m, t, d in BENCHMARKS])
    x = summary.select("location_id", F.inline(rows))
    meets = F.when(F.col("direction") == "higher", F.col("value") >= F.col("target")) \
        .otherwise(F.col("value") <= F.col("target"))
    return x.withColumn("status", F.when(F.col("value").isNull(), "no data").when(meets, "pass").otherwise("miss"))


def benchmark_findings(spark: SparkSession, root: str) -> DataFrame:
    """Each location's headline KPIs against industry benchmarks: pass, miss or no data."""
    return conform(benchmark_rows(executive_summary(spark, root)), BENCHMARK_FINDINGS_SCHEMA)


LOCATION_BENCHMARKING_SCHEMA = (
    "location_id bigint, metric string, value double, chain_median double, rank int, locations bigint"
)

LOCATION_BENCHMARKING_SQL = f"""
WITH b AS ({BENCHMARK_FINDINGS_SQL}), v AS (SELECT * FROM b WHERE value IS NOT NULL)
SELECT location_id, metric, value, median(value) OVER (PARTITION BY metric) AS chain_median,
  CAST(CASE WHEN direction = 'higher' THEN dense_rank() OVER (PARTITION BY metric ORDER BY value DESC)
       ELSE dense_rank() OVER (PARTITION BY metric ORDER BY value ASC) END AS INT) AS rank,
  count(*) OVER (PARTITION BY metric) AS locations
FROM v
"""


def location_benchmarking(spark: SparkSession, root: str) -> DataFrame:
    """Rank every location on each headline KPI (1 = best) beside the chain median."""
    b = benchmark_rows(executive_summary(spark, root)).filter(F.col("value").isNotNull())
    med = exact_quantiles(b, ["metric"], "value", {"chain_median": 0.5}).select(
        "metric", "chain_median", F.col("n").alias("locations"))
    score = F.when(F.col("direction") == "higher", -F.col("value")).otherwise(F.col("value"))
    ranked = b.withColumn("rank", F.dense_rank().over(Window.partitionBy("metric").orderBy(score)))
    return conform(ranked.join(med, "metric"), LOCATION_BENCHMARKING_SCHEMA)


# ---------------------------------------------------------------- no-show impact and delivery economics

NO_SHOW_REVENUE_IMPACT_SCHEMA = (
    "location_id bigint, no_shows bigint, avg_party double, per_cover double, lost_revenue double, "
    "recoverable double"
)

NO_SHOW_REVENUE_IMPACT_SQL = f"""
WITH rk AS ({RESERVATION_KPIS_SQL}), s AS ({SALES_KPIS_SQL})
SELECT rk.location_id, no_shows, avg_party, s.net_sales / nullif(s.covers, 0) AS per_cover,
  no_shows * avg_party * (s.net_sales / nullif(s.covers, 0)) AS lost_revenue,
  0.40 * no_shows * avg_party * (s.net_sales / nullif(s.covers, 0)) AS recoverable
FROM rk LEFT JOIN s USING (location_id)
"""


def no_show_revenue_impact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue lost to no-shows (no-shows x mean party x sales per cover) and the recoverable share."""
    rk = reservation_kpis(spark, root).select("location_id", "no_shows", "avg_party")
    s = sales_kpis(spark, root).select("location_id", ratio("net_sales", "covers").alias("per_cover"))
    j = rk.join(s, "location_id", "left")
    j = j.withColumn("lost_revenue", F.col("no_shows") * F.col("avg_party") * F.col("per_cover"))
    j = j.withColumn("recoverable", F.col("lost_revenue") * RECOVERABLE_SHARE)
    return conform(j, NO_SHOW_REVENUE_IMPACT_SCHEMA)


# ---------------------------------------------------------------- narrative insights

CROSS_DOMAIN_INSIGHTS_SCHEMA = (
    "location_id bigint, insight_no int, category string, title string, detail string, metric_value double"
)

DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def cross_domain_insights(spark: SparkSession, root: str) -> DataFrame:
    """Narrative insights per location: labor misalignment, no-show impact, delivery economics, top Star.

    Each insight is one row with a category, a short title, a sentence built
    from the location's own figures, and the figure it rests on.  A location
    gets only the insights its data supports.
    """
    days = F.array(*[F.lit(d) for d in DAY_NAMES])
    mis = labor_misalignment_days(spark, root).filter("spread > 0").select(
        "location_id", F.lit(1).alias("insight_no"), F.lit("labor").alias("category"),
        F.lit("Staff cost out of step with weekday sales").alias("title"),
        F.format_string("Labor runs at %.1f%% of sales on %s but %.1f%% on %s; move hours toward the busier day.",
                        F.col("worst_pct") * 100, F.element_at(days, F.col("worst_weekday")),
                        F.col("best_pct") * 100, F.element_at(days, F.col("best_weekday"))).alias("detail"),
        F.col("spread").alias("metric_value"))
    ns = no_show_revenue_impact(spark, root).filter("lost_revenue <> 0").select(
        "location_id", F.lit(2).alias("insight_no"), F.lit("reservations").alias("category"),
        F.lit("Sales lost to guests who did not come").alias("title"),
        F.format_string("%d no-shows cost about %.2f in sales; deposits and reminders could recover %.2f.",
                        F.col("no_shows"), F.col("lost_revenue"), F.col("recoverable")).alias("detail"),
        F.col("lost_revenue").alias("metric_value"))
    dv = delivery_vs_dine_in(spark, root).filter(
        F.col("delivery_aov").isNotNull() & F.col("dine_in_check").isNotNull()).select(
        "location_id", F.lit(3).alias("insight_no"), F.lit("delivery").alias("category"),
        F.lit("Delivery versus dine-in economics").alias("title"),
        F.format_string("Delivery orders average %.2f against a %.2f dine-in check, with %.2f in platform fees "
                        "per order.", F.col("delivery_aov"), F.col("dine_in_check"),
                        F.coalesce(F.col("fee_per_order"), F.lit(0.0))).alias("detail"),
        F.col("aov_gap").alias("metric_value"))
    star = top_star_item(spark, root).select(
        "location_id", F.lit(4).alias("insight_no"), F.lit("menu").alias("category"),
        F.lit("Top Star item").alias("title"),
        F.format_string("%s is the best-selling Star (%s in net sales over %d sold); feature it.",
                        F.col("name"), F.col("net_sales").cast("string"), F.col("qty")).alias("detail"),
        F.col("net_sales").cast("double").alias("metric_value"))
    out = mis.unionByName(ns).unionByName(dv).unionByName(star)
    return conform(out, CROSS_DOMAIN_INSIGHTS_SCHEMA)


# ---------------------------------------------------------------- recommendations

RECOMMENDATIONS_SCHEMA = "location_id bigint, priority int, source string, topic string, recommendation string"

# Advice per benchmark metric missed or flag rule broken.
ADVICE = {
    "avg_check": "Lift the average check with suggestive selling, add-ons and menu placement of high-value items.",
    "tip_rate": "Review service standards and payment prompts; tip rates trail the benchmark.",
    "discount_rate": "Tighten discount approval and review comp and promotion policies.",
    "labor_pct": "Realign schedules to demand; labor cost is high relative to sales.",
    "splh": "Raise sales per labor hour by trimming hours in slow dayparts.",
    "food_cost_pct": "Re-cost recipes, renegotiate supply prices or re-price high food-cost items.",
    "delivery_net_margin": "Renegotiate platform commissions or set delivery-specific prices.",
    "no_show_rate": "Require deposits or send reminders to cut no-shows.",
    "void_rate": "Audit voids by server and hour; void rate exceeds the threshold.",
    "refund_rate": "Investigate refunds; the refund rate exceeds the threshold.",
    "no_show_rate_flag": "Require deposits or send reminders to cut no-shows.",
    "labor_pct_flag": "Realign schedules to demand; labor cost is high relative to sales.",
    "delivery_margin": "Renegotiate platform commissions or set delivery-specific prices.",
}


def recommendations_of(flags: DataFrame, benchmarks: DataFrame, limit: int = 5) -> DataFrame:
    """Up to ``limit`` prioritised recommendations per location from operational flags and benchmark rows.

    CRITICAL flags come first, then WARNING flags, then benchmark misses in
    benchmark order; a topic raised both by a flag and a benchmark appears once.
    """
    advice = F.create_map(*[F.lit(x) for kv in ADVICE.items() for x in kv])
    flags = flags.filter(F.col("severity") != "OK").select(
        "location_id", F.lit("flag").alias("source"), F.col("rule").alias("topic"),
        F.when(F.col("severity") == "CRITICAL", 1).otherwise(2).alias("tier"), F.lit(0).alias("order_in_tier"))
    order = F.create_map(*[F.lit(x) for i, (m, _, _) in enumerate(BENCHMARKS) for x in (m, i)])
    misses = benchmarks.filter(F.col("status") == "miss").select(
        "location_id", F.lit("benchmark").alias("source"), F.col("metric").alias("topic"), F.lit(3).alias("tier"),
        F.element_at(order, F.col("metric")).alias("order_in_tier"))
    topic_key = F.when(F.col("topic") == "delivery_margin", "delivery_net_margin").otherwise(F.col("topic"))
    allr = flags.unionByName(misses).withColumn("topic_key", topic_key)
    first = Window.partitionBy("location_id", "topic_key").orderBy("tier", "order_in_tier")
    allr = allr.withColumn("k", F.row_number().over(first)).filter(F.col("k") == 1)
    w = Window.partitionBy("location_id").orderBy("tier", "order_in_tier", "topic")
    ranked = allr.withColumn("priority", F.row_number().over(w)).filter(F.col("priority") <= limit)
    ranked = ranked.withColumn("recommendation", F.coalesce(F.element_at(advice, F.col("topic")),
                                                            F.concat(F.lit("Review "), F.col("topic"))))
    return conform(ranked, RECOMMENDATIONS_SCHEMA)


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The five most pressing recommendations of each location."""
    return recommendations_of(operational_flags(spark, root), benchmark_findings(spark, root))
