"""Operational integrity: voids, refunds, discounts, comps, outliers and the flag list.

Thresholds against a group mean (servers of a location) are computed with a
window over the already aggregated per-server rows, so the window partition is
one location's servers, never its raw bills.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if, ratio, severity_level, sum_if
from mise.functions.stats import exact_quantiles
from mise.operators.delivery import DELIVERY_KPIS_SQL, delivery_kpis
from mise.operators.labor import LABOR_KPIS_SQL, labor_kpis
from mise.operators.menu import MENU_CLASS_COUNTS_SQL, item_rollup
from mise.operators.reservations import RESERVATION_KPIS_SQL, reservation_kpis
from mise.operators.sales import seven_days
from mise.sources import landed

# Rule thresholds of the operational flag list.
VOID_RATE_MAX = 0.02
REFUND_RATE_MAX = 0.01
DISCOUNT_RATE_MAX = 0.05
NO_SHOW_RATE_MAX = 0.10
LABOR_PCT_MAX = 0.33
FOOD_COST_PCT_MAX = 0.35
DELIVERY_MARGIN_MIN = 0.60
# Comp: a line discounted by at least this share of its gross.
COMP_SHARE = 0.90

BILLS_SQL = "(SELECT DISTINCT * FROM receipts)"
KEPT_LINES_SQL = "(SELECT DISTINCT * FROM receipt_lines WHERE coalesce(lower(trim(is_void)) = 'yes', false) = false)"

# ---------------------------------------------------------------- refunds

REFUND_SUMMARY_SCHEMA = (
    "location_id bigint, scope string, weekday int, bills bigint, refunds bigint, refund_value decimal(28,2), "
    "refund_rate double, flagged boolean"
)

REFUND_SUMMARY_SQL = f"""
WITH b AS (SELECT *, lower(trim(status)) = 'refund' AS rf, isodow(opened_at) AS wd FROM {BILLS_SQL} x),
g AS (SELECT location_id, wd FROM (SELECT DISTINCT location_id FROM b), range(1, 8) t(wd)),
w AS (SELECT location_id, wd, count(*) AS bills, count(*) FILTER (WHERE rf) AS refunds,
  coalesce(sum(abs(net_total)) FILTER (WHERE rf), 0) AS refund_value FROM b GROUP BY 1, 2),
a AS (SELECT location_id, count(*) AS bills, count(*) FILTER (WHERE rf) AS refunds,
  coalesce(sum(abs(net_total)) FILTER (WHERE rf), 0) AS refund_value FROM b GROUP BY 1)
SELECT location_id, 'all' AS scope, NULL::INT AS weekday, bills, refunds, refund_value,
  refunds / nullif(bills, 0) AS refund_rate, refunds / nullif(bills, 0) > 0.01 AS flagged FROM a
UNION ALL
SELECT g.location_id, 'weekday', CAST(g.wd AS INT), coalesce(bills, 0), coalesce(refunds, 0), coalesce(refund_value, 0),
  refunds / nullif(bills, 0), refunds / nullif(bills, 0) > 0.01
FROM g LEFT JOIN w ON w.location_id = g.location_id AND w.wd = g.wd
"""


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refund count, value and rate per location and per weekday (all seven), flagged above 1 %."""
    b = landed.receipts(spark, root).withColumn("rf", F.col("status_n") == "refund")
    measures = [F.count(F.lit(1)).alias("bills"), count_if("rf").alias("refunds"),
                F.coalesce(sum_if("rf", F.abs("net_total")), F.lit(0)).alias("refund_value")]
    levels = F.array(F.struct(F.lit("all").alias("scope"), F.lit(None).cast("int").alias("wd")),
                     F.struct(F.lit("weekday").alias("scope"), F.col("weekday").alias("wd")))
    x = b.select("location_id", "rf", "net_total", F.inline(levels))
    agg = x.groupBy("location_id", "scope", F.col("wd").alias("weekday")).agg(*measures)
    grid = seven_days(b.select("location_id").distinct()).withColumn("scope", F.lit("weekday"))
    weekdays = grid.join(agg.filter(F.col("scope") == "weekday"), ["location_id", "scope", "weekday"], "left")
    weekdays = weekdays.select("location_id", "scope", "weekday",
                               *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bills", "refunds", "refund_value")])
    out = agg.filter(F.col("scope") == "all").unionByName(weekdays)
    out = out.withColumn("refund_rate", ratio("refunds", "bills"))
    out = out.withColumn("flagged", F.col("refund_rate") > REFUND_RATE_MAX)
    return conform(out, REFUND_SUMMARY_SCHEMA)


# ---------------------------------------------------------------- discounts

DISCOUNT_RATE_SCHEMA = (
    "location_id bigint, gross decimal(28,2), discounts decimal(28,2), discount_rate double, "
    "discounted_lines bigint, bills bigint, bills_affected bigint, affected_share double, flagged boolean"
)

DISCOUNT_RATE_SQL = f"""
SELECT location_id, sum(gross) AS gross, coalesce(sum(abs(discount)) FILTER (WHERE discount < 0), 0) AS discounts,
  coalesce(sum(abs(discount)) FILTER (WHERE discount < 0), 0) / nullif(sum(gross), 0) AS discount_rate,
  count(*) FILTER (WHERE discount < 0) AS discounted_lines, count(DISTINCT receipt_id) AS bills,
  count(DISTINCT receipt_id) FILTER (WHERE discount < 0) AS bills_affected,
  (count(DISTINCT receipt_id) FILTER (WHERE discount < 0)) / count(DISTINCT receipt_id) AS affected_share,
  coalesce(sum(abs(discount)) FILTER (WHERE discount < 0), 0) / nullif(sum(gross), 0) > 0.05 AS flagged
FROM {KEPT_LINES_SQL} l GROUP BY 1
"""


def discount_rate_of(kept_lines: DataFrame) -> DataFrame:
    d = F.col("discount") < 0
    # Bill-level pre-aggregation turns the two distinct counts into plain counts.
    per_bill = kept_lines.groupBy("location_id", "receipt_id").agg(
        F.sum("gross").alias("gross"), F.coalesce(sum_if(d, F.abs("discount")), F.lit(0)).alias("discounts"),
        count_if(d).alias("discounted_lines"))
    agg = per_bill.groupBy("location_id").agg(
        F.sum("gross").alias("gross"), F.sum("discounts").alias("discounts"),
        F.sum("discounted_lines").alias("discounted_lines"), F.count(F.lit(1)).alias("bills"),
        count_if(F.col("discounted_lines") > 0).alias("bills_affected"))
    out = agg.select("*", ratio("discounts", "gross").alias("discount_rate"),
                     ratio("bills_affected", "bills").alias("affected_share"))
    out = out.withColumn("flagged", F.col("discount_rate") > DISCOUNT_RATE_MAX)
    return conform(out, DISCOUNT_RATE_SCHEMA)


def discount_rate(spark: SparkSession, root: str) -> DataFrame:
    """Line-level discount rate per location, bills affected, flagged above 5 %."""
    return discount_rate_of(landed.kept_lines(spark, root))


SERVER_DISCOUNT_OUTLIERS_SCHEMA = (
    "location_id bigint, server string, bills bigint, gross decimal(28,2), discounts decimal(28,2), "
    "discount_pct double, mean_pct double, sd_pct double, outlier boolean"
)

SERVER_DISCOUNT_OUTLIERS_SQL = """
WITH s AS (SELECT location_id, trim(server_name) AS server, count(*) AS bills, sum(gross_total) AS gross,
  sum(abs(discount_total)) AS discounts, sum(abs(discount_total)) / nullif(sum(gross_total), 0) AS discount_pct
  FROM (SELECT DISTINCT * FROM receipts) WHERE lower(trim(status)) = 'closed' AND server_name IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, avg(discount_pct) OVER (PARTITION BY location_id) AS mean_pct,
  stddev_samp(discount_pct) OVER (PARTITION BY location_id) AS sd_pct FROM s)
SELECT *, CASE WHEN sd_pct IS NULL THEN false ELSE discount_pct > mean_pct + 2 * sd_pct END AS outlier FROM m
"""


def server_discount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Servers whose discount share of gross exceeds the location's server mean plus two deviations."""
    b = landed.closed_bills(spark, root).filter(F.col("server").isNotNull())
    s = b.groupBy("location_id", "server").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("gross_total").alias("gross"),
        F.sum(F.abs("discount_total")).alias("discounts"))
    s = s.withColumn("discount_pct", ratio("discounts", "gross"))
    w = Window.partitionBy("location_id")
    s = s.select("*", F.avg("discount_pct").over(w).alias("mean_pct"),
                 F.stddev_samp("discount_pct").over(w).alias("sd_pct"))
    out = s.withColumn("outlier", F.when(F.col("sd_pct").isNull(), F.lit(False))
                       .otherwise(F.col("discount_pct") > F.col("mean_pct") + 2 * F.col("sd_pct")))
    return conform(out, SERVER_DISCOUNT_OUTLIERS_SCHEMA)


# ---------------------------------------------------------------- voids

VOID_ANALYSIS_SCHEMA = (
    "location_id bigint, dimension string, value string, bills bigint, voids bigint, void_rate double, "
    "lost_value decimal(28,2), level string"
)

VOID_ANALYSIS_SQL = f"""
WITH b AS (SELECT *, lower(trim(status)) = 'void' AS v FROM {BILLS_SQL} x),
u AS (SELECT location_id, 'all' AS dimension, NULL AS value, v, net_total FROM b
  UNION ALL SELECT location_id, 'server', trim(server_name), v, net_total FROM b WHERE server_name IS NOT NULL
  UNION ALL SELECT location_id, 'weekday', CAST(isodow(opened_at) AS VARCHAR), v, net_total FROM b
  UNION ALL SELECT location_id, 'hour', CAST(hour(opened_at) AS VARCHAR), v, net_total FROM b),
a AS (SELECT location_id, dimension, value, count(*) AS bills, count(*) FILTER (WHERE v) AS voids,
  (count(*) FILTER (WHERE v)) / count(*) AS void_rate, coalesce(sum(net_total) FILTER (WHERE v), 0) AS lost_value
  FROM u GROUP BY 1, 2, 3)
SELECT *, CASE WHEN void_rate <= 0.02 THEN 'Normal' WHEN void_rate <= 0.03 THEN 'Watch' ELSE 'Alert' END AS level FROM a
"""


def void_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Voided bills overall and by server, weekday and hour, with lost value and alert level."""
    b = landed.receipts(spark, root).withColumn("v", F.col("status_n") == "void")
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("server").alias("dimension"), F.col("server").alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), F.col("weekday").cast("string").alias("value")),
        F.struct(F.lit("hour").alias("dimension"), F.col("hour").cast("string").alias("value")))
    x = b.select("location_id", "v", "net_total", F.inline(dims)).filter(
        (F.col("dimension") == "all") | F.col("value").isNotNull())
    agg = x.groupBy("location_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("bills"), count_if("v").alias("voids"),
        F.coalesce(sum_if("v", "net_total"), F.lit(0)).alias("lost_value"))
    out = agg.withColumn("void_rate", ratio("voids", "bills"))
    out = out.withColumn("level", severity_level("void_rate", VOID_RATE_MAX))
    return conform(out, VOID_ANALYSIS_SCHEMA)


VOID_SERVER_FLAGS_SCHEMA = (
    "location_id bigint, server string, bills bigint, voids bigint, void_rate double, mean_rate double, "
    "threshold double"
)

VOID_SERVER_FLAGS_SQL = f"""
WITH v AS ({VOID_ANALYSIS_SQL}), s AS (SELECT *, avg(void_rate) OVER (PARTITION BY location_id) AS mean_rate
  FROM v WHERE dimension = 'server')
SELECT location_id, value AS server, bills, voids, void_rate, mean_rate, greatest(1.5 * mean_rate, 0.02) AS threshold
FROM s WHERE void_rate > greatest(1.5 * mean_rate, 0.02)
"""


def void_server_flags(spark: SparkSession, root: str) -> DataFrame:
    """Servers whose void rate exceeds the larger of 1.5 x the location's mean server rate and 2 %."""
    v = void_analysis(spark, root).filter(F.col("dimension") == "server")
    v = v.withColumn("mean_rate", F.avg("void_rate").over(Window.partitionBy("location_id")))
    v = v.withColumn("threshold", F.greatest(F.col("mean_rate") * 1.5, F.lit(VOID_RATE_MAX)))
    out = v.filter(F.col("void_rate") > F.col("threshold")).withColumnRenamed("value", "server")
    return conform(out, VOID_SERVER_FLAGS_SCHEMA)


HIGH_VALUE_VOIDS_SCHEMA = (
    "receipt_id bigint, location_id bigint, server_name string, opened_at timestamp_ntz, "
    "net_total decimal(18,2), p75 double"
)

HIGH_VALUE_VOIDS_SQL = f"""
WITH b AS {BILLS_SQL},
p AS (SELECT location_id, quantile_cont(CAST(net_total AS DOUBLE), 0.75) AS p75 FROM b
  WHERE lower(trim(status)) = 'closed' GROUP BY 1)
SELECT receipt_id, b.location_id, server_name, opened_at, net_total, p75 FROM b JOIN p USING (location_id)
WHERE lower(trim(status)) = 'void' AND net_total > p75
"""


def high_value_voids(spark: SparkSession, root: str) -> DataFrame:
    """Void bills worth more than the location's exact 75th percentile of closed bill values."""
    p75 = exact_quantiles(landed.closed_bills(spark, root), ["location_id"], "net_total", {"p75": 0.75}) \
        .select("location_id", "p75")
    voids = landed.receipts(spark, root, "void")
    out = voids.join(p75, "location_id").filter(F.col("net_total").cast("double") > F.col("p75"))
    return conform(out, HIGH_VALUE_VOIDS_SCHEMA)


LATE_NIGHT_VOIDS_SCHEMA = (
    "location_id bigint, voids bigint, late_voids bigint, late_share double, late_value decimal(28,2)"
)

LATE_NIGHT_VOIDS_SQL = f"""
SELECT location_id, count(*) AS voids, count(*) FILTER (WHERE hour(opened_at) >= 21) AS late_voids,
  (count(*) FILTER (WHERE hour(opened_at) >= 21)) / count(*) AS late_share,
  coalesce(sum(net_total) FILTER (WHERE hour(opened_at) >= 21), 0) AS late_value
FROM {BILLS_SQL} b WHERE lower(trim(status)) = 'void' GROUP BY 1
"""


def late_night_voids(spark: SparkSession, root: str) -> DataFrame:
    """Share and value of voids opened at 21 h or later."""
    v = landed.receipts(spark, root, "void").withColumn("late", F.col("hour") >= 21)
    agg = v.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("voids"), count_if("late").alias("late_voids"),
        F.coalesce(sum_if("late", "net_total"), F.lit(0)).alias("late_value"))
    return conform(agg.withColumn("late_share", ratio("late_voids", "voids")), LATE_NIGHT_VOIDS_SCHEMA)


# ---------------------------------------------------------------- comps and below-price sales

COMP_PATTERNS_SCHEMA = (
    "location_id bigint, server string, lines bigint, discounted bigint, comps bigint, discount_rate double, "
    "late_comps bigint, mean_rate double, heavy boolean"
)

COMP_PATTERNS_SQL = f"""
WITH l AS (SELECT *, trim(server_name) AS server, gross > 0 AND abs(discount) / gross >= 0.90 AS comp
  FROM {KEPT_LINES_SQL} x WHERE server_name IS NOT NULL),
s AS (SELECT location_id, server, count(*) AS lines, count(*) FILTER (WHERE discount < 0) AS discounted,
  count(*) FILTER (WHERE comp) AS comps, (count(*) FILTER (WHERE discount < 0)) / count(*) AS discount_rate,
  count(*) FILTER (WHERE comp AND hour(created_at) >= 22) AS late_comps FROM l GROUP BY 1, 2)
SELECT *, avg(discount_rate) OVER (PARTITION BY location_id) AS mean_rate,
  discount_rate > 1.5 * avg(discount_rate) OVER (PARTITION BY location_id) AS heavy FROM s
"""


def comp_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Comped and discounted lines per server, late-night comps and heavy discounters."""
    ln = landed.kept_lines(spark, root).filter(F.col("server").isNotNull())
    comp = (F.col("gross") > 0) & (F.try_divide(F.abs("discount"), F.col("gross")) >= COMP_SHARE)
    ln = ln.withColumn("comp", F.coalesce(comp, F.lit(False)))
    s = ln.groupBy("location_id", "server").agg(
        F.count(F.lit(1)).alias("lines"), count_if(F.col("discount") < 0).alias("discounted"),
        count_if("comp").alias("comps"), count_if(F.col("comp") & (F.hour("created_at") >= 22)).alias("late_comps"))
    s = s.withColumn("discount_rate", ratio("discounted", "lines"))
    s = s.withColumn("mean_rate", F.avg("discount_rate").over(Window.partitionBy("location_id")))
    out = s.withColumn("heavy", F.col("discount_rate") > F.col("mean_rate") * 1.5)
    return conform(out, COMP_PATTERNS_SCHEMA)


BELOW_MENU_PRICE_SALES_SCHEMA = (
    "location_id bigint, server string, lines bigint, below_lines bigint, given_away decimal(38,2), "
    "below_share double"
)

BELOW_MENU_PRICE_SALES_SQL = f"""
WITH l AS (SELECT k.*, trim(k.server_name) AS server, p.price, k.unit_price < p.price - 0.01 AS below
  FROM {KEPT_LINES_SQL} k JOIN menu_products p ON p.product_id = k.product_id)
SELECT location_id, server, count(*) AS lines, count(*) FILTER (WHERE below) AS below_lines,
  coalesce(sum((price - unit_price) * abs(coalesce(quantity, 1))) FILTER (WHERE below), 0) AS given_away,
  (count(*) FILTER (WHERE below)) / count(*) AS below_share
FROM l GROUP BY 1, 2
"""


def below_menu_price_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines sold below the catalogue price per server, with the value given away."""
    p = landed.products(spark, root).select("product_id", F.col("price").alias("menu_price"))
    ln = landed.kept_lines(spark, root).join(p, "product_id")
    ln = ln.withColumn("below", F.col("unit_price") < F.col("menu_price") - F.lit(Decimal("0.01")))
    given = (F.col("menu_price") - F.col("unit_price")) * F.abs("qty")
    agg = ln.groupBy("location_id", "server").agg(
        F.count(F.lit(1)).alias("lines"), count_if("below").alias("below_lines"),
        F.coalesce(sum_if("below", given), F.lit(0)).alias("given_away"))
    return conform(agg.withColumn("below_share", ratio("below_lines", "lines")), BELOW_MENU_PRICE_SALES_SCHEMA)


# ---------------------------------------------------------------- flag list

OPERATIONAL_FLAGS_SCHEMA = (
    "location_id bigint, rule string, severity string, metric_value double, threshold double"
)

# (rule, threshold, True when the rule breaks above the threshold, False when below)
FLAG_RULES = (
    ("void_rate", VOID_RATE_MAX, True),
    ("refund_rate", REFUND_RATE_MAX, True),
    ("discount_rate", DISCOUNT_RATE_MAX, True),
    ("no_show_rate", NO_SHOW_RATE_MAX, True),
    ("labor_pct", LABOR_PCT_MAX, True),
    ("food_cost_pct", FOOD_COST_PCT_MAX, True),
    ("delivery_margin", DELIVERY_MARGIN_MIN, False),
)


def location_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per location with the seven flag metrics (null where a domain has no rows).

    Each metric is computed directly at location grain (the same definitions as
    the void, refund, discount, reservation, labor, menu and delivery reports),
    so the flag list does not build those reports' other breakdowns.
    """
    bills = landed.receipts(spark, root).groupBy("location_id").agg(
        ratio(count_if(F.col("status_n") == "void"), F.count(F.lit(1))).alias("void_rate"),
        ratio(count_if(F.col("status_n") == "refund"), F.count(F.lit(1))).alias("refund_rate"))
    items = item_rollup(spark, root).groupBy("location_id").agg(
        ratio(F.sum("cost"), F.sum("net_sales")).alias("food_cost_pct"))
    parts = [
        bills,
        discount_rate(spark, root).select("location_id", "discount_rate"),
        reservation_kpis(spark, root).select("location_id", "no_show_rate"),
        labor_kpis(spark, root).select("location_id", "labor_pct"),
        items,
        delivery_kpis(spark, root).select("location_id", F.col("net_margin").alias("delivery_margin")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "location_id", "full_outer")
    return out


def operational_flags(spark: SparkSession, root: str) -> DataFrame:
    """One row per location and broken rule, with severity; locations breaking none get one OK row."""
    m = location_metrics(spark, root)
    checks = []
    for rule, t, above in FLAG_RULES:
        v = F.col(rule)
        broken = v > t if above else v < t
        critical = v > t * 1.5 if above else v < t / 1.5
        checks.append(F.struct(
            F.lit(rule).alias("rule"),
            F.when(critical, "CRITICAL").otherwise("WARNING").alias("severity"),
            v.cast("double").alias("metric_value"), F.lit(t).cast("double").alias("threshold"),
            F.coalesce(broken, F.lit(False)).alias("broken")))
    x = m.select("location_id", F.filter(F.array(*checks), lambda c: c["broken"]).alias("flags"))
    ok = F.array(F.struct(F.lit("none").alias("rule"), F.lit("OK").alias("severity"),
                          F.lit(None).cast("double").alias("metric_value"),
                          F.lit(None).cast("double").alias("threshold"), F.lit(False).alias("broken")))
    x = x.select("location_id", F.inline(F.when(F.size("flags") > 0, F.col("flags")).otherwise(ok)))
    return conform(x, OPERATIONAL_FLAGS_SCHEMA)


OPERATIONAL_FLAGS_SQL = f"""
WITH va AS ({VOID_ANALYSIS_SQL}), rs AS ({REFUND_SUMMARY_SQL}), dr AS ({DISCOUNT_RATE_SQL}),
rk AS ({RESERVATION_KPIS_SQL}), lk AS ({LABOR_KPIS_SQL}), mc AS ({MENU_CLASS_COUNTS_SQL}), dk AS ({DELIVERY_KPIS_SQL}),
locs AS (SELECT location_id FROM va UNION SELECT location_id FROM rs UNION SELECT location_id FROM dr
  UNION SELECT location_id FROM rk UNION SELECT location_id FROM lk UNION SELECT location_id FROM mc
  UNION SELECT location_id FROM dk),
m AS (SELECT l.location_id,
  (SELECT void_rate FROM va WHERE va.location_id = l.location_id AND dimension = 'all') AS void_rate,
  (SELECT refund_rate FROM rs WHERE rs.location_id = l.location_id AND scope = 'all') AS refund_rate,
  (SELECT discount_rate FROM dr WHERE dr.location_id = l.location_id) AS discount_rate,
  (SELECT no_show_rate FROM rk WHERE rk.location_id = l.location_id) AS no_show_rate,
  (SELECT labor_pct FROM lk WHERE lk.location_id = l.location_id) AS labor_pct,
  (SELECT max(overall_food_cost_pct) FROM mc WHERE mc.location_id = l.location_id) AS food_cost_pct,
  (SELECT net_margin FROM dk WHERE dk.location_id = l.location_id) AS delivery_margin FROM locs l),
f AS (SELECT location_id, 'void_rate' AS rule, void_rate AS v, 0.02 AS t, true AS above FROM m
  UNION ALL SELECT location_id, 'refund_rate', refund_rate, 0.01, true FROM m
  UNION ALL SELECT location_id, 'discount_rate', discount_rate, 0.05, true FROM m
  UNION ALL SELECT location_id, 'no_show_rate', no_show_rate, 0.10, true FROM m
  UNION ALL SELECT location_id, 'labor_pct', labor_pct, 0.33, true FROM m
  UNION ALL SELECT location_id, 'food_cost_pct', food_cost_pct, 0.35, true FROM m
  UNION ALL SELECT location_id, 'delivery_margin', delivery_margin, 0.60, false FROM m),
b AS (SELECT * FROM f WHERE (above AND v > t) OR (NOT above AND v < t))
SELECT location_id, rule, CASE WHEN (above AND v > 1.5 * t) OR (NOT above AND v < t / 1.5) THEN 'CRITICAL'
  ELSE 'WARNING' END AS severity, v AS metric_value, t AS threshold FROM b
UNION ALL SELECT location_id, 'none', 'OK', NULL, NULL FROM locs WHERE location_id NOT IN (SELECT location_id FROM b)
"""

FLAG_COUNTS_SCHEMA = "location_id bigint, severity string, flags bigint"

FLAG_COUNTS_SQL = f"""
SELECT location_id, severity, count(*) AS flags FROM ({OPERATIONAL_FLAGS_SQL}) GROUP BY 1, 2
"""


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of operational flags per location and severity."""
    f = operational_flags(spark, root).groupBy("location_id", "severity").agg(F.count(F.lit(1)).alias("flags"))
    return conform(f, FLAG_COUNTS_SCHEMA)

