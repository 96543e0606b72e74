"""Third-party delivery reports: volume, fees, margins, ratings and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if, ratio, share, sum_if
from mise.functions.stats import exact_quantiles
from mise.sources import landed

ORDERS_SQL = """(SELECT *, lower(trim(platform)) AS pf, coalesce(lower(trim(order_status)) = 'completed', false) AS done,
  abs(coalesce(commission, 0)) + abs(coalesce(marketing_fee, 0)) + abs(coalesce(service_fee, 0))
    + abs(coalesce(promo_restaurant, 0)) AS fee FROM (SELECT DISTINCT * FROM delivery_orders))"""


def completed_totals(*keys) -> list:
    return [
        F.count(F.lit(1)).alias("orders"),
        count_if("completed").alias("completed"),
        F.coalesce(sum_if("completed", "gross"), F.lit(0)).alias("gross"),
        F.coalesce(sum_if("completed", "fees"), F.lit(0)).alias("fees"),
        F.coalesce(sum_if("completed", "net_payout"), F.lit(0)).alias("net_payout"),
    ]


# ---------------------------------------------------------------- KPI row

DELIVERY_KPIS_SCHEMA = (
    "location_id bigint, orders bigint, completed bigint, cancel_rate double, gross decimal(28,2), "
    "fees decimal(28,2), net_payout decimal(28,2), net_margin double, take_rate double, aov double, "
    "mean_prep double, mean_delivery double"
)

DELIVERY_KPIS_SQL = f"""
SELECT location_id, count(*) AS orders, count(*) FILTER (WHERE done) AS completed,
  1 - (count(*) FILTER (WHERE done)) / count(*) AS cancel_rate,
  coalesce(sum(gross) FILTER (WHERE done), 0) AS gross, coalesce(sum(fee) FILTER (WHERE done), 0) AS fees,
  coalesce(sum(net_payout) FILTER (WHERE done), 0) AS net_payout,
  sum(net_payout) FILTER (WHERE done) / nullif(sum(gross) FILTER (WHERE done), 0) AS net_margin,
  sum(fee) FILTER (WHERE done) / nullif(sum(gross) FILTER (WHERE done), 0) AS take_rate,
  sum(gross) FILTER (WHERE done) / nullif(count(*) FILTER (WHERE done), 0) AS aov,
  avg(prep_minutes) FILTER (WHERE done) AS mean_prep, avg(delivery_minutes) FILTER (WHERE done) AS mean_delivery
FROM {ORDERS_SQL} o GROUP BY 1
"""


def delivery_kpis_of(orders: DataFrame) -> DataFrame:
    agg = orders.groupBy("location_id").agg(
        *completed_totals(),
        F.avg(F.when(F.col("completed"), F.col("prep_minutes"))).alias("mean_prep"),
        F.avg(F.when(F.col("completed"), F.col("delivery_minutes"))).alias("mean_delivery"))
    out = agg.select(
        "*", (F.lit(1.0) - ratio("completed", "orders")).alias("cancel_rate"),
        ratio("net_payout", "gross").alias("net_margin"), ratio("fees", "gross").alias("take_rate"),
        ratio("gross", "completed").alias("aov"))
    return conform(out, DELIVERY_KPIS_SCHEMA)


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Orders, cancel rate, gross, fees, payout, net margin, take rate, order value and mean times."""
    return delivery_kpis_of(landed.delivery(spark, root))


# ---------------------------------------------------------------- platforms

DELIVERY_PLATFORM_COMPARISON_SCHEMA = (
    "location_id bigint, platform string, orders bigint, completed bigint, cancel_rate double, "
    "gross decimal(28,2), fees decimal(28,2), net_payout decimal(28,2), net_margin double, order_share double, "
    "mean_rating double, new_share double"
)

DELIVERY_PLATFORM_COMPARISON_SQL = f"""
SELECT location_id, pf AS platform, count(*) AS orders, count(*) FILTER (WHERE done) AS completed,
  1 - (count(*) FILTER (WHERE done)) / count(*) AS cancel_rate,
  coalesce(sum(gross) FILTER (WHERE done), 0) AS gross, coalesce(sum(fee) FILTER (WHERE done), 0) AS fees,
  coalesce(sum(net_payout) FILTER (WHERE done), 0) AS net_payout,
  sum(net_payout) FILTER (WHERE done) / nullif(sum(gross) FILTER (WHERE done), 0) AS net_margin,
  count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS order_share,
  avg(rating) FILTER (WHERE rating > 0) AS mean_rating,
  (count(*) FILTER (WHERE lower(trim(customer_type)) = 'new')) / nullif(count(customer_type), 0) AS new_share
FROM {ORDERS_SQL} o GROUP BY 1, 2
"""


def delivery_platform_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Platforms side by side: volume, share, margins, fees, ratings and new-customer share."""
    d = landed.delivery(spark, root)
    agg = d.groupBy("location_id", F.col("platform_n").alias("platform")).agg(
        *completed_totals(),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("mean_rating"),
        count_if(F.col("customer_type_n") == "new").alias("new_orders"),
        F.count("customer_type").alias("typed"))
    out = agg.select(
        "*", (F.lit(1.0) - ratio("completed", "orders")).alias("cancel_rate"),
        ratio("net_payout", "gross").alias("net_margin"), share("orders").alias("order_share"),
        ratio("new_orders", "typed").alias("new_share"))
    return conform(out, DELIVERY_PLATFORM_COMPARISON_SCHEMA)


# ---------------------------------------------------------------- daily and time pattern

DELIVERY_DAILY_TREND_SCHEMA = (
    "location_id bigint, order_date date, orders bigint, completed bigint, gross decimal(28,2), "
    "net_payout decimal(28,2), ma7_orders double"
)

DELIVERY_DAILY_TREND_SQL = f"""
WITH d AS (SELECT location_id, CAST(ordered_at AS DATE) AS order_date, count(*) AS orders,
  count(*) FILTER (WHERE done) AS completed, coalesce(sum(gross) FILTER (WHERE done), 0) AS gross,
  coalesce(sum(net_payout) FILTER (WHERE done), 0) AS net_payout FROM {ORDERS_SQL} o GROUP BY 1, 2)
SELECT *, avg(orders) OVER (PARTITION BY location_id ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  AS ma7_orders FROM d
"""


def delivery_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, gross and payout with a 7-row moving average of orders."""
    d = landed.delivery(spark, root)
    agg = d.groupBy("location_id", "order_date").agg(*completed_totals())
    w = Window.partitionBy("location_id").orderBy("order_date").rowsBetween(-6, 0)
    out = agg.withColumn("ma7_orders", F.avg(F.col("orders").cast("double")).over(w))
    return conform(out, DELIVERY_DAILY_TREND_SCHEMA)


DELIVERY_TIME_PATTERN_SCHEMA = (
    "location_id bigint, dimension string, slot int, orders bigint, gross decimal(28,2), mean_order double"
)

DELIVERY_TIME_PATTERN_SQL = f"""
WITH u AS (SELECT location_id, 'hour' AS dimension, CAST(hour(ordered_at) AS INT) AS slot, done, gross FROM {ORDERS_SQL} a
  UNION ALL SELECT location_id, 'weekday', CAST(isodow(ordered_at) AS INT), done, gross FROM {ORDERS_SQL} b)
SELECT location_id, dimension, slot, count(*) AS orders, coalesce(sum(gross) FILTER (WHERE done), 0) AS gross,
  sum(gross) FILTER (WHERE done) / nullif(count(*) FILTER (WHERE done), 0) AS mean_order
FROM u GROUP BY 1, 2, 3
"""


def delivery_time_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Orders by hour of day and by weekday, in one long result told apart by dimension."""
    d = landed.delivery(spark, root)
    slots = F.array(F.struct(F.lit("hour").alias("dimension"), F.col("hour").alias("slot")),
                    F.struct(F.lit("weekday").alias("dimension"), F.col("weekday").alias("slot")))
    x = d.select("location_id", "completed", "gross", "fees", "net_payout", F.inline(slots))
    agg = x.groupBy("location_id", "dimension", "slot").agg(*completed_totals())
    return conform(agg.withColumn("mean_order", ratio("gross", "completed")), DELIVERY_TIME_PATTERN_SCHEMA)


# ---------------------------------------------------------------- ratings and prep time

DELIVERY_RATING_STATS_SCHEMA = (
    "location_id bigint, platform string, orders bigint, rated bigint, share_rated double, mean_rating double, "
    "sd_rating double, stars_1 bigint, stars_2 bigint, stars_3 bigint, stars_4 bigint, stars_5 bigint"
)

DELIVERY_RATING_STATS_SQL = f"""
WITH o AS (SELECT *, CASE WHEN rating > 0 THEN rating END AS r FROM {ORDERS_SQL} x WHERE done)
SELECT location_id, pf AS platform, count(*) AS orders, count(r) AS rated, count(r) / count(*) AS share_rated,
  avg(r) AS mean_rating, stddev_samp(r) AS sd_rating,
  count(*) FILTER (WHERE floor(r + 0.5) = 1) AS stars_1, count(*) FILTER (WHERE floor(r + 0.5) = 2) AS stars_2,
  count(*) FILTER (WHERE floor(r + 0.5) = 3) AS stars_3, count(*) FILTER (WHERE floor(r + 0.5) = 4) AS stars_4,
  count(*) FILTER (WHERE floor(r + 0.5) = 5) AS stars_5
FROM o GROUP BY 1, 2
"""


def delivery_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of completed orders per platform: count, mean, sample deviation and per-star counts."""
    d = landed.delivery(spark, root).filter(F.col("completed"))
    r = F.when(F.col("rating") > 0, F.col("rating"))
    d = d.withColumn("r", r).withColumn("star", F.floor(F.col("r") + 0.5))
    agg = d.groupBy("location_id", F.col("platform_n").alias("platform")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("r").alias("rated"), F.avg("r").alias("mean_rating"),
        F.stddev_samp("r").alias("sd_rating"),
        *[count_if(F.col("star") == k).alias(f"stars_{k}") for k in range(1, 6)])
    return conform(agg.withColumn("share_rated", ratio("rated", "orders")), DELIVERY_RATING_STATS_SCHEMA)


DELIVERY_PREP_TIME_QUANTILES_SCHEMA = (
    "location_id bigint, platform string, orders bigint, mean_prep double, median_prep double, p90_prep double"
)

DELIVERY_PREP_TIME_QUANTILES_SQL = f"""
SELECT location_id, pf AS platform, count(*) AS orders, avg(prep_minutes) AS mean_prep,
  quantile_cont(prep_minutes, 0.5) AS median_prep, quantile_cont(prep_minutes, 0.9) AS p90_prep
FROM {ORDERS_SQL} o WHERE done AND prep_minutes IS NOT NULL GROUP BY 1, 2
"""


def delivery_prep_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Kitchen prep time per platform: mean, exact median and 90th percentile."""
    d = landed.delivery(spark, root).filter(F.col("completed")).withColumnRenamed("platform_n", "pf")
    q = exact_quantiles(d, ["location_id", "pf"], "prep_minutes", {"median_prep": 0.5, "p90_prep": 0.9})
    out = q.select("location_id", F.col("pf").alias("platform"), F.col("n").alias("orders"),
                   F.col("mean").alias("mean_prep"), "median_prep", "p90_prep")
    return conform(out, DELIVERY_PREP_TIME_QUANTILES_SCHEMA)


# ---------------------------------------------------------------- customers and profitability

DELIVERY_CUSTOMER_MIX_SCHEMA = (
    "location_id bigint, platform string, customer_type string, orders bigint, gross decimal(28,2), share double"
)

DELIVERY_CUSTOMER_MIX_SQL = f"""
SELECT location_id, pf AS platform, lower(trim(customer_type)) AS customer_type, count(*) AS orders,
  sum(gross) AS gross, count(*) / sum(count(*)) OVER (PARTITION BY location_id, pf) AS share
FROM {ORDERS_SQL} o WHERE customer_type IS NOT NULL GROUP BY 1, 2, 3
"""


def delivery_customer_mix(spark: SparkSession, root: str) -> DataFrame:
    """New versus returning delivery customers per platform."""
    d = landed.delivery(spark, root).filter(F.col("customer_type").isNotNull())
    agg = d.groupBy("location_id", F.col("platform_n").alias("platform"),
                    F.col("customer_type_n").alias("customer_type")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross").alias("gross"))
    return conform(agg.withColumn("share", share("orders", "location_id", "platform")),
                   DELIVERY_CUSTOMER_MIX_SCHEMA)


# Orders with a margin below this floor count against the platform.
MARGIN_FLOOR = 0.60

DELIVERY_PROFITABILITY_SCHEMA = (
    "location_id bigint, platform string, orders bigint, gross decimal(28,2), fees decimal(28,2), "
    "fee_load double, mean_order_margin double, pooled_margin double, below_floor_share double"
)

DELIVERY_PROFITABILITY_SQL = f"""
WITH o AS (SELECT *, CAST(net_payout AS DOUBLE) / CAST(gross AS DOUBLE) AS m FROM {ORDERS_SQL} x WHERE done AND gross > 0)
SELECT location_id, pf AS platform, count(*) AS orders, sum(gross) AS gross, sum(fee) AS fees,
  sum(fee) / sum(gross) AS fee_load, avg(m) AS mean_order_margin, sum(net_payout) / sum(gross) AS pooled_margin,
  avg(CASE WHEN m < 0.60 THEN 1.0 ELSE 0.0 END) AS below_floor_share
FROM o GROUP BY 1, 2
"""


def delivery_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Fee load and margin per platform, and the share of orders below the margin floor."""
    d = landed.delivery(spark, root).filter(F.col("completed") & (F.col("gross") > 0))
    d = d.withColumn("m", ratio("net_payout", "gross"))
    agg = d.groupBy("location_id", F.col("platform_n").alias("platform")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross").alias("gross"), F.sum("fees").alias("fees"),
        F.avg("m").alias("mean_order_margin"), F.sum("net_payout").alias("payout"),
        F.avg((F.col("m") < MARGIN_FLOOR).cast("double")).alias("below_floor_share"))
    out = agg.select("*", ratio("fees", "gross").alias("fee_load"), ratio("payout", "gross").alias("pooled_margin"))
    return conform(out, DELIVERY_PROFITABILITY_SCHEMA)


# ---------------------------------------------------------------- waterfall and dine-in comparison

DELIVERY_WATERFALL_SCHEMA = "location_id bigint, step int, label string, amount decimal(28,2)"

DELIVERY_WATERFALL_SQL = f"""
WITH k AS (SELECT location_id, sum(gross) AS g, sum(net_payout) AS n FROM {ORDERS_SQL} o WHERE done GROUP BY 1)
SELECT location_id, 1 AS step, 'gross' AS label, g AS amount FROM k
UNION ALL SELECT location_id, 2, 'deductions', n - g FROM k
UNION ALL SELECT location_id, 3, 'net_payout', n FROM k
"""


def delivery_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Delivery money flow as three ordered steps: gross, deductions, net payout."""
    d = landed.delivery(spark, root).filter(F.col("completed"))
    k = d.groupBy("location_id").agg(F.sum("gross").alias("g"), F.sum("net_payout").alias("n"))
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("gross").alias("label"), F.col("g").alias("amount")),
        F.struct(F.lit(2).alias("step"), F.lit("deductions").alias("label"),
                 (F.col("n") - F.col("g")).alias("amount")),
        F.struct(F.lit(3).alias("step"), F.lit("net_payout").alias("label"), F.col("n").alias("amount")))
    return conform(k.select("location_id", F.inline(steps)), DELIVERY_WATERFALL_SCHEMA)


DELIVERY_VS_DINE_IN_SCHEMA = (
    "location_id bigint, dine_in_bills bigint, dine_in_check double, delivery_orders bigint, delivery_aov double, "
    "fee_per_order double, aov_gap double"
)

DELIVERY_VS_DINE_IN_SQL = f"""
WITH b AS (SELECT location_id, count(*) AS dine_in_bills, sum(net_total) / count(*) AS dine_in_check
  FROM (SELECT DISTINCT * FROM receipts) r WHERE lower(trim(status)) = 'closed' AND lower(trim(order_type)) = 'dine in'
  GROUP BY 1),
k AS ({DELIVERY_KPIS_SQL})
SELECT location_id, coalesce(dine_in_bills, 0) AS dine_in_bills, dine_in_check, coalesce(completed, 0) AS delivery_orders,
  aov AS delivery_aov, fees / nullif(completed, 0) AS fee_per_order, aov - dine_in_check AS aov_gap
FROM b FULL OUTER JOIN k USING (location_id)
"""


def delivery_vs_dine_in(spark: SparkSession, root: str) -> DataFrame:
    """Delivery order value and fees per order beside the dine-in average check."""
    b = landed.closed_bills(spark, root).filter(F.col("order_type_n") == "dine in")
    dine = b.groupBy("location_id").agg(F.count(F.lit(1)).alias("dine_in_bills"),
                                        F.sum("net_total").alias("dine_net"))
    k = delivery_kpis(spark, root).select("location_id", "completed", "aov", "fees")
    j = dine.join(k, "location_id", "full_outer")
    out = j.select(
        "location_id", F.coalesce("dine_in_bills", F.lit(0)).alias("dine_in_bills"),
        ratio("dine_net", "dine_in_bills").alias("dine_in_check"),
        F.coalesce("completed", F.lit(0)).alias("delivery_orders"), F.col("aov").alias("delivery_aov"),
        ratio("fees", "completed").alias("fee_per_order"))
    out = out.withColumn("aov_gap", F.col("delivery_aov") - F.col("dine_in_check"))
    return conform(out, DELIVERY_VS_DINE_IN_SCHEMA)




# ---------------------------------------------------------------- prep time by day

PREP_TIME_DAILY_SCHEMA = "location_id bigint, order_date date, orders bigint, mean_prep double, max_prep double"

PREP_TIME_DAILY_SQL = f"""
SELECT location_id, CAST(ordered_at AS DATE) AS order_date, count(*) AS orders, avg(prep_minutes) AS mean_prep,
  max(prep_minutes) AS max_prep FROM {ORDERS_SQL} o WHERE done AND prep_minutes IS NOT NULL GROUP BY 1, 2
"""


def prep_time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest kitchen prep time of completed delivery orders per location and day."""
    d = landed.delivery(spark, root).filter(F.col("completed") & F.col("prep_minutes").isNotNull())
    agg = d.groupBy("location_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("prep_minutes").alias("mean_prep"),
        F.max("prep_minutes").alias("max_prep"))
    return conform(agg, PREP_TIME_DAILY_SCHEMA)
