"""Payment, tender and tip reports.

Payments are de-duplicated on ``payment_id`` after the status filter, so the
predicate reaches the Parquet scan and only paid rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if, daypart, ratio, share, sum_if
from mise.functions.stats import exact_quantiles
from mise.sources import landed

PAID_SQL = "(SELECT DISTINCT * FROM tenders WHERE upper(trim(payment_status)) = 'PAID')"
CLOSED_BILLS_SQL = "(SELECT DISTINCT * FROM receipts WHERE lower(trim(status)) = 'closed')"

# ---------------------------------------------------------------- tender mix

TENDER_MIX_SCHEMA = (
    "location_id bigint, tender string, payments bigint, amount decimal(28,2), tips decimal(28,2), "
    "base decimal(28,2), avg_ticket double, tip_rate double, count_share double, amount_share double"
)

# Title case as DuckDB lacks initcap: upper first letter of each space-separated word.
TENDER_TITLE_SQL = ("array_to_string(list_transform(string_split(lower(trim(payment_name)), ' '), "
                    "lambda w: upper(w[1]) || w[2:]), ' ')")

TENDER_MIX_SQL = f"""
WITH t AS (SELECT *, {TENDER_TITLE_SQL} AS tender FROM {PAID_SQL} x)
SELECT location_id, tender, count(*) AS payments, sum(amount) AS amount, sum(coalesce(tip, 0)) AS tips,
  sum(amount) - sum(coalesce(tip, 0)) AS base, sum(amount) / count(*) AS avg_ticket,
  sum(coalesce(tip, 0)) / nullif(sum(amount) - sum(coalesce(tip, 0)), 0) AS tip_rate,
  count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS count_share,
  sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY location_id), 0) AS amount_share
FROM t GROUP BY 1, 2
"""


def tender_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payment mix per tender: count and volume shares, average ticket and tip rate on base."""
    t = landed.tenders(spark, root, paid_only=True)
    agg = t.groupBy("location_id", "tender").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"), F.sum("tip0").alias("tips"))
    out = agg.select(
        "*", (F.col("amount") - F.col("tips")).alias("base"),
        ratio("amount", "payments").alias("avg_ticket"),
        ratio("tips", F.col("amount") - F.col("tips")).alias("tip_rate"),
        share("payments").alias("count_share"), share("amount").alias("amount_share"))
    return conform(out, TENDER_MIX_SCHEMA)


PAYMENT_TYPES_SCHEMA = (
    "location_id bigint, payment_type string, payments bigint, amount decimal(28,2), tips decimal(28,2), amount_share double"
)

PAYMENT_TYPES_SQL = f"""
SELECT location_id, payment_type, count(*) AS payments, sum(amount) AS amount, sum(coalesce(tip, 0)) AS tips,
  sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY location_id), 0) AS amount_share FROM {PAID_SQL} x GROUP BY 1, 2
"""


def payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Payments by type (credit card, debit card, cash, gift card) with each type's share of the volume."""
    agg = landed.tenders(spark, root, paid_only=True).groupBy("location_id", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"), F.sum("tip0").alias("tips"))
    return conform(agg.withColumn("amount_share", share("amount")), PAYMENT_TYPES_SCHEMA)


# ---------------------------------------------------------------- tip summary

TIP_SUMMARY_SCHEMA = (
    "location_id bigint, dimension string, value string, bills bigint, tipped_bills bigint, "
    "net_sales decimal(28,2), tips decimal(28,2), tip_rate double, mean_bill_tip_pct double"
)

TIP_SUMMARY_SQL = f"""
WITH b AS (SELECT *, coalesce(tip, 0) AS t0,
  CASE WHEN hour(opened_at) BETWEEN 6 AND 10 THEN 'Breakfast/Brunch' WHEN hour(opened_at) BETWEEN 11 AND 14 THEN 'Lunch'
       WHEN hour(opened_at) BETWEEN 15 AND 16 THEN 'Afternoon' WHEN hour(opened_at) BETWEEN 17 AND 20 THEN 'Dinner'
       ELSE 'Late Night' END AS dp FROM {CLOSED_BILLS_SQL} x),
u AS (SELECT location_id, 'all' AS dimension, NULL AS value, * EXCLUDE (location_id) FROM b
  UNION ALL SELECT location_id, 'order_type', lower(trim(order_type)), * EXCLUDE (location_id) FROM b WHERE order_type IS NOT NULL
  UNION ALL SELECT location_id, 'server', trim(server_name), * EXCLUDE (location_id) FROM b WHERE server_name IS NOT NULL
  UNION ALL SELECT location_id, 'daypart', dp, * EXCLUDE (location_id) FROM b)
SELECT location_id, dimension, value, count(*) AS bills, count(*) FILTER (WHERE t0 > 0) AS tipped_bills,
  sum(net_total) AS net_sales, sum(t0) AS tips, sum(t0) / nullif(sum(net_total), 0) AS tip_rate,
  avg(CASE WHEN net_total > 0 THEN t0 / net_total END) AS mean_bill_tip_pct
FROM u GROUP BY 1, 2, 3
"""


def tip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tip rate overall and by order type, server and daypart, from closed bills."""
    b = landed.closed_bills(spark, root).select(
        "location_id", "net_total", F.coalesce("tip", F.lit(0)).alias("t0"),
        F.col("order_type_n"), F.col("server"), daypart("hour").alias("dp"))
    # One pass: each bill emits one row per dimension it belongs to.
    dims = F.array(
        F.struct(F.lit("all").alias("d"), F.lit(None).cast("string").alias("v")),
        F.struct(F.lit("order_type").alias("d"), F.col("order_type_n").alias("v")),
        F.struct(F.lit("server").alias("d"), F.col("server").alias("v")),
        F.struct(F.lit("daypart").alias("d"), F.col("dp").alias("v")),
    )
    x = b.select("*", F.inline(dims)).filter((F.col("d") == "all") | F.col("v").isNotNull())
    agg = x.groupBy("location_id", F.col("d").alias("dimension"), F.col("v").alias("value")).agg(
        F.count(F.lit(1)).alias("bills"), count_if(F.col("t0") > 0).alias("tipped_bills"),
        F.sum("net_total").alias("net_sales"), F.sum("t0").alias("tips"),
        F.avg(F.when(F.col("net_total") > 0, ratio("t0", "net_total"))).alias("mean_bill_tip_pct"))
    out = agg.withColumn("tip_rate", ratio("tips", "net_sales"))
    return conform(out, TIP_SUMMARY_SCHEMA)


# ---------------------------------------------------------------- tender by weekday / order type / day

TENDER_BY_WEEKDAY_SCHEMA = "location_id bigint, payment_type string, weekday int, payments bigint, amount decimal(28,2)"

TENDER_BY_WEEKDAY_SQL = f"""
SELECT location_id, payment_type, CAST(isodow(paid_at) AS INT) AS weekday, count(*) AS payments,
  sum(amount) AS amount FROM {PAID_SQL} t GROUP BY 1, 2, 3
"""


def tender_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Payments per tender type and weekday as a long-form matrix."""
    t = landed.tenders(spark, root, paid_only=True)
    agg = t.groupBy("location_id", "payment_type", "weekday").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    return conform(agg, TENDER_BY_WEEKDAY_SCHEMA)


TENDER_BY_ORDER_TYPE_SCHEMA = (
    "location_id bigint, payment_type string, order_type string, payments bigint, amount decimal(28,2), share double"
)

TENDER_BY_ORDER_TYPE_SQL = f"""
WITH r AS (SELECT DISTINCT receipt_id, lower(trim(order_type)) AS ot FROM receipts),
j AS (SELECT t.*, r.ot FROM {PAID_SQL} t JOIN r USING (receipt_id) WHERE r.ot IS NOT NULL)
SELECT location_id, payment_type, ot AS order_type, count(*) AS payments, sum(amount) AS amount,
  count(*) / sum(count(*)) OVER (PARTITION BY location_id, ot) AS share
FROM j GROUP BY 1, 2, 3
"""


def tender_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    """Payments per tender type and the order type of their bill."""
    t = landed.tenders(spark, root, paid_only=True)
    bills = landed.receipts(spark, root).select("receipt_id", F.col("order_type_n").alias("order_type")) \
        .filter(F.col("order_type").isNotNull())
    j = t.join(bills, "receipt_id")
    agg = j.groupBy("location_id", "payment_type", "order_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    return conform(agg.withColumn("share", share("payments", "location_id", "order_type")),
                   TENDER_BY_ORDER_TYPE_SCHEMA)


DAILY_TENDER_TREND_SCHEMA = (
    "location_id bigint, pay_date date, payment_type string, payments bigint, amount decimal(28,2), tips decimal(28,2)"
)

DAILY_TENDER_TREND_SQL = f"""
SELECT location_id, CAST(paid_at AS DATE) AS pay_date, payment_type, count(*) AS payments, sum(amount) AS amount,
  sum(coalesce(tip, 0)) AS tips FROM {PAID_SQL} t GROUP BY 1, 2, 3
"""


def daily_tender_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily payment volume by tender type."""
    t = landed.tenders(spark, root, paid_only=True)
    agg = t.groupBy("location_id", "pay_date", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"), F.sum("tip0").alias("tips"))
    return conform(agg, DAILY_TENDER_TREND_SCHEMA)


# ---------------------------------------------------------------- gift cards and cash

GIFT_CARD_USAGE_SCHEMA = (
    "location_id bigint, gift_payments bigint, gift_amount decimal(28,2), all_amount decimal(28,2), "
    "gift_share double, avg_gift double, gift_days bigint"
)

GIFT_CARD_USAGE_SQL = f"""
WITH t AS (SELECT *, (payment_type = 'GIFTCARD' OR lower(payment_name) LIKE '%gift%') AS g FROM {PAID_SQL} x)
SELECT location_id, count(*) FILTER (WHERE g) AS gift_payments,
  coalesce(sum(amount) FILTER (WHERE g), 0) AS gift_amount, sum(amount) AS all_amount,
  coalesce(sum(amount) FILTER (WHERE g), 0) / nullif(sum(amount), 0) AS gift_share,
  sum(amount) FILTER (WHERE g) / nullif(count(*) FILTER (WHERE g), 0) AS avg_gift,
  count(DISTINCT CAST(paid_at AS DATE)) FILTER (WHERE g) AS gift_days
FROM t GROUP BY 1
"""


def gift_card_usage(spark: SparkSession, root: str) -> DataFrame:
    """Gift-card redemptions per location: count, value, share of payments and average."""
    t = landed.tenders(spark, root, paid_only=True)
    gift = (F.col("payment_type") == "GIFTCARD") | F.lower("payment_name").contains("gift")
    t = t.withColumn("g", F.coalesce(gift, F.lit(False)))
    agg = t.groupBy("location_id").agg(
        count_if("g").alias("gift_payments"),
        F.coalesce(sum_if("g", "amount"), F.lit(0)).alias("gift_amount"),
        F.sum("amount").alias("all_amount"),
        F.count_distinct(F.when(F.col("g"), F.col("pay_date"))).alias("gift_days"))
    out = agg.select("*", ratio("gift_amount", "all_amount").alias("gift_share"),
                     ratio("gift_amount", "gift_payments").alias("avg_gift"))
    return conform(out, GIFT_CARD_USAGE_SCHEMA)


CASH_HANDLING_SCHEMA = (
    "location_id bigint, cash_payments bigint, cash_amount decimal(28,2), cash_share double, "
    "cash_tips decimal(28,2), avg_cash_ticket double"
)

CASH_HANDLING_SQL = f"""
WITH t AS (SELECT *, payment_type = 'CASH' AS c FROM {PAID_SQL} x)
SELECT location_id, count(*) FILTER (WHERE c) AS cash_payments,
  coalesce(sum(amount) FILTER (WHERE c), 0) AS cash_amount,
  coalesce(sum(amount) FILTER (WHERE c), 0) / nullif(sum(amount), 0) AS cash_share,
  coalesce(sum(coalesce(tip, 0)) FILTER (WHERE c), 0) AS cash_tips,
  sum(amount) FILTER (WHERE c) / nullif(count(*) FILTER (WHERE c), 0) AS avg_cash_ticket
FROM t GROUP BY 1
"""


def cash_handling(spark: SparkSession, root: str) -> DataFrame:
    """Cash payments, volume and share, cash tips and average cash ticket per location."""
    t = landed.tenders(spark, root, paid_only=True).withColumn(
        "c", F.coalesce(F.col("payment_type") == "CASH", F.lit(False)))
    agg = t.groupBy("location_id").agg(
        count_if("c").alias("cash_payments"),
        F.coalesce(sum_if("c", "amount"), F.lit(0)).alias("cash_amount"),
        F.sum("amount").alias("all_amount"),
        F.coalesce(sum_if("c", "tip0"), F.lit(0)).alias("cash_tips"))
    out = agg.select("*", ratio("cash_amount", "all_amount").alias("cash_share"),
                     ratio("cash_amount", "cash_payments").alias("avg_cash_ticket"))
    return conform(out, CASH_HANDLING_SCHEMA)


# ---------------------------------------------------------------- tips by tender and owner

TIP_BY_TENDER_SCHEMA = (
    "location_id bigint, payment_type string, payments bigint, mean_tip double, median_tip double, "
    "tip_frequency double, tip_rate double"
)

TIP_BY_TENDER_SQL = f"""
WITH t AS (SELECT *, coalesce(tip, 0) AS t0 FROM {PAID_SQL} x)
SELECT location_id, payment_type, count(*) AS payments, avg(t0) AS mean_tip, median(CAST(t0 AS DOUBLE)) AS median_tip,
  avg(CASE WHEN t0 > 0 THEN 1.0 ELSE 0.0 END) AS tip_frequency,
  sum(t0) / nullif(sum(amount - t0), 0) AS tip_rate
FROM t GROUP BY 1, 2
"""


def tip_by_tender(spark: SparkSession, root: str) -> DataFrame:
    """Tip level per tender type: mean, exact median and frequency of tipping."""
    t = landed.tenders(spark, root, paid_only=True).select(
        "location_id", "payment_type", "amount", F.col("tip0").cast("double").alias("t"))
    q = exact_quantiles(t, ["location_id", "payment_type"], "t", {"median_tip": 0.5}, extra_aggs=[
        F.sum(F.when(F.col("_v") > 0, F.col("_n")).otherwise(0)).alias("tipped")])
    rates = t.groupBy("location_id", "payment_type").agg(
        ratio(F.sum("t"), F.sum(F.col("amount") - F.col("t"))).alias("tip_rate"))
    out = q.join(rates, ["location_id", "payment_type"]).select(
        "location_id", "payment_type", F.col("n").alias("payments"), F.col("mean").alias("mean_tip"),
        "median_tip", ratio("tipped", "n").alias("tip_frequency"), "tip_rate")
    return conform(out, TIP_BY_TENDER_SCHEMA)


TIP_ANOMALIES_SCHEMA = (
    "location_id bigint, tip_owner string, tipped bigint, mean_rate double, median_rate double, "
    "high_share double, round_share double"
)

TIP_ANOMALIES_SQL = f"""
WITH t AS (SELECT location_id, trim(tip_owner) AS owner, tip, amount - tip AS base FROM {PAID_SQL} x
  WHERE tip > 0 AND tip_owner IS NOT NULL AND amount - tip > 0)
SELECT location_id, owner AS tip_owner, count(*) AS tipped, avg(tip / base) AS mean_rate,
  median(CAST(tip AS DOUBLE) / CAST(base AS DOUBLE)) AS median_rate,
  avg(CASE WHEN tip / base > 0.30 THEN 1.0 ELSE 0.0 END) AS high_share,
  avg(CASE WHEN tip % 5 = 0 THEN 1.0 ELSE 0.0 END) AS round_share
FROM t GROUP BY 1, 2
"""


def tip_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Tip behaviour per tip owner: mean and median rate on base, high and round tip shares."""
    t = landed.tenders(spark, root, paid_only=True)
    t = t.filter((F.col("tip") > 0) & F.col("tip_owner").isNotNull() & ((F.col("amount") - F.col("tip")) > 0))
    t = t.select("location_id", F.trim("tip_owner").alias("tip_owner"), "tip",
                 ratio("tip", F.col("amount") - F.col("tip")).alias("rate"))
    q = exact_quantiles(t, ["location_id", "tip_owner"], "rate", {"median_rate": 0.5})
    flags = t.groupBy("location_id", "tip_owner").agg(
        F.avg((F.col("rate") > 0.30).cast("double")).alias("high_share"),
        F.avg((F.pmod(F.col("tip"), F.lit(5)) == 0).cast("double")).alias("round_share"))
    out = q.join(flags, ["location_id", "tip_owner"]).select(
        "location_id", "tip_owner", F.col("n").alias("tipped"), F.col("mean").alias("mean_rate"),
        "median_rate", "high_share", "round_share")
    return conform(out, TIP_ANOMALIES_SCHEMA)


# ---------------------------------------------------------------- registers

REGISTER_BREAKDOWN_SCHEMA = (
    "location_id bigint, register_name string, payments bigint, amount decimal(28,2), share double"
)

REGISTER_BREAKDOWN_SQL = f"""
SELECT location_id, register_name, count(*) AS payments, sum(amount) AS amount,
  sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY location_id), 0) AS share
FROM {PAID_SQL} t WHERE register_name IS NOT NULL GROUP BY 1, 2
"""


def register_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Payment volume per register or handheld with share of the location."""
    t = landed.tenders(spark, root, paid_only=True).filter(F.col("register_name").isNotNull())
    agg = t.groupBy("location_id", "register_name").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    return conform(agg.withColumn("share", share("amount")), REGISTER_BREAKDOWN_SCHEMA)




# ---------------------------------------------------------------- gift cards by day

GIFT_CARD_DAILY_SCHEMA = "location_id bigint, pay_date date, gift_payments bigint, gift_amount decimal(28,2)"

GIFT_CARD_DAILY_SQL = f"""
SELECT location_id, CAST(paid_at AS DATE) AS pay_date, count(*) AS gift_payments, sum(amount) AS gift_amount
FROM {PAID_SQL} t WHERE payment_type = 'GIFTCARD' OR lower(payment_name) LIKE '%gift%' GROUP BY 1, 2
"""


def gift_card_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily gift-card redemptions and value per location (days with a redemption)."""
    t = landed.tenders(spark, root, paid_only=True)
    t = t.filter((F.col("payment_type") == "GIFTCARD") | F.lower("payment_name").contains("gift"))
    agg = t.groupBy("location_id", "pay_date").agg(F.count(F.lit(1)).alias("gift_payments"),
                                                   F.sum("amount").alias("gift_amount"))
    return conform(agg, GIFT_CARD_DAILY_SCHEMA)
