"""The monthly report: sales, checks, labor, food and prime cost with the change against the month before."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, ratio
from mise.operators.menu import costed_lines
from mise.sources import landed

#: Labor and food may take this share of sales together.
PRIME_COST_MAX = 0.60

MONTHLY_REPORT_SCHEMA = (
    "location_id bigint, month date, net_sales decimal(28,2), bills bigint, avg_check double, mean_daily_check double, "
    "labor_cost decimal(28,2), food_cost decimal(38,2), labor_pct double, prime_cost_pct double, over_target boolean, "
    "sales_change double"
)

MONTHLY_REPORT_SQL = """
WITH b AS (SELECT *, CAST(opened_at AS DATE) AS day, CAST(date_trunc('month', opened_at) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM receipts WHERE lower(trim(status)) = 'closed')),
d AS (SELECT location_id, month, day, sum(net_total) AS net, count(*) AS n FROM b GROUP BY ALL),
s AS (SELECT location_id, month, sum(net) AS net_sales, CAST(sum(n) AS BIGINT) AS bills, avg(net / n) AS mean_daily_check FROM d GROUP BY ALL),
l AS (SELECT location_id, CAST(date_trunc('month', shift_date) AS DATE) AS month, coalesce(sum(labor_cost), 0) AS labor_cost
  FROM (SELECT DISTINCT * FROM shifts) GROUP BY ALL),
f AS (SELECT x.location_id, b.month, sum(coalesce(x.quantity, 1) * p.cost) AS food_cost FROM (SELECT DISTINCT * FROM receipt_lines) x
  JOIN menu_products p USING (product_id) JOIN b USING (receipt_id)
  WHERE coalesce(lower(trim(x.is_void)), '') <> 'yes' AND p.cost IS NOT NULL GROUP BY ALL),
j AS (SELECT location_id, month, coalesce(net_sales, 0) AS net_sales, coalesce(bills, 0) AS bills, mean_daily_check,
  coalesce(labor_cost, 0) AS labor_cost, coalesce(food_cost, 0) AS food_cost
  FROM s FULL OUTER JOIN l USING (location_id, month) LEFT JOIN f USING (location_id, month))
SELECT j.location_id, j.month, j.net_sales, j.bills, j.net_sales / nullif(j.bills, 0) AS avg_check, j.mean_daily_check,
  j.labor_cost, j.food_cost, j.labor_cost / nullif(j.net_sales, 0) AS labor_pct,
  (j.labor_cost + j.food_cost) / nullif(j.net_sales, 0) AS prime_cost_pct,
  (j.labor_cost + j.food_cost) / nullif(j.net_sales, 0) > 0.60 AS over_target,
  j.net_sales / nullif(q.net_sales, 0) - 1 AS sales_change
FROM j LEFT JOIN j q ON q.location_id = j.location_id AND q.month = j.month - INTERVAL 1 MONTH
"""


def in_period(day: str, start: datetime.date | None, end: datetime.date | None) -> Column:
    """Whether a date lies in the period, both ends included; an open end admits every date."""
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col(day) >= F.lit(start))
    if end is not None:
        inside = inside & (F.col(day) <= F.lit(end))
    return inside


def monthly_report(spark: SparkSession, root: str, start: datetime.date | None = None,
                   end: datetime.date | None = None) -> DataFrame:
    """One row per location and month with a bill or a shift, optionally of a reporting period only."""
    month = lambda day: F.trunc(day, "month").alias("month")
    bills = landed.closed_bills(spark, root).filter(in_period("business_date", start, end))
    daily = bills.groupBy("location_id", "business_date").agg(F.sum("net_total").alias("net"), F.count(F.lit(1)).alias("n"))
    sales = daily.groupBy("location_id", month("business_date")).agg(
        F.sum("net").alias("net_sales"), F.sum("n").alias("bills"), F.avg(ratio("net", "n")).alias("mean_daily_check"))
    labor = landed.shifts(spark, root).filter(in_period("shift_date", start, end)).groupBy(
        "location_id", month("shift_date")).agg(F.sum("cost").alias("labor_cost"))
    food = costed_lines(spark, root).join(bills.select("receipt_id", month("business_date")), "receipt_id").groupBy(
        "location_id", "month").agg(F.sum(F.col("qty") * F.col("unit_cost")).alias("food_cost"))
    keys = ["location_id", "month"]
    out = sales.join(labor, keys, "full_outer").join(food, keys, "left").fillna(
        0, ["net_sales", "bills", "labor_cost", "food_cost"])
    before = Window.partitionBy("location_id").orderBy("month")
    previous = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("net_sales").over(before))
    out = out.select(
        "*", ratio("net_sales", "bills").alias("avg_check"), ratio("labor_cost", "net_sales").alias("labor_pct"),
        ratio(F.col("labor_cost") + F.col("food_cost"), "net_sales").alias("prime_cost_pct"),
        (ratio("net_sales", previous) - 1).alias("sales_change"))
    return conform(out.withColumn("over_target", F.col("prime_cost_pct") > PRIME_COST_MAX), MONTHLY_REPORT_SCHEMA)
