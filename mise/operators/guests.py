"""Guest retention: who comes back in the months after a first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, ratio
from mise.sources import landed

GUEST_RETENTION_SCHEMA = (
    "location_id bigint, cohort date, month_offset int, cohort_size bigint, active bigint, retention double, "
    "net_sales decimal(28,2)"
)

GUEST_RETENTION_SQL = """
WITH m AS (SELECT g.location_id, b.customer_id, CAST(date_trunc('month', b.opened_at) AS DATE) AS month, sum(b.net_total) AS net
  FROM (SELECT DISTINCT * FROM receipts WHERE lower(trim(status)) = 'closed') b
  JOIN (SELECT DISTINCT customer_id, location_id FROM guests) g USING (customer_id) GROUP BY ALL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
s AS (SELECT location_id, cohort, count(*) AS cohort_size FROM c WHERE month = cohort GROUP BY ALL),
g AS (SELECT *, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS month_offset FROM s),
a AS (SELECT location_id, cohort, date_diff('month', cohort, month) AS month_offset, count(*) AS active, sum(net) AS net
  FROM c GROUP BY ALL)
SELECT g.location_id, g.cohort, CAST(g.month_offset AS INT) AS month_offset, cohort_size, coalesce(active, 0) AS active,
  coalesce(active, 0) / cohort_size AS retention, coalesce(net, 0) AS net_sales
FROM g LEFT JOIN a ON a.location_id IS NOT DISTINCT FROM g.location_id AND a.cohort = g.cohort AND a.month_offset = g.month_offset
"""


def guest_retention(spark: SparkSession, root: str) -> DataFrame:
    """Guests of each monthly cohort and home location who came back, for every month since, with their spending.

    Bills collapse to one row per guest and month before anything else, so a
    guest with very many bills weighs no more than any other.
    """
    homes = landed.guests(spark, root).select("customer_id", "location_id").distinct()
    bills = landed.closed_bills(spark, root).select(
        "customer_id", F.trunc("business_date", "month").alias("month"), "net_total")
    monthly = bills.groupBy("customer_id", "month").agg(F.sum("net_total").alias("net")).join(homes, "customer_id")
    visits = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    offset = F.months_between("month", "cohort").cast("int")
    active = visits.groupBy("location_id", "cohort", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("net").alias("net"))
    last = monthly.agg(F.max("month")).scalar()
    sizes = active.filter(F.col("month_offset") == 0).select(
        F.col("location_id").alias("home"), F.col("cohort").alias("start"), F.col("active").alias("cohort_size"),
        last.alias("last"))
    grid = sizes.select("home", "start", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.months_between("last", "start").cast("int"))).alias("at"))
    out = grid.join(active, F.col("home").eqNullSafe(F.col("location_id")) & (F.col("start") == F.col("cohort"))
                    & (F.col("at") == F.col("month_offset")), "left")
    return conform(out.select(
        F.col("home").alias("location_id"), F.col("start").alias("cohort"), F.col("at").alias("month_offset"), "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"), F.coalesce("net", F.lit(0)).alias("net_sales"),
    ).withColumn("retention", ratio("active", "cohort_size")), GUEST_RETENTION_SCHEMA)
