"""Menu items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, is_yes, ratio
from mise.sources import landed

MENU_PAIRS_SCHEMA = (
    "location_id bigint, product_a bigint, product_b bigint, name_a string, name_b string, baskets bigint, bills bigint, "
    "support double, confidence_ab double, confidence_ba double, lift double"
)

MENU_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT r.location_id, r.receipt_id, l.product_id FROM (SELECT DISTINCT * FROM receipt_lines) l
  JOIN (SELECT DISTINCT receipt_id, location_id FROM receipts WHERE lower(trim(status)) = 'closed') r USING (receipt_id)
  WHERE coalesce(lower(trim(is_void)), '') <> 'yes' AND coalesce(lower(trim(is_return)), '') <> 'yes'
    AND coalesce(quantity, 1) >= 0 AND product_id IS NOT NULL),
n AS (SELECT location_id, count(DISTINCT receipt_id) AS baskets FROM i GROUP BY 1),
s AS (SELECT location_id, product_id, count(*) AS sold FROM i GROUP BY 1, 2),
p AS (SELECT a.location_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS bills
  FROM i a JOIN i b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.location_id, product_a, product_b, ma.name AS name_a, mb.name AS name_b, baskets, bills, bills / baskets AS support,
  bills / sa.sold AS confidence_ab, bills / sb.sold AS confidence_ba,
  (bills / baskets) / ((sa.sold / baskets) * (sb.sold / baskets)) AS lift
FROM p JOIN n USING (location_id) JOIN s sa ON sa.location_id = p.location_id AND sa.product_id = product_a
  JOIN s sb ON sb.location_id = p.location_id AND sb.product_id = product_b
  LEFT JOIN menu_products ma ON ma.product_id = product_a LEFT JOIN menu_products mb ON mb.product_id = product_b
"""


def menu_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items on one bill with support, confidence both ways and lift.

    A product counts once per bill, so a bill adds at most the pairs of its
    location's menu however many lines it has; pairs are counted in each task
    before they are shuffled.
    """
    bills = landed.closed_bills(spark, root).select("receipt_id", "location_id")
    items = landed.kept_lines(spark, root).filter(
        ~is_yes("is_return") & (F.col("qty") >= 0) & F.col("product_id").isNotNull()).select(
        "receipt_id", "product_id").distinct().join(bills, "receipt_id")
    other = items.select("receipt_id", F.col("product_id").alias("product_b"))
    pairs = items.withColumnRenamed("product_id", "product_a").join(other, "receipt_id").filter(
        F.col("product_a") < F.col("product_b")).groupBy("location_id", "product_a", "product_b").agg(
        F.count(F.lit(1)).alias("bills"))
    baskets = items.select("location_id", "receipt_id").distinct().groupBy("location_id").agg(
        F.count(F.lit(1)).alias("baskets"))
    sold = items.groupBy("location_id", "product_id").agg(F.count(F.lit(1)).alias("sold"))
    names = landed.products(spark, root).select("product_id", "name")
    out = pairs.join(baskets, "location_id")
    for side in "ab":
        out = out.join(sold.select("location_id", F.col("product_id").alias(f"product_{side}"), F.col("sold").alias(f"sold_{side}")),
                       ["location_id", f"product_{side}"])
        out = out.join(names.toDF(f"product_{side}", f"name_{side}"), f"product_{side}", "left")
    expected = ratio("sold_a", "baskets") * ratio("sold_b", "baskets")
    return conform(out.select(
        "*", ratio("bills", "baskets").alias("support"), ratio("bills", "sold_a").alias("confidence_ab"),
        ratio("bills", "sold_b").alias("confidence_ba")).withColumn("lift", ratio("support", expected)), MENU_PAIRS_SCHEMA)
