"""Where money is lost, and whether bills, lines and payments agree."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if, is_label, is_yes, share, sum0, zero_if_null
from mise.sources import landed
from mise.sources.outputs import write_version

# ---------------------------------------------------------------- losses by item, server and tender

LOSS_BREAKDOWN_SCHEMA = (
    "location_id bigint, kind string, dimension string, value string, events bigint, amount decimal(38,2), share double"
)

LOSS_BREAKDOWN_SQL = """
WITH l AS (SELECT *, coalesce(lower(trim(is_void)) = 'yes', false) AS v, lower(trim(item_name)) AS item,
  coalesce(lower(trim(is_return)) = 'yes', false) OR coalesce(quantity, 1) < 0 AS r FROM (SELECT DISTINCT * FROM receipt_lines)),
x AS (SELECT location_id, 'void' AS kind, 'item' AS dimension, item AS value, abs(gross) AS amount FROM l WHERE v AND NOT r
  UNION ALL SELECT location_id, 'refund', 'item', item, abs(gross) FROM l WHERE r AND NOT v
  UNION ALL SELECT location_id, 'refund', 'server', trim(server_name), abs(gross) FROM l
    WHERE r AND NOT v AND server_name IS NOT NULL
  UNION ALL SELECT location_id, 'refund', 'tender',
    array_to_string(list_transform(string_split(lower(trim(payment_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '),
    abs(amount) FROM (SELECT DISTINCT * FROM tenders) WHERE upper(trim(payment_status)) = 'REFUNDED'
  UNION ALL SELECT l.location_id, 'below_price', 'item', item, (p.price - l.unit_price) * abs(coalesce(l.quantity, 1))
    FROM l JOIN menu_products p USING (product_id) WHERE NOT v AND l.unit_price < p.price - 0.01),
a AS (SELECT location_id, kind, dimension, value, count(*) AS events, coalesce(sum(amount), 0) AS amount FROM x GROUP BY ALL)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY location_id, kind, dimension), 0) AS share FROM a
"""


def loss_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Voids, refunds and sales below the menu price by item; refunds also by server and by tender."""
    lines = landed.lines(spark, root).select(
        "location_id", "product_id", "unit_price", "qty", "server", "void", F.lower(F.trim("item_name")).alias("item"),
        F.abs("gross").alias("amount"), (is_yes("is_return") | (F.col("qty") < 0)).alias("returned"))
    kind = F.when(F.col("void"), "void").otherwise("refund")
    views = F.array(F.struct(F.lit("item").alias("dimension"), F.col("item").alias("value")),
                    F.struct(F.lit("server").alias("dimension"), F.col("server").alias("value")))
    cancelled = lines.filter(F.col("void") != F.col("returned")).select(
        "location_id", kind.alias("kind"), F.inline(views), "amount").filter(
        (F.col("dimension") == "item") | ((F.col("kind") == "refund") & F.col("value").isNotNull()))
    payments = landed.tenders(spark, root).filter(F.upper(F.trim("payment_status")) == "REFUNDED").select(
        "location_id", F.lit("refund").alias("kind"), F.lit("tender").alias("dimension"), F.col("tender").alias("value"),
        F.abs("amount").alias("amount"))
    prices = landed.products(spark, root).select("product_id", "price")
    below = lines.filter(~F.col("void")).join(prices, "product_id").filter(
        F.col("unit_price") < F.col("price") - F.lit(Decimal("0.01"))).select(
        "location_id", F.lit("below_price").alias("kind"), F.lit("item").alias("dimension"), F.col("item").alias("value"),
        ((F.col("price") - F.col("unit_price")) * F.abs("qty")).alias("amount"))
    losses = cancelled.unionByName(payments).unionByName(below).groupBy("location_id", "kind", "dimension", "value").agg(
        F.count(F.lit(1)).alias("events"), sum0("amount").alias("amount"))
    return conform(losses.withColumn("share", share("amount", "location_id", "kind", "dimension")), LOSS_BREAKDOWN_SCHEMA)


# ---------------------------------------------------------------- reconciliation

MONEY_RECONCILIATION_SCHEMA = (
    "location_id bigint, day date, bills bigint, net_total decimal(28,2), lines_net decimal(28,2), due decimal(28,2), "
    "paid decimal(28,2), line_mismatches bigint, payment_mismatches bigint, unpaid bigint"
)

MONEY_RECONCILIATION_SQL = """
WITH l AS (SELECT receipt_id, sum(net) AS lines_net FROM (SELECT DISTINCT * FROM receipt_lines)
  WHERE coalesce(lower(trim(is_void)), '') <> 'yes' GROUP BY 1),
p AS (SELECT receipt_id, sum(amount) AS paid, count(*) AS n FROM (SELECT DISTINCT * FROM tenders) GROUP BY 1),
b AS (SELECT location_id, CAST(opened_at AS DATE) AS day, coalesce(net_total, 0) AS net_total, coalesce(lines_net, 0) AS lines_net,
  coalesce(net_total, 0) + coalesce(tax_total, 0) + coalesce(tip, 0) + coalesce(auto_gratuity, 0) AS due,
  coalesce(paid, 0) AS paid, n FROM (SELECT DISTINCT * FROM receipts) r LEFT JOIN l USING (receipt_id) LEFT JOIN p USING (receipt_id)
  WHERE coalesce(lower(trim(status)), '') <> 'void')
SELECT location_id, day, count(*) AS bills, sum(net_total) AS net_total, sum(lines_net) AS lines_net, sum(due) AS due,
  sum(paid) AS paid, count(*) FILTER (WHERE lines_net <> net_total) AS line_mismatches,
  count(*) FILTER (WHERE paid <> due) AS payment_mismatches, count(*) FILTER (WHERE n IS NULL) AS unpaid
FROM b GROUP BY 1, 2
"""


def reconciled_bills(spark: SparkSession, root: str) -> DataFrame:
    """Every bill that isn't void, with the sums of its lines and payments."""
    lines = landed.kept_lines(spark, root).groupBy("receipt_id").agg(F.sum("net").alias("lines_net"))
    payments = landed.tenders(spark, root).groupBy("receipt_id").agg(
        F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    due = sum((zero_if_null(c) for c in ("tax_total", "tip", "auto_gratuity")), zero_if_null("net_total"))
    bills = landed.receipts(spark, root).filter(~is_label("status", "void")).select(
        "receipt_id", "location_id", F.col("business_date").alias("day"), zero_if_null("net_total").alias("net_total"),
        due.alias("due"))
    return bills.join(lines, "receipt_id", "left").join(payments, "receipt_id", "left").fillna(
        0, ["lines_net", "paid", "payments"])


def money_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bills against their lines and payments per location and day; differences are counted bill by bill."""
    return conform(reconciled_bills(spark, root).groupBy("location_id", "day").agg(
        F.count(F.lit(1)).alias("bills"), *[F.sum(c).alias(c) for c in ("net_total", "lines_net", "due", "paid")],
        count_if(F.col("lines_net") != F.col("net_total")).alias("line_mismatches"),
        count_if(F.col("paid") != F.col("due")).alias("payment_mismatches"),
        count_if(F.col("payments") == 0).alias("unpaid")), MONEY_RECONCILIATION_SCHEMA)


def write_mismatches(spark: SparkSession, root: str, out: str) -> None:
    """Write the bills that don't agree, and the lines and payments that have no bill, as new versions under ``out``."""
    bills = reconciled_bills(spark, root)
    write_version(bills.filter("lines_net <> net_total or paid <> due"), os.path.join(out, "bills"))
    known = landed.receipts(spark, root).select("receipt_id")
    write_version(landed.lines(spark, root).join(known, "receipt_id", "left_anti"), os.path.join(out, "lines_without_bill"))
    write_version(landed.tenders(spark, root).join(known, "receipt_id", "left_anti"), os.path.join(out, "payments_without_bill"))
