"""Sales reports over bills and bill lines.

Every report is keyed by ``location_id`` so that a whole chain runs in one plan:
aggregations use partial (map-side) aggregation before the shuffle, and
windows only ever run over already aggregated rows (days, weeks, items), never
over raw bills, so a busy location cannot become one huge window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import (conform, count_if, daypart, daypart_sort_key, iso_week, iso_year, norm, ratio,
                                    share, sum0, zero_if_null)
from mise.sources import landed

# ---------------------------------------------------------------- reference SQL fragments (DuckDB)

CLOSED_BILLS_SQL = "(SELECT DISTINCT * FROM receipts WHERE lower(trim(status)) = 'closed')"
SALES_LINES_SQL = """(SELECT DISTINCT l.* FROM receipt_lines l
  WHERE coalesce(lower(trim(l.is_void)) = 'yes', false) = false
    AND l.receipt_id IN (SELECT receipt_id FROM receipts WHERE lower(trim(status)) = 'closed'))"""
DAYPART_SQL = """CASE WHEN hour(opened_at) BETWEEN 6 AND 10 THEN 'Breakfast/Brunch'
  WHEN hour(opened_at) BETWEEN 11 AND 14 THEN 'Lunch' WHEN hour(opened_at) BETWEEN 15 AND 16 THEN 'Afternoon'
  WHEN hour(opened_at) BETWEEN 17 AND 20 THEN 'Dinner' ELSE 'Late Night' END"""

# ---------------------------------------------------------------- KPI row

SALES_KPIS_SCHEMA = (
    "location_id bigint, net_sales decimal(28,2), gross_sales decimal(28,2), discounts decimal(28,2), "
    "bills bigint, avg_check double, covers bigint, tips decimal(28,2), tip_rate double, discount_rate double, "
    "operating_days bigint, avg_daily_net double"
)

SALES_KPIS_SQL = f"""
SELECT location_id, sum(net_total) AS net_sales, sum(gross_total) AS gross_sales,
  sum(abs(discount_total)) AS discounts, count(*) AS bills, sum(net_total) / count(*) AS avg_check,
  sum(coalesce(covers, 0)) AS covers, coalesce(sum(tip), 0) AS tips,
  coalesce(sum(tip), 0) / nullif(sum(net_total), 0) AS tip_rate,
  sum(abs(discount_total)) / nullif(sum(gross_total), 0) AS discount_rate,
  count(DISTINCT CAST(opened_at AS DATE)) AS operating_days,
  sum(net_total) / count(DISTINCT CAST(opened_at AS DATE)) AS avg_daily_net
FROM {CLOSED_BILLS_SQL} b GROUP BY location_id
"""


def sales_kpis_of(bills: DataFrame) -> DataFrame:
    agg = bills.groupBy("location_id").agg(
        F.sum("net_total").alias("net_sales"),
        F.sum("gross_total").alias("gross_sales"),
        F.sum(F.abs("discount_total")).alias("discounts"),
        F.count(F.lit(1)).alias("bills"),
        sum0(zero_if_null("covers")).alias("covers"),
        sum0("tip").alias("tips"),
        F.count_distinct("business_date").alias("operating_days"),
    )
    out = agg.select(
        "*",
        ratio("net_sales", "bills").alias("avg_check"),
        ratio("tips", "net_sales").alias("tip_rate"),
        ratio("discounts", "gross_sales").alias("discount_rate"),
        ratio("net_sales", "operating_days").alias("avg_daily_net"),
    )
    return conform(out, SALES_KPIS_SCHEMA)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One KPI row per location: sales, bills, check, covers, tips and discounts of closed bills."""
    return sales_kpis_of(landed.closed_bills(spark, root))


# ---------------------------------------------------------------- bill rollup

BILL_ROLLUP_SCHEMA = (
    "receipt_id bigint, location_id bigint, server_name string, created_at timestamp_ntz, lines bigint, "
    "void_lines bigint, gross decimal(28,2), discount decimal(28,2), net decimal(28,2), qty bigint, "
    "has_discount boolean"
)

BILL_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT * FROM receipt_lines),
f AS (SELECT *, coalesce(lower(trim(is_void)) = 'yes', false) AS v FROM l)
SELECT receipt_id,
  arg_min(location_id, (line_no, line_id)) AS location_id,
  arg_min(server_name, (line_no, line_id)) FILTER (WHERE server_name IS NOT NULL) AS server_name,
  arg_min(created_at, (line_no, line_id)) AS created_at,
  count(*) AS lines, count(*) FILTER (WHERE v) AS void_lines,
  sum(gross) FILTER (WHERE NOT v) AS gross, sum(discount) FILTER (WHERE NOT v) AS discount,
  sum(net) FILTER (WHERE NOT v) AS net, sum(coalesce(quantity, 1)) FILTER (WHERE NOT v) AS qty,
  coalesce(bool_or(discount < 0) FILTER (WHERE NOT v), false) AS has_discount
FROM f GROUP BY receipt_id
"""


def bill_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild each bill from its lines: header from the first line, sums of non-void line money."""
    ln = landed.lines(spark, root)
    first_key = F.struct(F.col("line_no"), F.col("line_id"))
    keep = ~F.col("void")
    agg = ln.groupBy("receipt_id").agg(
        F.min_by("location_id", first_key).alias("location_id"),
        F.min_by("server_name", F.when(F.col("server_name").isNotNull(), first_key)).alias("server_name"),
        F.min_by("created_at", first_key).alias("created_at"),
        F.count(F.lit(1)).alias("lines"),
        count_if("void").alias("void_lines"),
        F.sum(F.when(keep, F.col("gross"))).alias("gross"),
        F.sum(F.when(keep, F.col("discount"))).alias("discount"),
        F.sum(F.when(keep, F.col("net"))).alias("net"),
        F.sum(F.when(keep, F.col("qty"))).alias("qty"),
        F.coalesce(F.bool_or(keep & (F.col("discount") < 0)), F.lit(False)).alias("has_discount"),
    )
    return conform(agg, BILL_ROLLUP_SCHEMA)


# ---------------------------------------------------------------- daily trend

DAILY_SALES_TREND_SCHEMA = (
    "location_id bigint, business_date date, net_sales decimal(28,2), bills bigint, covers bigint, "
    "avg_check double, ma7_net double, ma7_covers double"
)

DAILY_SALES_TREND_SQL = f"""
WITH d AS (SELECT location_id, CAST(opened_at AS DATE) AS business_date, sum(net_total) AS net_sales,
  count(*) AS bills, sum(coalesce(covers, 0)) AS covers FROM {CLOSED_BILLS_SQL} b GROUP BY 1, 2)
SELECT *, net_sales / bills AS avg_check,
  avg(net_sales) OVER w AS ma7_net, avg(covers) OVER w AS ma7_covers
FROM d WINDOW w AS (PARTITION BY location_id ORDER BY business_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def daily_sales_of(bills: DataFrame) -> DataFrame:
    return bills.groupBy("location_id", "business_date").agg(
        F.sum("net_total").alias("net_sales"),
        F.count(F.lit(1)).alias("bills"),
        sum0(zero_if_null("covers")).alias("covers"),
    )


def daily_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per location with 7-row moving averages of sales and covers."""
    d = daily_sales_of(landed.closed_bills(spark, root))
    w = Window.partitionBy("location_id").orderBy("business_date").rowsBetween(-6, 0)
    out = d.select(
        "*",
        ratio("net_sales", "bills").alias("avg_check"),
        F.avg(F.col("net_sales").cast("double")).over(w).alias("ma7_net"),
        F.avg(F.col("covers").cast("double")).over(w).alias("ma7_covers"),
    )
    return conform(out, DAILY_SALES_TREND_SCHEMA)


# ---------------------------------------------------------------- weekday profile

WEEKDAY_PROFILE_SCHEMA = (
    "location_id bigint, weekday int, day_name string, net_sales decimal(28,2), bills bigint, covers bigint, "
    "days bigint, avg_daily_net double, avg_check double, share double"
)

# English day names in ISO order, Monday first.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

WEEKDAY_PROFILE_SQL = f"""
WITH b AS (SELECT *, isodow(opened_at) AS wd FROM {CLOSED_BILLS_SQL} x),
locs AS (SELECT DISTINCT location_id FROM b),
grid AS (SELECT location_id, wd FROM locs, range(1, 8) t(wd)),
agg AS (SELECT location_id, wd, sum(net_total) AS net_sales, count(*) AS bills,
  sum(coalesce(covers, 0)) AS covers, count(DISTINCT CAST(opened_at AS DATE)) AS days FROM b GROUP BY 1, 2)
SELECT g.location_id, CAST(g.wd AS INT) AS weekday,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.wd] AS day_name,
  coalesce(a.net_sales, 0) AS net_sales, coalesce(a.bills, 0) AS bills, coalesce(a.covers, 0) AS covers,
  coalesce(a.days, 0) AS days, a.net_sales / nullif(a.days, 0) AS avg_daily_net,
  a.net_sales / nullif(a.bills, 0) AS avg_check,
  coalesce(a.net_sales, 0) / nullif(sum(a.net_sales) OVER (PARTITION BY g.location_id), 0) AS share
FROM grid g LEFT JOIN agg a ON a.location_id = g.location_id AND a.wd = g.wd
"""


def seven_days(keys: DataFrame) -> DataFrame:
    """Each key row repeated for weekdays 1..7 (a generator, not a join)."""
    return keys.select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))


def day_name_of(weekday_col) -> F.Column:
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, weekday_col)


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales by weekday, normalised by the number of trading days of that weekday; all seven days."""
    b = landed.closed_bills(spark, root)
    agg = b.groupBy("location_id", "weekday").agg(
        F.sum("net_total").alias("net_sales"),
        F.count(F.lit(1)).alias("bills"),
        sum0(zero_if_null("covers")).alias("covers"),
        F.count_distinct("business_date").alias("days"),
    )
    grid = seven_days(agg.select("location_id").distinct())
    j = grid.join(agg, ["location_id", "weekday"], "left")
    out = j.select(
        "location_id", "weekday",
        day_name_of(F.col("weekday")).alias("day_name"),
        F.coalesce("net_sales", F.lit(0)).alias("net_sales"),
        F.coalesce("bills", F.lit(0)).alias("bills"),
        F.coalesce("covers", F.lit(0)).alias("covers"),
        F.coalesce("days", F.lit(0)).alias("days"),
        ratio("net_sales", "days").alias("avg_daily_net"),
        ratio("net_sales", "bills").alias("avg_check"),
    ).withColumn("share", share("net_sales"))
    return conform(out, WEEKDAY_PROFILE_SCHEMA)


# ---------------------------------------------------------------- daypart profile

DAYPART_PROFILE_SCHEMA = (
    "location_id bigint, daypart string, sort_key int, net_sales decimal(28,2), bills bigint, covers bigint, "
    "avg_check double, per_cover double, share double"
)

DAYPART_PROFILE_SQL = f"""
WITH b AS (SELECT *, {DAYPART_SQL} AS daypart FROM {CLOSED_BILLS_SQL} x)
SELECT location_id, daypart,
  CAST(CASE daypart WHEN 'Breakfast/Brunch' THEN 1 WHEN 'Lunch' THEN 2 WHEN 'Afternoon' THEN 3
    WHEN 'Dinner' THEN 4 ELSE 5 END AS INT) AS sort_key,
  sum(net_total) AS net_sales, count(*) AS bills, sum(coalesce(covers, 0)) AS covers,
  sum(net_total) / count(*) AS avg_check, sum(net_total) / nullif(sum(coalesce(covers, 0)), 0) AS per_cover,
  sum(net_total) / nullif(sum(sum(net_total)) OVER (PARTITION BY location_id), 0) AS share
FROM b GROUP BY location_id, daypart
"""


def daypart_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales by daypart with share, average check and sales per cover, in daypart order."""
    b = landed.closed_bills(spark, root).withColumn("daypart", daypart("hour"))
    agg = b.groupBy("location_id", "daypart").agg(
        F.sum("net_total").alias("net_sales"),
        F.count(F.lit(1)).alias("bills"),
        sum0(zero_if_null("covers")).alias("covers"),
    )
    out = agg.select(
        "*",
        daypart_sort_key("daypart").alias("sort_key"),
        ratio("net_sales", "bills").alias("avg_check"),
        ratio("net_sales", "covers").alias("per_cover"),
        share("net_sales").alias("share"),
    ).orderBy("location_id", "sort_key")
    return conform(out, DAYPART_PROFILE_SCHEMA)


# ---------------------------------------------------------------- order type mix

ORDER_TYPE_MIX_SCHEMA = (
    "location_id bigint, order_type string, bills bigint, net_sales decimal(28,2), avg_check double, "
    "mean_tip double, share double"
)

ORDER_TYPE_MIX_SQL = f"""
SELECT location_id, lower(trim(order_type)) AS order_type, count(*) AS bills, sum(net_total) AS net_sales,
  sum(net_total) / count(*) AS avg_check, avg(tip) AS mean_tip,
  sum(net_total) / nullif(sum(sum(net_total)) OVER (PARTITION BY location_id), 0) AS share
FROM {CLOSED_BILLS_SQL} b WHERE order_type IS NOT NULL GROUP BY 1, 2
"""


def order_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sales mix by order type with share, average check and mean tip."""
    b = landed.closed_bills(spark, root).filter(F.col("order_type_n").isNotNull())
    agg = b.groupBy("location_id", F.col("order_type_n").alias("order_type")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("net_total").alias("net_sales"),
        F.avg(F.col("tip").cast("double")).alias("mean_tip"),
    )
    out = agg.select("*", ratio("net_sales", "bills").alias("avg_check"), share("net_sales").alias("share"))
    return conform(out, ORDER_TYPE_MIX_SCHEMA)


# ---------------------------------------------------------------- category performance

CATEGORY_PERFORMANCE_SCHEMA = (
    "location_id bigint, category string, items bigint, qty bigint, net_sales decimal(28,2), "
    "cost decimal(38,2), margin decimal(38,2), margin_pct double, food_cost_pct double, share double"
)

CATEGORY_PERFORMANCE_SQL = f"""
WITH l AS (SELECT s.*, trim(s.category) AS cat,
    coalesce(s.quantity, 1) * coalesce(p.cost, 0) AS line_cost
  FROM {SALES_LINES_SQL} s LEFT JOIN menu_products p ON p.product_id = s.product_id)
SELECT location_id, cat AS category, count(DISTINCT product_id) AS items, sum(quantity) AS qty,
  sum(net) AS net_sales, sum(line_cost) AS cost, sum(net) - sum(line_cost) AS margin,
  (sum(net) - sum(line_cost)) / nullif(sum(net), 0) AS margin_pct,
  sum(line_cost) / nullif(sum(net), 0) AS food_cost_pct,
  sum(net) / nullif(sum(sum(net)) OVER (PARTITION BY location_id), 0) AS share
FROM l WHERE cat IS NOT NULL GROUP BY location_id, cat
"""


def costed_item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each item with the catalogue row of its product (open items keep null product fields)."""
    p = landed.products(spark, root).select(
        "product_id", F.col("cost").alias("unit_cost"), F.col("name").alias("product_name"),
        F.col("category").alias("product_category"), "sales_category", F.col("price").alias("menu_price"))
    return landed.item_sales(spark, root).join(p, "product_id", "left")


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales, margin and food-cost share by line category, costing lines from the catalogue."""
    sold = costed_item_sales(spark, root).withColumn("cost", F.col("qty") * F.coalesce("unit_cost", F.lit(0)))
    agg = sold.filter(F.col("line_category").isNotNull()).groupBy(
        "location_id", F.col("line_category").alias("category")).agg(
        F.count_distinct("product_id").alias("items"),
        F.sum("quantity").alias("qty"),
        F.sum("net").alias("net_sales"),
        F.sum("cost").alias("cost"),
    )
    out = agg.select(
        "*",
        (F.col("net_sales") - F.col("cost")).alias("margin"),
        ratio(F.col("net_sales") - F.col("cost"), "net_sales").alias("margin_pct"),
        ratio("cost", "net_sales").alias("food_cost_pct"),
        share("net_sales").alias("share"),
    )
    return conform(out, CATEGORY_PERFORMANCE_SCHEMA)


# ---------------------------------------------------------------- sales category split

SALES_CATEGORY_SPLIT_SCHEMA = (
    "location_id bigint, sales_category string, lines bigint, qty bigint, net_sales decimal(28,2), share double"
)

SALES_CATEGORY_SPLIT_SQL = f"""
SELECT s.location_id, CASE WHEN s.product_id IS NULL THEN 'Unknown' ELSE p.sales_category END AS sales_category,
  count(*) AS lines, sum(coalesce(s.quantity, 1)) AS qty, sum(s.net) AS net_sales,
  sum(s.net) / nullif(sum(sum(s.net)) OVER (PARTITION BY s.location_id), 0) AS share
FROM {SALES_LINES_SQL} s LEFT JOIN menu_products p ON p.product_id = s.product_id
GROUP BY 1, 2
"""


def sales_category_split(spark: SparkSession, root: str) -> DataFrame:
    """Food, alcohol and non-alcoholic split of sales lines from the catalogue's sales category."""
    sold = costed_item_sales(spark, root).select(
        "*", F.when(F.col("product_id").isNull(), F.lit("Unknown")).otherwise(F.col("sales_category"))
        .alias("sc"))
    agg = sold.groupBy("location_id", F.col("sc").alias("sales_category")).agg(
        F.sum("lines").alias("lines"), F.sum("qty").alias("qty"), F.sum("net").alias("net_sales"))
    return conform(agg.withColumn("share", share("net_sales")), SALES_CATEGORY_SPLIT_SCHEMA)


# ---------------------------------------------------------------- top / bottom items

TOP_BOTTOM_ITEMS_SCHEMA = (
    "location_id bigint, measure string, side string, rank int, item string, net_sales decimal(28,2), qty bigint"
)

TOP_BOTTOM_ITEMS_SQL = f"""
WITH i AS (SELECT location_id, lower(trim(item_name)) AS item, sum(net) AS net_sales,
    sum(coalesce(quantity, 1)) AS qty FROM {SALES_LINES_SQL} s GROUP BY 1, 2),
r AS (SELECT *,
  row_number() OVER (PARTITION BY location_id ORDER BY net_sales DESC, item) AS r_nt,
  row_number() OVER (PARTITION BY location_id ORDER BY net_sales ASC, item) AS r_nb,
  row_number() OVER (PARTITION BY location_id ORDER BY qty DESC, item) AS r_qt,
  row_number() OVER (PARTITION BY location_id ORDER BY qty ASC, item) AS r_qb FROM i)
SELECT location_id, 'net_sales' AS measure, 'top' AS side, CAST(r_nt AS INT) AS rank, item, net_sales, qty FROM r WHERE r_nt <= 10
UNION ALL SELECT location_id, 'net_sales', 'bottom', CAST(r_nb AS INT), item, net_sales, qty FROM r WHERE r_nb <= 10
UNION ALL SELECT location_id, 'qty', 'top', CAST(r_qt AS INT), item, net_sales, qty FROM r WHERE r_qt <= 10
UNION ALL SELECT location_id, 'qty', 'bottom', CAST(r_qb AS INT), item, net_sales, qty FROM r WHERE r_qb <= 10
"""


def top_n(df: DataFrame, by: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group; Spark plans this with a window group limit."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_bottom_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top and bottom items per location by net sales and by quantity (ties by item name)."""
    items = landed.item_sales(spark, root).groupBy("location_id", "item").agg(
        F.sum("net").alias("net_sales"), F.sum("qty").alias("qty"))
    parts = []
    for measure in ("net_sales", "qty"):
        for side, order in (("top", F.col(measure).desc()), ("bottom", F.col(measure).asc())):
            ranked = top_n(items, ["location_id"], [order, F.col("item").asc()], n)
            parts.append(ranked.select("*", F.lit(measure).alias("measure"), F.lit(side).alias("side")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, TOP_BOTTOM_ITEMS_SCHEMA)


# ---------------------------------------------------------------- hourly heatmap

HOURLY_HEATMAP_SCHEMA = "location_id bigint, weekday int, hour int, bills bigint, net_sales decimal(28,2)"

HOURLY_HEATMAP_SQL = f"""
SELECT location_id, CAST(isodow(opened_at) AS INT) AS weekday, CAST(hour(opened_at) AS INT) AS hour,
  count(*) AS bills, sum(net_total) AS net_sales FROM {CLOSED_BILLS_SQL} b GROUP BY 1, 2, 3
"""


def hourly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Net sales by weekday and hour as a long-form matrix; empty cells are absent."""
    agg = landed.closed_bills(spark, root).groupBy("location_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("net_total").alias("net_sales"))
    return conform(agg, HOURLY_HEATMAP_SCHEMA)


# ---------------------------------------------------------------- weekly change

WEEKLY_SALES_CHANGE_SCHEMA = (
    "location_id bigint, iso_year int, iso_week int, week_start date, bills bigint, net_sales decimal(28,2), "
    "prev_net decimal(28,2), change double"
)

WEEKLY_SALES_CHANGE_SQL = f"""
WITH w AS (SELECT location_id, CAST(isoyear(opened_at) AS INT) AS iso_year, CAST(week(opened_at) AS INT) AS iso_week,
  min(CAST(opened_at AS DATE)) AS week_start, count(*) AS bills, sum(net_total) AS net_sales
  FROM {CLOSED_BILLS_SQL} b GROUP BY 1, 2, 3)
SELECT *, lag(net_sales) OVER (PARTITION BY location_id ORDER BY iso_year, iso_week) AS prev_net,
  (net_sales - lag(net_sales) OVER (PARTITION BY location_id ORDER BY iso_year, iso_week))
    / nullif(lag(net_sales) OVER (PARTITION BY location_id ORDER BY iso_year, iso_week), 0) AS change
FROM w
"""


def weekly_sales_change(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales by ISO year and week with change against the previous present week."""
    b = landed.closed_bills(spark, root)
    agg = b.groupBy("location_id", iso_year("business_date").alias("iso_year"),
                    iso_week("business_date").alias("iso_week")).agg(
        F.min("business_date").alias("week_start"),
        F.count(F.lit(1)).alias("bills"),
        F.sum("net_total").alias("net_sales"))
    w = Window.partitionBy("location_id").orderBy("iso_year", "iso_week")
    out = agg.withColumn("prev_net", F.lag("net_sales").over(w))
    out = out.withColumn("change", ratio(F.col("net_sales") - F.col("prev_net"), "prev_net"))
    return conform(out, WEEKLY_SALES_CHANGE_SCHEMA)


# ---------------------------------------------------------------- floor and server

FLOOR_PERFORMANCE_SCHEMA = (
    "location_id bigint, floor_name string, bills bigint, covers bigint, net_sales decimal(28,2), "
    "avg_check double, per_cover double, share double"
)

FLOOR_PERFORMANCE_SQL = f"""
SELECT location_id, floor_name, count(*) AS bills, sum(coalesce(covers, 0)) AS covers, sum(net_total) AS net_sales,
  sum(net_total) / count(*) AS avg_check, sum(net_total) / nullif(sum(coalesce(covers, 0)), 0) AS per_cover,
  sum(net_total) / nullif(sum(sum(net_total)) OVER (PARTITION BY location_id), 0) AS share
FROM {CLOSED_BILLS_SQL} b WHERE floor_name IS NOT NULL GROUP BY 1, 2
"""


def floor_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sales by floor or section with share and sales per cover."""
    b = landed.closed_bills(spark, root).filter(F.col("floor_name").isNotNull())
    agg = b.groupBy("location_id", "floor_name").agg(
        F.count(F.lit(1)).alias("bills"), sum0(zero_if_null("covers")).alias("covers"),
        F.sum("net_total").alias("net_sales"))
    out = agg.select("*", ratio("net_sales", "bills").alias("avg_check"),
                     ratio("net_sales", "covers").alias("per_cover"), share("net_sales").alias("share"))
    return conform(out, FLOOR_PERFORMANCE_SCHEMA)


SERVER_PERFORMANCE_SCHEMA = (
    "location_id bigint, server string, bills bigint, covers bigint, net_sales decimal(28,2), tips decimal(28,2), "
    "tip_rate double, per_cover double, avg_check double, days bigint, net_per_day double"
)

SERVER_PERFORMANCE_SQL = f"""
SELECT location_id, trim(server_name) AS server, count(*) AS bills, sum(coalesce(covers, 0)) AS covers,
  sum(net_total) AS net_sales, coalesce(sum(tip), 0) AS tips,
  coalesce(sum(tip), 0) / nullif(sum(net_total), 0) AS tip_rate,
  sum(net_total) / nullif(sum(coalesce(covers, 0)), 0) AS per_cover, sum(net_total) / count(*) AS avg_check,
  count(DISTINCT CAST(opened_at AS DATE)) AS days,
  sum(net_total) / count(DISTINCT CAST(opened_at AS DATE)) AS net_per_day
FROM {CLOSED_BILLS_SQL} b WHERE server_name IS NOT NULL GROUP BY 1, 2
"""


def server_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per server: bills, sales, tips, tip rate, sales per cover and days worked."""
    b = landed.closed_bills(spark, root).filter(F.col("server").isNotNull())
    agg = b.groupBy("location_id", "server").agg(
        F.count(F.lit(1)).alias("bills"), sum0(zero_if_null("covers")).alias("covers"),
        F.sum("net_total").alias("net_sales"), sum0("tip").alias("tips"),
        F.count_distinct("business_date").alias("days"))
    out = agg.select(
        "*", ratio("tips", "net_sales").alias("tip_rate"), ratio("net_sales", "covers").alias("per_cover"),
        ratio("net_sales", "bills").alias("avg_check"), ratio("net_sales", "days").alias("net_per_day"))
    return conform(out, SERVER_PERFORMANCE_SCHEMA)


# ---------------------------------------------------------------- discount usage

DISCOUNT_USAGE_SCHEMA = (
    "location_id bigint, discount_name string, lines bigint, bills bigint, amount decimal(28,2), avg_amount double"
)

DISCOUNT_USAGE_SQL = """
WITH l AS (SELECT DISTINCT * FROM receipt_lines)
SELECT location_id, lower(trim(discount_name)) AS discount_name, count(*) AS lines,
  count(DISTINCT receipt_id) AS bills, sum(abs(discount)) AS amount, sum(abs(discount)) / count(*) AS avg_amount
FROM l WHERE coalesce(lower(trim(is_void)) = 'yes', false) = false AND discount < 0 AND discount_name IS NOT NULL
GROUP BY 1, 2
"""


def discount_usage(spark: SparkSession, root: str) -> DataFrame:
    """Discount use by normalised discount name: lines, bills touched and amount given away."""
    ln = landed.kept_lines(spark, root).filter((F.col("discount") < 0) & F.col("discount_name").isNotNull())
    agg = ln.groupBy("location_id", norm("discount_name").alias("discount_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("receipt_id").alias("bills"),
        F.sum(F.abs("discount")).alias("amount"))
    return conform(agg.withColumn("avg_amount", ratio("amount", "lines")), DISCOUNT_USAGE_SCHEMA)


# ---------------------------------------------------------------- sales cube

SALES_CUBE_SCHEMA = (
    "location_id bigint, level string, daypart string, order_type string, bills bigint, "
    "net_sales decimal(28,2), covers bigint"
)

SALES_CUBE_SQL = f"""
WITH b AS (SELECT *, {DAYPART_SQL} AS dp, lower(trim(order_type)) AS ot FROM {CLOSED_BILLS_SQL} x)
SELECT location_id,
  CASE WHEN GROUPING(dp) = 1 AND GROUPING(ot) = 1 THEN 'location' WHEN GROUPING(ot) = 1 THEN 'daypart'
       WHEN GROUPING(dp) = 1 THEN 'order_type' ELSE 'daypart_order_type' END AS level,
  dp AS daypart, ot AS order_type, count(*) AS bills, sum(net_total) AS net_sales,
  sum(coalesce(covers, 0)) AS covers
FROM b GROUP BY GROUPING SETS ((location_id), (location_id, dp), (location_id, ot), (location_id, dp, ot))
"""


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by daypart, order type and both, plus location totals, as one grouping-sets aggregate."""
    b = landed.closed_bills(spark, root).select(
        "location_id", daypart("hour").alias("daypart"), F.col("order_type_n").alias("order_type"),
        "net_total", "covers")
    loc, dp, ot = F.col("location_id"), F.col("daypart"), F.col("order_type")
    agg = b.groupingSets([[loc], [loc, dp], [loc, ot], [loc, dp, ot]], loc, dp, ot).agg(
        F.count(F.lit(1)).alias("bills"), F.sum("net_total").alias("net_sales"),
        sum0(zero_if_null("covers")).alias("covers"),
        F.grouping("daypart").alias("g_dp"), F.grouping("order_type").alias("g_ot"))
    level = (F.when((F.col("g_dp") == 1) & (F.col("g_ot") == 1), "location")
             .when(F.col("g_ot") == 1, "daypart").when(F.col("g_dp") == 1, "order_type")
             .otherwise("daypart_order_type"))
    cube = agg.withColumn("level", level)
    return conform(cube, SALES_CUBE_SCHEMA)


# ---------------------------------------------------------------- peak and trough

PEAK_TROUGH_DAYS_SCHEMA = (
    "location_id bigint, peak_date date, peak_net decimal(28,2), trough_date date, trough_net decimal(28,2), "
    "best_weekday int, worst_weekday int"
)

PEAK_TROUGH_DAYS_SQL = f"""
WITH d AS (SELECT location_id, CAST(opened_at AS DATE) AS dt, sum(net_total) AS net FROM {CLOSED_BILLS_SQL} b GROUP BY 1, 2),
w AS (SELECT location_id, isodow(dt) AS wd, sum(net) / count(*) AS avg_net FROM d GROUP BY 1, 2),
pk AS (SELECT location_id, arg_max(dt, (net, -epoch(dt))) AS peak_date, max(net) AS peak_net,
  arg_min(dt, (net, epoch(dt))) AS trough_date, min(net) AS trough_net FROM d GROUP BY 1),
wk AS (SELECT location_id, CAST(arg_max(wd, (avg_net, -wd)) AS INT) AS best_weekday,
  CAST(arg_min(wd, (avg_net, wd)) AS INT) AS worst_weekday FROM w GROUP BY 1)
SELECT pk.*, wk.best_weekday, wk.worst_weekday FROM pk JOIN wk USING (location_id)
"""


def peak_trough_days(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst trading day and weekday per location (ties to the earlier date or day)."""
    d = daily_sales_of(landed.closed_bills(spark, root)).withColumn(
        "weekday", F.weekday("business_date") + 1)
    days = d.groupBy("location_id").agg(
        F.max_by("business_date", F.struct(F.col("net_sales"), (-F.unix_date("business_date")).alias("o")))
        .alias("peak_date"),
        F.max("net_sales").alias("peak_net"),
        F.min_by("business_date", F.struct(F.col("net_sales"), F.unix_date("business_date").alias("o")))
        .alias("trough_date"),
        F.min("net_sales").alias("trough_net"))
    wk = d.groupBy("location_id", "weekday").agg(ratio(F.sum("net_sales"), F.count(F.lit(1))).alias("avg_net"))
    wk = wk.groupBy("location_id").agg(
        F.max_by("weekday", F.struct(F.col("avg_net"), (-F.col("weekday")).alias("o"))).alias("best_weekday"),
        F.min_by("weekday", F.struct(F.col("avg_net"), F.col("weekday").alias("o"))).alias("worst_weekday"))
    return conform(days.join(wk, "location_id"), PEAK_TROUGH_DAYS_SCHEMA)




# ---------------------------------------------------------------- servers relative to the busiest

SERVER_RELATIVE_VOLUME_SCHEMA = (
    "location_id bigint, server string, bills bigint, net_sales decimal(28,2), bills_vs_busiest double, "
    "sales_vs_top double"
)

SERVER_RELATIVE_VOLUME_SQL = f"""
WITH s AS (SELECT location_id, trim(server_name) AS server, count(*) AS bills, sum(net_total) AS net_sales
  FROM {CLOSED_BILLS_SQL} b WHERE server_name IS NOT NULL GROUP BY 1, 2)
SELECT *, bills / max(bills) OVER (PARTITION BY location_id) AS bills_vs_busiest,
  net_sales / nullif(max(net_sales) OVER (PARTITION BY location_id), 0) AS sales_vs_top FROM s
"""


def server_relative_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each server's bills and sales as a fraction of the location's busiest and top-selling server."""
    b = landed.closed_bills(spark, root).filter(F.col("server").isNotNull())
    s = b.groupBy("location_id", "server").agg(F.count(F.lit(1)).alias("bills"), F.sum("net_total").alias("net_sales"))
    w = Window.partitionBy("location_id")
    out = s.select("*", ratio("bills", F.max("bills").over(w)).alias("bills_vs_busiest"),
                   ratio("net_sales", F.max("net_sales").over(w)).alias("sales_vs_top"))
    return conform(out, SERVER_RELATIVE_VOLUME_SCHEMA)
