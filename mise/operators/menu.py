"""Menu engineering: popularity x margin quadrants, food cost, modifiers and pricing gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, ratio
from mise.functions.stats import exact_quantiles
from mise.sources import landed

# Food cost targets: the share of price a dish should cost, and the ceiling above which it is a problem.
FOOD_COST_TARGET = 0.30
FOOD_COST_CEILING = 0.35

MENU_CLASSES = ("Star", "Plow Horse", "Puzzle", "Dog")

COSTED_LINES_SQL = """(SELECT s.location_id, s.product_id, coalesce(s.quantity, 1) AS q, s.net, p.cost, p.name, p.category AS pcat
  FROM (SELECT DISTINCT * FROM receipt_lines) s JOIN menu_products p ON p.product_id = s.product_id
  WHERE coalesce(lower(trim(s.is_void)) = 'yes', false) = false AND p.cost IS NOT NULL
    AND s.receipt_id IN (SELECT receipt_id FROM receipts WHERE lower(trim(status)) = 'closed'))"""


def with_cost(spark: SparkSession, root: str, sales: DataFrame) -> DataFrame:
    """Those of the sales whose catalogue product has a known unit cost, with that cost."""
    p = landed.products(spark, root).filter(F.col("cost").isNotNull()).select(
        "product_id", F.col("cost").alias("unit_cost"), F.col("name").alias("product_name"),
        F.col("category").alias("product_category"))
    return sales.join(p, "product_id")


def costed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines of catalogue products whose unit cost is known, with that cost."""
    return with_cost(spark, root, landed.sales_lines(spark, root))


def costed_items(spark: SparkSession, root: str) -> DataFrame:
    """The same sales, added up per item."""
    return with_cost(spark, root, landed.item_sales(spark, root))


# ---------------------------------------------------------------- quadrants

MENU_QUADRANTS_SCHEMA = (
    "location_id bigint, product_id bigint, name string, qty bigint, net_sales decimal(28,2), unit_margin double, "
    "qty_median double, margin_median double, menu_class string"
)

ITEMS_SQL = f"""(SELECT location_id, product_id, any_value(name) AS name, sum(q) AS qty, sum(net) AS net_sales,
  sum(q * cost) AS cost, (sum(net) - sum(q) * any_value(cost)) / sum(q) AS unit_margin
  FROM {COSTED_LINES_SQL} c GROUP BY 1, 2 HAVING sum(q) > 0)"""

MENU_QUADRANTS_SQL = f"""
WITH i AS {ITEMS_SQL},
m AS (SELECT location_id, median(CAST(qty AS DOUBLE)) AS qty_median, median(unit_margin) AS margin_median FROM i GROUP BY 1)
SELECT i.location_id, product_id, name, qty, net_sales, unit_margin, qty_median, margin_median,
  CASE WHEN qty >= qty_median AND unit_margin >= margin_median THEN 'Star' WHEN qty >= qty_median THEN 'Plow Horse'
       WHEN unit_margin >= margin_median THEN 'Puzzle' ELSE 'Dog' END AS menu_class
FROM i JOIN m USING (location_id)
"""


def item_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per location and product: quantity, net sales, cost and unit margin (items with quantity <= 0 left out)."""
    items = costed_items(spark, root).groupBy("location_id", "product_id").agg(
        F.first("product_name").alias("name"), F.first("unit_cost").alias("unit_cost"),
        F.sum("qty").alias("qty"), F.sum("net").alias("net_sales"),
        F.sum(F.col("qty") * F.col("unit_cost")).alias("cost"))
    items = items.filter(F.col("qty") > 0)
    return items.withColumn(
        "unit_margin", ratio(F.col("net_sales") - F.col("qty") * F.col("unit_cost"), "qty"))


def menu_quadrants_of(items: DataFrame) -> DataFrame:
    med = exact_quantiles(items, ["location_id"], "qty", {"qty_median": 0.5}).select("location_id", "qty_median")
    mm = exact_quantiles(items, ["location_id"], "unit_margin", {"margin_median": 0.5}).select(
        "location_id", "margin_median")
    j = items.join(med, "location_id").join(mm, "location_id")
    hp = F.col("qty") >= F.col("qty_median")
    hm = F.col("unit_margin") >= F.col("margin_median")
    cls = F.when(hp & hm, "Star").when(hp, "Plow Horse").when(hm, "Puzzle").otherwise("Dog")
    return j.withColumn("menu_class", cls)


def menu_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Star / Plow Horse / Puzzle / Dog per sold catalogue item against the location's medians."""
    return conform(menu_quadrants_of(item_rollup(spark, root)), MENU_QUADRANTS_SCHEMA)


MENU_CLASS_COUNTS_SCHEMA = "location_id bigint, menu_class string, items bigint, overall_food_cost_pct double"

MENU_CLASS_COUNTS_SQL = f"""
WITH q AS ({MENU_QUADRANTS_SQL}), i AS {ITEMS_SQL},
f AS (SELECT location_id, sum(cost) / nullif(sum(net_sales), 0) AS overall_food_cost_pct FROM i GROUP BY 1),
g AS (SELECT location_id, c AS menu_class FROM f, (VALUES ('Star'), ('Plow Horse'), ('Puzzle'), ('Dog')) t(c))
SELECT g.location_id, g.menu_class, count(q.product_id) AS items, f.overall_food_cost_pct
FROM g JOIN f USING (location_id) LEFT JOIN q ON q.location_id = g.location_id AND q.menu_class = g.menu_class
GROUP BY g.location_id, g.menu_class, f.overall_food_cost_pct
"""


def menu_class_counts_of(quadrants: DataFrame) -> DataFrame:
    per_loc = quadrants.groupBy("location_id").agg(
        ratio(F.sum("cost"), F.sum("net_sales")).alias("overall_food_cost_pct"),
        *[F.count(F.when(F.col("menu_class") == c, F.lit(1))).alias(f"n{i}") for i, c in enumerate(MENU_CLASSES)])
    classes = F.array(*[F.struct(F.lit(c).alias("menu_class"), F.col(f"n{i}").alias("items"))
                        for i, c in enumerate(MENU_CLASSES)])
    out = per_loc.select("location_id", "overall_food_cost_pct", F.inline(classes))
    return conform(out, MENU_CLASS_COUNTS_SCHEMA)


def menu_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items per menu class (all four, zeros included) and overall food cost share per location."""
    return menu_class_counts_of(menu_quadrants_of(item_rollup(spark, root)))


TOP_STAR_ITEM_SCHEMA = "location_id bigint, product_id bigint, name string, net_sales decimal(28,2), qty bigint"

TOP_STAR_ITEM_SQL = f"""
WITH q AS ({MENU_QUADRANTS_SQL})
SELECT location_id, arg_max(product_id, (net_sales, -product_id)) AS product_id,
  arg_max(name, (net_sales, -product_id)) AS name, max(net_sales) AS net_sales,
  arg_max(qty, (net_sales, -product_id)) AS qty FROM q WHERE menu_class = 'Star' GROUP BY 1
"""


def top_star_item(spark: SparkSession, root: str) -> DataFrame:
    """The Star item with the greatest net sales per location (ties to the smallest product id)."""
    q = menu_quadrants_of(item_rollup(spark, root)).filter(F.col("menu_class") == "Star")
    best = q.groupBy("location_id").agg(F.max_by(
        F.struct("product_id", "name", "net_sales", "qty"),
        F.struct(F.col("net_sales"), (-F.col("product_id")).alias("o"))).alias("b"))
    return conform(best.select("location_id", "b.*"), TOP_STAR_ITEM_SCHEMA)


# ---------------------------------------------------------------- food cost

FOOD_COST_BY_CATEGORY_SCHEMA = (
    "location_id bigint, category string, net_sales decimal(28,2), cost decimal(38,2), food_cost_pct double, "
    "status string"
)

FOOD_COST_BY_CATEGORY_SQL = f"""
SELECT location_id, pcat AS category, sum(net) AS net_sales, sum(q * cost) AS cost,
  sum(q * cost) / nullif(sum(net), 0) AS food_cost_pct,
  CASE WHEN sum(q * cost) / nullif(sum(net), 0) > 0.35 THEN 'over_max'
       WHEN sum(q * cost) / nullif(sum(net), 0) > 0.30 THEN 'over_target'
       WHEN sum(q * cost) / nullif(sum(net), 0) IS NOT NULL THEN 'ok' END AS status
FROM {COSTED_LINES_SQL} c WHERE pcat IS NOT NULL GROUP BY 1, 2
"""


def food_cost_status(pct) -> F.Column:
    p = F.col(pct) if isinstance(pct, str) else pct
    return (F.when(p > FOOD_COST_CEILING, "over_max").when(p > FOOD_COST_TARGET, "over_target")
            .when(p.isNotNull(), "ok"))


def food_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Food cost share by catalogue category against the target and ceiling."""
    sold = costed_items(spark, root).filter(F.col("product_category").isNotNull())
    agg = sold.groupBy("location_id", F.col("product_category").alias("category")).agg(
        F.sum("net").alias("net_sales"), F.sum(F.col("qty") * F.col("unit_cost")).alias("cost"))
    out = agg.withColumn("food_cost_pct", ratio("cost", "net_sales"))
    return conform(out.withColumn("status", food_cost_status("food_cost_pct")), FOOD_COST_BY_CATEGORY_SCHEMA)


# ---------------------------------------------------------------- modifiers and pricing

MODIFIER_ATTACH_RATE_SCHEMA = "location_id bigint, modifier string, lines_with bigint, attach_rate double"

MODIFIER_ATTACH_RATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM receipt_lines WHERE coalesce(lower(trim(is_void)) = 'yes', false) = false),
t AS (SELECT location_id, count(*) AS n FROM l GROUP BY 1),
m AS (SELECT DISTINCT location_id, line_id, lower(trim(p)) AS modifier
  FROM (SELECT location_id, line_id, unnest(string_split(modifiers, ';')) AS p FROM l WHERE modifiers IS NOT NULL)
  WHERE trim(p) <> '')
SELECT m.location_id, modifier, count(*) AS lines_with, count(*) / any_value(t.n) AS attach_rate
FROM m JOIN t USING (location_id) GROUP BY 1, 2
"""


def modifier_attach_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often each modifier is attached to kept lines, per location."""
    ln = landed.kept_lines(spark, root)
    totals = ln.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    mods = F.array_distinct(F.filter(F.transform(F.split(F.coalesce("modifiers", F.lit("")), ";"),
                                                 lambda p: F.lower(F.trim(p))), lambda p: p != ""))
    x = ln.select("location_id", F.explode(mods).alias("modifier"))
    agg = x.groupBy("location_id", "modifier").agg(F.count(F.lit(1)).alias("lines_with"))
    out = agg.join(totals, "location_id").withColumn("attach_rate", ratio("lines_with", "n"))
    return conform(out, MODIFIER_ATTACH_RATE_SCHEMA)


PRICING_GAP_SCHEMA = (
    "location_id bigint, product_id bigint, name string, price decimal(18,2), cost decimal(18,2), "
    "food_cost_pct double, suggested_price double, gap double"
)

PRICING_GAP_SQL = """
SELECT location_id, product_id, name, price, cost, CAST(cost AS DOUBLE) / CAST(price AS DOUBLE) AS food_cost_pct,
  CAST(cost AS DOUBLE) / 0.30 AS suggested_price, CAST(cost AS DOUBLE) / 0.30 - CAST(price AS DOUBLE) AS gap
FROM (SELECT DISTINCT * FROM menu_products)
WHERE cost IS NOT NULL AND price IS NOT NULL AND price > 0 AND CAST(cost AS DOUBLE) / CAST(price AS DOUBLE) > 0.30
"""


def pricing_gap(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue items whose food cost exceeds the target, with the price that would meet it."""
    p = landed.products(spark, root).filter(
        F.col("cost").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0))
    p = p.withColumn("food_cost_pct", ratio("cost", "price")).filter(F.col("food_cost_pct") > FOOD_COST_TARGET)
    out = p.withColumn("suggested_price", F.col("cost").cast("double") / FOOD_COST_TARGET)
    out = out.withColumn("gap", F.col("suggested_price") - F.col("price").cast("double"))
    return conform(out, PRICING_GAP_SCHEMA)




# ---------------------------------------------------------------- chart data and category matrix

MENU_QUADRANT_CHART_SCHEMA = (
    "location_id bigint, product_id bigint, name string, menu_class string, qty bigint, unit_margin double, "
    "revenue_vs_top double, qty_median double, margin_median double"
)

MENU_QUADRANT_CHART_SQL = f"""
WITH q AS ({MENU_QUADRANTS_SQL})
SELECT location_id, product_id, name, menu_class, qty, unit_margin,
  net_sales / nullif(max(net_sales) OVER (PARTITION BY location_id), 0) AS revenue_vs_top, qty_median, margin_median
FROM q
"""


def menu_quadrant_chart(spark: SparkSession, root: str) -> DataFrame:
    """Quadrant points per item with revenue relative to the location's largest item and both thresholds."""
    q = menu_quadrants_of(item_rollup(spark, root))
    q = q.withColumn("revenue_vs_top", ratio("net_sales", F.max("net_sales").over(Window.partitionBy("location_id"))))
    return conform(q, MENU_QUADRANT_CHART_SCHEMA)


MENU_CATEGORY_MATRIX_SCHEMA = (
    "location_id bigint, category string, items bigint, stars bigint, plow_horses bigint, puzzles bigint, "
    "dogs bigint, net_sales decimal(28,2)"
)

MENU_CATEGORY_MATRIX_SQL = f"""
WITH q AS ({MENU_QUADRANTS_SQL})
SELECT q.location_id, p.category, count(*) AS items, count(*) FILTER (WHERE menu_class = 'Star') AS stars,
  count(*) FILTER (WHERE menu_class = 'Plow Horse') AS plow_horses, count(*) FILTER (WHERE menu_class = 'Puzzle') AS puzzles,
  count(*) FILTER (WHERE menu_class = 'Dog') AS dogs, sum(q.net_sales) AS net_sales
FROM q JOIN menu_products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1, 2
"""


def menu_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Menu classes counted per catalogue category, with the category's net sales."""
    q = menu_quadrants_of(item_rollup(spark, root))
    cat = landed.products(spark, root).select("product_id", "category").filter(F.col("category").isNotNull())
    j = q.join(cat, "product_id")
    agg = j.groupBy("location_id", "category").agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count(F.when(F.col("menu_class") == c, 1)).alias(n)
          for c, n in (("Star", "stars"), ("Plow Horse", "plow_horses"), ("Puzzle", "puzzles"), ("Dog", "dogs"))],
        F.sum("net_sales").alias("net_sales"))
    return conform(agg, MENU_CATEGORY_MATRIX_SCHEMA)
