"""Staff on duty beside sales, hour by hour, and the sales forecast that staffing is planned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, ratio, sum0, sum_if, zero_if_null
from mise.sources import landed

# ---------------------------------------------------------------- hours on duty

HOURLY_STAFFING_SCHEMA = (
    "location_id bigint, weekday int, hour int, staff_hours double, foh_hours double, bills bigint, "
    "net_sales decimal(28,2), covers bigint, sales_per_hour double"
)

HOURLY_STAFFING_SQL = """
WITH s AS (SELECT DISTINCT shift_id, location_id, upper(trim(staff_group)) AS grp, epoch(clock_in) AS a, epoch(clock_out) AS b
  FROM shifts WHERE clock_out > clock_in),
h AS (SELECT *, unnest(range(CAST(floor(a / 3600) AS BIGINT), CAST(ceil(b / 3600) AS BIGINT))) AS slot FROM s),
d AS (SELECT location_id, isodow(to_timestamp(slot * 3600) AT TIME ZONE 'UTC') AS weekday, slot % 24 AS hour,
  sum((least(b, slot * 3600 + 3600) - greatest(a, slot * 3600)) / 3600) AS staff_hours,
  coalesce(sum((least(b, slot * 3600 + 3600) - greatest(a, slot * 3600)) / 3600) FILTER (WHERE grp = 'FOH'), 0) AS foh_hours
  FROM h GROUP BY ALL),
r AS (SELECT location_id, isodow(opened_at) AS weekday, hour(opened_at) AS hour, count(*) AS bills, sum(net_total) AS net_sales,
  sum(coalesce(covers, 0)) AS covers FROM (SELECT DISTINCT * FROM receipts WHERE lower(trim(status)) = 'closed') GROUP BY ALL)
SELECT location_id, CAST(weekday AS INT) AS weekday, CAST(hour AS INT) AS hour, coalesce(staff_hours, 0) AS staff_hours,
  coalesce(foh_hours, 0) AS foh_hours, coalesce(bills, 0) AS bills, coalesce(net_sales, 0) AS net_sales,
  coalesce(covers, 0) AS covers, coalesce(net_sales, 0) / nullif(staff_hours, 0) AS sales_per_hour
FROM d FULL OUTER JOIN r USING (location_id, weekday, hour)
"""


def clock_seconds(c: str) -> Column:
    """Seconds since 1970-01-01 on the restaurant's clock, whatever the session's time zone."""
    day = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("double")
    return (day * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), F.col(c)).cast("double"))


def hourly_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Staff hours, bills and sales of each weekday and hour; a shift counts in every hour by the part it covers."""
    shifts = landed.shifts(spark, root).filter(F.col("clock_out") > F.col("clock_in")).select(
        "location_id", "group_n", clock_seconds("clock_in").alias("start"), clock_seconds("clock_out").alias("end"))
    slots = shifts.select("*", F.explode(F.sequence(
        F.floor(F.col("start") / 3600), F.ceil(F.col("end") / 3600) - 1)).alias("slot"))
    covered = (F.least("end", F.col("slot") * 3600.0 + 3600) - F.greatest("start", F.col("slot") * 3600.0)) / 3600
    day = F.floor(F.col("slot") / 24)  # 1970-01-01 was a Thursday
    duty = slots.groupBy("location_id", (F.pmod(day + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
                         F.pmod("slot", F.lit(24)).cast("int").alias("hour")).agg(
        F.sum(covered).alias("staff_hours"), F.coalesce(sum_if(F.col("group_n") == "FOH", covered), F.lit(0.0)).alias("foh_hours"))
    sales = landed.closed_bills(spark, root).groupBy("location_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("net_total").alias("net_sales"), sum0(zero_if_null("covers")).alias("covers"))
    both = duty.join(sales, ["location_id", "weekday", "hour"], "full_outer").fillna(
        0, ["staff_hours", "foh_hours", "bills", "net_sales", "covers"])
    return conform(both.withColumn("sales_per_hour", ratio("net_sales", "staff_hours")), HOURLY_STAFFING_SCHEMA)


# ---------------------------------------------------------------- sales forecast

SALES_FORECAST_SCHEMA = "location_id bigint, day date, kind string, predicted double"
HORIZON = 28
#: Weeks that a weekday's level is averaged over.
WEEKS = 8


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily net sales of the coming four weeks, and of the last four as they would have been forecast before them.

    A day's forecast is the mean of the same weekday over the eight weeks before
    the forecast starts, closed days included, counted from the location's first bill.
    """
    daily = landed.closed_bills(spark, root).groupBy("location_id", F.col("business_date").alias("day")).agg(
        F.sum("net_total").cast("double").alias("net"))
    last = daily.agg(F.max("day")).scalar()
    starts = F.array(F.struct(F.lit("test").alias("kind"), F.date_sub("last", HORIZON).alias("cutoff")),
                     F.struct(F.lit("future").alias("kind"), F.col("last").alias("cutoff")))
    known = daily.withColumn("last", last).select("location_id", "day", "net", "last", F.inline(starts)).filter(
        F.col("day") <= F.col("cutoff"))
    age = F.datediff("cutoff", "day")
    recent = age < 7 * WEEKS
    per_location = known.groupBy("location_id", "kind", "cutoff").agg(
        F.max(age).alias("oldest"), F.min(F.date_sub("last", HORIZON)).alias("test_cutoff"), F.min("day").alias("first"),
        sum0(F.when(recent, F.col("net"))).alias("total"),
        *[sum0(F.when(recent & (age % 7 == slot), F.col("net"))).alias(f"slot{slot}") for slot in range(7)])
    # Locations without a bill before the test days have nothing to be tested on.
    per_location = per_location.filter(F.col("first") <= F.col("test_cutoff"))
    days = per_location.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    slot = F.pmod(-F.col("ahead"), F.lit(7))
    weeks = F.least(F.floor((F.col("oldest") - slot) / 7) + 1, F.lit(WEEKS))
    same_weekday = F.get(F.array(*[f"slot{i}" for i in range(7)]), slot)
    overall = F.col("total") / F.least(F.col("oldest") + 1, F.lit(7 * WEEKS))
    return conform(days.select("location_id", F.date_add("cutoff", F.col("ahead")).alias("day"), "kind",
                               F.when(weeks > 0, same_weekday / weeks).otherwise(overall).alias("predicted")),
                   SALES_FORECAST_SCHEMA)
