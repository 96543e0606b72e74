"""Labor reports: cost, hours and productivity against sales.

Time cards and bills are aggregated separately to the shared grain (location,
location-day, location-weekday, location-employee) and only then joined, so
the joins run over small aggregates rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, ratio, ratio_or_zero, share, shift_daypart, sum0, sum_if, zero_if_null
from mise.sources import landed

# Paid hours from 'H:MM' text, a bare 'H', else 0 (DuckDB form of the same rule).
PAID_HOURS_SQL = """CASE WHEN regexp_matches(trim(hours_worked), '^[0-9]+:[0-9]+$')
    THEN CAST(split_part(trim(hours_worked), ':', 1) AS DOUBLE) + CAST(split_part(trim(hours_worked), ':', 2) AS DOUBLE) / 60
  WHEN regexp_matches(trim(hours_worked), '^[0-9]+$') THEN CAST(trim(hours_worked) AS DOUBLE) ELSE 0 END"""
SHIFTS_SQL = f"""(SELECT *, {PAID_HOURS_SQL} AS ph, coalesce(labor_cost, 0) AS lc, coalesce(overtime_hours, 0) AS ot,
  upper(trim(staff_group)) AS grp, trim(employee_name) AS emp FROM (SELECT DISTINCT * FROM shifts))"""
CLOSED_BILLS_SQL = "(SELECT DISTINCT * FROM receipts WHERE lower(trim(status)) = 'closed')"


def labor_by(shifts: DataFrame, *keys) -> DataFrame:
    return shifts.groupBy(*keys).agg(
        sum0("cost").alias("labor_cost"), sum0("paid_hours").alias("paid_hours"),
        sum0("ot_hours").alias("overtime_hours"), F.count_distinct("employee").alias("headcount"),
        F.count(F.lit(1)).alias("shifts"),
        F.sum(F.col("ot_hours") * F.col("hourly_rate").cast("double") * 0.5).alias("overtime_premium"),
        sum_if(F.col("group_n") == "FOH", "cost").alias("foh_cost"),
        sum_if(F.col("group_n") == "BOH", "cost").alias("boh_cost"))


def sales_by(bills: DataFrame, *keys) -> DataFrame:
    return bills.groupBy(*keys).agg(
        F.sum("net_total").alias("net_sales"), F.count(F.lit(1)).alias("bills"),
        sum0(zero_if_null("covers")).alias("covers"))


# ---------------------------------------------------------------- KPI row

LABOR_KPIS_SCHEMA = (
    "location_id bigint, labor_cost decimal(28,2), paid_hours double, overtime_hours double, headcount bigint, "
    "shifts bigint, net_sales decimal(28,2), labor_pct double, splh double, overtime_premium double"
)

LABOR_KPIS_SQL = f"""
WITH l AS (SELECT location_id, sum(lc) AS labor_cost, sum(ph) AS paid_hours, sum(ot) AS overtime_hours,
    count(DISTINCT emp) AS headcount, count(*) AS shifts, sum(ot * hourly_rate * 0.5) AS overtime_premium
  FROM {SHIFTS_SQL} s GROUP BY 1),
b AS (SELECT location_id, sum(net_total) AS net_sales FROM {CLOSED_BILLS_SQL} x GROUP BY 1)
SELECT location_id, coalesce(labor_cost, 0) AS labor_cost, coalesce(paid_hours, 0) AS paid_hours,
  coalesce(overtime_hours, 0) AS overtime_hours, coalesce(headcount, 0) AS headcount, coalesce(shifts, 0) AS shifts,
  coalesce(net_sales, 0) AS net_sales, coalesce(labor_cost, 0) / nullif(coalesce(net_sales, 0), 0) AS labor_pct,
  coalesce(net_sales, 0) / nullif(coalesce(paid_hours, 0), 0) AS splh, coalesce(overtime_premium, 0) AS overtime_premium
FROM l FULL OUTER JOIN b USING (location_id)
"""


def labor_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Labor cost, paid hours, labor share of sales, sales per labor hour, headcount and overtime."""
    lab = labor_by(landed.shifts(spark, root), "location_id")
    sal = sales_by(landed.closed_bills(spark, root), "location_id")
    j = lab.join(sal, "location_id", "full_outer")
    out = j.select(
        "location_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in
          ("labor_cost", "paid_hours", "overtime_hours", "headcount", "shifts", "net_sales", "overtime_premium")])
    out = out.select("*", ratio("labor_cost", "net_sales").alias("labor_pct"),
                     ratio("net_sales", "paid_hours").alias("splh"))
    return conform(out, LABOR_KPIS_SCHEMA)


# ---------------------------------------------------------------- daily

DAILY_LABOR_VS_SALES_SCHEMA = (
    "location_id bigint, day date, labor_cost decimal(28,2), paid_hours double, foh_cost decimal(28,2), "
    "boh_cost decimal(28,2), net_sales decimal(28,2), bills bigint, labor_pct double, splh double"
)

DAILY_LABOR_VS_SALES_SQL = f"""
WITH l AS (SELECT location_id, shift_date AS day, sum(lc) AS labor_cost, sum(ph) AS paid_hours,
    coalesce(sum(lc) FILTER (WHERE grp = 'FOH'), 0) AS foh_cost, coalesce(sum(lc) FILTER (WHERE grp = 'BOH'), 0) AS boh_cost
  FROM {SHIFTS_SQL} s GROUP BY 1, 2),
b AS (SELECT location_id, CAST(opened_at AS DATE) AS day, sum(net_total) AS net_sales, count(*) AS bills
  FROM {CLOSED_BILLS_SQL} x GROUP BY 1, 2),
j AS (SELECT location_id, day, coalesce(labor_cost, 0) AS labor_cost, coalesce(paid_hours, 0) AS paid_hours,
  coalesce(foh_cost, 0) AS foh_cost, coalesce(boh_cost, 0) AS boh_cost, coalesce(net_sales, 0) AS net_sales,
  coalesce(bills, 0) AS bills FROM l FULL OUTER JOIN b USING (location_id, day))
SELECT *, CASE WHEN net_sales = 0 THEN 0 ELSE labor_cost / net_sales END AS labor_pct,
  CASE WHEN paid_hours = 0 THEN 0 ELSE net_sales / paid_hours END AS splh FROM j
"""


def daily_labor_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily labor cost and hours against daily sales, keeping days with only one side."""
    lab = labor_by(landed.shifts(spark, root).withColumn("day", F.col("shift_date")), "location_id", "day")
    sal = sales_by(landed.closed_bills(spark, root).withColumn("day", F.col("business_date")), "location_id", "day")
    j = lab.join(sal, ["location_id", "day"], "full_outer")
    out = j.select("location_id", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                            ("labor_cost", "paid_hours", "foh_cost", "boh_cost", "net_sales", "bills")])
    out = out.select("*", ratio_or_zero("labor_cost", "net_sales").alias("labor_pct"),
                     ratio_or_zero("net_sales", "paid_hours").alias("splh"))
    return conform(out, DAILY_LABOR_VS_SALES_SCHEMA)


# ---------------------------------------------------------------- splits

LABOR_GROUP_SPLIT_SCHEMA = (
    "location_id bigint, staff_group string, shifts bigint, staff bigint, paid_hours double, "
    "labor_cost decimal(28,2), cost_share double, hours_share double"
)

LABOR_GROUP_SPLIT_SQL = f"""
SELECT location_id, grp AS staff_group, count(*) AS shifts, count(DISTINCT emp) AS staff, sum(ph) AS paid_hours,
  sum(lc) AS labor_cost, sum(lc) / nullif(sum(sum(lc)) OVER (PARTITION BY location_id), 0) AS cost_share,
  sum(ph) / nullif(sum(sum(ph)) OVER (PARTITION BY location_id), 0) AS hours_share
FROM {SHIFTS_SQL} s WHERE grp IS NOT NULL GROUP BY 1, 2
"""


def labor_group_split(spark: SparkSession, root: str) -> DataFrame:
    """Front- and back-of-house split of labor cost and hours."""
    s = landed.shifts(spark, root).filter(F.col("group_n").isNotNull())
    agg = s.groupBy("location_id", F.col("group_n").alias("staff_group")).agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("employee").alias("staff"),
        sum0("paid_hours").alias("paid_hours"), sum0("cost").alias("labor_cost"))
    out = agg.select("*", share("labor_cost").alias("cost_share"), share("paid_hours").alias("hours_share"))
    return conform(out, LABOR_GROUP_SPLIT_SCHEMA)


LABOR_COST_BY_ROLE_SCHEMA = (
    "location_id bigint, job_title string, shifts bigint, staff bigint, paid_hours double, "
    "labor_cost decimal(28,2), avg_rate double, cost_share double"
)

LABOR_COST_BY_ROLE_SQL = f"""
SELECT location_id, trim(job_title) AS job_title, count(*) AS shifts, count(DISTINCT emp) AS staff,
  sum(ph) AS paid_hours, sum(lc) AS labor_cost, avg(hourly_rate) AS avg_rate,
  sum(lc) / nullif(sum(sum(lc)) OVER (PARTITION BY location_id), 0) AS cost_share
FROM {SHIFTS_SQL} s GROUP BY 1, 2
"""


def labor_cost_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Labor cost, hours and average rate by job title, with share of cost."""
    s = landed.shifts(spark, root)
    agg = s.groupBy("location_id", F.trim("job_title").alias("job_title")).agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("employee").alias("staff"),
        sum0("paid_hours").alias("paid_hours"), sum0("cost").alias("labor_cost"),
        F.avg(F.col("hourly_rate").cast("double")).alias("avg_rate"))
    return conform(agg.withColumn("cost_share", share("labor_cost")), LABOR_COST_BY_ROLE_SCHEMA)


LABOR_ROLE_GROUPS_SCHEMA = (
    "location_id bigint, job_title string, staff_group string, shifts bigint, staff bigint, paid_hours double, "
    "overtime_hours double, labor_cost decimal(28,2), avg_rate double, cost_per_shift double, hours_per_shift double"
)
# Job titles that serve guests; they place shifts without a staff group.
FOH_TITLES = ("server", "host", "bartender", "busser")

LABOR_ROLE_GROUPS_SQL = f"""
SELECT location_id, trim(job_title) AS job_title, coalesce(nullif(grp, ''),
    CASE WHEN lower(trim(job_title)) IN {FOH_TITLES} THEN 'FOH' ELSE 'BOH' END) AS staff_group,
  count(*) AS shifts, count(DISTINCT emp) AS staff, sum(ph) AS paid_hours, sum(ot) AS overtime_hours, sum(lc) AS labor_cost,
  avg(hourly_rate) AS avg_rate, sum(lc) / count(*) AS cost_per_shift, sum(ph) / count(*) AS hours_per_shift
FROM {SHIFTS_SQL} s GROUP BY 1, 2, 3
"""


def labor_role_groups(spark: SparkSession, root: str) -> DataFrame:
    """Labor by job title and staff group; a shift without a group is placed by its title."""
    title = F.trim("job_title")
    by_title = F.when(F.lower(title).isin(*FOH_TITLES), "FOH").otherwise("BOH")
    group = F.when(F.col("group_n") != "", F.col("group_n")).otherwise(by_title)
    agg = landed.shifts(spark, root).groupBy("location_id", title.alias("job_title"), group.alias("staff_group")).agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("employee").alias("staff"),
        sum0("paid_hours").alias("paid_hours"), sum0("ot_hours").alias("overtime_hours"), sum0("cost").alias("labor_cost"),
        F.avg(F.col("hourly_rate").cast("double")).alias("avg_rate"))
    return conform(agg.select("*", ratio("labor_cost", "shifts").alias("cost_per_shift"),
                              ratio("paid_hours", "shifts").alias("hours_per_shift")), LABOR_ROLE_GROUPS_SCHEMA)


# ---------------------------------------------------------------- overtime

OVERTIME_BY_EMPLOYEE_SCHEMA = (
    "location_id bigint, employee string, job_title string, ot_shifts bigint, ot_hours double, premium double"
)

OVERTIME_BY_EMPLOYEE_SQL = f"""
SELECT location_id, emp AS employee, arg_max(job_title, (clock_in, shift_id)) AS job_title, count(*) AS ot_shifts,
  sum(ot) AS ot_hours, sum(ot * hourly_rate * 0.5) AS premium
FROM {SHIFTS_SQL} s WHERE ot > 0 GROUP BY 1, 2
"""


def overtime_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Overtime hours, shifts and premium per employee with overtime."""
    s = landed.shifts(spark, root).filter(F.col("ot_hours") > 0)
    agg = s.groupBy("location_id", "employee").agg(
        F.max_by("job_title", F.struct("clock_in", "shift_id")).alias("job_title"),
        F.count(F.lit(1)).alias("ot_shifts"), F.sum("ot_hours").alias("ot_hours"),
        F.sum(F.col("ot_hours") * F.col("hourly_rate").cast("double") * 0.5).alias("premium"))
    return conform(agg, OVERTIME_BY_EMPLOYEE_SCHEMA)


# ---------------------------------------------------------------- weekday alignment

WEEKDAY_STAFFING_ALIGNMENT_SCHEMA = (
    "location_id bigint, weekday int, staff bigint, paid_hours double, labor_cost decimal(28,2), "
    "net_sales decimal(28,2), covers bigint, labor_pct double, covers_per_labor_hour double"
)

WEEKDAY_STAFFING_ALIGNMENT_SQL = f"""
WITH l AS (SELECT location_id, CAST(isodow(shift_date) AS INT) AS weekday, count(DISTINCT emp) AS staff,
    sum(ph) AS paid_hours, sum(lc) AS labor_cost FROM {SHIFTS_SQL} s GROUP BY 1, 2),
b AS (SELECT location_id, CAST(isodow(opened_at) AS INT) AS weekday, sum(net_total) AS net_sales,
    sum(coalesce(covers, 0)) AS covers FROM {CLOSED_BILLS_SQL} x GROUP BY 1, 2),
j AS (SELECT location_id, weekday, coalesce(staff, 0) AS staff, coalesce(paid_hours, 0) AS paid_hours,
  coalesce(labor_cost, 0) AS labor_cost, coalesce(net_sales, 0) AS net_sales, coalesce(covers, 0) AS covers
  FROM l FULL OUTER JOIN b USING (location_id, weekday))
SELECT *, labor_cost / nullif(net_sales, 0) AS labor_pct, covers / nullif(paid_hours, 0) AS covers_per_labor_hour FROM j
"""


def weekday_staffing_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Labor against sales by weekday, with labor share and covers per labor hour."""
    lab = landed.shifts(spark, root).groupBy("location_id", "weekday").agg(
        F.count_distinct("employee").alias("staff"), sum0("paid_hours").alias("paid_hours"),
        sum0("cost").alias("labor_cost"))
    sal = sales_by(landed.closed_bills(spark, root), "location_id", "weekday")
    j = lab.join(sal, ["location_id", "weekday"], "full_outer")
    out = j.select("location_id", "weekday", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                                ("staff", "paid_hours", "labor_cost", "net_sales", "covers")])
    out = out.select("*", ratio("labor_cost", "net_sales").alias("labor_pct"),
                     ratio("covers", "paid_hours").alias("covers_per_labor_hour"))
    return conform(out, WEEKDAY_STAFFING_ALIGNMENT_SCHEMA)


LABOR_MISALIGNMENT_DAYS_SCHEMA = (
    "location_id bigint, worst_weekday int, worst_pct double, best_weekday int, best_pct double, spread double"
)

LABOR_MISALIGNMENT_DAYS_SQL = f"""
WITH a AS ({WEEKDAY_STAFFING_ALIGNMENT_SQL}), v AS (SELECT * FROM a WHERE labor_pct IS NOT NULL)
SELECT location_id, arg_max(weekday, (labor_pct, -weekday)) AS worst_weekday, max(labor_pct) AS worst_pct,
  arg_min(weekday, (labor_pct, weekday)) AS best_weekday, min(labor_pct) AS best_pct,
  max(labor_pct) - min(labor_pct) AS spread FROM v GROUP BY 1
"""


def labor_misalignment_days(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays with the highest and lowest labor share of sales per location."""
    a = weekday_staffing_alignment(spark, root).filter(F.col("labor_pct").isNotNull())
    agg = a.groupBy("location_id").agg(
        F.max_by("weekday", F.struct(F.col("labor_pct"), (-F.col("weekday")).alias("o"))).alias("worst_weekday"),
        F.max("labor_pct").alias("worst_pct"),
        F.min_by("weekday", F.struct(F.col("labor_pct"), F.col("weekday").alias("o"))).alias("best_weekday"),
        F.min("labor_pct").alias("best_pct"))
    return conform(agg.withColumn("spread", F.col("worst_pct") - F.col("best_pct")), LABOR_MISALIGNMENT_DAYS_SCHEMA)


# ---------------------------------------------------------------- shift daypart

LABOR_BY_SHIFT_DAYPART_SCHEMA = (
    "location_id bigint, shift_daypart string, shifts bigint, staff bigint, paid_hours double, "
    "labor_cost decimal(28,2), avg_hours double"
)

LABOR_BY_SHIFT_DAYPART_SQL = f"""
SELECT location_id, CASE WHEN hour(clock_in) < 15 THEN 'Lunch' WHEN hour(clock_in) < 17 THEN 'Transition'
  ELSE 'Dinner' END AS shift_daypart, count(*) AS shifts, count(DISTINCT emp) AS staff, sum(ph) AS paid_hours,
  sum(lc) AS labor_cost, sum(ph) / count(*) AS avg_hours FROM {SHIFTS_SQL} s GROUP BY 1, 2
"""


def labor_by_shift_daypart(spark: SparkSession, root: str) -> DataFrame:
    """Labor by the daypart a shift starts in (Lunch, Transition, Dinner)."""
    s = landed.shifts(spark, root).withColumn("shift_daypart", shift_daypart(F.hour("clock_in")))
    agg = s.groupBy("location_id", "shift_daypart").agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("employee").alias("staff"),
        sum0("paid_hours").alias("paid_hours"), sum0("cost").alias("labor_cost"))
    return conform(agg.withColumn("avg_hours", ratio("paid_hours", "shifts")), LABOR_BY_SHIFT_DAYPART_SCHEMA)


# ---------------------------------------------------------------- employees

EMPLOYEE_EFFICIENCY_SCHEMA = (
    "location_id bigint, employee string, paid_hours double, labor_cost decimal(28,2), bills bigint, "
    "net_sales decimal(28,2), tips decimal(28,2), revenue_per_hour double, tips_per_hour double, cost_ratio double"
)

EMPLOYEE_EFFICIENCY_SQL = f"""
WITH l AS (SELECT location_id, emp AS employee, sum(ph) AS paid_hours, sum(lc) AS labor_cost FROM {SHIFTS_SQL} s GROUP BY 1, 2),
b AS (SELECT location_id, trim(server_name) AS employee, count(*) AS bills, sum(net_total) AS net_sales,
  coalesce(sum(tip), 0) AS tips FROM {CLOSED_BILLS_SQL} x WHERE server_name IS NOT NULL GROUP BY 1, 2)
SELECT l.location_id, l.employee, paid_hours, labor_cost, coalesce(bills, 0) AS bills,
  coalesce(net_sales, 0) AS net_sales, coalesce(tips, 0) AS tips,
  coalesce(net_sales, 0) / nullif(paid_hours, 0) AS revenue_per_hour, coalesce(tips, 0) / nullif(paid_hours, 0) AS tips_per_hour,
  labor_cost / nullif(coalesce(net_sales, 0), 0) AS cost_ratio
FROM l LEFT JOIN b ON b.location_id = l.location_id AND b.employee = l.employee
"""


def employee_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Hours and labor cost beside the sales and tips of the bills each employee served."""
    lab = landed.shifts(spark, root).groupBy("location_id", "employee").agg(
        sum0("paid_hours").alias("paid_hours"), sum0("cost").alias("labor_cost"))
    b = landed.closed_bills(spark, root).filter(F.col("server").isNotNull())
    sal = b.groupBy("location_id", F.col("server").alias("employee")).agg(
        F.count(F.lit(1)).alias("bills"), F.sum("net_total").alias("net_sales"), sum0("tip").alias("tips"))
    j = lab.join(sal, ["location_id", "employee"], "left")
    out = j.select("location_id", "employee", "paid_hours", "labor_cost",
                   *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bills", "net_sales", "tips")])
    out = out.select("*", ratio("net_sales", "paid_hours").alias("revenue_per_hour"),
                     ratio("tips", "paid_hours").alias("tips_per_hour"),
                     ratio("labor_cost", "net_sales").alias("cost_ratio"))
    return conform(out, EMPLOYEE_EFFICIENCY_SCHEMA)


# ---------------------------------------------------------------- overtime patterns

OVERTIME_PATTERNS_SCHEMA = (
    "location_id bigint, dimension string, value string, ot_shifts bigint, ot_hours double, premium double"
)

OVERTIME_PATTERNS_SQL = f"""
WITH o AS (SELECT * FROM {SHIFTS_SQL} s WHERE ot > 0),
u AS (SELECT location_id, 'weekday' AS dimension, CAST(isodow(shift_date) AS VARCHAR) AS value, ot, hourly_rate FROM o
  UNION ALL SELECT location_id, 'job_title', trim(job_title), ot, hourly_rate FROM o)
SELECT location_id, dimension, value, count(*) AS ot_shifts, sum(ot) AS ot_hours, sum(ot * hourly_rate * 0.5) AS premium
FROM u GROUP BY 1, 2, 3
"""


def overtime_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Overtime shifts, hours and premium by weekday and by job title, in one long result."""
    s = landed.shifts(spark, root).filter(F.col("ot_hours") > 0)
    dims = F.array(F.struct(F.lit("weekday").alias("dimension"), F.col("weekday").cast("string").alias("value")),
                   F.struct(F.lit("job_title").alias("dimension"), F.trim("job_title").alias("value")))
    x = s.select("location_id", "ot_hours", "hourly_rate", F.inline(dims))
    agg = x.groupBy("location_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("ot_shifts"), F.sum("ot_hours").alias("ot_hours"),
        F.sum(F.col("ot_hours") * F.col("hourly_rate").cast("double") * 0.5).alias("premium"))
    return conform(agg, OVERTIME_PATTERNS_SCHEMA)
