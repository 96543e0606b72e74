"""Reservation and capacity reports over the current state of each booking.

Bookings arrive as a change feed (several versions per reservation).  The
current state is computed with one aggregation per ``reservation_id``
(:func:`mise.sources.landed.current_versions`), which is independent of the
order and batching of the feed; :func:`apply_feed` keeps a stored copy current
by upserting increments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if, ratio, share, sum0, zero_if_null
from mise.functions.stats import exact_quantiles
from mise.operators.sales import daily_sales_of, seven_days
from mise.sources import landed
from mise.sources.raw import list_names, path_exists
from mise.sources.schemas import RAW_SCHEMAS

_NONNULL_SQL = " + ".join(
    f"CAST({c} IS NOT NULL AS INT)" for c in
    ("reservation_id", "location_id", "updated_at", "reserved_for", "party_size", "service", "source", "status",
     "booked_at", "lead_days", "guest_email", "special_request", "seated_at", "departed_at", "turn_minutes",
     "wait_minutes", "server_name"))

CURRENT_SQL = f"""(SELECT * EXCLUDE (rn), lower(trim(status)) AS st, lower(trim(source)) AS src,
  trim(service) AS svc, isodow(reserved_for) AS wd FROM (
  SELECT *, count(*) OVER (PARTITION BY reservation_id) AS versions,
    row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC,
      CASE lower(trim(status)) WHEN 'completed' THEN 0 WHEN 'no-show' THEN 1 WHEN 'late cancel' THEN 2
        WHEN 'canceled' THEN 3 WHEN 'booked' THEN 4 ELSE 5 END, {_NONNULL_SQL} DESC) AS rn
  FROM (SELECT DISTINCT * FROM reservation_versions) v) x WHERE rn = 1)"""

# ---------------------------------------------------------------- merge

MERGE_RESERVATIONS_SCHEMA = (
    "reservation_id bigint, location_id bigint, updated_at timestamp_ntz, reserved_for timestamp_ntz, "
    "party_size int, service string, source string, status string, lead_days int, turn_minutes int, "
    "wait_minutes int, server_name string, versions bigint"
)

MERGE_RESERVATIONS_SQL = f"""
SELECT reservation_id, location_id, updated_at, reserved_for, party_size, service, src AS source, st AS status,
  lead_days, turn_minutes, wait_minutes, server_name, versions FROM {CURRENT_SQL} c
"""


def current_table(cur: DataFrame) -> DataFrame:
    out = cur.select("*").withColumn("source", F.col("source_n")).withColumn("status", F.col("status_n"))
    return conform(out, MERGE_RESERVATIONS_SCHEMA)


def merge_reservations(spark: SparkSession, root: str) -> DataFrame:
    """One current row per booking from the whole change feed (latest version wins)."""
    return current_table(landed.reservations(spark, root))


def _with_row_hash(df: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns]
    return df.withColumn("_row", F.sha2(F.concat_ws("\u0001", *cols), 256))


def apply_feed(spark: SparkSession, increment: DataFrame, store: str) -> DataFrame:
    """Upsert one increment of the change feed into ``store`` and return the current table.

    The store keeps every distinct version ever seen under ``store/versions``
    (append-only; a version already stored is not appended again, so replaying
    an increment changes nothing) and the current table under
    ``store/current/<n>`` (a new snapshot per merge, never overwritten in place,
    so a failed merge leaves the previous snapshot intact).
    """
    versions_path = os.path.join(store, "versions")
    schema = RAW_SCHEMAS["reservation_versions"]
    new = _with_row_hash(increment.select(*spark.createDataFrame([], schema).columns).dropDuplicates())
    if path_exists(spark, versions_path):
        seen = spark.read.parquet(versions_path).select("reservation_id", "_row")
        new = new.join(seen, ["reservation_id", "_row"], "left_anti")
    new.write.mode("append").parquet(versions_path)
    stored = spark.read.parquet(versions_path).drop("_row")
    cur = current_table(landed.with_reservation_parts(landed.current_versions(stored)))
    snapshots = os.path.join(store, "current")
    n = len([x for x in list_names(spark, snapshots) if not x.startswith((".", "_"))])
    target = os.path.join(snapshots, f"{n:06d}")
    cur.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- KPI row

RESERVATION_KPIS_SCHEMA = (
    "location_id bigint, reservations bigint, completed bigint, no_shows bigint, canceled bigint, "
    "late_cancels bigint, pending bigint, no_show_rate double, cancel_rate double, covers bigint, "
    "avg_party double, avg_lead double"
)

RESERVATION_KPIS_SQL = f"""
SELECT location_id, count(*) AS reservations, count(*) FILTER (WHERE st = 'completed') AS completed,
  count(*) FILTER (WHERE st = 'no-show') AS no_shows, count(*) FILTER (WHERE st = 'canceled') AS canceled,
  count(*) FILTER (WHERE st = 'late cancel') AS late_cancels, count(*) FILTER (WHERE st = 'booked') AS pending,
  (count(*) FILTER (WHERE st = 'no-show')) / count(*) AS no_show_rate,
  (count(*) FILTER (WHERE st IN ('canceled', 'late cancel'))) / count(*) AS cancel_rate,
  coalesce(sum(coalesce(party_size, 0)) FILTER (WHERE st = 'completed'), 0) AS covers,
  avg(party_size) AS avg_party, avg(lead_days) FILTER (WHERE lead_days >= 0) AS avg_lead
FROM {CURRENT_SQL} c GROUP BY 1
"""

_STATUS_COUNTS = (("completed", "completed"), ("no_shows", "no-show"), ("canceled", "canceled"),
                  ("late_cancels", "late cancel"), ("pending", "booked"))


def reservation_kpis_of(cur: DataFrame) -> DataFrame:
    agg = cur.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("reservations"),
        *[count_if(F.col("status_n") == s).alias(name) for name, s in _STATUS_COUNTS],
        sum0(F.when(F.col("status_n") == "completed", zero_if_null("party_size"))).alias("covers"),
        F.avg("party_size").alias("avg_party"),
        F.avg(F.when(F.col("lead_days") >= 0, F.col("lead_days"))).alias("avg_lead"))
    out = agg.select("*", ratio("no_shows", "reservations").alias("no_show_rate"),
                     ratio(F.col("canceled") + F.col("late_cancels"), "reservations").alias("cancel_rate"))
    return conform(out, RESERVATION_KPIS_SCHEMA)


def reservation_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Counts by outcome, no-show and cancel rates, covers, party size and lead time per location."""
    return reservation_kpis_of(landed.reservations(spark, root))


# ---------------------------------------------------------------- sources and no-shows

RESERVATION_SOURCE_MIX_SCHEMA = (
    "location_id bigint, source string, reservations bigint, completed bigint, no_shows bigint, canceled bigint, "
    "late_cancels bigint, completion_rate double, share double"
)

RESERVATION_SOURCE_MIX_SQL = f"""
SELECT location_id, src AS source, count(*) AS reservations, count(*) FILTER (WHERE st = 'completed') AS completed,
  count(*) FILTER (WHERE st = 'no-show') AS no_shows, count(*) FILTER (WHERE st = 'canceled') AS canceled,
  count(*) FILTER (WHERE st = 'late cancel') AS late_cancels,
  (count(*) FILTER (WHERE st = 'completed')) / count(*) AS completion_rate,
  count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share
FROM {CURRENT_SQL} c WHERE src IS NOT NULL GROUP BY 1, 2
"""


def reservation_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Booking sources: volume, outcome counts, completion rate and share."""
    cur = landed.reservations(spark, root).filter(F.col("source_n").isNotNull())
    agg = cur.groupBy("location_id", F.col("source_n").alias("source")).agg(
        F.count(F.lit(1)).alias("reservations"),
        *[count_if(F.col("status_n") == s).alias(name) for name, s in _STATUS_COUNTS if name != "pending"])
    out = agg.select("*", ratio("completed", "reservations").alias("completion_rate"),
                     share("reservations").alias("share"))
    return conform(out, RESERVATION_SOURCE_MIX_SCHEMA)


# Right-closed lead-time bins in days: (low, high] -> label.  Lead -1 or below, above 30 or null falls out.
LEAD_BINS = ((-1, 0, "0"), (0, 1, "1"), (1, 3, "2-3"), (3, 7, "4-7"), (7, 30, "8-30"))
# Right-closed party-size bins: (low, high] -> label.  Size 0, above 10 or null falls out.
PARTY_BINS = ((0, 2, "1-2"), (2, 4, "3-4"), (4, 6, "5-6"), (6, 10, "7-10"))


def right_closed_bin(c, bins) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for lo, hi, label in bins:
        expr = expr.when((col > lo) & (col <= hi), F.lit(label))
    return expr


NO_SHOW_BREAKDOWN_SCHEMA = (
    "location_id bigint, dimension string, value string, reservations bigint, no_shows bigint, "
    "no_show_rate double, lost_covers bigint"
)

NO_SHOW_BREAKDOWN_SQL = f"""
WITH c AS (SELECT *, CASE WHEN lead_days > -1 AND lead_days <= 0 THEN '0' WHEN lead_days > 0 AND lead_days <= 1 THEN '1'
    WHEN lead_days > 1 AND lead_days <= 3 THEN '2-3' WHEN lead_days > 3 AND lead_days <= 7 THEN '4-7'
    WHEN lead_days > 7 AND lead_days <= 30 THEN '8-30' END AS lead_bin FROM {CURRENT_SQL} x),
u AS (SELECT location_id, 'weekday' AS dimension, dayname(reserved_for) AS value, st, party_size FROM c
  UNION ALL SELECT location_id, 'source', src, st, party_size FROM c WHERE src IS NOT NULL
  UNION ALL SELECT location_id, 'lead', lead_bin, st, party_size FROM c WHERE lead_bin IS NOT NULL)
SELECT location_id, dimension, value, count(*) AS reservations, count(*) FILTER (WHERE st = 'no-show') AS no_shows,
  (count(*) FILTER (WHERE st = 'no-show')) / count(*) AS no_show_rate,
  coalesce(sum(coalesce(party_size, 0)) FILTER (WHERE st = 'no-show'), 0) AS lost_covers
FROM u GROUP BY 1, 2, 3
"""


def no_show_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """No-show counts and rates by weekday, by source and by booking lead-time bin."""
    cur = landed.reservations(spark, root)
    dims = F.array(
        F.struct(F.lit("weekday").alias("dimension"), F.col("day_name").alias("value")),
        F.struct(F.lit("source").alias("dimension"), F.col("source_n").alias("value")),
        F.struct(F.lit("lead").alias("dimension"), right_closed_bin("lead_days", LEAD_BINS).alias("value")))
    x = cur.select("location_id", "status_n", "party_size", F.inline(dims)).filter(F.col("value").isNotNull())
    ns = F.col("status_n") == "no-show"
    agg = x.groupBy("location_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("reservations"), count_if(ns).alias("no_shows"),
        sum0(F.when(ns, zero_if_null("party_size"))).alias("lost_covers"))
    return conform(agg.withColumn("no_show_rate", ratio("no_shows", "reservations")), NO_SHOW_BREAKDOWN_SCHEMA)


# ---------------------------------------------------------------- turn times and parties

TURN_TIME_QUANTILES_SCHEMA = (
    "location_id bigint, service string, seatings bigint, mean_turn double, p25 double, median double, "
    "p75 double, p90 double, mean_wait double"
)

TURN_TIME_QUANTILES_SQL = f"""
SELECT location_id, svc AS service, count(*) AS seatings, avg(turn_minutes) AS mean_turn,
  quantile_cont(turn_minutes, 0.25) AS p25, quantile_cont(turn_minutes, 0.5) AS median,
  quantile_cont(turn_minutes, 0.75) AS p75, quantile_cont(turn_minutes, 0.9) AS p90,
  avg(wait_minutes) FILTER (WHERE wait_minutes >= 0) AS mean_wait
FROM {CURRENT_SQL} c WHERE st = 'completed' AND turn_minutes > 0 GROUP BY 1, 2
"""


def seatings(spark: SparkSession, root: str) -> DataFrame:
    """Completed bookings with a positive turn time."""
    return landed.reservations(spark, root).filter(
        (F.col("status_n") == "completed") & (F.col("turn_minutes") > 0))


def turn_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Turn time per service: mean, exact quartiles and 90th percentile, plus mean wait."""
    s = seatings(spark, root).withColumnRenamed("service_n", "svc")
    q = exact_quantiles(s, ["location_id", "svc"], "turn_minutes",
                        {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9})
    wait = s.groupBy("location_id", "svc").agg(
        F.avg(F.when(F.col("wait_minutes") >= 0, F.col("wait_minutes"))).alias("mean_wait"))
    out = q.join(wait, ["location_id", "svc"]).select(
        "location_id", F.col("svc").alias("service"), F.col("n").alias("seatings"), F.col("mean").alias("mean_turn"),
        "p25", "median", "p75", "p90", "mean_wait")
    return conform(out, TURN_TIME_QUANTILES_SCHEMA)


TURN_TIME_BY_PARTY_SCHEMA = "location_id bigint, party_bin string, seatings bigint, mean_turn double, mean_party double"

TURN_TIME_BY_PARTY_SQL = f"""
WITH c AS (SELECT *, CASE WHEN party_size > 0 AND party_size <= 2 THEN '1-2' WHEN party_size > 2 AND party_size <= 4 THEN '3-4'
  WHEN party_size > 4 AND party_size <= 6 THEN '5-6' WHEN party_size > 6 AND party_size <= 10 THEN '7-10' END AS pb
  FROM {CURRENT_SQL} x WHERE st = 'completed' AND turn_minutes > 0)
SELECT location_id, pb AS party_bin, count(*) AS seatings, avg(turn_minutes) AS mean_turn, avg(party_size) AS mean_party
FROM c WHERE pb IS NOT NULL GROUP BY 1, 2
"""


def turn_time_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Mean turn time per party-size bin."""
    s = seatings(spark, root).withColumn("party_bin", right_closed_bin("party_size", PARTY_BINS))
    agg = s.filter(F.col("party_bin").isNotNull()).groupBy("location_id", "party_bin").agg(
        F.count(F.lit(1)).alias("seatings"), F.avg("turn_minutes").alias("mean_turn"),
        F.avg("party_size").alias("mean_party"))
    return conform(agg, TURN_TIME_BY_PARTY_SCHEMA)


TURN_TIME_BY_SERVER_SCHEMA = (
    "location_id bigint, server string, seatings bigint, mean_turn double, mean_party double, rank int"
)

TURN_TIME_BY_SERVER_SQL = f"""
WITH s AS (SELECT location_id, trim(server_name) AS server, count(*) AS seatings, avg(turn_minutes) AS mean_turn,
    avg(party_size) AS mean_party
  FROM {CURRENT_SQL} c WHERE st = 'completed' AND turn_minutes > 0 AND trim(server_name) <> '' GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY mean_turn, server) AS rank FROM s
"""


def turn_time_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Mean turn time per server, the fastest first."""
    s = seatings(spark, root).withColumn("server", F.trim("server_name")).filter(F.col("server") != "")
    agg = s.groupBy("location_id", "server").agg(
        F.count(F.lit(1)).alias("seatings"), F.avg("turn_minutes").alias("mean_turn"), F.avg("party_size").alias("mean_party"))
    order = Window.partitionBy("location_id").orderBy("mean_turn", "server")
    return conform(agg.withColumn("rank", F.row_number().over(order)), TURN_TIME_BY_SERVER_SCHEMA)


PARTY_SIZE_DISTRIBUTION_SCHEMA = (
    "location_id bigint, party_size int, reservations bigint, completed bigint, share double"
)

PARTY_SIZE_DISTRIBUTION_SQL = f"""
SELECT location_id, party_size, count(*) AS reservations, count(*) FILTER (WHERE st = 'completed') AS completed,
  count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share
FROM {CURRENT_SQL} c WHERE party_size IS NOT NULL GROUP BY 1, 2
"""


def party_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of party sizes with share and completion count."""
    cur = landed.reservations(spark, root).filter(F.col("party_size").isNotNull())
    agg = cur.groupBy("location_id", "party_size").agg(
        F.count(F.lit(1)).alias("reservations"), count_if(F.col("status_n") == "completed").alias("completed"))
    return conform(agg.withColumn("share", share("reservations")), PARTY_SIZE_DISTRIBUTION_SCHEMA)


# ---------------------------------------------------------------- capacity

RESERVATION_WEEKDAY_PATTERN_SCHEMA = (
    "location_id bigint, weekday int, reservations bigint, completed bigint, no_shows bigint, covers bigint, "
    "days bigint, covers_per_day double, covers_per_seat double"
)

RESERVATION_WEEKDAY_PATTERN_SQL = f"""
WITH c AS {CURRENT_SQL},
g AS (SELECT location_id, wd FROM (SELECT DISTINCT location_id FROM c) l, range(1, 8) t(wd)),
a AS (SELECT location_id, wd, count(*) AS reservations, count(*) FILTER (WHERE st = 'completed') AS completed,
  count(*) FILTER (WHERE st = 'no-show') AS no_shows,
  coalesce(sum(coalesce(party_size, 0)) FILTER (WHERE st = 'completed'), 0) AS covers,
  count(DISTINCT CAST(reserved_for AS DATE)) AS days FROM c GROUP BY 1, 2)
SELECT g.location_id, CAST(g.wd AS INT) AS weekday, coalesce(reservations, 0) AS reservations,
  coalesce(completed, 0) AS completed, coalesce(no_shows, 0) AS no_shows, coalesce(covers, 0) AS covers,
  coalesce(days, 0) AS days, covers / nullif(days, 0) AS covers_per_day,
  covers / nullif(CAST(l.seats AS BIGINT) * days, 0) AS covers_per_seat
FROM g LEFT JOIN a ON a.location_id = g.location_id AND a.wd = g.wd
  LEFT JOIN locations l ON l.location_id = g.location_id
"""


def reservation_weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Reservations, completed covers and covers per seat for each weekday (all seven)."""
    cur = landed.reservations(spark, root)
    done = F.col("status_n") == "completed"
    agg = cur.groupBy("location_id", "weekday").agg(
        F.count(F.lit(1)).alias("reservations"), count_if(done).alias("completed"),
        count_if(F.col("status_n") == "no-show").alias("no_shows"),
        sum0(F.when(done, zero_if_null("party_size"))).alias("covers"),
        F.count_distinct("res_date").alias("days"))
    grid = seven_days(cur.select("location_id").distinct())
    seats = landed.locations(spark, root).select("location_id", "seats")
    j = grid.join(agg, ["location_id", "weekday"], "left").join(seats, "location_id", "left")
    out = j.select(
        "location_id", "weekday",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("reservations", "completed", "no_shows", "covers", "days")],
        "seats")
    out = out.select("*", ratio("covers", "days").alias("covers_per_day"),
                     ratio("covers", F.col("seats").cast("bigint") * F.col("days")).alias("covers_per_seat"))
    return conform(out, RESERVATION_WEEKDAY_PATTERN_SCHEMA)


REVPASH_SCHEMA = "location_id bigint, scope string, weekday int, days bigint, net_sales decimal(28,2), revpash double"

REVPASH_SQL = """
WITH d AS (SELECT location_id, CAST(opened_at AS DATE) AS dt, sum(net_total) AS net
  FROM (SELECT DISTINCT * FROM receipts) r WHERE lower(trim(status)) = 'closed' GROUP BY 1, 2),
s AS (SELECT location_id, CAST(seats AS DOUBLE) * open_hours_per_day AS sh FROM locations)
SELECT d.location_id, 'all' AS scope, NULL::INT AS weekday, count(*) AS days, sum(net) AS net_sales,
  sum(net) / (s.sh * count(*)) AS revpash FROM d LEFT JOIN s USING (location_id) GROUP BY d.location_id, s.sh
UNION ALL
SELECT d.location_id, 'weekday', CAST(isodow(dt) AS INT), count(*), sum(net), avg(net) / s.sh
FROM d LEFT JOIN s USING (location_id) GROUP BY d.location_id, isodow(dt), s.sh
"""


def revpash(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per available seat hour, overall and by weekday, from sales, seats and opening hours."""
    daily = daily_sales_of(landed.closed_bills(spark, root)).withColumn(
        "weekday", (F.weekday("business_date") + 1).cast("int"))
    seat_hours = landed.locations(spark, root).select(
        "location_id", (F.col("seats").cast("double") * F.col("open_hours_per_day")).alias("sh"))
    levels = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("int").alias("wd")),
        F.struct(F.lit("weekday").alias("scope"), F.col("weekday").alias("wd")))
    x = daily.select("location_id", "net_sales", F.inline(levels))
    agg = x.groupBy("location_id", "scope", F.col("wd").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("net_sales").alias("net_sales"))
    j = agg.join(seat_hours, "location_id", "left")
    out = j.withColumn("revpash", ratio(F.col("net_sales").cast("double") / F.col("days"), "sh"))
    return conform(out, REVPASH_SCHEMA)


# ---------------------------------------------------------------- chain-wide approximate quantiles

APPROX_CHAIN_TURN_QUANTILES_SCHEMA = "service string, seatings bigint, p50 double, p90 double, mean_turn double"

# percentile_approx accuracy: relative rank error is 1 / accuracy (0.01 % here, well inside 1 %).
APPROX_ACCURACY = 10000


def approx_chain_turn_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide median and 90th percentile of turn time per service, from mergeable sketches."""
    s = seatings(spark, root)
    agg = s.groupBy(F.col("service_n").alias("service")).agg(
        F.count(F.lit(1)).alias("seatings"),
        F.percentile_approx(F.col("turn_minutes").cast("double"), [0.5, 0.9], APPROX_ACCURACY).alias("q"),
        F.avg("turn_minutes").alias("mean_turn"))
    out = agg.select("service", "seatings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "mean_turn")
    return conform(out, APPROX_CHAIN_TURN_QUANTILES_SCHEMA)



# ---------------------------------------------------------------- same-day no-shows

NO_SHOW_SAME_DAY_SCHEMA = (
    "location_id bigint, service string, no_shows bigint, same_day bigint, same_day_share double, "
    "lost_covers bigint"
)

NO_SHOW_SAME_DAY_SQL = f"""
SELECT location_id, svc AS service, count(*) AS no_shows, count(*) FILTER (WHERE lead_days = 0) AS same_day,
  (count(*) FILTER (WHERE lead_days = 0)) / count(*) AS same_day_share, sum(coalesce(party_size, 0)) AS lost_covers
FROM {CURRENT_SQL} c WHERE st = 'no-show' GROUP BY 1, 2
"""


def no_show_same_day(spark: SparkSession, root: str) -> DataFrame:
    """No-shows per service: how many were booked the same day, and the covers they cost."""
    cur = landed.reservations(spark, root).filter(F.col("status_n") == "no-show")
    agg = cur.groupBy("location_id", F.col("service_n").alias("service")).agg(
        F.count(F.lit(1)).alias("no_shows"), count_if(F.col("lead_days") == 0).alias("same_day"),
        sum0(zero_if_null("party_size")).alias("lost_covers"))
    return conform(agg.withColumn("same_day_share", ratio("same_day", "no_shows")), NO_SHOW_SAME_DAY_SCHEMA)
