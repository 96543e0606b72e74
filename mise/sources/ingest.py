"""Landing jobs: raw exports -> typed silver tables.

Each ``ingest_*`` function returns the landed rows as a lazy DataFrame; the
matching ``land_*`` function writes them as a new version of the table
(:mod:`mise.sources.outputs`): re-running a landing never duplicates rows and
never deletes earlier output, and a job restarted after a failure simply runs
again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, is_yes, iso_week, iso_year, parse_spec, ratio
from mise.sources import landed
from mise.sources.outputs import write_version
from mise.sources.raw import exports_of, path_exists, read_raw, table_path
from mise.sources.schemas import COPY_KEYS, RAW_SCHEMAS, REQUIRED_COLUMNS


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> str:
    """Write ``df`` as a new version of the table at ``path``, partitioned by the given columns.

    Rows of a partition are brought together first, split where there are many, so that each gets few files.
    """
    return write_version(df.hint("rebalance", *partition_cols), path, "parquet", partition_cols)


def with_month(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("month", F.date_format(F.col(ts), "yyyy-MM"))


# ---------------------------------------------------------------- receipts

INGEST_RECEIPTS_SCHEMA = (
    "receipt_id bigint, location_id bigint, opened_at timestamp_ntz, business_date date, hour int, weekday int, "
    "iso_year int, iso_week int, status string, is_void boolean, is_refund boolean, order_type string, covers int, "
    "net_total decimal(18,2), tip decimal(18,2)"
)

INGEST_RECEIPTS_SQL = """
SELECT receipt_id, location_id, opened_at, CAST(opened_at AS DATE) AS business_date, CAST(hour(opened_at) AS INT) AS hour,
  CAST(isodow(opened_at) AS INT) AS weekday, CAST(isoyear(opened_at) AS INT) AS iso_year,
  CAST(week(opened_at) AS INT) AS iso_week, lower(trim(status)) AS status,
  lower(trim(status)) = 'void' AS is_void, lower(trim(status)) = 'refund' AS is_refund,
  lower(trim(order_type)) AS order_type, covers, net_total, tip
FROM (SELECT DISTINCT * FROM receipts)
"""


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per bill with calendar parts and normalised labels; copies count once."""
    r = landed.receipts(spark, root)
    out = r.select(
        "*", iso_year("business_date").alias("iso_year"), iso_week("business_date").alias("iso_week"),
        F.col("status_n").alias("status_l"))
    out = out.withColumn("status", F.col("status_l")).withColumn("is_void", F.col("status_l") == "void") \
        .withColumn("is_refund", F.col("status_l") == "refund").withColumn("order_type", F.col("order_type_n"))
    return conform(out, INGEST_RECEIPTS_SCHEMA)


def land_receipts(spark: SparkSession, root: str, out: str) -> None:
    write_partitioned(with_month(ingest_receipts(spark, root), "opened_at"), out, "location_id", "month")


# ---------------------------------------------------------------- lines

INGEST_RECEIPT_LINES_SCHEMA = (
    "line_id bigint, receipt_id bigint, location_id bigint, line_no int, product_id bigint, item string, "
    "quantity int, is_void boolean, is_return boolean, is_comp boolean, gross decimal(18,2), "
    "discount decimal(18,2), net decimal(18,2), money_ok boolean"
)

INGEST_RECEIPT_LINES_SQL = """
SELECT line_id, receipt_id, location_id, line_no, product_id, trim(item_name) AS item, coalesce(quantity, 1) AS quantity,
  coalesce(lower(trim(is_void)) = 'yes', false) AS is_void,
  coalesce(lower(trim(is_return)) = 'yes', false) OR coalesce(quantity, 1) < 0 AS is_return,
  discount < 0 AND net = 0 AS is_comp, gross, discount, net, net = gross + discount AS money_ok
FROM (SELECT DISTINCT * FROM receipt_lines)
"""


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed bill lines from raw (or landed) line rows; one row per input row."""
    q = F.coalesce(F.col("quantity"), F.lit(1))
    out = lines.select(
        "*", F.trim("item_name").alias("item"), q.alias("quantity_1"),
        is_yes("is_void").alias("void_b"), (is_yes("is_return") | (q < 0)).alias("return_b"),
        ((F.col("discount") < 0) & (F.col("net") == 0)).alias("is_comp"),
        (F.col("net") == F.col("gross") + F.col("discount")).alias("money_ok"))
    out = out.drop("quantity", "is_void", "is_return").withColumnRenamed("quantity_1", "quantity") \
        .withColumnRenamed("void_b", "is_void").withColumnRenamed("return_b", "is_return")
    return conform(out, INGEST_RECEIPT_LINES_SCHEMA)


def ingest_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per bill line with void, return and comp flags and a money check."""
    return typed_lines(landed.lines(spark, root))


def land_receipt_lines(spark: SparkSession, root: str, out: str, quarantine: str) -> None:
    """Write the line table by location and month; lines whose money does not add up also go to quarantine."""
    lines = landed.lines(spark, root)
    typed = typed_lines(lines).join(lines.select("line_id", "created_at"), "line_id")
    typed = with_month(typed, "created_at").drop("created_at")
    write_partitioned(typed, out, "location_id", "month")
    write_partitioned(typed.filter(~F.col("money_ok")), quarantine, "location_id", "month")


# ---------------------------------------------------------------- tenders

INGEST_TENDERS_SCHEMA = (
    "payment_id bigint, receipt_id bigint, location_id bigint, paid_at timestamp_ntz, pay_date date, tender string, "
    "payment_type string, amount decimal(18,2), tip decimal(18,2), base decimal(18,2), is_refunded boolean, "
    "tip_owner string, register string"
)


INGEST_TENDERS_SQL = """
SELECT payment_id, receipt_id, location_id, paid_at, CAST(paid_at AS DATE) AS pay_date,
  array_to_string(list_transform(string_split(lower(trim(payment_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS tender,
  payment_type, amount, coalesce(tip, 0) AS tip, amount - coalesce(tip, 0) AS base,
  coalesce(upper(trim(payment_status)) = 'REFUNDED', false) AS is_refunded, trim(tip_owner) AS tip_owner,
  register_name AS register
FROM (SELECT DISTINCT * FROM tenders)
"""


def ingest_tenders(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per payment with tender name, tip and base amount."""
    t = landed.tenders(spark, root)
    out = t.select(
        "payment_id", "receipt_id", "location_id", "paid_at", "pay_date", "tender", "payment_type", "amount",
        F.col("tip0").alias("tip"), (F.col("amount") - F.col("tip0")).alias("base"),
        F.coalesce(F.upper(F.trim("payment_status")) == "REFUNDED", F.lit(False)).alias("is_refunded"),
        F.trim("tip_owner").alias("tip_owner"), F.col("register_name").alias("register"))
    return conform(out, INGEST_TENDERS_SCHEMA)


def land_tenders(spark: SparkSession, root: str, out: str) -> None:
    write_partitioned(with_month(ingest_tenders(spark, root), "paid_at"), out, "location_id", "month")


# ---------------------------------------------------------------- shifts

INGEST_SHIFTS_SCHEMA = (
    "shift_id bigint, location_id bigint, employee_name string, job_title string, staff_group string, "
    "shift_date date, clock_in timestamp_ntz, paid_hours double, overtime_hours double, rate decimal(18,2), "
    "labor_cost decimal(18,2), cash_tips decimal(18,2), pooled_tips decimal(18,2), is_open boolean"
)

INGEST_SHIFTS_SQL = """
SELECT shift_id, location_id, employee_name, job_title, upper(trim(staff_group)) AS staff_group, shift_date, clock_in,
  CASE WHEN regexp_matches(trim(hours_worked), '^[0-9]+:[0-9]+$')
    THEN CAST(split_part(trim(hours_worked), ':', 1) AS DOUBLE) + CAST(split_part(trim(hours_worked), ':', 2) AS DOUBLE) / 60
    WHEN regexp_matches(trim(hours_worked), '^[0-9]+$') THEN CAST(trim(hours_worked) AS DOUBLE) ELSE 0 END AS paid_hours,
  coalesce(overtime_hours, 0) AS overtime_hours, hourly_rate AS rate, coalesce(labor_cost, 0) AS labor_cost,
  coalesce(cash_tips, 0) AS cash_tips, coalesce(pooled_tips, 0) AS pooled_tips, clock_out IS NULL AS is_open
FROM (SELECT DISTINCT * FROM shifts)
"""


def ingest_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Typed shifts with paid hours parsed from 'H:MM' text and a normalised staff group."""
    s = landed.shifts(spark, root)
    zero = F.lit(0).cast("decimal(18,2)")
    out = s.select(
        "shift_id", "location_id", "employee_name", "job_title", F.col("group_n").alias("staff_group"),
        "shift_date", "clock_in", "paid_hours", F.col("ot_hours").alias("overtime_hours"),
        F.col("hourly_rate").alias("rate"), F.col("cost").alias("labor_cost"),
        F.coalesce("cash_tips", zero).alias("cash_tips"), F.coalesce("pooled_tips", zero).alias("pooled_tips"),
        F.col("clock_out").isNull().alias("is_open"))
    return conform(out, INGEST_SHIFTS_SCHEMA)


def unparsable_hours(spark: SparkSession, root: str) -> DataFrame:
    """Quality metric: hours texts per location that are null, empty or in no readable form."""
    s = landed.shifts(spark, root)
    return s.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.count(F.when(~landed.hours_parsed("hours_worked"), F.lit(1))).alias("unparsable_hours"))


def land_shifts(spark: SparkSession, root: str, out: str, metrics: str) -> None:
    write_partitioned(with_month(ingest_shifts(spark, root), "shift_date"), out, "location_id", "month")
    write_version(unparsable_hours(spark, root), metrics)


# ---------------------------------------------------------------- delivery

INGEST_DELIVERY_ORDERS_SCHEMA = (
    "order_id bigint, location_id bigint, platform string, order_date date, hour int, is_completed boolean, "
    "gross decimal(18,2), fees decimal(18,2), net_payout decimal(18,2), margin double, prep_minutes double, "
    "delivery_minutes double, rating double, customer_type string"
)

INGEST_DELIVERY_ORDERS_SQL = """
SELECT order_id, location_id, lower(trim(platform)) AS platform, CAST(ordered_at AS DATE) AS order_date,
  CAST(hour(ordered_at) AS INT) AS hour, coalesce(lower(trim(order_status)) = 'completed', false) AS is_completed,
  gross, abs(coalesce(commission, 0)) + abs(coalesce(marketing_fee, 0)) + abs(coalesce(service_fee, 0))
    + abs(coalesce(promo_restaurant, 0)) AS fees, net_payout,
  CAST(net_payout AS DOUBLE) / nullif(CAST(gross AS DOUBLE), 0) AS margin, prep_minutes, delivery_minutes, rating,
  customer_type
FROM (SELECT DISTINCT * FROM delivery_orders)
"""


def ingest_delivery_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed delivery orders with platform fee total, completion flag and margin (times keep nulls)."""
    d = landed.delivery(spark, root)
    out = d.select("*", F.col("platform_n").alias("platform_l"), F.col("completed").alias("is_completed"),
                   ratio("net_payout", "gross").alias("margin"))
    out = out.drop("platform").withColumnRenamed("platform_l", "platform")
    return conform(out, INGEST_DELIVERY_ORDERS_SCHEMA)


def land_delivery_orders(spark: SparkSession, root: str, out: str) -> None:
    write_partitioned(with_month(ingest_delivery_orders(spark, root), "order_date"), out, "location_id", "month")


# ---------------------------------------------------------------- guests

INGEST_GUESTS_SCHEMA = (
    "customer_id bigint, location_id bigint, full_name string, email string, groups array<string>, "
    "is_vip boolean, visits int, spend decimal(18,2), avg_spend double"
)


INGEST_GUESTS_SQL = """
SELECT customer_id, location_id, nullif(trim(concat_ws(' ', first_name, last_name)), '') AS full_name,
  lower(trim(email)) AS email,
  list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(groups, ''), ';'), lambda x: lower(trim(x))),
    lambda x: x <> ''))) AS groups,
  list_contains(list_transform(string_split(coalesce(groups, ''), ';'), lambda x: lower(trim(x))), 'vip') AS is_vip,
  total_visits AS visits, total_spend AS spend, CAST(total_spend AS DOUBLE) / nullif(total_visits, 0) AS avg_spend
FROM (SELECT DISTINCT * FROM guests)
"""


def ingest_guests(spark: SparkSession, root: str) -> DataFrame:
    """Guest directory with normalised e-mail, sorted distinct group tags and a VIP flag."""
    g = landed.guests(spark, root)
    out = g.select(
        "customer_id", "location_id", "full_name", F.col("email_n").alias("email"),
        F.col("group_tags").alias("groups"), "is_vip", F.col("total_visits").alias("visits"),
        F.col("total_spend").alias("spend"), ratio("total_spend", "total_visits").alias("avg_spend"))
    return conform(out, INGEST_GUESTS_SCHEMA)


def land_guests(spark: SparkSession, root: str, out: str) -> None:
    write_partitioned(ingest_guests(spark, root), out, "location_id")


# ---------------------------------------------------------------- row counts and schema check

LANDED_TABLES = ("receipts", "receipt_lines", "tenders", "shifts", "delivery_orders", "reservation_versions", "guests")

#: The name under which a landing keeps the row counts of its exports.
ROW_COUNTS = "row_counts"

TABLE_ROW_COUNTS_SCHEMA = "location_id bigint, table_name string, raw_rows bigint, distinct_rows bigint"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT r.location_id, '{t}' AS table_name, r.n AS raw_rows, d.n AS distinct_rows "
    f"FROM (SELECT location_id, count(*) AS n FROM {t} GROUP BY 1) r "
    f"JOIN (SELECT location_id, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) d USING (location_id)"
    for t in LANDED_TABLES)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per location and raw table, as stored and after removing exact copies.

    Over landed tables these are the counts of the exports that they were made from.
    """
    if counted := exports_of(root).landed.get(ROW_COUNTS):
        return spark.read.schema(TABLE_ROW_COUNTS_SCHEMA).parquet(counted)
    parts = []
    for t in LANDED_TABLES:
        raw = read_raw(spark, root, t)
        key = COPY_KEYS.get(t)
        ident = F.col(key) if key else F.struct(*[F.col(c) for c in raw.columns])
        parts.append(raw.groupBy("location_id").agg(
            F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(ident).alias("distinct_rows"))
            .withColumn("table_name", F.lit(t)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, TABLE_ROW_COUNTS_SCHEMA)


SCHEMA_CHECK_SCHEMA = "table_name string, column_name string, issue string, severity string, detail string"


def _declared_types(name: str) -> dict[str, str]:
    return {c: t for c, t in parse_spec(RAW_SCHEMAS[name])}


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Check each landed export against its required columns and declared types, and count nulls.

    Returns one summary row per table (rows scanned, required columns present)
    and one row per issue: a required column that is missing (error), a column
    whose stored type differs from the declared one (warning), a column that is
    not declared (info), or nulls in a required column (warning, with the
    count).  The file schemas come from Parquet footers; the null counts
    are one aggregate per table over all its rows.
    """
    rows = []
    null_parts = []
    summaries = []
    for t in LANDED_TABLES:
        declared = _declared_types(t)
        path = table_path(root, t)
        if not path_exists(spark, path):
            rows.append((t, None, "missing_table", "error", path))
            continue
        stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
        for c in REQUIRED_COLUMNS.get(t, ()):
            if c not in stored:
                rows.append((t, c, "missing_column", "error", "required column absent"))
        for c, typ in stored.items():
            if c not in declared:
                rows.append((t, c, "undeclared_column", "info", typ))
            elif declared[c].replace(" ", "") != typ.replace(" ", ""):
                rows.append((t, c, "type_mismatch", "warning", f"stored {typ}, declared {declared[c]}"))
        present = [c for c in REQUIRED_COLUMNS.get(t, ()) if c in stored]
        counts = read_raw(spark, root, t).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in present])
        summaries.append(counts.select(
            F.lit(t).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
            F.lit("checked").alias("issue"), F.lit("info").alias("severity"),
            F.format_string("%d rows, %d required columns present of %d", F.col("_rows"), F.lit(len(present)),
                            F.lit(len(REQUIRED_COLUMNS.get(t, ())))).alias("detail")))
        if present:
            stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in present])
            null_parts.append(counts.select(F.lit(t).alias("table_name"), F.inline(stack)))
    static = spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
    out = static
    for summary in summaries:
        out = out.unionByName(summary)
    for p in null_parts:
        out = out.unionByName(p.filter(F.col("n") > 0).select(
            "table_name", "column_name", F.lit("nulls_in_required").alias("issue"),
            F.lit("warning").alias("severity"), F.format_string("%d null values", F.col("n")).alias("detail")))
    return conform(out, SCHEMA_CHECK_SCHEMA)


# ---------------------------------------------------------------- guests summary

CUSTOMER_SUMMARY_SCHEMA = (
    "location_id bigint, guests bigint, with_visits bigint, repeat_rate double, mean_visits double, "
    "mean_spend double, vip_share double, emails bigint"
)

CUSTOMER_SUMMARY_SQL = """
WITH g AS (SELECT *, list_contains(list_transform(string_split(coalesce(groups, ''), ';'), lambda x: lower(trim(x))), 'vip') AS vip
  FROM (SELECT DISTINCT * FROM guests))
SELECT location_id, count(*) AS guests, count(total_visits) AS with_visits,
  (count(*) FILTER (WHERE total_visits > 1)) / nullif(count(total_visits), 0) AS repeat_rate,
  avg(total_visits) AS mean_visits, avg(total_spend) AS mean_spend, avg(CASE WHEN vip THEN 1.0 ELSE 0.0 END) AS vip_share,
  count(DISTINCT lower(trim(email))) AS emails
FROM g GROUP BY 1
"""


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Guest directory summary per home location: guests, repeat rate, spend, visits and VIP share."""
    g = landed.guests(spark, root)
    agg = g.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("guests"), F.count("total_visits").alias("with_visits"),
        F.count(F.when(F.col("total_visits") > 1, F.lit(1))).alias("repeaters"),
        F.avg("total_visits").alias("mean_visits"), F.avg(F.col("total_spend").cast("double")).alias("mean_spend"),
        F.avg(F.col("is_vip").cast("double")).alias("vip_share"), F.count_distinct("email_n").alias("emails"))
    return conform(agg.withColumn("repeat_rate", ratio("repeaters", "with_visits")), CUSTOMER_SUMMARY_SCHEMA)


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_GUESTS_RSD = 0.005

APPROX_DISTINCT_GUESTS_SCHEMA = "location_id bigint, month date, bills bigint, guests bigint"


def approx_distinct_guests(spark: SparkSession, root: str) -> DataFrame:
    """Bills and an approximate count of distinct identified guests per location and month."""
    b = landed.closed_bills(spark, root).filter(F.col("customer_id").isNotNull())
    agg = b.groupBy("location_id", F.trunc("business_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.approx_count_distinct("customer_id", DISTINCT_GUESTS_RSD).alias("guests"))
    return conform(agg, APPROX_DISTINCT_GUESTS_SCHEMA)

