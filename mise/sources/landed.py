"""Clean frames: exports with re-sent copies removed and labels normalised.

Tables that were landed before (:mod:`mise.sources.landing`) hold no copies and are read as they are.

Rows that share their table's id are exact copies, so one row per id is kept.
Filters on columns that copies share are applied *before* the de-duplication:
that keeps the shuffle small and lets the predicate reach the Parquet scan.

Copies are removed on the row id itself (``line_id``, ``payment_id``, ...),
which spreads rows evenly even when one bill, location or booking holds a large
share of them; joins on a hot key afterwards are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import (day_name, is_label, is_yes, iso_weekday, iso_week, iso_year, norm,
                                    title, zero_if_null)
from mise.sources.raw import exports_of, read_raw, without_copies

# ---------------------------------------------------------------- receipts


def with_bill_parts(r: DataFrame) -> DataFrame:
    """Calendar parts and normalised labels of a bill."""
    return r.select(
        "*",
        norm("status").alias("status_n"),
        F.to_date("opened_at").alias("business_date"),
        F.hour("opened_at").alias("hour"),
        iso_weekday("opened_at").alias("weekday"),
        norm("order_type").alias("order_type_n"),
        F.trim("server_name").alias("server"),
    )


def receipts(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    """One row per receipt_id, optionally only bills whose normalised status is ``status``."""
    r = read_raw(spark, root, "receipts")
    if status is not None:
        r = r.filter(norm("status") == F.lit(status))
    return with_bill_parts(without_copies(root, "receipts", r))


def closed_bills(spark: SparkSession, root: str) -> DataFrame:
    """Sales bills: distinct receipts with status 'closed'."""
    return receipts(spark, root, "closed")


def closed_bill_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of closed bills, possibly repeated (for semi joins, where copies do not matter)."""
    return read_raw(spark, root, "receipts").filter(norm("status") == "closed").select("receipt_id")


# ---------------------------------------------------------------- lines


def lines(spark: SparkSession, root: str, **derived: Column) -> DataFrame:
    """One row per line_id with flags, and any further columns; quantity read as 1 when null.

    What is derived from texts is so before copies go: where a report needs no text itself, rows of fixed width
    are left, whose copies Spark finds by hashing instead of sorting.
    """
    rows = read_raw(spark, root, "receipt_lines").withColumns({"void": is_yes("is_void"), **derived})
    return without_copies(root, "receipt_lines", rows).select(
        "*",
        F.coalesce(F.col("quantity"), F.lit(1)).alias("qty"),
        F.trim("server_name").alias("server"),
    )


def kept_lines(spark: SparkSession, root: str, **derived: Column) -> DataFrame:
    """Lines that are not voided."""
    return lines(spark, root, **derived).filter(~F.col("void"))


def sales_lines(spark: SparkSession, root: str, **derived: Column) -> DataFrame:
    """Non-void lines of closed bills."""
    return kept_lines(spark, root, **derived).join(closed_bill_ids(spark, root), "receipt_id", "left_semi")


def item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines added up per location, product, line category and item name.

    Reports on items start from these few rows: only they are joined to the catalogue, and a run of several
    reports can keep them where it could not keep all lines.  Until lines are added up, a digest of 128 bits
    stands for their category and name.
    """
    texts = {"line_category": F.trim("category"), "item": F.lower(F.trim("item_name"))}
    digest = {f"digest_{i}": F.xxhash64(F.lit(i), texts["line_category"].isNull(), *texts.values()) for i in range(2)}
    sold = sales_lines(spark, root, **digest).groupBy("location_id", "product_id", *digest).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("qty").alias("qty"),
        F.sum("net").alias("net"))
    names = read_raw(spark, root, "receipt_lines").select(
        *[value.alias(name) for name, value in {**texts, **digest}.items()]).distinct()
    return sold.join(names, [*digest]).drop(*digest)


def products(spark: SparkSession, root: str) -> DataFrame:
    """The menu catalogue, one row per product_id (the export holds each product once).

    The catalogue grows with locations x menu size, so joins to it are left to
    Spark's size-checked broadcast choice rather than forced.
    """
    return read_raw(spark, root, "menu_products")


# ---------------------------------------------------------------- tenders


def tenders(spark: SparkSession, root: str, paid_only: bool = False) -> DataFrame:
    t = read_raw(spark, root, "tenders")
    if paid_only:
        t = t.filter(F.upper(F.trim("payment_status")) == "PAID")
    return without_copies(root, "tenders", t).select(
        "*",
        title("payment_name").alias("tender"),
        zero_if_null("tip").alias("tip0"),
        F.to_date("paid_at").alias("pay_date"),
        iso_weekday("paid_at").alias("weekday"),
    )


# ---------------------------------------------------------------- shifts

# 'H:MM' -> H + MM/60; a bare 'H' -> H; anything else -> 0.
_HM = r"^(\d+):(\d+)$"
_H = r"^(\d+)$"


def hours_parsed(c) -> F.Column:
    """Whether the hours text is in a readable form."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(t.rlike(_HM) | t.rlike(_H), F.lit(False))


def paid_hours(c) -> F.Column:
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    hm = (F.regexp_extract(t, _HM, 1).cast("double")
          + F.regexp_extract(t, _HM, 2).cast("double") / F.lit(60.0))
    return (F.when(t.rlike(_HM), hm)
            .when(t.rlike(_H), F.regexp_extract(t, _H, 1).cast("double"))
            .otherwise(F.lit(0.0)))


def shifts(spark: SparkSession, root: str) -> DataFrame:
    s = without_copies(root, "shifts", read_raw(spark, root, "shifts"))
    return s.select(
        "*",
        paid_hours("hours_worked").alias("paid_hours"),
        F.upper(F.trim("staff_group")).alias("group_n"),
        F.coalesce("overtime_hours", F.lit(0.0)).alias("ot_hours"),
        F.coalesce("labor_cost", F.lit(0).cast("decimal(18,2)")).alias("cost"),
        F.trim("employee_name").alias("employee"),
        iso_weekday("shift_date").alias("weekday"),
    )


# ---------------------------------------------------------------- delivery


def platform_fees() -> F.Column:
    return (F.abs(zero_if_null("commission")) + F.abs(zero_if_null("marketing_fee"))
            + F.abs(zero_if_null("service_fee")) + F.abs(zero_if_null("promo_restaurant")))


def delivery(spark: SparkSession, root: str) -> DataFrame:
    d = without_copies(root, "delivery_orders", read_raw(spark, root, "delivery_orders"))
    return d.select(
        "*",
        norm("platform").alias("platform_n"),
        is_label("order_status", "completed").alias("completed"),
        platform_fees().cast("decimal(18,2)").alias("fees"),
        F.to_date("ordered_at").alias("order_date"),
        F.hour("ordered_at").alias("hour"),
        iso_weekday("ordered_at").alias("weekday"),
        norm("customer_type").alias("customer_type_n"),
    )


# ---------------------------------------------------------------- reservations

# Precedence of statuses when two versions of a booking share their update time.
STATUS_PRECEDENCE = ("completed", "no-show", "late cancel", "canceled", "booked")


def status_rank(c) -> F.Column:
    s = norm(c)
    expr = F.when(F.lit(False), F.lit(0))
    for i, name in enumerate(STATUS_PRECEDENCE):
        expr = expr.when(s == name, F.lit(i))
    return expr.otherwise(F.lit(len(STATUS_PRECEDENCE)))


def latest_version_of(cols: list[str]) -> F.Column:
    """Aggregate: the current one of a booking's versions, whatever the order in which they arrive.

    It has the greatest ``updated_at``; ties go to the status that ranks first in :data:`STATUS_PRECEDENCE`, then
    to the row with more non-null fields.
    """
    filled = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    order_key = F.struct(
        F.col("updated_at"),
        (-status_rank("status")).alias("srank"),
        filled.alias("filled"),
        F.xxhash64(*cols).alias("h"),
    )
    return F.max_by(F.struct(*[F.col(c) for c in cols]), order_key)


def current_versions(versions: DataFrame) -> DataFrame:
    """Collapse a reservation change feed to one current row per reservation_id.

    ``versions`` counts distinct rows per booking.  The result does not depend on the order or batching of the feed.
    """
    cols = versions.columns
    agg = versions.dropDuplicates().groupBy("reservation_id").agg(
        latest_version_of(cols).alias("cur"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        *[F.col(f"cur.{c}").alias(c) for c in cols if c != "reservation_id"],
        "reservation_id", "versions")


def reservations(spark: SparkSession, root: str) -> DataFrame:
    """Current booking states with normalised labels and calendar parts; a period holds the bookings for its days."""
    exports = exports_of(root)
    current = read_raw(spark, root, "reservation_versions")
    if "reservation_versions" not in exports.landed:
        current = current_versions(current)
        in_period = exports.in_period("reservation_versions")
        current = current if in_period is None else current.filter(in_period)
    return with_reservation_parts(current)


def with_reservation_parts(cur: DataFrame) -> DataFrame:
    return cur.select(
        "*",
        norm("status").alias("status_n"),
        norm("source").alias("source_n"),
        F.trim("service").alias("service_n"),
        iso_weekday("reserved_for").alias("weekday"),
        day_name("reserved_for").alias("day_name"),
        F.to_date("reserved_for").alias("res_date"),
    )


# ---------------------------------------------------------------- guests


def guests(spark: SparkSession, root: str) -> DataFrame:
    g = read_raw(spark, root, "guests")
    tags = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.split(F.coalesce("groups", F.lit("")), ";"), lambda x: F.lower(F.trim(x))),
        lambda x: x != "")))
    return g.select(
        "*",
        F.nullif(F.trim(F.concat_ws(" ", "first_name", "last_name")), F.lit("")).alias("full_name"),
        F.lower(F.trim("email")).alias("email_n"),
        tags.alias("group_tags"),
        F.array_contains(tags, "vip").alias("is_vip"),
    )


def locations(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension (the export holds each location once)."""
    return read_raw(spark, root, "locations")


__all__ = [
    "with_bill_parts", "receipts", "closed_bills", "closed_bill_ids", "lines", "kept_lines", "sales_lines",
    "item_sales", "products", "tenders", "shifts", "delivery", "current_versions", "reservations", "with_reservation_parts", "guests", "locations",
    "paid_hours", "hours_parsed", "platform_fees", "status_rank", "STATUS_PRECEDENCE",
    "iso_year", "iso_week",
]
