"""Validation of written report documents (latest version of each) against the output contract.

Field presence and type class come from the documents' schema (metadata on
the driver); null counts and duplicate documents per location come from one
aggregate per document, computed by Spark over all written documents.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.functions.columns import conform
from mise.sources.outputs import read_latest

# Output contract: document -> (field path, type class, nullable).
OUTPUT_CONTRACT: dict[str, tuple[tuple[str, str, bool], ...]] = {
    "metadata": (("location_id", "number", False), ("document", "string", False), ("location", "object", True),
                 ("period", "object", True), ("row_counts", "array", True)),
    "summary": (("location_id", "number", False), ("metrics", "object", False),
                ("metrics.total_net_revenue", "number", True), ("metrics.total_transactions", "number", True),
                ("metrics.avg_check", "number", True), ("metrics.labor_pct", "number", True),
                ("metrics.splh", "number", True), ("metrics.delivery_net_margin", "number", True),
                ("metrics.noshow_rate", "number", True), ("metrics.menu_stars_count", "number", False),
                ("metrics.menu_dogs_count", "number", False)),
    "sales": (("location_id", "number", False), ("daily", "array", True), ("weekdays", "array", True),
              ("dayparts", "array", True), ("order_types", "array", True), ("categories", "array", True),
              ("items", "array", True), ("heatmap", "array", True), ("weeks", "array", True)),
    "menu": (("location_id", "number", False), ("items", "array", True), ("classes", "array", True),
             ("food_cost", "array", True), ("pricing_gaps", "array", True)),
    "labor": (("location_id", "number", False), ("kpis", "object", True), ("daily", "array", True),
              ("groups", "array", True), ("roles", "array", True), ("overtime", "array", True)),
    "payments": (("location_id", "number", False), ("tenders", "array", True), ("tips", "array", True),
                 ("gift_cards", "object", True), ("cash", "object", True)),
    "flags": (("location_id", "number", False), ("flags", "array", False), ("voids", "array", True),
              ("refunds", "array", True), ("discounts", "object", True)),
    "delivery": (("location_id", "number", False), ("kpis", "object", True), ("platforms", "array", True),
                 ("daily", "array", True)),
    "reservations": (("location_id", "number", False), ("kpis", "object", True), ("sources", "array", True),
                     ("turn_times", "array", True), ("revpash", "array", True)),
    "customers": (("location_id", "number", False), ("guests", "object", True)),
}

VALIDATION_SCHEMA = "document string, field string, status string, message string"


def type_class(dt: T.DataType) -> str:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                       T.DecimalType)):
        return "number"
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, T.StructType):
        return "object"
    if isinstance(dt, T.ArrayType):
        return "array"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return dt.simpleString()


def field_type(schema: T.StructType, path: str) -> T.DataType | None:
    dt: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dt, T.StructType) or part not in dt.fieldNames():
            return None
        dt = dt[part].dataType
    return dt


def validate_documents(spark: SparkSession, out: str) -> DataFrame:
    """One row per contract check of the documents under ``out``: pass, fail or warn, with a message."""
    static = []
    dynamic = []
    frames = _schemas(spark, out)
    for doc, fields in OUTPUT_CONTRACT.items():
        df = frames[doc]
        if df is None:
            static.append((doc, None, "fail", f"document folder missing: {os.path.join(out, doc)}"))
            continue
        present = []
        for name, cls, nullable in fields:
            dt = field_type(df.schema, name)
            if dt is None:
                static.append((doc, name, "fail" if not nullable else "warn", "field missing"))
                continue
            present.append((name, cls, nullable))
        checks = []
        for name, cls, nullable in present:
            dt = field_type(df.schema, name)
            nulls = F.count(F.when(F.col(name).isNull(), 1))
            checks.append(F.struct(F.lit(name).alias("field"), F.lit(cls).alias("cls"),
                                   F.lit(type_class(dt)).alias("found"), F.lit(nullable).alias("nullable"),
                                   nulls.alias("nulls")))
        has_loc = "location_id" in df.columns
        locations = F.count_distinct("location_id") if has_loc else F.lit(0).cast("bigint")
        agg = df.agg(F.array(*checks).alias("c"), F.count(F.lit(1)).alias("docs"), locations.alias("locations"))
        rows = agg.select("docs", "locations", F.inline("c"))
        status = (F.when((F.col("found") != F.col("cls")) & (F.col("nulls") < F.col("docs")), "fail")
                  .when(~F.col("nullable") & (F.col("nulls") > 0), "fail").otherwise("pass"))
        message = (F.when((F.col("found") != F.col("cls")) & (F.col("nulls") < F.col("docs")),
                          F.format_string("expected %s, found %s", F.col("cls"), F.col("found")))
                   .when(~F.col("nullable") & (F.col("nulls") > 0), F.format_string("%d null values", F.col("nulls")))
                   .otherwise(F.format_string("%s over %d documents", F.col("cls"), F.col("docs"))))
        dynamic.append(rows.select(F.lit(doc).alias("document"), "field", status.alias("status"),
                                   message.alias("message")))
        dynamic.append(agg.select(
            F.lit(doc).alias("document"), F.lit("one_per_location").alias("field"),
            F.when(F.col("docs") == F.col("locations"), "pass").otherwise("fail").alias("status"),
            F.format_string("%d documents for %d locations", F.col("docs"), F.col("locations")).alias("message")))
    result = spark.createDataFrame(static, VALIDATION_SCHEMA)
    for d in dynamic:
        result = result.unionByName(d)
    return conform(result, VALIDATION_SCHEMA)


def _schemas(spark: SparkSession, out: str) -> dict[str, DataFrame | None]:
    """Read the documents' JSON (schema inference is one job per document; they run concurrently)."""

    def read(doc):
        try:
            return doc, read_latest(spark, os.path.join(out, doc), "json")
        except (AnalysisException, FileNotFoundError):
            return doc, None

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(pool.map(read, OUTPUT_CONTRACT))


def report_document_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write the report documents of every location and check them against the output contract."""
    from mise.plans.location_report import run_location_reports
    from mise.session import shared_dir

    return run_location_reports(spark, root, shared_dir(spark, "location-reports"))
