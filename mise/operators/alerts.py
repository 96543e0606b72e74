"""The alert list: what a manager should look into first, from rules on locations, servers and late hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if, ratio, severity_level, sum_if
from mise.operators.integrity import COMP_SHARE, KEPT_LINES_SQL, VOID_ANALYSIS_SQL, VOID_RATE_MAX, void_analysis
from mise.sources import landed

#: Comped sales may take this share of all sales before discounts.
COMP_RATE_MAX = 0.03
#: A single server may void twice as much as a location.
SERVER_VOID_RATE_MAX = 2 * VOID_RATE_MAX
#: Comps from this hour on are late; a few happen.
LATE_HOUR = 22
LATE_COMPS_MAX = 3

ALERT_LIST_SCHEMA = (
    "location_id bigint, rank int, severity string, rule string, level string, subject string, events bigint, "
    "lost_value decimal(28,2), metric_value double, threshold double, message string"
)

#: The list without its messages.
ALERT_LIST_SQL = f"""
WITH v AS ({VOID_ANALYSIS_SQL}),
l AS (SELECT *, gross > 0 AND abs(discount) / gross >= 0.90 AS comp, hour(created_at) >= 22 AS late FROM {KEPT_LINES_SQL} x),
c AS (SELECT location_id, count(*) FILTER (WHERE comp) AS comps, coalesce(sum(gross) FILTER (WHERE comp), 0) AS comped, sum(gross) AS gross,
  count(*) FILTER (WHERE comp AND late) AS late_comps, coalesce(sum(gross) FILTER (WHERE comp AND late), 0) AS late_comped FROM l GROUP BY 1),
a AS (SELECT location_id, level AS severity, 'void_rate' AS rule, 'location' AS level, NULL AS subject, voids AS events, lost_value,
    void_rate AS metric_value, 0.02 AS threshold FROM v WHERE dimension = 'all' AND level <> 'Normal'
  UNION ALL SELECT location_id, 'Alert', 'void_rate', 'server', value, voids, lost_value, void_rate, 0.04
    FROM v WHERE dimension = 'server' AND void_rate > 0.04
  UNION ALL SELECT location_id, CASE WHEN comped / gross > 0.045 THEN 'Alert' ELSE 'Watch' END, 'comp_rate', 'location', NULL, comps, comped,
    comped / gross, 0.03 FROM c WHERE gross <> 0 AND comped / gross > 0.03
  UNION ALL SELECT location_id, 'Watch', 'late_comps', 'hour', '22:00 and later', late_comps, late_comped, late_comps, 3 FROM c WHERE late_comps > 3)
SELECT *, CAST(row_number() OVER (PARTITION BY location_id ORDER BY severity, lost_value DESC, rule, level, subject) AS INT) AS rank FROM a
"""


def alert_list(spark: SparkSession, root: str) -> DataFrame:
    """Each location's alerts, the severest and then the dearest first; a location without any has no row."""
    nothing = F.lit(None).cast("string")
    voids = void_analysis(spark, root).filter("dimension in ('all', 'server')")
    of_server = F.col("dimension") == "server"
    too_many = F.when(of_server, F.when(F.col("void_rate") > SERVER_VOID_RATE_MAX, "Alert").otherwise("Normal")).otherwise(F.col("level"))
    voids = voids.select(
        "location_id", too_many.alias("severity"), F.lit("void_rate").alias("rule"),
        F.when(of_server, "server").otherwise("location").alias("level"), F.col("value").alias("subject"), F.col("voids").alias("events"),
        "lost_value", F.col("void_rate").alias("metric_value"), F.when(of_server, SERVER_VOID_RATE_MAX).otherwise(VOID_RATE_MAX).alias("threshold"))

    comp = F.coalesce((F.col("gross") > 0) & (F.try_divide(F.abs("discount"), F.col("gross")) >= COMP_SHARE), F.lit(False))
    late = F.col("comp") & (F.hour("created_at") >= LATE_HOUR)
    comps = landed.kept_lines(spark, root).select("location_id", "gross", "created_at", comp.alias("comp")).groupBy("location_id").agg(
        F.sum("gross").alias("gross"), count_if("comp").alias("comps"), sum_if("comp", "gross").alias("comped"),
        count_if(late).alias("late_comps"), sum_if(late, "gross").alias("late_comped"))
    alert = lambda severity, rule, level, subject, events, value, metric, threshold: F.struct(
        severity.alias("severity"), F.lit(rule).alias("rule"), F.lit(level).alias("level"), subject.alias("subject"), F.col(events).alias("events"),
        F.coalesce(value, F.lit(0)).cast("decimal(28,2)").alias("lost_value"), metric.cast("double").alias("metric_value"),
        F.lit(float(threshold)).alias("threshold"))
    comp_rate = ratio("comped", "gross")
    comps = comps.select("location_id", F.inline(F.array(
        alert(severity_level(comp_rate, COMP_RATE_MAX), "comp_rate", "location", nothing, "comps", F.col("comped"), comp_rate, COMP_RATE_MAX),
        alert(F.when(F.col("late_comps") > LATE_COMPS_MAX, "Watch"), "late_comps", "hour", F.lit(f"{LATE_HOUR}:00 and later"), "late_comps",
              F.col("late_comped"), F.col("late_comps"), LATE_COMPS_MAX))))

    # "Alert" sorts before "Watch".
    first = Window.partitionBy("location_id").orderBy("severity", F.col("lost_value").desc(), "rule", "level", F.col("subject").asc_nulls_last())
    found = voids.unionByName(comps).filter("severity in ('Alert', 'Watch')").withColumn("rank", F.row_number().over(first))
    lost = F.col("lost_value").cast("double")
    share_text = lambda text, *more: F.format_string(text, *more, F.col("metric_value") * 100, F.col("threshold") * 100, "events", lost)
    message = (F.when(F.col("rule") == "late_comps", F.format_string(
                   f"%d items worth %.2f were given away after {LATE_HOUR}:00; check who approved them.", "events", lost))
               .when(F.col("rule") == "comp_rate", share_text("%.1f%% of sales were given away, against a limit of %.1f%%: %d items worth %.2f."))
               .when(F.col("level") == "server", share_text("%s voids %.1f%% of bills, against a limit of %.1f%%: %d bills worth %.2f.", "subject"))
               .otherwise(share_text("%.1f%% of bills are voided, against a limit of %.1f%%: %d bills worth %.2f.")))
    return conform(found.withColumn("message", message), ALERT_LIST_SCHEMA)
