"""Exact order statistics that scale with distinct values, not rows.

``percentile`` in Spark keeps a value->count map per group.  Counting
``(group, value)`` pairs first lets that counting happen with partial
aggregation on every executor; the final percentile then only sees one row per
distinct value of each group.  Linear interpolation at position ``p * (n - 1)``
of the sorted values, the same rule as pandas' default quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    extra_aggs: list | None = None) -> DataFrame:
    """Per group of ``keys``: n, mean of ``value`` and each named exact quantile.

    Rows with a null value are ignored.  ``extra_aggs`` are aggregates over the
    histogram rows (columns ``_v`` and ``_n``).
    """
    hist = (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, F.col(value).cast("double").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n")))
    aggs = [F.sum("_n").alias("n"),
            (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean")]
    aggs += [F.percentile(F.col("_v"), F.lit(p), F.col("_n")).alias(name) for name, p in probs.items()]
    aggs += extra_aggs or []
    return hist.groupBy(*keys).agg(*aggs)


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, {name: 0.5}).select(*keys, name)
