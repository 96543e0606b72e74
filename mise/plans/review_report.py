"""The whole review run per location: unify, clean, de-duplicate, score, batch, parse, merge, export.

Outputs go under one folder, each table written as a new version per run (readers
take the latest complete version), so a rerun neither duplicates nor deletes
output.  Files hold many locations, each one's rows together:

* ``unified``, ``cleaned``, ``deduplicated`` - the review tables;
* ``mentions`` - merged mentions;
* ``failed_scrapes`` (per platform), ``removed`` (empty, short and duplicate reviews per restaurant) and
  ``quarantine`` (annotator answers holding no JSON object, with run and batch);
* ``report`` - one JSON document (a line) per location (statistics, trend, themes);
* ``summary`` - the same for a reader in a hurry: the restaurant's own figures and the first entries of each list;
* ``csv/<name>`` - flat exports with list columns joined by ``'; '``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if
from mise.operators import dedup, mentions, reviews
from mise.session import ensure_checkpoint_dir, shared_dir
from mise.sources.outputs import write_version
from mise.sources.raw import read_raw

REVIEW_REPORT_RUN_SCHEMA = (
    "location_id bigint, scrapes bigint, failed_scrapes bigint, reviews bigint, empty bigint, short bigint, "
    "duplicates bigint, kept bigint, estimated bigint, responses bigint, failed_responses bigint, mentions bigint"
)


def _write(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    options = {"csv": {"header": "true"}, "json": {"ignoreNullFields": "false"}}.get(fmt, {})
    return write_version(df.sortWithinPartitions("location_id"), path, fmt, options=options)


def run_statistics(scrapes: DataFrame, cleaned: DataFrame, flags: DataFrame, trend: DataFrame, parsed: DataFrame,
                   merged: DataFrame) -> DataFrame:
    """Counts of every stage per location; zero where a stage has no rows."""
    of_scrapes = scrapes.groupBy("location_id").agg(F.count(F.lit(1)).alias("scrapes"), count_if(~F.col("success")).alias("failed_scrapes"))
    of_reviews = cleaned.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("reviews"), count_if(F.col("status") == "empty").alias("empty"),
        count_if(F.col("status") == "short").alias("short"))
    dups = flags.groupBy("location_id").agg(count_if("duplicate").alias("duplicates"))
    est = trend.groupBy("location_id").agg(F.sum("estimated").alias("estimated"))
    resp = parsed.groupBy("location_id").agg(F.count(F.lit(1)).alias("responses"),
                                             count_if(~F.col("parsed")).alias("failed_responses"))
    ment = merged.groupBy("location_id").agg(F.count(F.lit(1)).alias("mentions"))
    out = of_scrapes.select("location_id").union(resp.select("location_id")).distinct()
    for part in (of_scrapes, of_reviews, dups, est, resp, ment):
        out = out.join(part, "location_id", "left")
    counts = ["scrapes", "failed_scrapes", "reviews", "empty", "short", "duplicates", "estimated", "responses",
              "failed_responses", "mentions"]
    out = out.select("location_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    out = out.withColumn("kept", F.col("reviews") - F.col("empty") - F.col("short") - F.col("duplicates"))
    return conform(out, REVIEW_REPORT_RUN_SCHEMA)


def location_documents(stats: DataFrame, trend: DataFrame, merged: DataFrame, categories: DataFrame) -> DataFrame:
    """One review report document per location."""
    def nested(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.groupBy("location_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))

    doc = stats.select("location_id", F.struct(*[x for x in stats.columns if x != "location_id"]).alias("stats"))
    for part in (nested(trend, "restaurants", *[c for c in trend.columns if c != "location_id"]),
                 nested(mentions.top_mentions_of(merged), "top_mentions", "kind", "rank", "name_key", "mentions", "sentiment"),
                 nested(mentions.strengths_concerns_of(merged), "themes", "list", "rank", "kind", "name_key", "mentions", "sentiment"),
                 nested(categories, "categories", "category", "mentions", "sentiment", "band")):
        doc = doc.join(part, "location_id", "left")
    return doc


#: How many dishes and aspects the opening of the summary names, and how many of each kind its charts show.
OPENING_ENTRIES = 10
CHART_ENTRIES = {"food_items": 20, "drinks": 15, "aspects": 20}


def summary_documents(documents: DataFrame, comparison: DataFrame) -> DataFrame:
    """A flat, short form of :func:`location_documents`, with each restaurant's place among its competitors."""
    def first(kind: str, n: int) -> Column:
        of_kind = F.filter("top_mentions", lambda m: (m["kind"] == kind) & (m["rank"] <= n))
        return F.transform(of_kind, lambda m: F.struct(m["name_key"].alias("name"), m["mentions"].alias("mentions"), m["sentiment"].alias("sentiment")))

    figures = ["restaurant_name", "reviews", "mean_rating", "mean_sentiment", "positive_share", "rank"]
    own = comparison.filter(~F.col("is_competitor")).groupBy("location_id").agg(
        F.max_by(F.struct(*figures), F.struct("reviews", "restaurant_name")).alias("own")).select("location_id", "own.*")
    others = comparison.filter("is_competitor").groupBy("location_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "restaurant_name", "reviews", "mean_rating", "mean_sentiment"))).alias("competitors"))
    return documents.join(own, "location_id", "left").join(others, "location_id", "left").select(
        "location_id", *figures, first("food_items", OPENING_ENTRIES).alias("top_dishes"), first("aspects", OPENING_ENTRIES).alias("top_aspects"),
        F.filter("themes", lambda t: t["list"] == "strength")["name_key"].alias("strengths"),
        F.filter("themes", lambda t: t["list"] == "concern")["name_key"].alias("concerns"), "categories", "competitors",
        F.struct(*[first(kind, n).alias(kind) for kind, n in CHART_ENTRIES.items()]).alias("charts"))


def run_review_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run every review stage, write the tables, documents and CSV exports under ``out``; return statistics.

    Each stage runs once: what later ones need is read back from its table or checkpoint.
    """
    def table(name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        return spark.read.schema(df.schema).format(fmt).load(_write(df, os.path.join(out, name), fmt))

    ensure_checkpoint_dir(spark)
    scrapes, answers = read_raw(spark, root, "review_scrapes"), read_raw(spark, root, "annotator_responses")
    unified = table("unified", reviews.unify_reviews_of(scrapes))
    cleaned = table("cleaned", reviews.clean_reviews_of(unified))
    flags = dedup.dedup_flags(spark, dedup.kept_reviews_of(cleaned)).checkpoint()
    _write(cleaned.filter("status = 'kept'").join(flags.filter("not duplicate").select("scrape_id", "pos"), ["scrape_id", "pos"], "left_semi"),
           os.path.join(out, "deduplicated"))
    _write(dedup.removal_counts(cleaned, flags), os.path.join(out, "removed"))
    write_version(reviews.failed_scrapes_by_platform(spark, root), os.path.join(out, "failed_scrapes"))
    trend = reviews.trend_stats_of(reviews.with_sentiment(unified)).checkpoint()
    _write(trend, os.path.join(out, "csv", "trend"), "csv")

    parsed = mentions.with_parsed(answers)
    _write(mentions.unparsable_responses(spark, root), os.path.join(out, "quarantine"))
    found = mentions.mentions_of(parsed).drop("e").checkpoint()
    merged = table("mentions", conform(mentions.merge_mentions_of(found), mentions.MERGE_MENTIONS_SCHEMA))
    categories = mentions.category_summary_of(found).checkpoint()
    names = found.filter(F.col("category").isNotNull()).groupBy("location_id", F.lower(F.trim("category")).alias("category")).agg(
        F.array_join(F.array_sort(F.collect_set(F.lower("name"))), "; ").alias("names_list"))
    _write(categories.join(names, ["location_id", "category"], "left"), os.path.join(out, "csv", "categories"), "csv")

    positions = mentions.mention_review_index_of(found).groupBy("run_id", "kind", "name_key").agg(
        F.array_sort(F.collect_set("global_index")).alias("positions"))
    runs = answers.select("run_id", "location_id").distinct()
    # Every annotation run numbers its reviews anew, so an item has a row, and a list of positions, for each run.
    items = merged.join(positions.join(runs, "run_id"), ["location_id", "kind", "name_key"], "left").select(
        "location_id", "kind", "name", "mentions", "sentiment", "category", "run_id",
        F.array_join(F.transform(F.coalesce("positions", F.array().cast("array<int>")), lambda x: x.cast("string")),
                     "; ").alias("review_positions")).checkpoint()
    for kind in ("food_items", "drinks", "aspects"):
        _write(items.filter(F.col("kind") == kind).drop("kind"), os.path.join(out, "csv", kind), "csv")

    stats = run_statistics(scrapes, cleaned, flags, trend, parsed, merged).checkpoint()
    documents = table("report", location_documents(stats, trend, merged, categories), "json")
    _write(summary_documents(documents, reviews.competitor_comparison_of(trend, scrapes)), os.path.join(out, "summary"), "json")
    return stats


def review_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole review run into a fresh folder under the checkpoint directory; returns its statistics."""
    return run_review_reports(spark, root, shared_dir(spark, "review-reports"))
