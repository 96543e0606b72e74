"""Short summaries of what guests say about the most-mentioned dishes, drinks and aspects."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform
from mise.functions.terms import TermSearch
from mise.operators.mentions import top_mentions
from mise.operators.reviews import sentiment_band, unify_reviews, whole_clean_text, with_sentiment
from mise.session import ship_package

MENTION_SUMMARIES_SCHEMA = (
    "location_id bigint, kind string, rank int, name_key string, mentions bigint, sentiment double, quotes bigint, "
    "quote string, summary string"
)


SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


@lru_cache(maxsize=64)
def _search(names: tuple[str, ...]) -> TermSearch:
    return TermSearch((name, name) for name in names)


def _sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(location_id, name_key, sentence) of the sentences that hold a name of their location."""
    for batch in batches:
        found = []
        for location, text, names in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            search = _search(tuple(names))
            found += [(location, name, sentence) for sentence in SENTENCE_END.split(text) for name in search.find(sentence)]
        columns = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)],
                                         ["location_id", "name_key", "sentence"])


def summaries_of(mentions: DataFrame, reviews: DataFrame) -> DataFrame:
    """``mentions`` with a typical sentence from the location's ``reviews`` (clean_text) and a summary.

    Of all sentences that hold the name, the one whose tone is nearest to the mention's sentiment is quoted, then the
    shortest.  A name that no review holds is summarised without a quote.
    """
    ship_package(mentions.sparkSession)
    names = mentions.groupBy("location_id").agg(F.array_sort(F.collect_set("name_key")).alias("names"))
    sentences = reviews.join(names, "location_id").select("location_id", "clean_text", "names").mapInArrow(
        _sentences, "location_id long, name_key string, sentence string")
    tones = mentions.groupBy("location_id", "name_key").agg(F.avg("sentiment").alias("sentiment"))
    distance = F.abs(F.coalesce("score", F.lit(0.0)) - F.coalesce("sentiment", F.lit(0.0)))
    quotes = with_sentiment(sentences, "sentence").join(tones, ["location_id", "name_key"]).groupBy("location_id", "name_key").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min_by("sentence", F.struct(distance, F.length("sentence"), "sentence")).alias("quote"))
    # A name can be among the top of two kinds; both get the same quote.
    found = mentions.join(quotes.withColumn("quote", F.trim("quote")), ["location_id", "name_key"], "left").fillna(0, ["quotes"])
    tone = F.coalesce(sentiment_band("sentiment"), F.lit("unrated"))
    said = F.when(F.col("quote").isNotNull(), F.concat(F.lit(' A guest writes: "'), "quote", F.lit('"')))
    return found.withColumn("summary", F.concat(
        F.format_string("%s: %d mentions, %s overall.", F.initcap("name_key"), F.col("mentions"), tone),
        F.coalesce(said, F.lit(""))))


def mention_summaries(spark: SparkSession, root: str) -> DataFrame:
    """A summary for each of a location's top mentions, attached by name."""
    own = unify_reviews(spark, root).filter(~F.coalesce("is_competitor", F.lit(False)))
    texts = own.select("location_id", whole_clean_text("text").alias("clean_text"))
    return conform(summaries_of(top_mentions(spark, root), texts), MENTION_SUMMARIES_SCHEMA)
