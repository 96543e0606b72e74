"""Annotation of reviews by a function that the caller supplies, such as a call of a text model.

De-duplicated reviews are cut into batches of 30 per restaurant, and the annotator gets one batch at a time
with the menu of its location.  It answers with text that holds a JSON object of food_items, drinks and
aspects; the answers are read by the same parser as recorded ones.  A batch whose answer can't be read, or
whose call fails, is asked again in the next round; what is still open after the last one is listed.

Every round is written before the next one starts, so that a lost executor repeats the calls of its running
task only.

:func:`lexicon_annotator` needs no model: it looks for menu names and for the words of the review categories
and takes the tone of the sentences that hold them.
"""

from __future__ import annotations

import json
import os
import re
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform
from mise.functions.terms import TermSearch
from mise.operators.dedup import BATCH_SIZE, deduplicated_reviews, number_in_order
from mise.operators.mentions import mentions_of, weighted_sentiment, with_parsed
from mise.operators.reviews import NEGATIVE_WORDS, POSITIVE_WORDS, sentiment_band, whole_clean_text
from mise.session import shared_dir, ship_package
from mise.sources import landed
from mise.sources.outputs import write_version

#: Review categories, each with the words that speak of it.  Dishes and drinks of the menu count for the first two.
CATEGORY_TERMS = {
    "food quality": ("food", "taste", "flavour", "flavor", "flavors", "ingredients"),
    "drink quality": ("drinks", "cocktails", "wine list", "beer list"),
    "service speed": ("slow service", "quick service", "fast service", "service was slow", "service was quick", "service was fast",
                      "service slow", "prompt", "promptly"),
    "staff friendliness": ("service", "staff", "server", "servers", "waiter", "waitress", "host", "hostess", "bartender"),
    "ambiance": ("ambiance", "ambience", "atmosphere", "decor", "music", "lighting", "patio", "vibe"),
    "noise level": ("noise", "noisy", "loud", "quiet"),
    "value / pricing": ("price", "prices", "pricing", "value", "overpriced", "expensive", "bill"),
    "wait times": ("wait", "waited", "waiting", "queue", "lineup"),
    "cleanliness": ("clean", "cleanliness", "dirty", "spotless", "washroom", "washrooms", "restroom"),
    "parking": ("parking", "valet", "parked"),
    "accessibility": ("accessible", "accessibility", "wheelchair", "stroller", "stairs", "ramp", "elevator"),
    "presentation / plating": ("presentation", "plating", "plated", "presented"),
    "portion size": ("portion", "portions", "portion size", "serving size", "servings"),
    "menu variety": ("menu", "variety", "selection", "choices", "options"),
}
KIND_CATEGORY = {"food_items": "food quality", "drinks": "drink quality"}

ATTEMPTS = 3


class ReviewBatch(NamedTuple):
    restaurant_name: str
    reviews: list[str]
    #: (name, "food_items" or "drinks") of what the location sells.
    menu: tuple[tuple[str, str], ...]


#: Takes a batch and returns a text that holds the JSON answer; runs on the executors, so it must be picklable.
Annotator = Callable[[ReviewBatch], str]

# ---------------------------------------------------------------- the annotator that needs no model


def tone(sentence: str) -> float:
    """Good words less bad ones, by their number; 0 without any."""
    text = sentence.lower()
    good, bad = (sum(word in text for word in words) for words in (POSITIVE_WORDS, NEGATIVE_WORDS))
    return (good - bad) / (good + bad) if good + bad else 0.0


@lru_cache(maxsize=64)
def _search(menu: tuple[tuple[str, str], ...]) -> TermSearch:
    aspects = [(term, ("aspects", term, category)) for category, terms in CATEGORY_TERMS.items() for term in terms]
    return TermSearch([*aspects, *[(name, (kind, name, KIND_CATEGORY[kind])) for name, kind in menu]])


def lexicon_annotator(batch: ReviewBatch) -> str:
    """Menu names and category words with the mean tone of their sentences, and the sentence nearest to it."""
    found: dict[tuple[str, str, str], list[tuple[int, float, str]]] = {}
    search = _search(batch.menu)
    for i, review in enumerate(batch.reviews):
        for sentence in filter(None, re.split(r"[.!?]+", review)):
            if terms := search.find(sentence):
                place = (i, tone(sentence), sentence.strip())
                for term in terms:
                    found.setdefault(term, []).append(place)
    answer: dict[str, list[dict]] = {"food_items": [], "drinks": [], "aspects": []}
    for (kind, name, category), places in sorted(found.items()):
        mean = sum(score for _, score, _ in places) / len(places)
        reviews = sorted({i for i, _, _ in places})
        quote = min(places, key=lambda place: (abs(place[1] - mean), len(place[2]), place[2]))[2]
        answer[kind].append({"name": name, "mention_count": len(reviews), "sentiment": mean, "category": category,
                             "description": quote, "related_reviews": reviews})
    return json.dumps(answer)


# ---------------------------------------------------------------- batches and rounds

BATCH = ["run_id", "batch_index"]
ANSWER_SCHEMA = (
    "response_id bigint, run_id bigint, location_id bigint, restaurant_name string, batch_index int, start_index int, "
    "batch_size int, attempt int, responded_at timestamp_ntz, raw_response string, error string"
)


def menus(products: DataFrame) -> DataFrame:
    """(location_id, menu): the names that each location sells, as food or drink by their sales category."""
    kind = F.when(F.lower(F.trim("sales_category")) == "food", "food_items").otherwise("drinks")
    names = products.groupBy("location_id", F.lower(F.trim("name")).alias("name")).agg(F.min(kind).alias("kind"))
    return names.groupBy("location_id").agg(F.array_sort(F.collect_list(F.struct("name", "kind"))).alias("menu"))


#: Batches of a restaurant that stay together; the annotator can then use what it prepared for their menu again.
NEIGHBOURS = 32


def annotation_batches(reviews: DataFrame, menu: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One row per batch of at most ``size`` reviews (clean_text) of a restaurant, in the order of their scrapes.

    A restaurant's batches form a run; competitors are runs of their own and share the menu of their location.
    They are dealt out after the menus are joined, so that no task has all batches of a busy location.
    """
    order = F.col("rn") - 1
    numbered = number_in_order(reviews).select(
        "location_id", "restaurant_name", F.floor(order / size).cast("int").alias("b"), F.struct(order.alias("n"), "clean_text").alias("review"))
    batches = numbered.groupBy("location_id", "restaurant_name", "b").agg(F.array_sort(F.collect_list("review"))["clean_text"].alias("reviews"))
    return batches.join(menu, "location_id", "left").select(
        F.xxhash64("location_id", "restaurant_name").alias("run_id"), "location_id", "restaurant_name", (F.col("b") + 1).alias("batch_index"),
        (F.col("b") * size).alias("start_index"), F.size("reviews").alias("batch_size"), "reviews", "menu") \
        .repartition("run_id", F.floor(F.col("batch_index") / NEIGHBOURS)).sortWithinPartitions("location_id")


def _asked(annotator: Annotator, attempt: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                menu = tuple((item["name"], item["kind"]) for item in row["menu"] or ())
                answer = error = None
                try:
                    answer = annotator(ReviewBatch(row["restaurant_name"], row["reviews"], menu))
                except Exception as e:  # whatever a caller's function raises, the batch is asked again
                    error = f"{type(e).__name__}: {e}"
                row |= {"attempt": attempt, "raw_response": answer, "error": error,
                        "responded_at": datetime.now(timezone.utc).replace(tzinfo=None)}
                yield pa.RecordBatch.from_pylist([row], ASKED_FIELDS)

    return ask


ASKED_FIELDS = pa.schema([
    ("run_id", pa.int64()), ("location_id", pa.int64()), ("restaurant_name", pa.string()), ("batch_index", pa.int32()),
    ("start_index", pa.int32()), ("batch_size", pa.int32()), ("attempt", pa.int32()), ("responded_at", pa.timestamp("us")),
    ("raw_response", pa.string()), ("error", pa.string())])
ASKED_SCHEMA = ANSWER_SCHEMA.split(", ", 1)[1]


def annotate(batches: DataFrame, annotator: Annotator, out: str, attempts: int = ATTEMPTS, pause: float = 0.0,
             calls: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Ask ``annotator`` about every batch; return all answers and the batches that have none that can be read.

    Answers have the columns of recorded ones, for :func:`mise.operators.mentions.with_parsed`, and the error of
    a failed call.  Between rounds the job waits ``pause`` seconds, longer each time.  ``calls`` limits how many
    calls run at once, for services that ask for it.  Batches, the answers of each round and the failed batches
    are written under ``out``.
    """
    spark = batches.sparkSession
    ship_package(spark)
    kept = lambda df, name: spark.read.schema(df.schema).parquet(write_version(df, os.path.join(out, name)))
    batches = kept(batches, "batches")
    open_batches, answers = batches, None
    for attempt in range(1, attempts + 1):
        time.sleep(pause * (attempt - 1))
        asked = (open_batches.coalesce(calls) if calls else open_batches).mapInArrow(_asked(annotator, attempt), ASKED_SCHEMA)
        asked = kept(conform(asked.withColumn("response_id", F.xxhash64(*BATCH, "attempt")), ANSWER_SCHEMA), f"answers-{attempt}")
        answers = asked if answers is None else answers.union(asked)
        failed = with_parsed(asked).filter(~F.col("parsed")).select(asked.columns)
        if failed.isEmpty():
            break
        open_batches = batches.join(failed, BATCH, "left_semi")
    return answers, kept(failed, "failed-batches")


# ---------------------------------------------------------------- reports

MENTION_EXTRACTION_SCHEMA = (
    "location_id bigint, restaurant_name string, batch_index int, kind string, name string, mention_count int, "
    "sentiment double, category string, related_reviews array<int>"
)


def extracted_mentions(answers: DataFrame) -> DataFrame:
    """The mentions of all answers in use, with the restaurant they are about."""
    restaurants = answers.select("run_id", "restaurant_name").distinct()
    return mentions_of(with_parsed(answers)).join(restaurants, "run_id").withColumnRenamed("related", "related_reviews")


def annotated_reviews(spark: SparkSession, root: str, annotator: Annotator = lexicon_annotator) -> DataFrame:
    """The answers of ``annotator`` about all de-duplicated reviews, read in their whole length."""
    reviews = deduplicated_reviews(spark, root).withColumn("clean_text", whole_clean_text("text"))
    answers, _ = annotate(annotation_batches(reviews, menus(landed.products(spark, root))), annotator, shared_dir(spark, "annotation"))
    return answers


def mention_extraction(spark: SparkSession, root: str, annotator: Annotator = lexicon_annotator) -> DataFrame:
    """Dish, drink and aspect mentions with sentiment and category per annotation batch of 30 reviews."""
    return conform(extracted_mentions(annotated_reviews(spark, root, annotator)), MENTION_EXTRACTION_SCHEMA)


REVIEW_CATEGORIES_SCHEMA = (
    "location_id bigint, restaurant_name string, category string, rank int, mentions bigint, sentiment double, band string, "
    "excerpt string"
)


def categories_of(mentions: DataFrame) -> DataFrame:
    """Mentions by restaurant and category, the most-mentioned category first, with a typical sentence."""
    nearest = F.struct(-F.col("mention_count"), F.length("description"), "description")
    quote = F.min_by("description", F.when(F.col("description").isNotNull(), nearest))
    per = mentions.filter("category is not null").groupBy("location_id", "restaurant_name", F.lower(F.trim("category")).alias("category")).agg(
        F.sum("mention_count").alias("mentions"), weighted_sentiment().alias("sentiment"), quote.alias("excerpt"))
    order = Window.partitionBy("location_id", "restaurant_name").orderBy(F.col("mentions").desc(), "category")
    return per.select("*", F.row_number().over(order).alias("rank"), sentiment_band("sentiment").alias("band"))


def review_categories(spark: SparkSession, root: str, annotator: Annotator = lexicon_annotator) -> DataFrame:
    """What guests say about each of the fourteen review categories, per restaurant, from all its reviews."""
    return conform(categories_of(extracted_mentions(annotated_reviews(spark, root, annotator))), REVIEW_CATEGORIES_SCHEMA)
