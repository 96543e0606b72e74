"""Annotation runs with functions made up for the tests, and the lexicon annotator against a plain search."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from mise.functions.terms import TermSearch, plain
from mise.operators.annotate import (CATEGORY_TERMS, ReviewBatch, annotate, annotation_batches, categories_of, extracted_mentions,
                                     lexicon_annotator, menus)


def test_search_equals_trying_every_term():
    rng = random.Random(5)
    terms = [" ".join(rng.choices(["a", "b", "ab", "c'd", "é"], k=rng.randint(1, 5))) for _ in range(80)] + ["", " & "]
    search = TermSearch((t, t) for t in dict.fromkeys(terms))
    for _ in range(300):
        text = " ".join(rng.choices(["A", "b,", "ab", "C'd", "-É", "x_y"], k=rng.randint(0, 12)))
        assert sorted(search.find(text)) == sorted({t for t in terms if plain(t).strip() and plain(t) in plain(text)})
    assert TermSearch([]).find("a") == []


def made_up_reviews(spark, texts, restaurant="R"):
    rows = [(1, restaurant, 7, i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "location_id long, restaurant_name string, scrape_id long, pos int, clean_text string").withColumn(
        "scraped_at", F.lit("2025-01-01").cast("timestamp_ntz"))


@pytest.fixture(scope="module")
def menu(spark):
    rows = [(1, " Mac & Cheese with Smoked Café Bacon-Bits", "Food"), (1, "House Red", "Wine"), (1, "house red", "Wine"), (2, "Soup", "Food")]
    return menus(spark.createDataFrame(rows, "location_id long, name string, sales_category string"))


def test_batches_keep_order_and_size(spark, menu):
    texts = [f"review {i}" for i in range(65)]
    batches = annotation_batches(made_up_reviews(spark, texts), menu).orderBy("batch_index").collect()
    assert [(b["batch_index"], b["start_index"], b["batch_size"]) for b in batches] == [(1, 0, 30), (2, 30, 30), (3, 60, 5)]
    assert sum([b["reviews"] for b in batches], []) == texts
    assert [tuple(m) for m in batches[0]["menu"]] == [("house red", "drinks"), ("mac & cheese with smoked café bacon-bits", "food_items")]


def flaky(folder, good_from):
    """Fails for the first calls of each batch: first with an error, then with an answer that is cut short."""
    def annotator(batch: ReviewBatch) -> str:
        import os
        calls = os.path.join(folder, batch.reviews[0].replace(" ", "-"))
        with open(calls, "a") as file:
            file.write("x")
        call = os.path.getsize(calls)
        if call < good_from:
            if call == 1:
                raise TimeoutError("no answer")
            return '{"food_items": [{"name": "so'
        return 'Here you are: ```json\n{"food_items": [{"name": "Soup", "mention_count": %d, "sentiment": 0.5}]}\n```' % len(batch.reviews)

    return annotator


def test_failed_batches_are_listed(spark, scratch, menu):
    batches = annotation_batches(made_up_reviews(spark, ["good"]).union(made_up_reviews(spark, ["bad"], "S")), menu)
    answers, failed = annotate(batches, lambda b: "{}" if b.reviews == ["good"] else "I can't help with that.", f"{scratch}/run", attempts=2)
    assert [(r["restaurant_name"], r["attempt"], r["raw_response"]) for r in failed.collect()] == [("S", 2, "I can't help with that.")]
    assert answers.count() == 3


def test_every_category_can_be_tagged(spark, scratch, menu):
    texts = [f"The {terms[0]} was amazing." for terms in CATEGORY_TERMS.values()]
    answers, _ = annotate(annotation_batches(made_up_reviews(spark, texts), menu), lexicon_annotator, scratch)
    rows = categories_of(extracted_mentions(answers)).collect()
    assert {r["category"] for r in rows} == set(CATEGORY_TERMS) and len(rows) == 14
    assert {r["excerpt"] for r in rows if r["category"] == "parking"} == {"The parking was amazing"}


def test_lexicon_answers_equal_a_plain_search():
    reviews = ["The Mac & Cheese with Smoked Café Bacon-Bits was amazing. The staff was rude!",
               "Loved the house red; service slow. House red again?", "Parking was bad. Wait was long", ""]
    menu = (("house red", "drinks"), ("mac & cheese with smoked café bacon-bits", "food_items"))
    terms = {**{t: "aspects" for ts in CATEGORY_TERMS.values() for t in ts}, **dict(menu)}
    good, bad = ("amazing", "loved"), ("rude", "slow", "bad")
    want = {}
    for i, review in enumerate(reviews):
        for sentence in re.split("[.!?]", review.lower()):
            p, n = (sum(w in sentence for w in words) for words in (good, bad))
            for term, kind in terms.items():
                if plain(term) in plain(sentence):
                    want.setdefault((kind, term), []).append((i, (p - n) / (p + n) if p + n else 0))
    got = {(kind, m["name"]): (m["related_reviews"], m["mention_count"], m["sentiment"])
           for kind, items in json.loads(lexicon_annotator(ReviewBatch("R", reviews, menu))).items() for m in items}
    assert got == {k: (sorted({i for i, _ in v}), len({i for i, _ in v}), sum(s for _, s in v) / len(v)) for k, v in want.items()}
    assert ("drinks", "house red") in got and ("aspects", "service slow") in got


def test_batches_of_a_busy_location_are_dealt_to_many_tasks(spark):
    menu = spark.createDataFrame([(1, [("soup", "food_items")])], "location_id long, menu array<struct<name: string, kind: string>>")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        batches = annotation_batches(made_up_reviews(spark, [f"review {i}" for i in range(400)]), menu, 1)
        tasks = [r["t"] for r in batches.select(F.spark_partition_id().alias("t")).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 400 and len(set(tasks)) > 3
