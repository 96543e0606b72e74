"""Edge cases of the text rules: ratings, dates, model answers, long menu names and one-cent price gaps."""

import zlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mise.operators import dedup, mention_summaries, reviews


@pytest.mark.parametrize("label,rating", [
    ("4.5/5", 4.5), ("Rated 4.0 out of 5", 4.0), ("9/10", 4.5), ("45 of 50", 4.5), ("bubble_45", 4.5), ("3 of 5", 3.0),
    ("4.5 star rating", 4.5), ("Very Good", 4.5), ("below average", 2.0), ("Excellent!", 5.0), ("17", 0.0), ("7 of 5", 0.0),
    ("no idea", 0.0), ("", 0.0), (None, 0.0)])
def test_rating_labels(spark, label, rating):
    row = spark.createDataFrame([(label,)], "t string").select(reviews.parse_rating_label("t").alias("r")).first()
    assert row["r"] == rating


def test_impossible_review_dates_are_null(spark):
    rows = [("99999999999 days ago",), ("90000 years ago",), ("3 days ago",)]
    day, precision = reviews.review_date(F.col("t"), F.lit("2025-01-10").cast("timestamp_ntz"))
    got = spark.createDataFrame(rows, "t string").select(day.cast("string").alias("d"), precision.alias("p")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), ("2025-01-07", "relative")]


def greedy(n, edges):
    """The walk itself: who stays of 0..n-1, given pairs of an earlier and a later one."""
    kept = []
    for i in range(n):
        kept.append(not any(b == i and kept[a] for a, b in edges))
    return dict(enumerate(kept))


@pytest.mark.parametrize("n,reach,walked_edges,rounds", [(1000, 1, 100_000, 2), (300, 3, 100_000, 2), (12, 2, 3, 12)])
def test_long_chains_of_near_copies(spark, monkeypatch, n, reach, walked_edges, rounds):
    """Each review resembles the next ones only.  Few rounds do, unless there are too many edges to walk at once."""
    pairs = [(i, j) for i in range(n) for j in range(i + 1, min(i + reach, n - 1) + 1)]
    nodes = spark.createDataFrame([(1, "R", (i,)) for i in range(n)], "location_id long, restaurant_name string, ord struct<a: int>")
    edges = spark.createDataFrame([(1, "R", (i,), (j,)) for i, j in pairs],
                                  "location_id long, restaurant_name string, a_ord struct<a: int>, b_ord struct<a: int>")
    written, checkpoint = [], type(nodes).checkpoint
    monkeypatch.setattr(type(nodes), "checkpoint", lambda self, *a: written.append(1) or checkpoint(self, *a))
    kept = {r["ord"]["a"]: r["kept"] for r in dedup._resolve(spark, nodes, edges, walked_edges).collect()}
    assert kept == greedy(n, pairs)
    assert len(written) <= 2 + 3 * rounds


def test_similar_word_sets_of_every_size_meet_in_few_candidates():
    """Sets at the limit of similarity share a signature; sets that only share their common words don't."""
    def signatures(sets):
        hashes = [[zlib.crc32(word.encode()) * 0x9E3779B97F4A7C15 % 2**63 for word in words] for words in sets]
        batch = pa.record_batch({"class_id": [*range(len(sets))], "restaurant": [7] * len(sets), "n": pa.array(map(len, sets), pa.int32()),
                                 "hashes": hashes})
        found = {i: set() for i in range(len(sets))}
        for rows in dedup._signatures(iter([batch])):
            for i, signature in zip(*(column.to_pylist() for column in rows.columns), strict=True):
                found[i].add(signature)
        return found

    random = Random(5)
    for n in [*range(6, 60), 120, 250]:
        for m in range(n, n * 100 // 85 + 1):
            shared = -(-85 * (n + m) // 185)
            if shared > n or n == m == shared:
                continue
            words = random.sample(range(10**6), n + m - shared)  # made-up words
            a, b = signatures([[f"w{w}" for w in part] for part in (words[:n], words[n - shared:])]).values()
            assert a & b, (n, m)

    # Made-up reviews of 14 words out of 60: every word is common, yet hardly any two reviews are compared.
    sets = [random.sample([f"w{i}" for i in range(60)], 14) for _ in range(1000)]
    users = Counter(signature for own in signatures(sets).values() for signature in own)
    assert sum(n * (n - 1) // 2 for n in users.values()) < 1000
