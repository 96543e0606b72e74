"""The conversation trie against a plain Python version, on conversations made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from mise.llm.prefix_trie import numbered, prefix_trie


def plainly(conversations):
    """Node rows of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows, inner = [], {n[:-1] for n in members if n}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if n not in inner]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def table(spark, conversations):
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_equals_plain_version(spark):
    """Shared openings, equal conversations over several ranges of ids, and one of many turns."""
    rng = random.Random(3)
    made = {i * 777: [("user" if k % 2 else "bot", rng.choice(["a", "bé", ""])) for k in range(rng.randint(1, 6))] for i in range(60)}
    made |= {50_000 + i: made[777] for i in range(30)} | {7: [("user", "a")] * 37, 8: [("user", "a")] * 20 + [("user", "b")]}
    turns = table(spark, made).withColumns({c: F.lit(1) for c in ("name", "depth", "first", "last")})
    empty = {5: [], 9: []}
    ids = spark.createDataFrame([(c,) for c in [*empty, None, 7]], "conv_id long")
    assert collected(prefix_trie(turns, ids)) == plainly(made | empty)


def test_odd_rows(spark):
    """Null turns come first, null role and text are empty, repeated rows are turns, rows without a conversation go."""
    rows = [(1, 0, "user", "hi"), (1, None, None, None), (2, 5, "", ""), (2, 9, "user", "hi"), (2, 9, "user", "hi"), (None, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    hi = ("user", "hi")
    assert collected(prefix_trie(turns)) == plainly({1: [("", ""), hi], 2: [("", ""), hi, hi]})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_one_group_over_many_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("g"), (-F.col("id")).alias("x"))
    got = numbered(rows, "g", [F.col("x")]).where("g = 1").orderBy("position").collect()
    assert [(r["x"], r["position"], r["size"]) for r in got] == [(i - 3999, i, 4000) for i in range(4000)]
