"""Periodic runs against a search that tries every period, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from mise.llm.periodic_runs import collapse_runs, find_runs, run_digests


def every_run(words, least):
    """All (start, length, period), by trying each period at each place."""
    runs, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            stretch = words[i - q:j]
            if len(stretch) >= max(least, 3 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                runs.append((i - q, len(stretch), q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [3, 5, 24])
def test_equals_trying_every_period(least):
    rng = random.Random(least)
    for _ in range(400):
        words = []
        while len(words) < rng.choice([0, 5, 40, 120]):
            piece = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 9))
            words += piece * rng.choice([1, 1, 2, 3, 5, 12])
        assert [tuple(r) for r in find_runs(np.array([ord(w) for w in words], int), least).tolist()] == every_run(words, least)


def test_one_word_repeated_many_times():
    assert find_runs(np.zeros(300_000, int)).tolist() == [[0, 300_000, 1]]


def test_documents(spark):
    """Odd rows: null, empty, repeated and id-less rows, white space of all kinds, clashing columns."""
    chorus = "la di\tda\n" * 10
    rows = [(1, "start " + chorus + "end"), (2, None), (3, ""), (4, " \n "), (5, chorus), (5, chorus), (None, "x " * 24),
            (6, "x " * 23), (7, "no repeats here"), (8, "x " * 30 + "b " * 40)]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, runs string, id int")
    got = sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in collapse_runs(docs).collect())
    assert got == sorted([
        ("1", [(1, 30, 3)], "start la di da end"), ("2", [], ""), ("3", [], ""), ("4", [], ""), ("5", [(0, 30, 3)], "la di da"),
        ("5", [(0, 30, 3)], "la di da"), ("None", [(0, 24, 1)], "x"), ("6", [], " ".join("x" * 23)), ("7", [], "no repeats here"),
        ("8", [(0, 30, 1), (30, 40, 1)], "x b")])
    digests = {r["doc_id"]: r.asDict() for r in run_digests(docs).collect()}
    assert digests[8] == {"doc_id": 8, "n_runs": 2, "start": 30, "length": 40, "period": 1, "exponent_milli": 40_000,
                          "runs_sha256": hashlib.sha256(b"0,30,1\n30,40,1\n").hexdigest(),
                          "collapsed_sha256": hashlib.sha256(b"x b").hexdigest()}
    assert digests[2]["start"] is None and digests[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0
