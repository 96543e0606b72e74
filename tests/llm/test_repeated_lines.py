"""Shared lines against a plain Python version, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from mise.llm import repeated_lines
from mise.llm.repeated_lines import document_lines, drop_shared_lines, suspected_lines

WHITE = " \t\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))


def plainly(rows, min_chars, min_documents):
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc_id)
    shared = {k: max(ids) for k, ids in holders.items() if len(ids) >= min_documents}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in shared or doc_id == shared[key(x)]]
        out.append((str(doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


NOTICE = "Subscribe to our newsletter for menus & news!"
ACCENTED = "É" * 39
ROWS = [
    *((i, f"text {i}\n  {NOTICE if i % 2 else NOTICE.upper()}\t\n{ACCENTED}\n{ACCENTED}x") for i in range(1, 8)),
    (8, None), (9, ""), (10, "\n\n"), (11, f"{NOTICE}\n{NOTICE}\nlast"), (11, f"{NOTICE}\n{NOTICE}\nlast"), (11, "the same id, another text\n" + NOTICE),
    (None, f"no id\n{NOTICE}\r\nend"), (None, f"no id\n{NOTICE}\r\nend"), (12, NOTICE[:39]), (13, "a very long text\n" * 20_000),
    *((20 + i, "only four documents hold this line of text") for i in range(4)), (23, "only four documents hold this line of text"),
]


@pytest.mark.parametrize("bits", [repeated_lines.MAX_BITS, 64])
def test_equals_plain_version(spark, monkeypatch, bits):
    """With filters far too small everything is suspected, and the result stays the same."""
    monkeypatch.setattr(repeated_lines, "MAX_BITS", bits)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("id", "line", "at", "keeper")})
    got = drop_shared_lines(docs.repartition(5)).collect()
    assert sorted((str(r["doc_id"]), *r[1:]) for r in got) == plainly(ROWS, 40, 5)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_random_texts(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choices("ab ", k=rng.randint(3, 7))) for _ in range(60)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(150)]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=4, min_documents=3).collect()
    assert sorted((str(r["doc_id"]), *r[1:]) for r in got) == plainly(rows, 4, 3)


def test_lines_that_occur_once_are_not_suspected(spark):
    rows = [(i, i, f"a line of text of which there is but one in the world: {i // 2 if i < 20 else i}") for i in range(3000)]
    found = suspected_lines(spark.createDataFrame(rows, "id long, text_hash long, text string")).collect()
    assert {r["id"] for r in found} >= set(range(20)) and len(found) < 120


def test_documents_table(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = [(i, a, b, hashlib.sha256(t.encode()).hexdigest()) for i, a, b, t in plainly(rows, 40, 5)]
    assert sorted((str(r["doc_id"]), *r[1:]) for r in document_lines(spark, sf001).collect()) == want
