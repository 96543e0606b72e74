"""Review text rules against plain-Python versions of the same rules, and dedup against a brute-force walk."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from mise.operators import dedup, reviews

EMOJI_RANGES = [(0x1F600, 0x1F64F), (0x1F300, 0x1F5FF), (0x1F680, 0x1F6FF), (0x1F1E0, 0x1F1FF),
                (0x1F900, 0x1F9FF), (0x1FA00, 0x1FA6F), (0x1FA70, 0x1FAFF), (0x2702, 0x27B0)]


def py_clean(text):
    if text is None:
        return ""
    t = " ".join(text.split())
    t = "".join(ch for ch in t if not any(lo <= ord(ch) <= hi for lo, hi in EMOJI_RANGES))
    t = t.replace("“", '"').replace("”", '"').replace("‘", "'").replace("’", "'")
    t = "".join(ch for ch in t if not unicodedata.category(ch).startswith("C"))
    t = " ".join(t.split())
    if len(t) > 1500:
        t = t[:1497] + "..."
    return t.strip()


STOP = set(reviews.STOP_WORDS)


def py_words(text):
    return sorted({w for w in re.findall(r"\b([a-z]+)\b", text.lower()) if len(w) > 2 and w not in STOP})


# Made-up review texts exercising the odd cases: emoji, curly quotes, control and format characters,
# non-breaking and ideographic spaces, accents, digits glued to words, and an over-long text.
ODD_TEXTS = [
    None, "", "   ", "ok", "Great food!! \U0001F600\U0001F600 loved it",
    "“Best” burger ‘ever’​​ in town\x07\x1f",
    "café bar naïve good abc1 x_y food",
    "tab\tnew\nline nbsp　wide sep",
    "word " * 400,
    "✅ check ❤ heart \U0001F9C0 cheese",
]


def test_clean_and_words_match_python(spark, odd):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "i int, text string")
    got = df.select("i", reviews.clean_text("text").alias("c")).withColumn("w", reviews.word_set("c")) \
        .orderBy("i").collect()
    for r in got:
        expect = py_clean(ODD_TEXTS[r["i"]])
        assert r["c"] == expect, (r["i"], r["c"], expect)
        assert list(r["w"]) == py_words(expect), (r["i"], r["w"])
    real = reviews.unify_reviews(spark, odd).select(
        "text", reviews.clean_text("text").alias("c")).withColumn("w", reviews.word_set("c")).collect()
    for r in real:
        assert r["c"] == py_clean(r["text"])
        assert list(r["w"]) == py_words(r["c"])


def py_jaccard_ok(a, b):
    a, b = set(a), set(b)
    if not a and not b:
        return True
    if not a or not b:
        return False
    inter = len(a & b)
    return inter * 100 >= (len(a | b)) * 85


def brute_dedup(rows):
    """rows: dicts with group, ord, text, words.  The contract's walk, literally."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r["group"], []).append(r)
    for g, rs in groups.items():
        rs.sort(key=lambda r: r["ord"])
        kept = []
        for r in rs:
            match = next((k for k in kept if k["text"] == r["text"] or py_jaccard_ok(k["words"], r["words"])), None)
            if match is None:
                kept.append(r)
                out[r["key"]] = (False, None)
            else:
                out[r["key"]] = (True, match["key"])
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_dedup_matches_brute_force(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    kept = dedup.kept_reviews(spark, root).collect()
    rows = [dict(group=(r["location_id"], r["restaurant_name"]), ord=(r["scraped_at"], r["scrape_id"], r["pos"]),
                 text=r["clean_text"], words=list(r["words"]), key=(r["scrape_id"], r["pos"])) for r in kept]
    expect = brute_dedup(rows)
    got = {(r["scrape_id"], r["pos"]): (r["duplicate"], None if r["match_scrape_id"] is None
                                         else (r["match_scrape_id"], r["match_pos"]))
           for r in dedup.dedup_reviews(spark, root).collect()}
    assert got == expect
    assert sum(1 for d, _ in expect.values() if d) > 0


def test_dedup_chain_keeps_both_ends(spark):
    # Made-up chain: B is near A and C, but A and C are not near each other -> A and C stay.
    base = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}x" for i in range(20)]
    a = base
    b = base[1:] + ["extraone"]
    c = base[2:] + ["extraone", "extratwo"]
    data = [(1, "R", 1, " ".join(a)), (1, "R", 2, " ".join(b)), (1, "R", 3, " ".join(c)),
            (1, "R", 4, " ".join(a)), (1, "S", 1, "")]
    df = spark.createDataFrame(data, "location_id long, restaurant_name string, pos int, t string")
    df = df.select("location_id", "restaurant_name", F.lit(7).cast("long").alias("scrape_id"), "pos",
                   F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("scraped_at"),
                   F.col("t").alias("clean_text"), reviews.word_set("t").alias("words"))
    df = df.withColumn("ord", F.struct("scraped_at", "scrape_id", "pos"))
    got = {r["pos"]: (r["duplicate"], r["match_pos"]) for r in dedup.dedup_flags(spark, df).collect()
           if r["restaurant_name"] == "R"}
    assert got == {1: (False, None), 2: (True, 1), 3: (False, None), 4: (True, 1)}


def test_batches_number_in_order(spark, sf001):
    b = dedup.review_batches(spark, sf001)
    kept = dedup.deduplicated_reviews(spark, sf001).select("scrape_id", "pos", "location_id", "restaurant_name",
                                                           "scraped_at")
    rows = kept.collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["location_id"], r["restaurant_name"]), []).append(r)
    expect = {}
    for rs in groups.values():
        rs.sort(key=lambda r: (r["scraped_at"], r["scrape_id"], r["pos"]))
        for i, r in enumerate(rs, 1):
            expect[(r["scrape_id"], r["pos"])] = (i, (i - 1) // 30 + 1, ((i - 1) // 30) * 30, (i - 1) % 30)
    got = {(r["scrape_id"], r["pos"]): (r["rn"], r["batch_index"], r["start_index"], r["batch_pos"])
           for r in b.collect()}
    assert got == expect


def test_approx_pairs_recall_and_exactness(spark, sf001):
    kept = dedup.kept_reviews(spark, sf001).collect()
    groups = {}
    for r in kept:
        groups.setdefault((r["location_id"], r["restaurant_name"]), []).append(r)
    truth = set()
    for rs in groups.values():
        rs.sort(key=lambda r: (r["scraped_at"], r["scrape_id"], r["pos"]))
        for i in range(len(rs)):
            for j in range(i + 1, len(rs)):
                if py_jaccard_ok(rs[i]["words"], rs[j]["words"]):
                    truth.add((rs[i]["scrape_id"], rs[i]["pos"], rs[j]["scrape_id"], rs[j]["pos"]))
    got = {(r["a_scrape_id"], r["a_pos"], r["b_scrape_id"], r["b_pos"]): r["similarity"]
           for r in dedup.approx_near_duplicate_pairs(spark, sf001).collect()}
    assert set(got) <= truth
    assert len(set(got) & truth) >= 0.95 * len(truth)
