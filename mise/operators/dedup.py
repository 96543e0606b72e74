"""Near-duplicate review removal, annotation batches and similar-pair search.

Greedy rule per restaurant: walking reviews in (scraped_at, scrape_id, pos)
order, a review is a duplicate iff an earlier review that is *not* a duplicate
has the same text or a word-set Jaccard similarity of at least 0.85.

At scale this never compares all pairs and never gathers a restaurant in one
task:

1. Reviews with the same word set are one *class* (similarity 1, identical
   texts included).  Only the first member of a class can stay; the others are
   duplicates of it or of its match, so the greedy walk only needs classes.
2. Sets with Jaccard >= t differ in few words, so when words are dealt into more
   parts than can differ, some parts agree entirely.  Classes are joined on the
   words of two such parts (of one where there are many) and verified with the
   exact Jaccard, so no pair is lost and none is invented.  Half the words of a
   review are shared by hardly any other one, however common each word is.
3. The greedy walk over the verified edges starts as a round of joins: a class
   is a duplicate as soon as an earlier neighbour is kept, and kept once all its
   earlier neighbours are duplicates.  That decides nearly all; what is left are
   chains of reviews that resemble the next one only.  A restaurant's open edges
   are then walked in one task, so that long chains don't take a round for each
   link.  Restaurants with too many open edges for that take another round first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.functions.columns import conform
from mise.session import ensure_checkpoint_dir, ship_package
from mise.operators.reviews import clean_reviews_of, unify_reviews, word_set

THRESHOLD_PCT = 85  # Jaccard threshold as an integer percentage (0.85)
GROUP = ["location_id", "restaurant_name"]


def kept_reviews_of(cleaned: DataFrame) -> DataFrame:
    """Cleaned reviews with status 'kept', their word sets and the walk order key."""
    c = cleaned.filter(F.col("status") == "kept")
    return c.select(*GROUP, "scrape_id", "pos", "scraped_at", "clean_text", word_set("clean_text").alias("words"),
                    F.struct("scraped_at", "scrape_id", "pos").alias("ord"))


def kept_reviews(spark: SparkSession, root: str) -> DataFrame:
    return kept_reviews_of(clean_reviews_of(unify_reviews(spark, root)))


def _classes(reviews: DataFrame) -> DataFrame:
    """One row per (restaurant, word set): its first member, size and a number of its own, which holds once they are written."""
    return reviews.groupBy(*GROUP, "words").agg(F.min("ord").alias("ord"), F.count(F.lit(1)).alias("members")) \
        .withColumn("n", F.size("words")).withColumn("class_id", F.monotonically_increasing_id())


def size_bands(largest: int) -> list[tuple[int, int, int]]:
    """(smallest, largest, differing) for sets of up to ``largest`` words.

    Every pair with Jaccard >= t has both sizes within one band, and at most ``differing`` words are in one set only.
    """
    bands, low = [], 1
    while low <= largest:
        high = low * 100 // THRESHOLD_PCT  # the most words of a set similar to one of ``low`` words
        partner = high * 100 // THRESHOLD_PCT
        bands.append((low, partner, (100 - THRESHOLD_PCT) * (high + partner) // (100 + THRESHOLD_PCT)))
        low = high + 1
    return bands


#: Up to so many differing words, sets are joined on two parts that agree, which is more selective; then on one, to have fewer rows.
PAIRED_PARTS = 6


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (class_id, signature) of word sets given as hashes; similar sets of a restaurant share a signature at least."""
    for batch in batches:
        ids, restaurant, n = (batch.column(c).to_numpy() for c in ("class_id", "restaurant", "n"))
        hashes = batch.column("hashes").flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(n)), n)
        for low, high, differing in size_bands(int(n.max(initial=0))):
            inside = (n >= low) & (n <= high)
            if not differing or not inside.any():
                continue  # such small sets are similar to equal ones only
            agreeing = 2 if differing <= PAIRED_PARTS else 1
            count = differing + agreeing
            word = inside[row]
            sums = np.zeros((len(n), count), np.uint64)  # of the hashes in each part
            np.add.at(sums, (row[word], (hashes[word] % np.uint64(count)).astype(np.int64)), hashes[word])
            sums = sums[inside]
            for parts in combinations(range(count), agreeing):
                salt = np.uint64(hash((low, parts)) % 2**64)
                signature = sums[:, parts].sum(axis=1, dtype=np.uint64) + restaurant[inside].view(np.uint64) + salt
                yield pa.RecordBatch.from_arrays([pa.array(ids[inside]), pa.array(signature.view(np.int64))], ["class_id", "signature"])


def _candidate_edges(classes: DataFrame) -> DataFrame:
    """Verified edges (a earlier than b) between classes with Jaccard >= threshold."""
    ship_package(classes.sparkSession)
    signatures = classes.filter(F.col("n") > 0).select(
        "class_id", F.xxhash64(*GROUP).alias("restaurant"), "n", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")) \
        .mapInArrow(_signatures, "class_id bigint, signature bigint")
    a, b = (signatures.select("signature", F.col("class_id").alias(name)) for name in ("a_id", "b_id"))
    # Merge joins, as there are many more signatures than the size of their input makes Spark expect.
    pairs = a.join(b.hint("merge"), "signature").filter(F.col("a_id") < F.col("b_id")).select("a_id", "b_id").distinct()
    for side in ("a", "b"):
        sets = classes.select(F.col("class_id").alias(f"{side}_id"), F.struct(*GROUP, "ord", "n", "words").alias(side))
        pairs = pairs.join(sets.hint("merge"), f"{side}_id")
    # J >= t, with |a or b| = |a| + |b| - |a and b|
    inter = F.size(F.array_intersect("a.words", "b.words"))
    pairs = pairs.filter(inter * (100 + THRESHOLD_PCT) >= (F.col("a.n") + F.col("b.n")) * THRESHOLD_PCT)
    for c in GROUP:
        pairs = pairs.filter(F.col(f"a.{c}") == F.col(f"b.{c}"))
    pairs = pairs.filter(F.col("a.ord") != F.col("b.ord"))
    earlier = F.col("a.ord") < F.col("b.ord")
    return pairs.select(*[F.col(f"a.{c}").alias(c) for c in GROUP],
                        F.when(earlier, F.col("a.ord")).otherwise(F.col("b.ord")).alias("a_ord"),
                        F.when(earlier, F.col("b.ord")).otherwise(F.col("a.ord")).alias("b_ord"))


#: Open edges of a restaurant that one task walks; each takes less than a kilobyte.
WALKED_EDGES = 100_000


def _walk(edges: pa.Table) -> pa.Table:
    """Decide the open classes of one restaurant in their order, from all their edges to earlier ones."""
    earlier: dict[tuple, list[tuple[tuple, str]]] = {}
    ords = {}
    for a, a_state, b in zip(*(edges[c].to_pylist() for c in ("a_ord", "a_st", "b_ord")), strict=True):
        key = tuple(b.values())
        ords[key] = b
        earlier.setdefault(key, []).append((tuple(a.values()), a_state))
    kept: dict[tuple, bool] = {}
    for key in sorted(earlier):
        # An open class without an edge here has duplicates before it only, so it stays.
        kept[key] = not any(state == "kept" or kept.get(a, True) for a, state in earlier[key])
    group = [pa.array([edges[c][0].as_py()] * len(kept), edges.schema.field(c).type) for c in GROUP]
    return pa.table([*group, pa.array([ords[k] for k in kept], edges.schema.field("b_ord").type),
                     pa.array(["kept" if stays else "dup" for stays in kept.values()], pa.string())], [*GROUP, "ord", "walked"])


def _resolve(spark: SparkSession, nodes: DataFrame, edges: DataFrame, walked_edges: int = WALKED_EDGES) -> DataFrame:
    """Greedy keep/duplicate decision over a DAG of earlier->later edges.

    Returns (group, ord, kept, match_ord): ``match_ord`` is the earliest kept
    earlier neighbour of a duplicate.
    """
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    edges = edges.checkpoint()
    # Only classes with edges take part in the rounds; the others are kept.
    ends = edges.select(*GROUP, F.col("a_ord").alias("ord"), F.lit(False).alias("h")).union(edges.select(*GROUP, "b_ord", F.lit(True)))
    state = ends.groupBy(*GROUP, "ord").agg(F.when(F.max("h"), "open").otherwise("kept").alias("st")).checkpoint()
    walked_schema = T.StructType([*[state.schema[c] for c in (*GROUP, "ord")], T.StructField("walked", T.StringType())])
    while not state.filter(F.col("st") == "open").isEmpty():  # each round decides the earliest open node at least
        a_state = state.select(*GROUP, F.col("ord").alias("a_ord"), F.col("st").alias("a_st"))
        seen = edges.join(a_state, [*GROUP, "a_ord"]).groupBy(*GROUP, F.col("b_ord").alias("ord")).agg(
            F.max((F.col("a_st") == "kept").cast("int")).alias("any_kept"),
            F.min((F.col("a_st") == "dup").cast("int")).alias("all_dup"))
        state = state.join(seen, [*GROUP, "ord"], "left").select(
            *GROUP, "ord",
            F.when(F.col("st") != "open", F.col("st"))
            .when(F.col("any_kept") == 1, F.lit("dup"))
            .when(F.col("all_dup") == 1, F.lit("kept"))
            .otherwise(F.lit("open")).alias("st")).checkpoint()
        still_open = state.filter(F.col("st") == "open").select(*GROUP, F.col("ord").alias("b_ord"))
        before = state.filter(F.col("st") != "dup").select(*GROUP, F.col("ord").alias("a_ord"), F.col("st").alias("a_st"))
        pending = edges.join(still_open, [*GROUP, "b_ord"]).join(before, [*GROUP, "a_ord"]).checkpoint()
        if pending.isEmpty():
            continue
        few = pending.groupBy(*GROUP).count().filter(F.col("count") <= walked_edges)
        walked = pending.join(few, GROUP, "left_semi").groupBy(*GROUP).applyInArrow(_walk, walked_schema)
        state = state.join(walked, [*GROUP, "ord"], "left").select(*GROUP, "ord", F.coalesce("walked", "st").alias("st")).checkpoint()
    kept = state.filter(F.col("st") == "kept").select(*GROUP, F.col("ord").alias("a_ord"))
    match = edges.join(kept, [*GROUP, "a_ord"]).groupBy(*GROUP, F.col("b_ord").alias("ord")).agg(
        F.min("a_ord").alias("match_ord"))
    linked = state.join(match, [*GROUP, "ord"], "left")
    return nodes.select(*GROUP, "ord").join(linked, [*GROUP, "ord"], "left").select(
        *GROUP, "ord", F.coalesce(F.col("st") == "kept", F.lit(True)).alias("kept"),
        F.when(F.col("st") == "dup", F.col("match_ord")).alias("match_ord"))


DEDUP_REVIEWS_SCHEMA = (
    "scrape_id bigint, pos int, location_id bigint, restaurant_name string, duplicate boolean, "
    "match_scrape_id bigint, match_pos int"
)


def dedup_flags(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """Duplicate flag and earliest kept match of every kept-status review."""
    ensure_checkpoint_dir(spark)
    reviews = reviews.select(*GROUP, "scrape_id", "pos", "words", "ord").checkpoint()
    classes = _classes(reviews).checkpoint()
    decided = _resolve(spark, classes, _candidate_edges(classes))
    cls = classes.join(decided, [*GROUP, "ord"]).select(
        *GROUP, "words", F.col("ord").alias("first_ord"), "kept", "match_ord")
    r = reviews.join(cls, [*GROUP, "words"])
    is_first = F.col("ord") == F.col("first_ord")
    dup = ~(is_first & F.col("kept"))
    match = F.when(is_first, F.col("match_ord")).when(F.col("kept"), F.col("first_ord")).otherwise(F.col("match_ord"))
    out = r.select(*GROUP, "scrape_id", "pos", dup.alias("duplicate"),
                   F.when(dup, match).alias("m"))
    return out.select("*", F.col("m.scrape_id").alias("match_scrape_id"), F.col("m.pos").alias("match_pos"))


def dedup_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate flag per cleaned review: identical or >= 0.85 word-set Jaccard to an earlier kept review."""
    return conform(dedup_flags(spark, kept_reviews(spark, root)), DEDUP_REVIEWS_SCHEMA)


def removal_counts(cleaned: DataFrame, flags: DataFrame) -> DataFrame:
    """Reviews removed per restaurant as empty, short or duplicate, and those kept."""
    d = flags.select("scrape_id", "pos", "duplicate")
    j = cleaned.join(d, ["scrape_id", "pos"], "left")
    return j.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty"),
        F.count(F.when(F.col("status") == "short", 1)).alias("short"),
        F.count(F.when(F.col("duplicate"), 1)).alias("duplicates"),
        F.count(F.when((F.col("status") == "kept") & ~F.col("duplicate"), 1)).alias("kept"))


def deduplicated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The review table without empty, short and duplicate reviews."""
    c = clean_reviews_of(unify_reviews(spark, root)).filter(F.col("status") == "kept")
    d = dedup_reviews(spark, root).filter(~F.col("duplicate")).select("scrape_id", "pos")
    return c.join(d, ["scrape_id", "pos"], "left_semi")


# ---------------------------------------------------------------- batches

BATCH_SIZE = 30

REVIEW_BATCHES_SCHEMA = (
    "scrape_id bigint, pos int, location_id bigint, restaurant_name string, rn bigint, batch_index int, "
    "start_index int, batch_pos int"
)


def number_in_order(df: DataFrame) -> DataFrame:
    """1-based position of each review in its restaurant's (scraped_at, scrape_id, pos) order.

    Two levels keep a busy restaurant from becoming one huge window: a running
    sum over one row per scrape gives each scrape its offset, and positions
    inside a scrape are ranked within that scrape only.
    """
    per_scrape = df.groupBy(*GROUP, "scraped_at", "scrape_id").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy(*GROUP).orderBy("scraped_at", "scrape_id").rowsBetween(Window.unboundedPreceding, -1)
    per_scrape = per_scrape.withColumn("offset", F.coalesce(F.sum("k").over(w), F.lit(0)))
    inner = Window.partitionBy("scrape_id").orderBy("pos")
    d = df.withColumn("k_in", F.row_number().over(inner))
    return d.join(per_scrape.select(*GROUP, "scrape_id", "offset"), [*GROUP, "scrape_id"]) \
        .withColumn("rn", (F.col("offset") + F.col("k_in")).cast("bigint"))


def review_batches_of(kept: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    n = number_in_order(kept)
    n = n.withColumn("batch_index", (F.floor((F.col("rn") - 1) / size) + 1).cast("int"))
    n = n.withColumn("start_index", ((F.col("batch_index") - 1) * size).cast("int"))
    n = n.withColumn("batch_pos", ((F.col("rn") - 1) % size).cast("int"))
    return conform(n, REVIEW_BATCHES_SCHEMA)


def review_batches(spark: SparkSession, root: str) -> DataFrame:
    """Number each restaurant's de-duplicated reviews and cut them into annotation batches of 30."""
    return review_batches_of(deduplicated_reviews(spark, root))


# ---------------------------------------------------------------- approximate similar pairs

APPROX_NEAR_DUPLICATE_PAIRS_SCHEMA = (
    "a_scrape_id bigint, a_pos int, b_scrape_id bigint, b_pos int, similarity double"
)
# MinHash banding: BANDS bands of ROWS hashes.  A pair at Jaccard 0.85 shares a band with
# probability 1 - (1 - 0.85^ROWS)^BANDS (over 0.999 here); one at 0.5 with about 0.2.
BANDS = 16
ROWS = 6


def minhash_bands(df: DataFrame, key: str, words: str, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key, band, h): ``bands`` band hashes of each word set; empty sets share one fixed signature.

    The signature is the minimum of ``bands * rows`` seeded hashes over the words,
    computed by one grouped ``min`` aggregate over (key, word) rows so that it
    runs in generated code with partial aggregation.
    """
    k = bands * rows
    w = df.select(key, F.explode_outer(words).alias("w"))
    hashed = w.select(key, *[F.when(F.col("w").isNotNull(), F.xxhash64(F.lit(i), "w")).alias(f"h{i}")
                             for i in range(k)])
    sig = hashed.groupBy(key).agg(*[F.coalesce(F.min(f"h{i}"), F.lit(-1)).alias(f"h{i}") for i in range(k)])
    band_hash = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"h{i}") for i in range(b * rows, (b + 1) * rows)])
                          for b in range(bands)])
    return sig.select(key, F.posexplode(band_hash).alias("band", "h"))


def approx_near_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of kept reviews of one restaurant with word-set Jaccard >= 0.85, found by MinHash banding.

    Banding runs over word-set classes (identical sets are one class), so a
    text copied many times enters each band once.  Verified class pairs and
    the members of each class are then expanded into review pairs; the only
    rows produced beyond candidates are the output pairs themselves.  Every
    returned pair carries its exact similarity; a true pair between different
    classes is missed only if the classes share no band.
    """
    ensure_checkpoint_dir(spark)
    members = kept_reviews(spark, root).select(*GROUP, "ord", "words").checkpoint()
    classes = members.groupBy(*GROUP, "words").agg(F.min("ord").alias("cid")).withColumn("n", F.size("words"))
    classes = classes.checkpoint()
    banded = minhash_bands(classes, "cid", "words").join(classes.select("cid", *GROUP), "cid")
    a = banded.select(*GROUP, "band", "h", F.col("cid").alias("a_cid"))
    b = banded.select(*GROUP, "band", "h", F.col("cid").alias("b_cid"))
    cand = a.join(b, [*GROUP, "band", "h"]).filter(F.col("a_cid") < F.col("b_cid")) \
        .select(*GROUP, "a_cid", "b_cid").dropDuplicates()
    ca = classes.select(F.col("cid").alias("a_cid"), F.col("words").alias("a_w"), F.col("n").alias("a_n"))
    cb = classes.select(F.col("cid").alias("b_cid"), F.col("words").alias("b_w"), F.col("n").alias("b_n"))
    cand = cand.join(ca, "a_cid").join(cb, "b_cid")
    inter = F.size(F.array_intersect("a_w", "b_w"))
    union = F.col("a_n") + F.col("b_n") - inter
    verified = cand.filter((union > 0) & (inter * 100 >= union * THRESHOLD_PCT)).select(
        *GROUP, "a_cid", "b_cid", (inter / union).alias("similarity"))
    # within a class every pair is similar (identical sets; two empty sets count as 1)
    same = classes.select(*GROUP, F.col("cid").alias("a_cid"), F.col("cid").alias("b_cid"),
                          F.lit(1.0).alias("similarity"))
    class_pairs = verified.unionByName(same)
    ma = members.join(classes.select(*GROUP, "words", "cid"), [*GROUP, "words"]).select(
        F.col("cid").alias("a_cid"), F.col("ord").alias("x_ord"))
    mb = ma.select(F.col("a_cid").alias("b_cid"), F.col("x_ord").alias("y_ord"))
    pairs = class_pairs.join(ma, "a_cid").join(mb, "b_cid")
    first = F.when(F.col("x_ord") < F.col("y_ord"), F.col("x_ord")).otherwise(F.col("y_ord"))
    second = F.when(F.col("x_ord") < F.col("y_ord"), F.col("y_ord")).otherwise(F.col("x_ord"))
    pairs = pairs.filter((F.col("a_cid") != F.col("b_cid")) | (F.col("x_ord") < F.col("y_ord")))
    out = pairs.select(first.alias("p"), second.alias("q"), "similarity").select(
        F.col("p.scrape_id").alias("a_scrape_id"), F.col("p.pos").alias("a_pos"),
        F.col("q.scrape_id").alias("b_scrape_id"), F.col("q.pos").alias("b_pos"), "similarity")
    return conform(out, APPROX_NEAR_DUPLICATE_PAIRS_SCHEMA)
