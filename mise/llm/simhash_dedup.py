"""Near-duplicates by SimHash, with pivot distance tables.

A fingerprint has 64 bits, each set if more than half of the text's shingle hashes have it.  Texts are
linked if their fingerprints differ in few bits; a group of near-duplicates is everything that links reach.

Candidates: two fingerprints that differ in at most d bits agree on all but d of any d+4 blocks
of bits, so they share the key of at least one choice of 4 blocks.  Fingerprints of one key are few, as
they can differ in the remaining bits only.  Among them, a table of Hamming distances to reference
fingerprints (pivots) discards pairs: by the triangle inequality, no distance can differ by more than d.
The survivors are verified bit by bit.  Each key passes on a spanning set of links only, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mise.llm.common import LOWER_BYTES, ROW_KEY, keep_rows, materialize, read_table, with_row_keys
from mise.llm.components import connected_components
from mise.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Reference fingerprints, spread by multiples of the golden ratio's 64-bit fraction.
PIVOTS = np.array([(i * 0x9E3779B97F4A7C15 * 0xBF58476D1CE4E5B9) % 2**64 for i in range(1, 25)], np.uint64)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint as an unsigned number; a text with fewer words is one shingle, without words it is 0."""
    words = (text or "").encode().translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, np.int64), len(ends)
    for i in range(0, n, 1 << 16):  # long texts in pieces
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)], strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _simhash(shingle_words: int):
    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprint


def block_keys(fingerprint: Column, max_bits: int) -> Column:
    """One key for each choice of 4 out of max_bits + 4 blocks."""
    bounds = [round(64 * i / (max_bits + 4)) for i in range(max_bits + 5)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, 4)]
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)))
                     for i, m in enumerate(chosen)])


def group_links(prints: np.ndarray, max_bits: int, pivots: np.ndarray = PIVOTS) -> np.ndarray:
    """Index of the first fingerprint that links reach from each of ``prints`` (uint64)."""
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    root, pairs = np.arange(len(prints)), []
    for start in range(0, len(prints), 256):
        rows = slice(start, start + 256)
        stop = np.searchsorted(table[:, 0], table[rows, 0][-1] + max_bits, "right")
        near = np.ones((len(prints[rows]), stop - start), bool)
        for pivot in range(table.shape[1]):
            near &= np.abs(table[rows, pivot][:, None] - table[start:stop, pivot][None, :]) <= max_bits
        i, j = np.nonzero(near)
        same = np.bitwise_count(prints[start + i] ^ prints[start + j]) <= max_bits
        pairs.append(np.stack([start + i[same & (i < j)], start + j[same & (i < j)]]))
    a, b = np.concatenate(pairs, axis=1)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    found = np.empty(len(root), np.int64)
    found[order] = order[root]
    return found


def _link_keys(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a key's rows may go on in the next batch."""
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            found = [np.empty((0, 2), np.int64)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                if end - start > 1:
                    group = prints[start:end]
                    linked = np.stack([group, group[group_links(group.view(np.uint64), max_bits)]], axis=1)
                    found.append(linked[linked[:, 0] != linked[:, 1]])
            rows = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield links(keys, prints)

    return link


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (long) and ``component_id``, the smallest id that links reach.

    A-Z count as a-z; words are separated by white space.  Null counts as empty; empty texts have
    fingerprint 0 and are linked like any other.  Null ids are never the smallest unless a component has no other.
    """
    ship_package(docs.sparkSession)
    prints = materialize(docs.select(F.col(id_col).alias("id"), _simhash(shingle_words)(F.col(text_col).cast("string"))
                                     .alias("fingerprint")), "simhashes")
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    keyed = firsts.select(F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"), "fingerprint")
    links = keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(
        _link_keys(max_bits), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, of smallest id, of each group of near-duplicates, all columns kept."""
    keyed = with_row_keys(docs, id_col)
    return keep_rows(keyed, near_duplicates(keyed, ROW_KEY, text_col).where(F.col(ROW_KEY) == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, in hexadecimal, and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
