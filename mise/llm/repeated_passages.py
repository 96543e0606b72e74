"""Substring de-duplication by compaction of a de Bruijn graph over words.

Every window of ``span`` consecutive words is an edge of the graph.  Neighbouring windows of a text
that have the same smallest inner hash (their anchor) form a stretch of a path, which travels through
Spark as one row.  Joins on the anchor then tell the stretches apart:

* An anchor in one document only: nothing is repeated.
* All stretches of an anchor are equal: the path doesn't branch there and is repeated as a whole.
* Otherwise the path branches: stretches seen before are repeated as a whole, and the first document of
  each distinct stretch has its windows compared one by one.

Equal windows have equal anchors, so none is missed.  An anchor only brings stretches together; whether
they are equal is told by a 128-bit BLAKE2 digest of all words between their coordinates in the source
document.  The result is kept as spans in the same coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.llm.common import bounded_batches, materialize, read_table
from mise.session import ship_package

SPAN = 50
#: Words of the inner hashes from which anchors are taken.
ANCHOR_WORDS = 8
ODD = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _rolling(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes, by doubling."""
    done, total, power, have = 0, np.zeros(len(words) - width + 1, np.uint64), words, 1
    factor, rest = base, width
    while rest:
        if rest & 1:
            total = total * np.uint64(factor) + power[done:done + len(total)]
            done += have
        rest >>= 1
        if rest:
            power = power[:-have] * np.uint64(factor) + power[have:]
            have, factor = 2 * have, factor * factor % 2**64
    return _mix(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


class Windows:
    """Anchors of one text's windows, and digests of the words that they cover."""

    def __init__(self, words: list[bytes], span: int):
        hashes = hash_array(np.array([*words, None], dtype=object)[:-1], categorize=False)
        inner = min(ANCHOR_WORDS, span)
        self.anchors = _smallest(_rolling(hashes, inner, ODD), span - inner + 1)
        self.span = span
        self.text = b" ".join(words)
        self.ends = np.cumsum([len(w) + 1 for w in words]) - 1
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])

    def digests(self, start: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Two numbers for each run of ``n`` windows from ``start``, made from all its words."""
        bounds = zip(self.starts[start].tolist(), self.ends[start + n + self.span - 2].tolist(), strict=True)
        found = b"".join([blake2b(self.text[a:b], digest_size=16).digest() for a, b in bounds])
        return np.frombuffer(found, np.int64).reshape(-1, 2)

    def stretches(self) -> tuple[np.ndarray, ...]:
        """(start, number of windows, anchor, path, path2) of each stretch of at most ``span`` windows."""
        n = len(self.anchors)
        run = np.flatnonzero(np.concatenate([[True], self.anchors[1:] != self.anchors[:-1]]))
        lengths = np.diff([*run, n])
        if lengths.max() > self.span:  # keeps each digest short
            run = np.concatenate([np.arange(a, a + k, self.span) for a, k in zip(run, lengths, strict=True)])
            lengths = np.diff([*run, n])
        return run, lengths, self.anchors[run], *self.digests(run, lengths).T


def _stretches(span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            found = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (text or "").encode().split()
                if len(words) >= span and doc_id is not None:
                    found.append((doc_id, Windows(words, span).stretches()))
            if found:
                start, n, anchor, path, path2 = (np.concatenate([x[1][k] for x in found]) for k in range(5))
                ids = np.repeat(np.array([x[0] for x in found], np.int64), [len(x[1][0]) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(path), pa.array(path2)],
                    ["id", "start", "n", "anchor", "path", "path2"])

    return find


def _single_windows(span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                windows = Windows(text.encode().split(), span)
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in spans]))
                window, window2 = windows.digests(at, 1).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc_id, np.int64)), pa.array(at, pa.int32()), pa.array(window), pa.array(window2)],
                    ["id", "start", "window", "window2"])

    return find


def repeated_windows(texts: DataFrame, span: int = SPAN) -> DataFrame:
    """(id, spans) of the documents that repeat windows of a document with a smaller id.

    ``spans`` lists runs of repeated windows: the word at which the first starts, and their number.
    """
    rows = materialize(texts.mapInArrow(_stretches(span), "id long, start int, n int, anchor long, path long, path2 long"),
                       "stretches")
    anchors = (rows.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most"),
                                          F.expr("min(path) <> max(path) or min(path2) <> max(path2)").alias("branches"))
               .where("least < most").drop("most"))
    shared = materialize(rows.join(anchors, "anchor"), "shared-stretches")
    firsts = shared.where("branches").groupBy("anchor", "path", "path2").agg(F.min("id").alias("first"))
    branching = shared.where("branches").join(firsts, ["anchor", "path", "path2"])
    whole = (shared.where("not branches and id > least").select("id", "start", "n")
             .union(branching.where("id > first").select("id", "start", "n")))
    opened = (branching.where("id = first").groupBy("id")
              .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    single = materialize(texts.join(opened, "id").select("id", "text", "spans").mapInArrow(
        _single_windows(span), "id long, start int, window long, window2 long"), "single-windows")
    seen = single.groupBy("window", "window2").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    repeated = single.join(seen, ["window", "window2"]).where("id > least").select("id", "start", F.lit(1).alias("n"))
    return whole.union(repeated).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """(id, n_words, n_removed, kept_text), one row per row of ``docs``.

    A word goes if a window of ``span`` words that covers it also occurs in a document with a smaller
    id.  Words are separated by white space; the kept ones are joined by one space.  Null has no
    words.  A document without an id neither repeats others nor is repeated; rows that share an id are one document and
    need the same text.  Ids are numbers.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = materialize(repeated_windows(texts, span), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or "").encode().split()
                removed = np.zeros(len(words), bool)
                for s in found or ():
                    removed[s["start"]:s["start"] + s["n"] + span - 1] = True
                kept = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone] if found else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept_text = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat long passages of earlier ones, and a digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
