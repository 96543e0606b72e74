"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

The test strings are the windows of ten consecutive words of each benchmark item (a shorter item is
one window).  Strings of one length share a shift table: the last two words under the search
position tell how far it can move on without missing an occurrence, mostly nine words at once.  Where
the shift is zero, the suffix bucket holds the few strings that end with these words, and a direct
comparison of all words confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mise.llm.common import materialize, plain_words, read_table
from mise.session import ship_package

WINDOW = 10
SCAN_TYPE = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"

Patterns = dict[tuple[bytes, ...], set[str]]


class WordSearch:
    """Finds word sequences of one length."""

    def __init__(self, patterns: Patterns, length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block:end]
                self.shift[block] = min(length - end, self.shift.get(block, self.furthest))
            self.buckets[words[-self.block:]].append((list(words), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of each occurrence, from left to right."""
        end, n, length, shift_of, furthest = self.length, len(words), self.length, self.shift.get, self.furthest
        pair = self.block == 2
        while end <= n:
            block = (words[end - 2], words[end - 1]) if pair else (words[end - 1],)
            shift = shift_of(block, furthest)
            if shift:
                end += shift
                continue
            start = end - length
            for pattern, items in self.buckets[block]:
                if words[start] == pattern[0] and words[start:end] == pattern:
                    yield start, items
            end += 1


def _searches(patterns: Patterns) -> list[WordSearch]:
    by_length: dict[int, Patterns] = defaultdict(dict)
    for words, items in patterns.items():
        by_length[len(words)][words] = items
    return [WordSearch(p, length) for length, p in by_length.items()]


def item_windows(text: str | None, window: int) -> list[tuple[bytes, ...]]:
    words = tuple(plain_words(text))
    return [words[i:i + window] for i in range(max(1, len(words) - window + 1))] if words else []


def _blocks(benchmark: DataFrame, window: int, max_windows: int) -> Iterator[Patterns]:
    """The benchmark's windows, read in turn and cut into blocks of bounded size."""
    patterns: Patterns = defaultdict(set)
    for item_id, text in benchmark.toLocalIterator():
        for words in item_windows(text, window):
            patterns[words] |= set() if item_id is None else {item_id}
            if len(patterns) >= max_windows:
                yield dict(patterns)
                patterns.clear()
    yield dict(patterns)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [(start, end) for start, end in merged]


def _scan(patterns: Patterns):
    built: list[list[WordSearch]] = []  # the tables are made once in each worker

    @pandas_udf(SCAN_TYPE)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        if not built:
            built.append(_searches(patterns))
        for texts, before in batches:
            rows = []
            for text, spans, items in zip(texts, before["spans"], before["items"], strict=True):
                words = plain_words(text)
                hits = [(s["start"], s["end"]) for s in spans] if spans is not None else []
                found = set(items) if items is not None else set()
                for search in built[0]:
                    for start, names in search.find(words):
                        hits.append((start, start + search.length))
                        found |= names
                rows.append((len(words), [{"start": a, "end": b} for a, b in merge_spans(hits)], sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW,
                       max_windows: int = 200_000, out: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``out``: n_words, spans of hit words, and the sorted ids of the items found.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters; null has none.
    ``benchmark`` holds item_id and text.  Its windows are searched in blocks of ``max_windows``, the
    most that is sent to the executors at a time; a further block goes on from the result of the one before.
    Items without an id count as hits but are not listed; rows that share an id are one item.  An empty
    benchmark hits nothing.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    found = docs.withColumn(out, F.lit(None).cast(SCAN_TYPE))
    for i, patterns in enumerate(_blocks(items, window, max_windows)):
        found = materialize(found, "decontaminated") if i else found
        found = found.withColumn(out, _scan(patterns)(F.col(text_col).cast("string"), F.col(out)))
    return found


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of how many items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id", "contamination.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item, all columns kept."""
    found = find_contamination(docs, benchmark, text_col, out="_contamination")
    return found.where(F.size("_contamination.spans") == 0).drop("_contamination")
