"""Finds stretches of a text that repeat the same words over and over, and collapses them.

A run is a stretch in which every word equals the one ``period`` words before.  A table of active
lags is kept while the words go by: a word that has an earlier occurrence ``lag`` words back lengthens
the match of that lag, and a lag whose match ends with enough words gives a run.

Frequent words have far too many earlier occurrences to follow them all.  An occurrence only matters if the
words after it agree as well, for a run of period q matches for at least 2 q words.  So words are
looked up together with the 2, 4, 8, ... words that follow.  With a context of at least q words the nearest
earlier occurrence lies exactly q words back anywhere inside a run (a nearer one would make its period
shorter), which leaves one lag for each word and context.  Words whose context never recurs are dropped
before it is doubled, so that ordinary text costs little and a text of n words n log n at worst.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.llm.common import bounded_batches
from mise.session import ship_package

#: A run holds its period this many times at least, and this many words.
MIN_PERIODS = 3
MIN_WORDS = 24

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, length, period) of every run in ``words``, numbers that are equal for equal words; by start, then period."""
    least = max(min_words, MIN_PERIODS)
    names, at, context, found = words.astype(np.int64), np.arange(len(words)), 1, [np.empty((0, 3), np.int64)]
    first = 1 << ((least * (MIN_PERIODS - 1) // MIN_PERIODS).bit_length() - 1)
    while len(at):
        order = np.argsort(names[at], kind="stable")
        same = np.diff(names[at][order]) == 0
        if context >= first:
            word, lag = at[order][1:][same], np.diff(at[order])[same]
            active = (lag <= context) & ((lag > context // 2) | (context == first))
            by_word = np.argsort(word[active])
            found.append(_ended(word[active][by_word], lag[active][by_word], context, least))
        # Number the contexts that recur, then join each with the one that follows it.
        recurs = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        number = np.cumsum(np.concatenate([[True], ~same]))
        joined = np.zeros(len(words) + context, np.int64)
        joined[at[order][recurs]] = number[recurs]
        at = np.flatnonzero((joined[:-context] > 0) & (joined[context:] > 0))
        names = joined[:-context] * (len(words) + 1) + joined[context:]
        context *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _ended(word: np.ndarray, lag: np.ndarray, context: int, least: int) -> np.ndarray:
    """Runs of the lags that stay active from one word to the next for long enough."""
    if not len(word):
        return np.empty((0, 3), np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(word) != 1) | (np.diff(lag) != 0)]))
    period = lag[begins]
    length = np.diff([*begins, len(word)]) + context - 1 + period
    long_enough = length >= np.maximum(least, MIN_PERIODS * period)
    return np.stack([word[begins] - period, length, period], axis=1)[long_enough]


def _strongest(runs: list[dict]) -> dict | None:
    return max(runs, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, runs, strongest, collapsed_text), one row per row of ``docs``.

    ``runs`` lists (start, length, period) in words, counted from 0, by start and then period;
    ``strongest`` is the one that repeats most often, the earliest and then the shortest period if several do.
    ``collapsed_text`` keeps the first period of each run and all words outside, joined by one space.
    Words are separated by ASCII white space.  Null and empty texts have no words and no runs; repeated rows
    and rows without an id are treated one by one, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            numbers: dict[bytes, int] = {}
            texts = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            # One sequence for the whole batch; a number of its own after each text keeps runs within texts.
            coded = [n for i, words in enumerate(texts) for n in (*[numbers.setdefault(w, len(numbers)) for w in words], -1 - i)]
            begins = np.cumsum([0, *[len(words) + 1 for words in texts]])
            runs = find_runs(np.array(coded, np.int64), min_words)
            of_text: list[list[dict]] = [[] for _ in texts]
            gone = np.zeros(len(coded), bool)
            for i, start, length, period in zip((np.searchsorted(begins, runs[:, 0], "right") - 1).tolist(), *runs.T.tolist(), strict=True):
                of_text[i].append({"start": start - int(begins[i]), "length": length, "period": period})
                gone[start + period:start + length] = True
            kept = [b" ".join([w for w, x in zip(words, gone[a:a + len(words)].tolist(), strict=True) if not x] if found else words).decode()
                    for words, a, found in zip(texts, begins[:-1].tolist(), of_text, strict=True)]
            run = pa.struct([(c, pa.int64()) for c in RUN.names])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(of_text, pa.list_(run)), pa.array(map(_strongest, of_text), run), pa.array(kept, pa.string())],
                ["id", "runs", "strongest", "collapsed_text"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([texts.schema["id"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("strongest", RUN),
                           T.StructField("collapsed_text", T.StringType())])
    return texts.mapInArrow(collapse, schema).withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
