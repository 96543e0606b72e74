"""Exact token counts at every prefix of a text, by dynamic programming.

``prefix_token_counts`` stores, for each document, how many tokens each of its prefixes has when
it is encoded by itself.  Budget and truncation questions ("how many tokens do the first 2,000
characters have", "how much of the text fits in 1,024 tokens") are then look-ups in that array.

The count of a prefix is one more than the count of the prefix that its last token leaves.  The
last token is the one suffix that is a token and may follow the last token of what it leaves;
two tokens may follow each other if the tokenizer encodes their joint text as just these two.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.llm.bpe import DEFAULT_TOKENIZER, byte_alphabet, splitter
from mise.llm.common import bounded_batches, read_table
from mise.session import ship_package

SPACE_RUN = regex.compile(r"\s{2,}(?=\S)")


class PrefixCounter(dict):
    """Word -> counts of its prefixes (int32 bytes, one for each character); filled as words turn up."""

    def __init__(self, path: str, max_words: int = 500_000, max_pairs: int = 2_000_000):
        super().__init__()
        self.words = splitter(path)
        self.model = self.words.tokenizer.model
        self.letters = dict(enumerate(byte_alphabet()))
        self.max_words, self.max_pairs = max_words, max_pairs
        # A token that the merges never produce can't end a prefix.
        self.tokens = {t for t in self.words.tokenizer.get_vocab() if t not in self.words.special
                       and len(self.model.tokenize(t)) == 1}
        self.longest = max(map(len, self.tokens))
        self.pairs: dict[str, bool] = {}

    def follows(self, left: str, right: str) -> bool:
        if len(self.pairs) >= self.max_pairs:
            self.pairs.clear()
        fits = [t.value for t in self.model.tokenize(left + right)] == [left, right]
        self.pairs[left + " " + right] = fits  # no token holds a space in the byte alphabet
        return fits

    def learn(self, words: set[str]) -> None:
        """Add the tables of new words; in sorted order, each goes on from the prefix it shares with the one before."""
        if len(self) + len(words) > self.max_words:
            self.clear()
        tokens, pairs, longest = self.tokens, self.pairs, self.longest
        before, last, count = "", [""], [0]
        for word in sorted(words):
            encoded = word.encode().decode("latin-1").translate(self.letters)
            shared = 0
            for a, b in zip(before, encoded, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], count[shared + 1:]
            before = encoded
            for end in range(shared + 1, len(encoded) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = encoded[start:end]
                    if token in tokens:
                        fits = pairs.get(last[start] + " " + token) if start else True
                        if fits or fits is None and self.follows(last[start], token):
                            last.append(token)
                            count.append(count[start] + 1)
                            break
            at = range(1, len(encoded) + 1)
            if len(encoded) > len(word):  # the byte positions at which characters end
                at = accumulate([len(c.encode()) for c in word])
            table = array("i", [count[i] for i in at])
            if len(word) == 3 and word[0] == "'" and word[1] in "rvl":  # cut short, these are two words
                table[1] = 2
            self[word] = table.tobytes()

    def __missing__(self, word: str) -> bytes:
        self.learn({word})
        return self[word]

    def _plain(self, text: str, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty(0, np.int32)
        within = np.frombuffer(b"".join([self[w] for w in words]), np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = within[np.cumsum(lengths) - 1]
        counts = within + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, lengths)
        for run in SPACE_RUN.finditer(text):  # a prefix that ends with white space has it as one word
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = before + np.frombuffer(self[run[0]], np.int32)[-1]
        return counts

    def counts(self, text: str, words: list[str] | None = None) -> np.ndarray:
        """Tokens of text[:1], text[:2], ..., text; ``words``: the text as split without regard to special tokens."""
        parts = self.words.parts(text)
        if words is not None and len(parts) == 1:
            return self._plain(text, words)
        found, before = [np.empty(0, np.int32)], 0
        for part, special in parts:
            whole = part + (special or "")
            counts = self._plain(whole, self.words.split(whole)) + np.int32(before)
            if special:
                counts[-1] = (counts[len(part) - 1] if part else before) + 1
            found.append(counts)
            before = counts[-1] if len(counts) else before
        return np.concatenate(found)


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``prefix_tokens``.

    ``prefix_tokens[i]`` is the exact number of tokens of the first i+1 characters encoded by
    themselves, without added special tokens; special strings in the text count as the library has
    them by default.  Null and empty texts have an empty array.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in bounded_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            split = [counter.words.split(t) for t in texts]
            counter.learn(set(chain.from_iterable(split)) - counter.keys())
            arrays = [counter.counts(t, words) for t, words in zip(texts, split, strict=True)]
            offsets = np.cumsum([0, *map(len, arrays)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))],
                ["id", "n_bytes", "prefix_tokens"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(count, schema).withColumnRenamed("id", id_col))


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters (all of them if the text is shorter)."""
    n_chars = F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.size(prefix_tokens))
    return F.when(n_chars <= 0, 0).otherwise(F.get(prefix_tokens, n_chars - 1))


def chars_in_budget(prefix_tokens: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens."""
    return F.when(F.size(prefix_tokens) <= budget, F.size(prefix_tokens)).when(
        F.element_at(prefix_tokens, -1) <= budget, F.size(prefix_tokens)).otherwise(
        F.size(prefix_tokens) - F.coalesce(F.array_position(
            F.transform(F.reverse(prefix_tokens), lambda n: n <= budget), True), F.size(prefix_tokens) + 1) + 1)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024,
                          tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Token count of every document, whether it exceeds ``limit``, and how many characters fit in it."""
    counted = prefix_token_counts(read_table(spark, folder, "documents"), tokenizer=tokenizer)
    n_tokens = tokens_of_prefix(F.col("prefix_tokens"), F.size("prefix_tokens")).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"),
                          chars_in_budget(F.col("prefix_tokens"), limit).cast("long").alias("chars_in_limit"))
