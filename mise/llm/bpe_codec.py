"""BPE encoding and decoding through a table of distinct words.

Texts are cut into BPE words in Spark's tasks.  Each word that a task has not met before is encoded
once and kept in its word table; a text's ids are the table's rows joined in word order.  Decoding
joins the ids with the table of pieces and concatenates their bytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.llm.bpe import DEFAULT_TOKENIZER, byte_alphabet, splitter
from mise.llm.common import bounded_batches, read_table
from mise.session import ship_package


class WordTable:
    """Ids of each distinct word met so far, as int32 bytes; emptied when it holds ``max_words``."""

    def __init__(self, path: str, max_words: int = 250_000):
        self.words = splitter(path)
        self.words.tokenizer.no_truncation()
        self.words.tokenizer.no_padding()
        self.max_words = max_words
        self.ids: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.ids) + len(words - self.ids.keys()) > self.max_words:
            self.ids.clear()
        new = list(words - self.ids.keys())
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            for word, encoded in zip(part, self.words.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.ids[word] = array("i", encoded.ids).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        split = [[(self.words.split(part), special) for part, special in self.words.parts(text)] for text in texts]
        self.learn({word for parts in split for words, _ in parts for word in words})
        coded = [b"".join([x for words, special in parts for x in (
            *map(self.ids.__getitem__, words), array("i", [self.words.special[special]] if special else []).tobytes())])
            for parts in split]
        offsets = np.cumsum([0, *(len(c) // 4 for c in coded)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))


class PieceTable:
    """The bytes of each id; unknown ids have none."""

    def __init__(self, path: str):
        vocabulary = splitter(path).tokenizer.get_vocab()
        to_byte = {letter: byte for byte, letter in enumerate(byte_alphabet())}
        pieces = [b""] * (max(vocabulary.values()) + 2)
        for piece, i in vocabulary.items():
            pieces[i] = bytes(to_byte[c] for c in piece)
        self.pieces = pa.array(pieces, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null gives an empty text."""
        flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        unknown = len(self.pieces) - 1
        joined = self.pieces.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
        # The pieces lie one behind the other in memory, so a text is a stretch of it.
        _, starts, data = joined.buffers()
        starts = np.frombuffer(starts, np.int32, len(joined) + 1) if len(joined) else np.zeros(1, np.int32)
        bounds = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[bounds].tobytes()), data or pa.py_buffer(b"")])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids cut within a character
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _words(path: str) -> WordTable:
    return WordTable(path)


@lru_cache(maxsize=1)
def _pieces(path: str) -> PieceTable:
    return PieceTable(path)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str = DEFAULT_TOKENIZER, decode: bool = False) -> DataFrame:
    """(id, ``ids`` array<int>), one row per row of ``docs``; with ``decode`` also ``decoded``, the text of the ids.

    No special tokens are added; special strings in a text get their ids.  Null counts as empty and
    has no ids.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 2 << 20):
            ids = _words(tokenizer).encode([t or "" for t in batch.column(1).to_pylist()])
            decoded = [_pieces(tokenizer).decode(ids)] if decode else []
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, *decoded], ["id", "ids", "decoded"][:2 + decode])

    ship_package(docs.sparkSession)
    fields = [T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
              T.StructField("decoded", T.StringType())]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, T.StructType(fields[:2 + decode])).withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids",
               tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """(id, ids, ``decoded`` string): special tokens are kept, unknown ids and nulls give nothing."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 2 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns, _pieces(tokenizer).decode(batch.column(1))], ["id", "ids", "decoded"])

    ship_package(encoded.sparkSession)
    schema = T.StructType([T.StructField("id", encoded.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return (encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
            .mapInArrow(decode, schema).withColumnRenamed("id", id_col).withColumnRenamed("ids", ids_col))


def digest_codec(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Encode and decode ``docs`` and digest both results, for comparing runs and tokenizers."""
    coded = encode_texts(docs, tokenizer=tokenizer, decode=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_codec_digests(spark: SparkSession, folder: str, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return digest_codec(read_table(spark, folder, "documents"), tokenizer)
