"""Exact de-duplication by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes, taken modulo two primes.  Fingerprints of
neighbouring chunks combine by shifting the left one by the length of the right one, so a huge
document is hashed chunk by chunk, in parallel if need be, with the same result.  Texts of equal
fingerprints are then compared chunk by chunk in a grouped aggregation, so that a collision can
never merge two different texts and no group of copies meets in one task.

Equality ignores white space: the characters space and U+0009 to U+000D are deleted first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mise.llm.common import ROW_KEY, bounded_batches, keep_rows, materialize, read_table, with_row_keys
from mise.session import ship_package

#: Two primes just below 2**31, and the base of the polynomial.
MODULI = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
CHUNK = 1 << 16

Fingerprint = tuple[int, ...]


def _powers(modulus: int) -> np.ndarray:
    powers = np.ones(CHUNK, np.int64)
    for i in range(1, CHUNK):
        powers[i] = powers[i - 1] * BASE % modulus
    return powers[::-1].copy()


_POWERS: dict[int, np.ndarray] = {}


def chunk_fingerprint(chunk: bytes, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Polynomial value of up to ``CHUNK`` bytes for each modulus, then their number."""
    values = np.frombuffer(chunk, np.uint8).astype(np.int64) + 1
    found = []
    for m in moduli:
        if m not in _POWERS:
            _POWERS[m] = _powers(m)
        found.append(int(values @ _POWERS[m][CHUNK - len(values):]) % m)
    return (*found, len(chunk))


def combine(left: Fingerprint, right: Fingerprint, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    """Fingerprint of two neighbouring pieces, from those of the pieces."""
    shifted = ((a * pow(BASE, right[-1], m) + b) % m for a, b, m in zip(left, right, moduli, strict=False))
    return (*shifted, left[-1] + right[-1])


def fingerprint(data: bytes, moduli: tuple[int, ...] = MODULI) -> Fingerprint:
    chunks = (chunk_fingerprint(data[i:i + CHUNK], moduli) for i in range(0, max(len(data), 1), CHUNK))
    return reduce(lambda a, b: combine(a, b, moduli), chunks)


def normalised(text: str | None) -> bytes:
    return b"".join((text or "").encode().split())


def _fingerprints(moduli: tuple[int, ...]):
    @pandas_udf("high long, low long, n_bytes long, n_chars long, sha256 string")
    def fingerprints(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = normalised(text)
            rows.append((*fingerprint(data, moduli), len(text or ""), hashlib.sha256(data).hexdigest()))
        return pd.DataFrame(rows, columns=["high", "low", "n_bytes", "n_chars", "sha256"])

    return fingerprints


def _chunks(moduli: tuple[int, ...]):
    """The chunks of every text under the text's fingerprint."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            rows = []
            for text in batch.column(0).to_pylist():
                data = normalised(text)
                key = fingerprint(data, moduli)
                rows += [(*key, i // CHUNK, data[i:i + CHUNK]) for i in range(0, max(len(data), 1), CHUNK)]
            types = [*[pa.int64()] * 4, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             ["high", "low", "n_bytes", "part", "data"])

    return cut


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     moduli: tuple[int, ...] = MODULI) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters stays, then the smallest id (null counts as the
    largest).  Of rows that also share the id, all are reported as kept.  Null counts as empty, and all empty
    texts are equal.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    key = ["high", "low", "n_bytes"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = materialize(texts.select("id", _fingerprints(moduli)("text").alias("f")).select("id", "f.*"), "fingerprints")
    # Copies collapse in each task before the shuffle; a group is proven if every chunk has one value.
    compared = (texts.select("text").mapInArrow(_chunks(moduli), "high long, low long, n_bytes long, part long, data binary")
                .groupBy(*key, "part").agg(F.min("data").alias("least"), F.max("data").alias("most")))
    collided = materialize(compared.where("least <> most").select(key).distinct().withColumn("collided", F.lit(True)),
                           "collisions")
    exact = (prints.join(collided, key, "left")
             .withColumn("text_key", F.when(F.col("collided"), F.col("sha256")).otherwise(""))
             .drop("collided"))
    key = [*key, "text_key"]
    first = F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"))
    groups = exact.groupBy(key).agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    keep_id = F.col("first.id")
    return exact.join(groups, key).select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("sha256").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    keyed = with_row_keys(docs, id_col)
    return keep_rows(keyed, duplicate_groups(keyed, ROW_KEY, text_col).where("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    return duplicate_groups(read_table(spark, folder, "documents"))
