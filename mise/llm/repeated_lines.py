"""Removes lines that many documents share, such as menus, footers and notices.

Most lines occur once and should never travel.  Two Bloom filters tell which ones may repeat: a line whose
hash the first filter has seen before enters the second.  The filters are split by hash, so that each task
fills one part of both in bounded memory.  Only lines found in the second filter are then grouped by
their full digest, which counts their documents exactly and chooses the one that keeps them.

The second filter goes to every executor.  It has sixteen bits for each long line, 128 MB at most; beyond
that more lines are suspected in vain and shuffled, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from mise.llm.common import LOWER_BYTES, bounded_batches, materialize, read_table
from mise.session import ship_package

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BITS_PER_LINE = 16
MAX_BITS = 1 << 30


def line_keys(text: str | None, min_chars: int) -> dict[bytes, list[int]]:
    """The long lines of a text, stripped and with A-Z lower-cased, and where each stands."""
    keys: dict[bytes, list[int]] = {}
    for i, line in enumerate((text or "").encode().translate(LOWER_BYTES).split(b"\n")):
        line = line.strip()
        if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
            keys.setdefault(line, []).append(i)
    return keys


def _bits(hashes: np.ndarray, parts: int, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash within its part of a filter."""
    rest = hashes // np.uint64(parts)
    return (rest % np.uint64(part_bits)).astype(np.int64), (rest // np.uint64(part_bits) % np.uint64(part_bits)).astype(np.int64)


def _hashes(min_chars: int, parts: int):
    """(part, hashes) of all long lines; a line that several documents of a batch share appears twice."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            found = np.array([xxh3_64_intdigest(k) for t in batch.column(0).to_pylist() for k in line_keys(t, min_chars)], np.uint64)
            hashes, times = np.unique(found, return_counts=True)
            hashes = np.repeat(hashes, np.minimum(times, 2))
            part = (hashes % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            of_part, begins = np.unique(part[order], return_index=True)
            pieces = np.split(hashes[order], begins[1:]) if len(of_part) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(of_part, pa.int32()), pa.array([len(p) for p in pieces], pa.int64()), pa.array([p.tobytes() for p in pieces], pa.binary())],
                ["part", "n", "hashes"])

    return find


def _twice_seen(parts: int, part_bits: int):
    """Fill both filters with the hashes of each part in turn; (part, bits) of the second one."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, once, twice = None, np.zeros(0, bool), np.zeros(0, bool)
        done = lambda: pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["part", "bits"])
        for batch in batches:
            for this, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if this != part:
                    if part is not None:
                        yield done()
                    part, once, twice = this, np.zeros(part_bits, bool), np.zeros(part_bits, bool)
                hashes, times = np.unique(np.frombuffer(data, np.uint64), return_counts=True)
                a, b = _bits(hashes, parts, part_bits)
                again = (once[a] & once[b]) | (times > 1)
                twice[a[again]] = twice[b[again]] = True
                once[a] = once[b] = True
        if part is not None:
            yield done()

    return fill


def suspected_lines(texts: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, text_hash, line, at) of the long lines of (id, text_hash, text) that may occur in several rows.

    ``line`` is a digest of the line, ``at`` its line numbers.  No line that does occur in several rows is missing.
    """
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashes = materialize(texts.select("text").mapInArrow(_hashes(min_chars, parts), "part int, n long, hashes binary"), "line-hashes")
    n_lines = hashes.agg(F.sum("n")).first()[0] or 0
    part_bits = -(-min(MAX_BITS, BITS_PER_LINE * n_lines + 1024) // parts // 8) * 8
    filled = (hashes.repartition(parts, "part").sortWithinPartitions("part").select("part", "hashes")
              .mapInArrow(_twice_seen(parts, part_bits), "part int, bits binary"))
    twice = np.zeros((parts, part_bits // 8), np.uint8)
    for row in filled.toLocalIterator():  # MAX_BITS in all
        twice[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(twice)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            keys = [(i, k, at) for i, t in enumerate(batch.column(2).to_pylist()) for k, at in line_keys(t, min_chars).items()]
            hashes = np.array([xxh3_64_intdigest(k) for _, k, _ in keys], np.uint64)
            part = (hashes % np.uint64(parts)).astype(np.int64)
            held = np.ones(len(keys), bool)
            for bit in _bits(hashes, parts, part_bits):
                held &= (shared.value[part, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
            found = [keys[i] for i in np.flatnonzero(held).tolist()]
            rows = pa.array([i for i, _, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array([blake2b(k, digest_size=32).digest() for _, k, _ in found], pa.binary()),
                 pa.array([at for _, _, at in found], pa.list_(pa.int32()))],
                ["id", "text_hash", "line", "at"])

    schema = T.StructType([texts.schema["id"], texts.schema["text_hash"], T.StructField("line", T.BinaryType()),
                           T.StructField("at", T.ArrayType(T.IntegerType()))])
    return texts.select("id", "text_hash", "text").mapInArrow(suspect, schema)


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches):
        n_lines, n_dropped, kept = [], [], []
        for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines, gone = (text or "").split("\n"), set(dropped or ())
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
            kept.append("\n".join([line for i, line in enumerate(lines) if i not in gone]) if gone else text or "")
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())],
            ["id", "n_lines", "n_dropped", "kept_text"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, n_lines, n_dropped, kept_text), one row per row of ``docs``.

    A line of at least ``min_chars`` characters that ``min_documents`` documents hold is dropped from all but
    the one with the largest id.  Lines are compared without white space at their ends and without the case of
    A-Z.  Null and empty texts have one empty line.  Rows that share an id are one document and keep or lose
    a line together; rows without an id don't count as documents and lose what is dropped anywhere.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    suspected = materialize(suspected_lines(texts, min_chars), "suspected-lines")
    shared = (suspected.groupBy("line").agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
              .where(F.col("documents") >= min_documents).select("line", "keeper"))
    dropped = (suspected.join(shared, "line").where("id is null or id < keeper")
               .select(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text"), "at").distinct()
               .groupBy("of_id", "of_text").agg(F.flatten(F.collect_list("at")).alias("dropped")))
    same_row = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text"))
    schema = T.StructType([texts.schema["id"], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                           T.StructField("kept_text", T.StringType())])
    return texts.join(dropped, same_row, "left").select("id", "text", "dropped").mapInArrow(_without_lines, schema).withColumnRenamed("id", id_col)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document go because many documents share them, and a digest of what is left."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
