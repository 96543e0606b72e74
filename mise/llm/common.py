"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.session import ensure_checkpoint_dir

#: Maps A-Z to a-z and every ASCII byte that is neither a letter nor a digit to a space; other bytes stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
#: Maps A-Z to a-z only.
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The column that tells rows apart, even those that share an id or have none.
ROW_KEY = "_row_key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives the planner the real size of the table.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs``, written, with a row key: different for every row, ordered by id with nulls last."""
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    return materialize(docs.withColumn(ROW_KEY, key), "keyed-rows")


def keep_rows(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose row key is in ``keys``, without the key."""
    kept = keys.select(F.col(f"{ROW_KEY}.row").alias("_kept_row"))
    return keyed.join(kept, F.col(f"{ROW_KEY}.row") == F.col("_kept_row"), "left_semi").drop(ROW_KEY)


def bounded_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` (at least one row)."""
    for batch in batches:
        rows = max(1, batch.num_rows * max_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8 bytes; null has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []
