"""Shared pieces of the streaming jobs.

Every job follows one pattern:

* the export folder is read as a file stream with the declared schema, a few
  files per micro-batch;
* re-sent copies are dropped by Spark's stateful ``dropDuplicates`` on the row id.  No row is too
  late to count, so the ids stay in the state store, which should be on disk
  (``mise.session`` sets the RocksDB store);
* each micro-batch is written by ``foreachBatch`` into a new folder
  ``<out>/batch=<id>/attempt=<random>``.  A batch that is re-run after a
  failure has the same id and the same rows (the de-duplication state is
  restored from the checkpoint); readers take exactly one complete attempt per
  batch id, so outputs count once across restarts and nothing is ever deleted;
* the current table is read back from those attempts with a batch query;
* ``compact_batches`` merges what has been written so far into a folder
  ``<out>/upto=<id>``.  Readers start from the newest one and add the batches
  after it, so neither their work nor the number of files they open grows with
  the number of batches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mise.sources.raw import list_names, path_exists
from mise.sources.schemas import RAW_SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """The export folder of ``table`` as a stream of rows with its declared schema."""
    return (spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def without_copies(stream: DataFrame, key: list[str]) -> DataFrame:
    """Drop re-sent copies of a row, however late and in whichever micro-batch they arrive."""
    return stream.dropDuplicates(key)


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of batch ``batch_id`` under ``out``."""
    target = os.path.join(out, f"batch={batch_id:09d}", f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(target)


def batch_writer(out: str, transform):
    """A foreachBatch function writing ``transform(batch)`` as an attempt of its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), out, batch_id)

    return write


def run_available(stream: DataFrame, writer, checkpoint: str, mode: str = "append") -> None:
    """Process everything that has landed, in micro-batches, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete attempt, by name, under ``folder``."""
    attempts = sorted(n for n in list_names(spark, folder) if n.startswith("attempt="))
    paths = (os.path.join(folder, a) for a in attempts)
    return next((p for p in paths if path_exists(spark, os.path.join(p, "_SUCCESS"))), None)


def _numbered_paths(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """(last batch id held, path) of the newest compacted table and of each batch after it."""
    names = sorted(list_names(spark, out))
    found = []
    for name in reversed([n for n in names if n.startswith("upto=")]):
        if path := _complete_attempt(spark, os.path.join(out, name)):
            found.append((int(name.removeprefix("upto=")), path))
            break
    compacted = found[0][0] if found else -1
    for name in names:
        if name.startswith("batch=") and int(name.removeprefix("batch=")) > compacted:
            if path := _complete_attempt(spark, os.path.join(out, name)):
                found.append((int(name.removeprefix("batch=")), path))
    return found


def batch_paths(spark: SparkSession, out: str) -> list[str]:
    """The folders that together hold every batch's rows once, in batch order."""
    return [path for _, path in _numbered_paths(spark, out)]


def compact_batches(spark: SparkSession, out: str, schema: str,
                    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, least: int = 2) -> None:
    """Merge all batches written so far into one table, from which later reads start.

    ``merge`` may sum up rows, as long as reading its result gives the same table as reading the
    rows.  Run it now and then, while the stream is stopped or running: a batch that is written
    meanwhile, or again after a failure, still counts once.  Fewer than ``least`` tables stay as they are.
    """
    found = _numbered_paths(spark, out)
    if len(found) < least:
        return
    rows = spark.read.schema(schema).parquet(*(path for _, path in found))
    target = os.path.join(out, f"upto={found[-1][0]:09d}", f"attempt={uuid.uuid4().hex}")
    merge(rows).write.mode("errorifexists").parquet(target)


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows written so far by a streaming job, one attempt per batch (empty before the first batch)."""
    paths = batch_paths(spark, out)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)

