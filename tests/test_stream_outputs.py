"""A micro-batch re-run after a failure writes a second attempt; readers count the batch once."""

import os

from mise.streaming.common import batch_paths, read_batches, write_batch


def test_replayed_batch_counts_once(spark, scratch):
    out = os.path.join(scratch, "deltas")
    rows = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    write_batch(rows, out, 0)
    write_batch(rows, out, 0)
    write_batch(rows.limit(1), out, 1)
    assert len(batch_paths(spark, out)) == 2
    assert read_batches(spark, out, "k int, v int").count() == 3
    assert len(os.listdir(os.path.join(out, "batch=000000000"))) == 2


def test_no_batches_reads_empty(spark, scratch):
    assert read_batches(spark, os.path.join(scratch, "none"), "k int").count() == 0
