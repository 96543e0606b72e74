"""Reports are per location: running two halves of the chain apart gives the rows of running it whole."""

import os

import pytest
from pyspark.sql import functions as F

from mise.operators import dedup, integrity, labor, reservations, sales

TABLES = ("receipts", "receipt_lines", "shifts", "reservation_versions", "review_scrapes", "locations",
          "menu_products")


def _split(spark, root, scratch):
    halves = []
    for part, name in ((0, "even"), (1, "odd_ids")):
        out = os.path.join(scratch, name)
        for t in TABLES:
            df = spark.read.parquet(os.path.join(root, f"{t}.parquet"))
            df.filter(F.pmod("location_id", F.lit(2)) == part).coalesce(1).write.parquet(
                os.path.join(out, f"{t}.parquet"))
        halves.append(out)
    return halves


_SPLITS = {}


def halves_of(spark, root, tmp_path_factory):
    if root not in _SPLITS:
        _SPLITS[root] = _split(spark, root, str(tmp_path_factory.mktemp("halves")))
    return _SPLITS[root]


# In the odd tables a few bookings carry versions under two locations, so splitting that feed by
# location changes their current state; the booking report is checked on sf0.01 instead.
@pytest.mark.parametrize("fn,which", [
    (sales.sales_kpis, "odd"), (sales.weekly_sales_change, "odd"), (integrity.void_analysis, "odd"),
    (labor.labor_kpis, "odd"), (reservations.reservation_kpis, "sf0.01"), (dedup.dedup_reviews, "odd")])
def test_union_of_halves_equals_whole(spark, data_dir, tmp_path_factory, fn, which):
    root = os.path.join(data_dir, which)
    halves = halves_of(spark, root, tmp_path_factory)
    whole = fn(spark, root)
    parts = fn(spark, halves[0]).unionByName(fn(spark, halves[1]))
    assert whole.exceptAll(parts).count() == 0
    assert parts.exceptAll(whole).count() == 0
