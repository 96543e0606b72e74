"""Upserting the reservation change feed in increments equals merging the whole feed."""

import os

from pyspark.sql import functions as F

from mise.operators import reservations
from mise.sources.raw import read_raw


def test_increments_in_any_order_with_replay(spark, odd, scratch):
    store = os.path.join(scratch, "bookings")
    feed = read_raw(spark, odd, "reservation_versions")
    part = F.pmod(F.xxhash64("reservation_id", "updated_at"), F.lit(3))
    increments = [feed.filter(part == i) for i in (2, 0, 1)]
    for inc in increments:
        current = reservations.apply_feed(spark, inc, store)
    current = reservations.apply_feed(spark, increments[1], store)
    expect = reservations.merge_reservations(spark, odd)
    key = ["reservation_id"]
    assert current.count() == expect.count()
    diff = current.exceptAll(expect).count() + expect.exceptAll(current).count()
    assert diff == 0
    assert current.join(expect, key).count() == expect.count()
