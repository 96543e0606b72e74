"""Shared inputs of a multi-report run.

Spark's cache is matched by plan: once the landed frames of a folder are
persisted, every report of the run that builds the same frame reads the cached
copy instead of re-scanning and re-shuffling the exports.  Storage is memory
and disk, so a lost executor only recomputes its partitions from lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import contextmanager
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from mise.operators import delivery, integrity, labor, menu, reservations, sales
from mise.sources import landed
from mise.sources.raw import Exports, exports_of, read_raw

#: Exports that a report run can do without.
OPTIONAL_EXPORTS = ("receipt_lines", "tenders", "shifts", "delivery_orders", "reservation_versions", "guests",
                    "menu_products", "locations")
#: Spark's names for the errors of a missing or damaged file; any other error ends the run.
UNREADABLE = ("PATH_NOT_FOUND", "FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")


def is_readable(spark: SparkSession, root: str, name: str) -> bool:
    """Whether an export is there and all its files open; only the files' footers are read."""
    try:
        read_raw(spark, root, name).count()
    except (PySparkException, Py4JJavaError) as error:
        if not any(reason in str(error) for reason in UNREADABLE):
            raise
        return False
    return True


def readable_exports(spark: SparkSession, root: str | Exports) -> Exports:
    """``root`` with the optional exports that are missing or damaged marked to be read as empty.

    Reports that combine several domains then keep the figures of those that are there.
    """
    failed = [name for name in OPTIONAL_EXPORTS if not is_readable(spark, root, name)]
    exports = exports_of(root)
    return replace(exports, missing=exports.missing | {*failed})


#: Lets Spark give a persisted frame as many partitions as its size needs, not one for each shuffle partition.
PARTITIONS_BY_SIZE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def persist_all(builds: Iterable[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Persist frames in the given order; one whose export is absent is left out, as its reports yield empty sections."""
    frames = []
    for build in builds:
        try:
            frames.append(build().persist(StorageLevel.MEMORY_AND_DISK))
        except AnalysisException:
            continue
    return frames


@contextmanager
def landed_inputs_cached(spark: SparkSession, root: str):
    """Persist the de-duplicated frames every report starts from, for the duration of a run.

    Bill lines, by far the largest export, are not kept themselves but added up once: per item, and as the
    discounts of each location.
    """
    frames = persist_all((
        lambda: landed.closed_bills(spark, root), lambda: landed.receipts(spark, root),
        lambda: landed.item_sales(spark, root), lambda: integrity.discount_rate(spark, root),
        lambda: landed.tenders(spark, root, paid_only=True),
        lambda: landed.shifts(spark, root), lambda: landed.delivery(spark, root),
        lambda: landed.reservations(spark, root)))
    try:
        yield
    finally:
        for f in frames:
            f.unpersist()


@contextmanager
def common_figures_cached(spark: SparkSession, root: str):
    """Persist the figures that several reports share, for the duration of a run.

    These are a row for each location, and one for each of its menu items, so they stay small however many bills there are.
    """
    before = spark.conf.get(PARTITIONS_BY_SIZE)
    spark.conf.set(PARTITIONS_BY_SIZE, "true")
    try:
        frames = persist_all((
            lambda: read_raw(spark, root, "receipts").select("location_id").distinct(),
            lambda: menu.item_rollup(spark, root), lambda: sales.sales_kpis(spark, root), lambda: labor.labor_kpis(spark, root),
            lambda: delivery.delivery_kpis(spark, root), lambda: reservations.reservation_kpis(spark, root)))
    finally:
        spark.conf.set(PARTITIONS_BY_SIZE, before)
    try:
        yield
    finally:
        for f in frames:
            f.unpersist()
