"""Spark session settings and shared working folders.

Every job in this library is a lazy DataFrame plan; the session decides how it
runs.  The settings below are the ones the plans rely on:

* ``spark.sql.session.timeZone=UTC`` so that hour and weekday extraction never
  depends on the machine's zone (timestamps are naive local time of the
  restaurant, stored as ``timestamp_ntz``).
* ANSI mode stays on; every ratio goes through ``try_divide``.
* Adaptive query execution with partition coalescing and skew-join splitting,
  because one location can hold a large share of all rows.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "mise", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the plans assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    It must be one that all executors share, so it has to be configured
    (``spark.checkpoint.dir``); only a local session gets a private folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(conf or tempfile.mkdtemp(prefix="mise-ckpt-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The checkpoint directory is read from the session (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  Only when none is configured, as in a
    local test session, a private temporary folder is created and registered.
    """
    base = ensure_checkpoint_dir(spark).removeprefix("file:")
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once per application, for the functions that run in Python there."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp()) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as file:
        for module in sorted(package.rglob("*.py")):
            file.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)
