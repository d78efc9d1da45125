"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zone-less timestamps are interpreted in UTC, adaptive
# execution re-plans joins and coalesces shuffle partitions at run time, and skewed
# join partitions are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crumbline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime-changeable defaults on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir``. Where that is not set, a folder inside
    ``spark.sql.warehouse.dir`` serves, which a cluster shares as well. Jobs never fall back
    to a machine-local temporary folder.
    """
    context = spark.sparkContext
    value = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_job_state"
    if not context.getCheckpointDir():
        context.setCheckpointDir(value)
    return value.rstrip("/")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go as soon as its result is stored.

    Otherwise they fill the executors' disks until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that a lost executor costs
    no more than the steps after it."""
    return store(df, f"{shared_dir(df.sparkSession)}/steps-{uuid.uuid4().hex}")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as Parquet and return it as read from there."""
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
