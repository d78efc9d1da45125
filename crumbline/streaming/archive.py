"""Exactly-once archive of raw stream messages, by arrival day.

Each micro-batch writes its new messages to the partition
``ingest_date=<day>/batch_id=<n>`` with dynamic partition overwrite, so replaying a
batch after a failure rewrites the same partitions instead of adding copies. A message
is new when its id is not archived by an earlier batch. Redelivered copies repeat the
publish time exactly, so the lookup only needs the archive partitions of the days the
batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.session import settle
from crumbline.sinks.files import dynamic_overwrite, path_exists, read_parquet_or_empty

ARCHIVE_COLUMNS = ("ingest_date", "msg_id", "publish_time", "payload")
ARCHIVE_DDL = "ingest_date date, msg_id bigint, publish_time timestamp_ntz, payload string"

# Ids with several copies that a batch may have for its other messages to stay where they are.
COPIED_LIMIT = 4_000_000


def distinct_messages(batch: DataFrame, limit: int = COPIED_LIMIT) -> DataFrame:
    """The different rows of ``batch``. Few messages come more than once, so only the ids are shuffled to
    find these, and then only their rows, unless there are more than ``limit`` such ids."""
    copied = settle(batch.groupBy("msg_id").count().where(F.col("count") > 1).select("msg_id"))
    if copied.count() > limit:
        return batch.distinct()
    marked = batch.join(F.broadcast(copied.withColumn("_copied", F.lit(True))), "msg_id", "left").select(
        *batch.columns, (F.col("_copied").isNotNull() | F.col("msg_id").isNull()).alias("_copied"))
    return marked.where(~F.col("_copied")).drop("_copied").unionByName(
        marked.where("_copied").drop("_copied").distinct())


def archive_new_messages(spark: SparkSession, batch: DataFrame, archive_path: str,
                         batch_id: int) -> DataFrame:
    """Archive the batch's messages not archived before and return them.

    ``batch`` has ``msg_id, publish_time, payload``. The returned frame is read back
    from the archive, so later steps of the batch do not recompute the source.
    """
    ids = (
        distinct_messages(batch.select("msg_id", "publish_time", "payload"))
        .withColumn("ingest_date", F.to_date("publish_time"))
    )
    new = ids
    if path_exists(spark, archive_path):
        archived = spark.read.schema(f"{ARCHIVE_DDL}, batch_id int").parquet(archive_path)
        # The join on the day lets Spark read only the partitions of the batch's own days.
        new = ids.join(archived.where(F.col("batch_id") < batch_id).select("ingest_date", "msg_id"),
                       ["ingest_date", "msg_id"], "left_anti")
    written = new.withColumn("batch_id", F.lit(batch_id))
    dynamic_overwrite(written, archive_path, ["ingest_date", "batch_id"])
    return (
        # With its schema given, an archive that has no message yet can be read too.
        spark.read.schema(written.schema).parquet(archive_path)
        .where(F.col("batch_id") == batch_id)
        .select(*ARCHIVE_COLUMNS)
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Every archived message once: ``ingest_date, msg_id, publish_time, payload``."""
    return read_parquet_or_empty(spark, archive_path, ARCHIVE_DDL).select(*ARCHIVE_COLUMNS)


def archive_stream(stream: DataFrame, archive_path: str, checkpoint: str):
    """Start a query that only archives the messages of ``stream``."""
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        archive_new_messages(spark, batch, archive_path, batch_id)

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
