"""Stream sources for the message feeds.

Every streaming job takes a streaming DataFrame with ``msg_id, publish_time, payload``,
so the transport is replaceable: a folder of Parquet or JSON files here, a Kafka topic
(``value`` decoded to text, ``timestamp`` as publish time) on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_DDL = "msg_id bigint, publish_time timestamp_ntz, payload string"


def parquet_message_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files in ``folder``, optionally only files matching
    the glob ``pattern``."""
    reader = spark.readStream.schema(MESSAGE_DDL)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages of a Kafka topic: the record offset identity becomes ``msg_id``.

    Needs the Kafka connector on the classpath. Partition and offset identify a record,
    and a redelivered record keeps both, so they make the message id.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
    )
