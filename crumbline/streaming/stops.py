"""Continuous stop-event load: insert each message's trips, the first writer winning.

Messages apply in ``(publish_time, msg_id)`` order. A message published earlier can
arrive in a later micro-batch, so the winning row of every trip id not in the stored
trip table is kept in a per-batch log together with the message that wrote it; the
current winner of a trip is the row of the smallest ``(publish_time, msg_id)`` over
the whole log. Stored trips are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.operators import messages
from crumbline.schemas import TRIP_COLUMNS
from crumbline.sinks.files import dynamic_overwrite, read_parquet_or_empty
from crumbline.streaming.archive import archive_new_messages

WINNER_DDL = ("trip_id bigint, route_id bigint, vehicle_id bigint, service_key string, "
              "direction string, publish_time timestamp_ntz, msg_id bigint")


class StopStreamLoad:
    """The ``foreachBatch`` logic of the stop-event stream."""

    def __init__(self, spark: SparkSession, tables_root: str, stored_trips: DataFrame):
        self.spark = spark
        self.root = tables_root.rstrip("/")
        self.stored_trips = stored_trips.select(*TRIP_COLUMNS)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def winners(self) -> DataFrame:
        log = read_parquet_or_empty(self.spark, self.path("winner_log"),
                                    WINNER_DDL + ", batch_id int")
        return messages.first_message_trips(log.drop("batch_id"))

    def trips(self) -> DataFrame:
        """Stored trips plus the stream's first-writer rows of other ids."""
        return self.stored_trips.unionByName(self.winners().select(*TRIP_COLUMNS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = archive_new_messages(self.spark, batch, self.path("archive"), batch_id)
        if new.isEmpty():
            return
        decoded = messages.decode_stop_messages(new)
        dynamic_overwrite(
            decoded.where(F.col("elements").isNull()).drop("elements")
            .withColumn("batch_id", F.lit(batch_id)),
            self.path("quarantine"), ["batch_id"])
        cleaned = messages.clean_message_trips(messages.stop_message_rows(decoded))
        firsts = messages.first_message_trips(cleaned).join(
            self.stored_trips.select("trip_id"), "trip_id", "left_anti")
        dynamic_overwrite(firsts.withColumn("batch_id", F.lit(batch_id)),
                          self.path("winner_log"), ["batch_id"])
