"""Latest position of every vehicle, kept current by a stateful streaming aggregation.

The per-vehicle state (the latest record so far) lives in Spark's state store and is
checkpointed with the query, so a restart resumes from it. Taking the maximum is
insensitive to repeats and order, so redelivered and late messages need no special
handling: an older event never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.times import event_timestamp
from crumbline.operators import validation
from crumbline.functions.parse import parse_crumb_objects
from crumbline.schemas import CRUMB_FIELDS


def latest_positions(messages: DataFrame, roster_ids: DataFrame) -> DataFrame:
    """Streaming (or batch) latest valid record per vehicle.

    The roster side of the validation join is static, so this is a stream-static join.
    """
    parsed = parse_crumb_objects(messages.select("payload"), "payload")
    records = parsed.where(F.col("decodable")).select(*CRUMB_FIELDS)
    valid = validation.valid_records(validation.validate(records, roster_ids))
    key = F.struct(
        event_timestamp(F.col("OPD_DATE"), F.col("ACT_TIME")).alias("last_ts"),
        F.col("METERS"),
        F.col("GPS_LATITUDE").alias("latitude"),
        F.col("GPS_LONGITUDE").alias("longitude"),
        F.col("EVENT_NO_TRIP").alias("trip_id"),
    )
    return valid.groupBy(F.col("VEHICLE_ID").alias("vehicle_id")).agg(F.max(key).alias("k"))


def flatten(positions: DataFrame) -> DataFrame:
    return positions.select("vehicle_id", "k.last_ts", "k.latitude", "k.longitude", "k.trip_id")
