"""Field lists and schemas of the raw feeds and of the two stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten keys of a raw breadcrumb, in the order the rules and outputs use.
CRUMB_FIELDS = (
    "EVENT_NO_TRIP",
    "EVENT_NO_STOP",
    "OPD_DATE",
    "VEHICLE_ID",
    "METERS",
    "ACT_TIME",
    "GPS_LONGITUDE",
    "GPS_LATITUDE",
    "GPS_SATELLITES",
    "GPS_HDOP",
)
INTEGER_FIELDS = ("EVENT_NO_TRIP", "EVENT_NO_STOP", "VEHICLE_ID", "METERS", "ACT_TIME")
DOUBLE_FIELDS = ("GPS_LONGITUDE", "GPS_LATITUDE", "GPS_SATELLITES", "GPS_HDOP")

RAW_CRUMB_SCHEMA = StructType(
    [
        StructField(name, LongType() if name in INTEGER_FIELDS
                    else DoubleType() if name in DOUBLE_FIELDS else StringType())
        for name in CRUMB_FIELDS
    ]
)

# Every key is read as text first and typed afterwards, so that one odd value never
# spoils the rest of its record.
CRUMB_TEXT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CRUMB_FIELDS]
    + [StructField("_corrupt_record", StringType())]
)

# The same record with native types, tried first because it parses much faster.
CRUMB_TYPED_SCHEMA = StructType(
    list(RAW_CRUMB_SCHEMA.fields) + [StructField("_corrupt_record", StringType())]
)

BREADCRUMB_SCHEMA = StructType(
    [
        StructField("tstamp", TimestampNTZType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("speed", DoubleType()),
        StructField("trip_id", LongType()),
    ]
)
BREADCRUMB_COLUMNS = tuple(f.name for f in BREADCRUMB_SCHEMA.fields)

TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("route_id", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("service_key", StringType()),
        StructField("direction", StringType()),
    ]
)
TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

# The trip columns a stop-event row carries, under their report names.
STOP_TRIP_FIELDS = ("trip_id", "route_number", "vehicle_number", "service_key", "direction")

STOP_TRIP_TEXT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in STOP_TRIP_FIELDS]
)

# Values a breadcrumb-derived trip row gets until stop events describe the trip.
PLACEHOLDER_ROUTE = -1
PLACEHOLDER_SERVICE_KEY = "Weekday"
PLACEHOLDER_DIRECTION = "Out"
