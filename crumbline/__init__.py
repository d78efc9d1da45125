"""crumbline: bus telemetry ETL and analytics on Spark.

GPS breadcrumbs (from a message stream or fetched JSON files) and HTML stop-event
reports are decoded, validated and turned into two tables, ``breadcrumb`` (timestamped
points with speeds) and ``trip`` (route, vehicle, service day type, direction), which
feed speed maps and fleet reports. Everything is expressed with DataFrame operations so
that the same code runs on a laptop and on a large cluster.
"""

__all__ = ["schemas", "session"]
