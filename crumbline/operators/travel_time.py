"""A model of travel time between consecutive stops.

Training rows are stop-to-stop segments of the stop-event reports: within one trip on
one day, stops are ordered by arrival time and a segment runs from leaving one stop to
arriving at the next. Features are the route, direction, hour of day and day type of
the segment, plus the mean breadcrumb speed of that route, direction and hour (from the
breadcrumb and trip tables). A gradient-boosted tree regressor from Spark ML learns the
seconds; training and scoring are distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.decode import decode_service_key
from crumbline.operators.stop_reports import cell_int, trip_number

FEATURES = ("route_index", "direction", "hour", "day_index", "route_speed")


def stop_segments(stop_rows: DataFrame, max_segment_s: int | None = None) -> DataFrame:
    """Segments between consecutive stops of each trip and day, with travel seconds.

    A trip's stops on one day are bounded by its physical length, so the window over
    them is small. Segments with a negative time are left out, and those of more than
    ``max_segment_s`` seconds if it is given.
    """
    visits = (
        stop_rows.where(F.col("page_date").isNotNull() & (trip_number() > 0))
        .select(
            "page_date",
            trip_number().alias("trip_no"),
            cell_int("route_number").alias("route_number"),
            cell_int("direction").alias("direction"),
            decode_service_key(F.col("cells").getItem("service_key")).alias("day_type"),
            cell_int("location_id").alias("location_id"),
            cell_int("arrive_time").alias("arrive_time"),
            cell_int("leave_time").alias("leave_time"),
        )
        .na.drop(subset=["route_number", "direction", "location_id", "arrive_time",
                         "leave_time"])
        .distinct()
    )
    w = Window.partitionBy("page_date", "trip_no").orderBy("arrive_time", "location_id")
    segments = visits.select(
        "*",
        F.lead("location_id").over(w).alias("next_location_id"),
        F.lead("arrive_time").over(w).alias("next_arrive_time"),
    ).where(F.col("next_arrive_time").isNotNull())
    travel = F.col("next_arrive_time") - F.col("leave_time")
    timed = segments.select(
        "page_date", "trip_no", "route_number", "direction", "day_type",
        "location_id", "arrive_time", "leave_time", "next_location_id", "next_arrive_time",
        F.pmod(F.floor(F.col("leave_time") / 3600), F.lit(24)).cast("int").alias("hour"),
        travel.cast("double").alias("travel_s"),
    ).where(F.col("travel_s") >= 0)
    return timed if max_segment_s is None else timed.where(F.col("travel_s") <= max_segment_s)


def with_route_speed(segments: DataFrame, route_hour_speed: DataFrame) -> DataFrame:
    """Attach the route's mean breadcrumb speed at that hour (overall mean when unknown)."""
    speeds = route_hour_speed.select(
        F.col("route_id").alias("route_number"),
        F.when(F.col("direction") == "Out", 0).when(F.col("direction") == "Back", 1)
        .alias("direction"),
        "hour",
        F.col("mean_speed").alias("route_speed"),
    ).where(F.col("direction").isNotNull())
    overall = route_hour_speed.agg(F.avg("mean_speed")).collect()[0][0] or 0.0
    joined = segments.join(speeds, ["route_number", "direction", "hour"], "left")
    return joined.select(
        *segments.columns,
        F.coalesce("route_speed", F.lit(float(overall))).alias("route_speed"))


def travel_time_pipeline(max_routes: int = 4096) -> Pipeline:
    """Indexers, feature assembly and a gradient-boosted regressor.

    Routes are a categorical feature, so the trees need at least one bin per route.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="route_key", outputCol="route_index", handleInvalid="keep"),
        StringIndexer(inputCol="day_type", outputCol="day_index", handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="travel_s", predictionCol="predicted_s",
                     maxIter=30, maxDepth=5, maxBins=max_routes, seed=7),
    ])


def train_and_score(segments: DataFrame, test_fraction: float = 0.2,
                    seed: int = 7) -> DataFrame:
    """Fit on a seeded share of the segments and return predictions for the rest."""
    data = segments.withColumn("route_key", F.col("route_number").cast("string"))
    train, test = data.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    # A network has a bounded number of routes; the bins follow it (plus the unseen bin).
    routes = train.select("route_key").distinct().count()
    model = travel_time_pipeline(max(32, routes + 2)).fit(train)
    return model.transform(test).select(
        "page_date", "trip_no", "location_id", "next_location_id", "route_number",
        "direction", "hour", "day_type", "route_speed", "travel_s", "predicted_s")
