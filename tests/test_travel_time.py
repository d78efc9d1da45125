"""The travel time model beats a constant guess on held-out segments, and learns from all of them."""

from __future__ import annotations

import math

from common import data_dir

from crumbline.operators import travel_time
from crumbline.plans import queries


def test_model_beats_mean_on_held_out(spark):
    scored = queries.segment_travel_time_model(spark, data_dir("sf0.01")).collect()
    assert len(scored) > 50
    actual = [r["travel_s"] for r in scored]
    mean = sum(actual) / len(actual)
    rmse_model = math.sqrt(sum((r["travel_s"] - r["predicted_s"]) ** 2 for r in scored) / len(scored))
    rmse_mean = math.sqrt(sum((a - mean) ** 2 for a in actual) / len(actual))
    assert rmse_model < rmse_mean


def test_long_segments_stay(spark):
    stops = [{"route_number": "4", "direction": "0", "service_key": "W", "location_id": str(at),
              "arrive_time": str(seconds), "leave_time": str(seconds + 10)}
             for at, seconds in enumerate((30_000, 30_100, 35_000))]
    rows = spark.createDataFrame([("2023-01-02", "7", cells) for cells in stops],
                                 "page_date string, trip_id string, cells map<string, string>")

    def times(**bound):
        return sorted(r["travel_s"] for r in travel_time.stop_segments(rows, **bound).collect())

    assert times() == [90, 4890]
    assert times(max_segment_s=3600) == [90]
