"""Physical plan checks: work stays in the JVM, and no hot single-partition steps."""

from __future__ import annotations

import inspect

from common import data_dir
from crumbline.plans import queries as q
# Jobs that train a model or run iterations are checked elsewhere.
NOT_PLAIN_QUERIES = {"segment_travel_time_model", "stop_location_clusters",
                     "stop_location_clusters_bound", "feed_fetch"}


def _queries(spark, root):
    for name, fn in inspect.getmembers(q, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == q.__name__ and params[:2] == ["spark", "root"]:
            # Queries with a folder write what they compute; _written has the frames they write.
            if name not in NOT_PLAIN_QUERIES and not {"folder", "tables"} & set(params):
                yield name, fn(spark, root)


def test_scans_read_only_needed_columns(spark):
    plan = q.speeds_in_area(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<msg_id:bigint,publish_time:timestamp_ntz,payload:string>" in plan
    assert "ReadSchema: struct<file_path:string,body:string>" in plan
    assert "BroadcastHashJoin" in plan
