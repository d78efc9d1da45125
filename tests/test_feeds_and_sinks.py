"""Feed fetching over file:// URLs, message sinks and in-place placeholder repair."""

from __future__ import annotations

import json
import os
from crumbline.sources import feeds
from crumbline.sources.tables import read_table


def test_fetch_reports_failures_and_reads_bodies(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    # Made-up feed bodies for two of three vehicles.
    for vid in (11, 12):
        with open(os.path.join(feed, str(vid)), "w") as fh:
            json.dump([{"VEHICLE_ID": vid}], fh)
    roster = spark.createDataFrame([(1, 11), (2, 12), (3, 13), (4, 11)],
                                   "line_no bigint, vehicle_id bigint")
    got = {r["vehicle_id"]: r for r in
           feeds.fetch_feeds(roster, f"file://{feed}/").collect()}
    assert set(got) == {11, 12, 13}
    assert json.loads(got[11]["body"]) == [{"VEHICLE_ID": 11}] and got[11]["error"] is None
    assert got[13]["body"] is None and got[13]["error"]
