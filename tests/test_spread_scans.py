"""Text tables are parsed on all cores, whatever their files look like."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crumbline.plans.inputs import Inputs


def test_one_large_row_group_is_spread(spark, scratch_dir):
    """A file of many splits whose rows all lie in one of them, here 40 made-up pages."""
    pages = pa.table({"page_id": list(range(40)), "html": [f"<h1>{i}</h1>" for i in range(40)]})
    pq.write_table(pages, f"{scratch_dir}/stop_pages.parquet")
    sizes = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        table = Inputs(spark, scratch_dir).table("stop_pages")
        assert table.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_pages_are_parsed_once_for_the_trip_table(spark, scratch_dir):
    """Trips are read twice, for their rows and for the ids that need no placeholder."""
    row = "<tr><th>vehicle_number</th><th>route_number</th><th>direction</th><th>service_key</th></tr>"
    html = f"<h1>2026-03-01</h1><h2>5</h2><table>{row}<tr><td>7</td><td>9</td><td>0</td><td>W</td></tr></table>"
    tables = {
        "stop_pages": ([(1, "2026-03-01", "7.html", html)], "page_id long, day_dir string, file_name string, html string"),
        "trip_store": ([(4, 1, 2, "Weekday", "Out")],
                       "trip_id long, route_id long, vehicle_id long, service_key string, direction string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    trips = Inputs(spark, scratch_dir, share_records=True).trips_after_stops
    assert not [path for path in trips.inputFiles() if "stop_pages" in path]
    assert {tuple(r) for r in trips.collect()} == {(4, 1, 2, "Weekday", "Out"), (5, 9, 7, "Weekday", "Out")}
