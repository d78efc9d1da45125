"""Readers for the input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Input tables the jobs read, by name.
INPUT_TABLES = (
    "fleet_roster",
    "crumb_messages",
    "crumb_files",
    "stop_pages",
    "stop_messages",
    "trip_store",
    "speed_dumps",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


# Tables whose rows carry text that is parsed row by row, with their row keys.
TEXT_TABLES = {"crumb_messages": "msg_id", "crumb_files": "file_path",
               "stop_pages": "page_id", "stop_messages": "msg_id"}


def read_spread(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; those with text to parse are spread over all cores."""
    table = read_table(spark, root, name)
    return spread_small_scan(table, TEXT_TABLES[name]) if name in TEXT_TABLES else table


def spread_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Spread a scan whose rows come in fewer splits than the cluster has cores.

    Parsing text (JSON payloads, HTML pages) is CPU-bound per row. A table stored as a
    few large row groups gives only a few scan tasks, so its rows are hashed on ``key``
    over the default parallelism first. Hashing needs no sort (a round-robin spread
    sorts every row to stay deterministic on retry), and a later deduplication whose
    keys include ``key`` reuses this partitioning instead of shuffling again. A table
    of many row groups already scans in many tasks and is returned unchanged.

    A large file gives many splits even if all its rows are in one row group. A single split
    then gets the whole file and the others nothing, so only splits that hold rows count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    if df.select(F.spark_partition_id()).distinct().count() < cores:
        return df.repartition(4 * cores, key)
    return df


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` holds, selected after any earlier shuffle.

    A plain filter on a parsed value is pushed by the optimizer below a preceding
    repartition, back into the few scan tasks that :func:`spread_small_scan` exists to
    relieve, so the text would be parsed there as well. Selecting through a one-element
    ``explode`` keeps the work where the rows were spread.
    """
    marker = F.explode(F.when(condition, F.array(F.lit(True))).otherwise(
        F.array().cast("array<boolean>")))
    return df.select("*", marker.alias("_keep")).drop("_keep")
