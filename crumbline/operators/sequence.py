"""Exact neighbour and running-count computations along an ordered key, without hot windows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
When one key can hold a large share of all rows (a catch-all trip id, for instance),
that task becomes the whole job. These helpers split each key's rows into ordered
buckets (for example the hour of a timestamp), work inside each ``(key, bucket)``
group, and stitch neighbouring buckets together through one summary row per bucket.
The only window over a whole key runs over those summary rows, so it is bounded by the
number of buckets the key spans, not by its row count.

Bucket summaries are taken with window functions over the same ``(key, bucket)``
partitioning as the per-row work, so the rows are shuffled once and both uses read the
same shuffle output. The bucket column must be non-decreasing along the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Bucket leaders are found with ``lag(...) IS NULL`` rather than ``row_number() = 1``:
# Spark turns a row-number filter into a group limit below the shuffle, which would
# give the two uses of the rows different shuffles instead of one shared one.


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of per-bucket summary values onto the rows, on ``keys``.

    Null-safe equality is used so the optimizer infers no not-null filters from the
    join; such filters would otherwise be pushed down into the shared upstream plan and
    split it into two different plans instead of one reused shuffle.
    """
    renamed = summary.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                             *[c for c in summary.columns if c not in keys])
    condition = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"_r_{k}"])
        condition = term if condition is None else condition & term
    return rows.join(renamed, condition, "left").drop(*[f"_r_{k}" for k in keys])


def _bucket_windows(keys: Sequence[str], bucket: str, order: Sequence[str]):
    ordered = Window.partitionBy(*keys, bucket).orderBy(*order)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ordered, whole


def with_previous(df: DataFrame, keys: Sequence[str], bucket: str,
                  order: Sequence[str], columns: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row along the order.

    The previous row is searched within the same key; a key's first row gets nulls.
    """
    ordered, whole = _bucket_windows(keys, bucket, order)
    carried = F.struct(*[F.col(c) for c in columns])
    staged = df.select(
        "*",
        F.lag(carried).over(ordered).alias("_seq_lag"),
        F.last(carried).over(whole).alias("_seq_last"),
    )
    # One row per bucket: its first row (no predecessor inside the bucket).
    firsts = staged.where(F.col("_seq_lag").isNull())
    across = Window.partitionBy(*keys).orderBy(bucket)
    links = firsts.select(*keys, bucket,
                          F.lag("_seq_last").over(across).alias("_seq_prev_bucket"))
    joined = _join_back(staged, links, [*keys, bucket])
    prev = F.coalesce(F.col("_seq_lag"), F.col("_seq_prev_bucket"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in columns],
    )


def with_running_count(df: DataFrame, keys: Sequence[str], bucket: str,
                       order: Sequence[str], flag: str, out: str) -> DataFrame:
    """Add ``out``: the number of rows with a true ``flag`` up to and including each row.

    Counted along the order within each key.
    """
    ordered, whole = _bucket_windows(keys, bucket, order)
    one = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.select(
        "*",
        F.sum(one).over(running).alias("_seq_local"),
        F.sum(one).over(whole).alias("_seq_total"),
        F.lag(F.lit(True)).over(ordered).alias("_seq_has_prev"),
    )
    firsts = staged.where(F.col("_seq_has_prev").isNull())
    before = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = firsts.select(
        *keys, bucket,
        F.coalesce(F.sum("_seq_total").over(before), F.lit(0)).alias("_seq_offset"))
    joined = _join_back(staged, offsets, [*keys, bucket])
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_seq_offset") + F.col("_seq_local")).cast("bigint").alias(out),
    )
