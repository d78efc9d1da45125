"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``side`` for broadcast only after checking that it has at most ``max_rows``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when the
    side turns out to be large; a large side is returned unmarked and joined by
    shuffle (adaptive execution may still broadcast it if its real size is small).
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side
