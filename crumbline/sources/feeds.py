"""Fetching each roster vehicle's feed over HTTP (or any URL scheme ``urllib`` reads).

The roster is split across tasks and each task fetches its vehicles' URLs; a failing
request is reported in ``error`` and the vehicle is skipped by the loads, as before.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.error import URLError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "vehicle_id bigint, url string, body string, error string"

# Vehicles fetched per task: a fleet spreads over many tasks, each doing a few requests.
VEHICLES_PER_TASK = 16


def _fetch_batches(base_url: str, timeout_s: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vehicle in batch["vehicle_id"]:
                url = f"{base_url}{int(vehicle)}"
                try:
                    with urlopen(url, timeout=timeout_s) as response:
                        body, error = response.read().decode("utf-8"), None
                except (URLError, OSError, ValueError, UnicodeDecodeError) as err:
                    body, error = None, f"{type(err).__name__}: {err}"
                rows.append((int(vehicle), url, body, error))
            yield pd.DataFrame(rows, columns=["vehicle_id", "url", "body", "error"])

    return fetch


def fetch_feeds(roster_ids: DataFrame, base_url: str, timeout_s: float = 30.0) -> DataFrame:
    """Fetch ``base_url + vehicle_id`` for every distinct roster vehicle, in parallel.

    Columns ``vehicle_id, url, body, error``; exactly one of ``body`` and ``error`` is
    set. Run it once per feed (breadcrumbs, stop events) with that feed's base URL.
    """
    ids = roster_ids.select("vehicle_id").distinct()
    tasks = max(1, ids.count() // VEHICLES_PER_TASK)
    return ids.repartition(tasks).mapInPandas(_fetch_batches(base_url, timeout_s),
                                              FETCH_SCHEMA)


def fetched(results: DataFrame) -> DataFrame:
    """Successful fetches only."""
    return results.where(results["error"].isNull())
