"""Derived frames shared by the queries over one folder of input tables.

Every frame is a lazy DataFrame; nothing here collects data. The object only keeps the
plans so that a query built from several derived frames reuses the same definitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crumbline.operators import redundancy, speed, stops, validation
from crumbline.schemas import CRUMB_FIELDS
from crumbline.session import settle
from crumbline.sources import crumbs, pages, roster
from crumbline.sources.tables import read_spread


class Inputs:
    """Input tables under ``root`` and the frames the loads derive from them."""

    def __init__(self, spark: SparkSession, root: str,
                 use_files: bool = True, use_messages: bool = True,
                 share_records: bool = False, drop_redundant: bool = False):
        """``share_records`` stores the checked records once (in the shared
        ``spark.checkpoint.dir``) for queries that read them along two different
        shuffles, such as breadcrumb rows and placeholder trips; the sources are then
        decoded once instead of once per use, and the lineage is cut there. The trips
        after the stop-event load are stored as well, so that pages are parsed once.

        ``drop_redundant`` keeps one record per vehicle, service day and second before
        speeds are computed (off by default, as in the loads)."""
        self.spark = spark
        self.root = root
        self.use_files = use_files
        self.use_messages = use_messages
        self.share_records = share_records
        self.drop_redundant = drop_redundant

    def table(self, name: str) -> DataFrame:
        return read_spread(self.spark, self.root, name)

    # Breadcrumbs -------------------------------------------------------------

    @cached_property
    def roster(self) -> DataFrame:
        """``(line_no, vehicle_id)`` of the usable roster lines."""
        return roster.roster_ids(self.table("fleet_roster"))

    @cached_property
    def raw_records(self) -> DataFrame:
        """Typed raw breadcrumb records of the chosen sources."""
        return crumbs.raw_records(
            self.table("crumb_files") if self.use_files else None,
            self.table("crumb_messages") if self.use_messages else None,
        )

    @cached_property
    def checked(self) -> DataFrame:
        """Raw records with ``reject_reason``."""
        checked = validation.validate(self.raw_records, self.roster)
        if self.share_records:
            checked = settle(checked.select(*CRUMB_FIELDS, "reject_reason"))
        return checked

    @cached_property
    def valid(self) -> DataFrame:
        return validation.valid_records(self.checked)

    @cached_property
    def speed_records(self) -> DataFrame:
        """The valid records speeds are computed from."""
        if self.drop_redundant:
            return redundancy.as_records(redundancy.drop_redundant(self.valid))
        return self.valid

    @cached_property
    def breadcrumbs(self) -> DataFrame:
        """Rows of the ``breadcrumb`` table."""
        return speed.breadcrumb_rows(self.speed_records)

    # Stop events and trips ---------------------------------------------------

    @cached_property
    def page_rejects(self) -> DataFrame:
        return pages.page_rejects(self.table("stop_pages"))

    @cached_property
    def stop_rows(self) -> DataFrame:
        """Every stop row of every accepted page."""
        return pages.stop_event_rows(self.table("stop_pages"))

    @cached_property
    def stop_trip_candidates(self) -> DataFrame:
        """Cleaned, decoded stop-event trip rows, the earliest day winning per id."""
        return stops.stop_trip_candidates(self.stop_rows)

    @cached_property
    def stored_trips(self) -> DataFrame:
        return self.table("trip_store")

    @cached_property
    def trips_after_stops(self) -> DataFrame:
        """The ``trip`` table after the stop-event load."""
        trips = stops.insert_absent_trips(self.stored_trips, self.stop_trip_candidates)
        return settle(trips) if self.share_records else trips

    @cached_property
    def placeholder_trips(self) -> DataFrame:
        """Placeholder trips of breadcrumb trip ids unknown after the stop-event load."""
        return speed.placeholder_trips(self.valid, self.trips_after_stops)

    @cached_property
    def trips(self) -> DataFrame:
        """The ``trip`` table after all batch loads."""
        return self.trips_after_stops.unionByName(self.placeholder_trips)
