"""First pass of a time-independent trace: find the stations cases visited, and the hot stations.

Only the log's two ID columns are read, and log rows are never shuffled by a single ID. The join
strategy depends on the size of the case list:

- A small list is broadcast.
- A larger list is turned into a Bloom filter. Matching rows are aggregated into *visits*, one per
  station and person, and only those are joined to the list.
- A list too large for the Bloom filter is joined to all visits. The visits are retained, so people
  at exposed stations can be found without a second scan of the log.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, rand

from crosspaths.operators.events import (
    TIMELINE_KEYS,
    prepare_case_list,
    exposed_station_events,
    distinct_people_at,
    with_case_flag,
    with_exposed_flag,
)
from crosspaths.operators.sieve import DOUBTFUL, fits_bloom_filter, flag_bloom_matches
from crosspaths.operators.skew import (
    HotKeys,
    find_hot_stations_in_sample,
    get_sample_fraction,
)
from crosspaths.session import fits_broadcast
from crosspaths.sources.scratch import materialize


class StationScan:
    """Stations where anyone in ``seeds`` has an event. The constructor scans the log once."""

    def __init__(self, events: DataFrame, seeds: DataFrame) -> None:
        self._events, self._all_visits = events, None
        cases = prepare_case_list(seeds)
        is_sampled = col("n_sampled") > 0
        sample_flag = rand(seed=0) < get_sample_fraction(events)
        event_keys = events.select(
            *TIMELINE_KEYS, sample_flag.cast("long").alias("n_sampled")
        )
        if fits_broadcast(cases):
            candidates = event_keys
        elif fits_bloom_filter(cases):
            flagged = flag_bloom_matches(event_keys, cases, "person_id")
            candidates = _materialize_visits(flagged.filter(col(DOUBTFUL) | is_sampled))
        else:
            candidates = self._all_visits = _materialize_visits(event_keys)
        self._marks = materialize(
            with_case_flag(candidates, cases)
            .filter(col("is_case") | is_sampled)
            .groupBy("station_id")
            .agg(
                bool_or("is_case").alias("exposed"),
                F.sum("n_sampled").alias("n_sampled"),
            ),
            "station-marks",
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The exposed stations, materialized if the planner needs accurate size statistics."""
        stations = self._marks.filter("exposed").select("station_id")
        return (
            stations
            if fits_broadcast(self._marks)
            else materialize(stations, "stations")
        )

    def events_nearby(self) -> DataFrame:
        """Return all events at exposed stations, preserving duplicates."""
        return exposed_station_events(self._events, self.stations, self._hubs)

    def people_nearby(self) -> DataFrame:
        """Return the distinct people with events at exposed stations."""
        if self._all_visits is None:
            return distinct_people_at(self._events, self.stations, self._hubs)
        exposed_visits = exposed_station_events(
            self._all_visits, self.stations, self._hubs
        )
        return exposed_visits.select("person_id").distinct()

    def flag_nearby(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``exposed`` flag that is true for rows at an exposed station."""
        return with_exposed_flag(df, self.stations, self._hubs)

    @cached_property
    def _hubs(self) -> HotKeys | None:
        """The hot stations, or ``None`` if the station list is broadcast and needs no salting."""
        return (
            None
            if fits_broadcast(self.stations)
            else find_hot_stations_in_sample(self._marks)
        )


def _materialize_visits(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy(TIMELINE_KEYS).agg(F.sum("n_sampled").alias("n_sampled")), "visits"
    )
