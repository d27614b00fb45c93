"""The first pass of a trace, which finds case events and the log's hot keys in a single scan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from crosspaths.operators.coverage import Coverage
from crosspaths.operators.events import (
    EVENT_COLUMNS,
    prepare_case_list,
    exposed_station_events,
    exposed_stations,
    with_case_flag,
    with_exposed_flag,
)
from crosspaths.operators.sieve import DOUBTFUL, fits_bloom_filter, flag_bloom_matches
from crosspaths.operators.skew import (
    HotKeys,
    find_hot_keys_in_sample,
    get_sample_fraction,
)
from crosspaths.operators.stays import get_stays_at_stations
from crosspaths.operators.windows import DEFAULT_RULES, TracingRules
from crosspaths.session import fits_broadcast
from crosspaths.sources import schemas
from crosspaths.sources.scratch import materialize

FLAGGED_EVENTS_SCHEMA = f"{schemas.EVENTS}, is_case boolean, is_sampled boolean"


def select_flagged_events(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the case events and a small sample of all events, as ``FLAGGED_EVENTS_SCHEMA``.

    The log is scanned once without a shuffle. A case list too large to broadcast is joined only to
    the sample and to the rows that pass its Bloom filter. The exception is a list that exceeds the
    Bloom filter's capacity, which requires a salted join against the whole log.
    """

    def filter_flagged_or_sampled(df: DataFrame, flag_col: str) -> DataFrame:
        with_sample_flag = df.withColumn(
            "is_sampled", rand(seed=0) < get_sample_fraction(events)
        )
        return with_sample_flag.filter(col(flag_col) | col("is_sampled"))

    rows = events.select(EVENT_COLUMNS)
    case_ids = prepare_case_list(seeds)
    if fits_broadcast(case_ids) or not fits_bloom_filter(case_ids):
        return filter_flagged_or_sampled(with_case_flag(rows, case_ids), "is_case")
    candidates = filter_flagged_or_sampled(
        flag_bloom_matches(rows, case_ids, "person_id"), DOUBTFUL
    )
    flagged_events = with_case_flag(
        materialize(candidates.drop(DOUBTFUL), "probable-cases"), case_ids
    )
    return flagged_events.filter(col("is_case") | col("is_sampled"))


class CaseScan:
    """Results derived from materialized ``select_flagged_events`` without rescanning the log."""

    def __init__(self, flagged_events: DataFrame) -> None:
        self.events = flagged_events.filter("is_case").select(EVENT_COLUMNS)
        self._sample = flagged_events.filter("is_sampled")

    @classmethod
    def of(cls, events: DataFrame, seeds: DataFrame) -> CaseScan:
        """Scan a log for the people in ``seeds``."""
        return cls(materialize(select_flagged_events(events, seeds), "case-events"))

    @cached_property
    def hot(self) -> HotKeys:
        """The hot keys of the whole log."""
        return find_hot_keys_in_sample(self._sample)

    @cached_property
    def stations(self) -> DataFrame:
        """The exposed stations, materialized if the planner needs accurate size statistics."""
        stations = exposed_stations(self.events)
        return (
            stations
            if fits_broadcast(self.events)
            else materialize(stations, "stations")
        )

    def coverage(
        self, rules: TracingRules = DEFAULT_RULES, *, with_lengths: bool = False
    ) -> Coverage:
        """Build coverage from the cases' pooled exposure windows."""
        return Coverage.of_events(
            self.events, self.hot, rules, with_lengths=with_lengths
        )

    def events_nearby(self, events: DataFrame) -> DataFrame:
        """Return the events that occurred at an exposed station."""
        return exposed_station_events(events, self.stations, self._hot_if_needed)

    def flag_nearby(self, rows: DataFrame) -> DataFrame:
        """Add a non-null ``exposed`` column indicating whether the row is at an exposed station."""
        return with_exposed_flag(rows, self.stations, self._hot_if_needed)

    def stays_nearby(self, events: DataFrame, *, keep_open: bool = False) -> DataFrame:
        """Pair the events at exposed stations into counted stays."""
        return get_stays_at_stations(
            events, self.stations, self.hot, keep_open=keep_open
        )

    @property
    def _hot_if_needed(self) -> HotKeys | None:
        """The hot keys, or ``None`` if the stations can be broadcast and need no salting."""
        return None if fits_broadcast(self.stations) else self.hot
