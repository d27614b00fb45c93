"""Trace co-located people (same station as a case) and contacts (same station and time).

Cases are not removed from either list, and only one hop is traced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import Coverage, is_exposed
from crosspaths.operators.events import TIMELINE_KEYS
from crosspaths.operators.station_scan import StationScan
from crosspaths.operators.stays import (
    PAIRED,
    STAY_COLUMNS,
    counted_stays,
    explode_copies,
    repaired_stays,
    find_unpaired_timelines,
)
from crosspaths.operators.windows import DEFAULT_RULES, TOLERANT_RULES, TracingRules
from crosspaths.sources.scratch import materialize


def colocated_events(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return all events at stations visited by a case, the only part of the log a trace needs."""
    return StationScan(events, seeds).events_nearby()


def colocated_people(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return everyone with an event at a station where a case has an event, regardless of time."""
    return StationScan(events, seeds).people_nearby()


def get_coverage_and_stays(
    events: DataFrame,
    seeds: DataFrame,
    rules: TracingRules = DEFAULT_RULES,
    *,
    with_lengths: bool = False,
) -> tuple[Coverage, DataFrame]:
    """Return the cases' coverage and all counted stays at the exposed stations."""
    cases = CaseScan.of(events, seeds)
    return cases.coverage(rules, with_lengths=with_lengths), cases.stays_nearby(events)


def find_exposed_stays(
    events: DataFrame, seeds: DataFrame, rules: TracingRules = DEFAULT_RULES
) -> DataFrame:
    """Return counted stays overlapping an exposure window; ``first_ts`` is the overlap's start."""
    coverage, stays = get_coverage_and_stays(events, seeds, rules)
    return coverage.first_exposure(stays)


def find_overlapping_stays(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the rows of ``visitor_stays`` that overlap an exposure window."""
    cases = CaseScan.of(events, seeds)
    exposed_stays = cases.coverage().last_exposure(cases.stays_nearby(events))
    is_skewed = cases.hot.timelines is not None
    return explode_copies(
        exposed_stays.select(*STAY_COLUMNS, "copies"), "stay_no", spread=is_skewed
    )


def find_overlapping_visits(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Count each contact's exposed stays per station: ``(station_id, person_id, n_stays)``."""
    return (
        find_exposed_stays(events, seeds)
        .groupBy(*TIMELINE_KEYS)
        .agg(F.sum("copies").alias("n_stays"))
    )


def contacts(
    events: DataFrame, seeds: DataFrame, rules: TracingRules = DEFAULT_RULES
) -> DataFrame:
    """Return everyone whose stay overlaps or touches an exposure window at the same station."""
    cases = CaseScan.of(events, seeds)
    stays = cases.stays_nearby(events, keep_open=rules.tolerant)
    return (
        filter_exposed_or_open_stays(cases.coverage(rules), stays)
        .select("person_id")
        .distinct()
    )


def filter_exposed_or_open_stays(coverage: Coverage, stays: DataFrame) -> DataFrame:
    """Keep stays that make a person a contact; open stays are only passed under tolerant rules."""
    return coverage.last_covered(stays).filter(col("exit_ts").isNull() | is_exposed())


def flag_unpaired_visit_exposure(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return all unpaired timelines, flagged ``exposed`` if tolerant rules make them contacts."""
    return StationScan(events, seeds).flag_nearby(find_unpaired_timelines(events))


def compare_contact_rules(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Flag which rules for handling unpaired events classify each co-located person as a contact.

    The flags are ``by_main``, ``by_closed_windows`` (windows without an exit are dropped),
    ``by_tolerant`` and ``by_repaired`` (everyone's events are paired by kind). Flags that disagree
    indicate that the classification depends on dirty data.
    """
    cases = CaseScan.of(events, seeds)
    working_set = materialize(cases.events_nearby(events), "working-set")
    stays = materialize(counted_stays(working_set, cases.hot, keep_open=True), "stays")

    def pair_by_kind(df: DataFrame) -> DataFrame:
        return repaired_stays(df, cases.hot).filter(col("status") == PAIRED)

    repaired_coverage = Coverage.of_stays(pair_by_kind(cases.events), cases.hot)
    exposures_by_rule = {
        "by_main": cases.coverage().first_exposure(stays),
        "by_closed_windows": cases.coverage(
            TracingRules(missing_exits="drop")
        ).first_exposure(stays),
        "by_tolerant": filter_exposed_or_open_stays(
            cases.coverage(TOLERANT_RULES), stays
        ),
        "by_repaired": repaired_coverage.first_exposure(pair_by_kind(working_set)),
    }
    tagged_dfs = [
        df.select("person_id", lit(rule).alias("rule"))
        for rule, df in {"colocated": working_set, **exposures_by_rule}.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("person_id")
        .agg(*(bool_or(col("rule") == rule).alias(rule) for rule in exposures_by_rule))
    )
