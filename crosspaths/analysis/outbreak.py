"""Outbreak structure: multi-hop contacts, exposure chains, case clusters and infection sources.

The full contact graph grows quadratically with station occupancy, so it is never built.
Reachability is computed with a sweep line over each station's stays, and clusters are derived from
periods of continuous occupancy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    stack,
    struct,
    try_subtract,
)

from crosspaths.functions.times import day_number, seconds_between, sum_seconds
from crosspaths.graphs.components import connected_components, label_groups
from crosspaths.graphs.forests import describe_forest
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.events import (
    distinct_seeds,
    entries,
    drop_null_ids,
    with_case_flag,
)
from crosspaths.operators.interval_index import IntervalIndex
from crosspaths.operators.joins import lookup, salted_lookup
from crosspaths.operators.meetings import (
    as_case_intervals,
    clip_stays,
    find_first_meetings,
    find_meetings,
    get_stays_for_people,
)
from crosspaths.operators.reports import case_records, confirmed_cases
from crosspaths.operators.scan import RunningSum, ordered_scan, materialize_if_skewed
from crosspaths.operators.skew import HotKeys, find_hot_keys
from crosspaths.operators.stays import counted_stays
from crosspaths.sources.scratch import materialize, materialize_with_metrics, release


def _get_stay_intervals(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return counted_stays(drop_null_ids(events), hot_keys).drop("stay_no", "copies")


def find_multi_hop_contacts(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find everyone reachable from a case through meetings, with the minimum number of ``hops``.

    Runs a breadth-first search in which each hop matches the frontier's stays against those of
    unvisited people. Both sets are materialized, so the input shrinks with each iteration.
    """
    hot_keys = find_hot_keys(events)
    frontiers = [distinct_seeds(seeds)]

    def flag_frontier(candidate_stays: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        return materialize_with_metrics(
            with_case_flag(candidate_stays, frontiers[-1], hot_keys).withColumnRenamed(
                "is_case", "in_ring"
            ),
            "stays",
            n_in_ring=count_if("in_ring"),
            n_unreached=count_if(~col("in_ring")),
        )

    stays, counts = flag_frontier(_get_stay_intervals(events, hot_keys))
    while all(counts.values()):
        previous_stays = stays
        unvisited_stays = previous_stays.filter(~col("in_ring")).drop("in_ring")
        meetings = find_first_meetings(
            unvisited_stays, previous_stays.filter("in_ring"), hot_keys
        )
        frontiers.append(materialize(meetings.select("person_id").distinct(), "ring"))
        stays, counts = flag_frontier(unvisited_stays)
        release(previous_stays)
    frontiers_with_hops = [
        frontier.withColumn("hops", lit(hops))
        for hops, frontier in enumerate(frontiers)
    ]
    return reduce(DataFrame.unionByName, frontiers_with_hops)


def find_earliest_exposure_chains(
    events: DataFrame, seeds: DataFrame, max_links: int = 3
) -> DataFrame:
    """Find each person's earliest possible exposure through a time-ordered chain of meetings.

    Returns ``(person_id, exposed_ts, n_links)`` for non-cases. Each iteration propagates exposure
    from the people whose time improved in the previous one, starting at that time, so ``n_links``
    is the length of the shortest chain that achieves ``exposed_ts``.
    """
    hot_keys = find_hot_keys(events)
    all_stays = materialize(
        with_case_flag(_get_stay_intervals(events, hot_keys), seeds, hot_keys), "stays"
    )
    case_stays = all_stays.filter("is_case")
    non_case_stays = all_stays.filter(~col("is_case"))

    def find_exposures(
        susceptible_stays: DataFrame, infectious_stays: DataFrame, n_links: int
    ) -> DataFrame:
        meetings = find_first_meetings(susceptible_stays, infectious_stays, hot_keys)
        return meetings.select(
            "person_id",
            col("first_ts").alias("exposed_ts"),
            lit(n_links).alias("n_links"),
        )

    def get_earliest_exposures(candidates: DataFrame) -> DataFrame:
        # A longer chain is only a candidate if it ends earlier than all shorter ones.
        return candidates.groupBy("person_id").agg(
            F.min("exposed_ts").alias("exposed_ts"), F.max("n_links").alias("n_links")
        )

    exposures = get_earliest_exposures(find_exposures(non_case_stays, case_stays, 1))
    for n_links in range(2, max_links + 1):
        exposures = materialize(exposures, "arrivals")
        stays_with_exposure = lookup(
            non_case_stays, exposures, "person_id", "left", hot_keys
        )
        exposed_ts = col("exposed_ts")
        pre_exposure_stays = stays_with_exposure.filter(
            exposed_ts.isNull() | (col("enter_ts") < exposed_ts)
        )
        infectious_stays = clip_stays(
            stays_with_exposure.filter(col("n_links") == n_links - 1), exposed_ts
        )
        susceptible_stays = clip_stays(
            pre_exposure_stays, end=try_subtract(exposed_ts, lit(1))
        )
        exposures = get_earliest_exposures(
            exposures.unionByName(
                find_exposures(susceptible_stays, infectious_stays, n_links)
            )
        )
    return exposures


def find_case_clusters(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Cluster cases who met directly or through other cases, labeled by the smallest case id."""
    case_scan = CaseScan.of(events, seeds)
    edges = _build_gathering_edges(
        counted_stays(drop_null_ids(case_scan.events), case_scan.hot), case_scan.hot
    )
    clusters = label_groups(
        connected_components(distinct_seeds(seeds).toDF("node"), edges)
    )
    return clusters.toDF("case_id", "cluster_id", "cluster_size")


def _build_gathering_edges(stays: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build an edge from each person to a representative of each gathering they attended.

    A gathering is a period of continuous occupancy at a station, so its members are connected by
    meetings. This yields the same components as the full contact graph, with at most one edge per
    stay.
    """
    endpoints = stack(lit(2), "enter_ts", lit(1), "exit_ts", lit(-1))
    boundary_events = stays.select(
        "station_id", "person_id", endpoints.alias("ts", "change")
    )
    running_occupancy = ordered_scan(
        materialize_if_skewed(boundary_events, hot_keys.stations).withColumn(
            "leaves", col("change") < 0
        ),
        ["station_id"],
        ["ts", "leaves"],
        hot_keys.stations,
        n_present=RunningSum("change"),
    )
    members = ordered_scan(
        running_occupancy.filter(~col("leaves")).withColumn(
            "opens", (col("n_present") == 1).cast("int")
        ),
        ["station_id"],
        ["ts", "n_present"],
        hot_keys.stations,
        gathering_no=RunningSum("opens"),
    )
    gathering_keys = ["station_id", "gathering_no"]
    members = materialize(
        members.select(*gathering_keys, col("person_id").alias("source")), "members"
    )
    representatives = members.groupBy(*gathering_keys).agg(
        F.min("source").alias("target")
    )
    return salted_lookup(
        members, representatives, gathering_keys, col("source")
    ).select("source", "target")


def build_transmission_trees(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Infer each confirmed case's most likely source and position in the transmission tree.

    A case's source is the earlier-onset case they spent the most time with before their own onset.
    Returns ``(case_id, source_id, root_id, generation, n_descendants)``.
    """
    case_onsets = confirmed_cases(case_records(reports)).select("person_id", "onset_ts")
    case_scan = CaseScan.of(events, case_onsets)
    stays = materialize(
        get_stays_for_people(case_scan.events, case_onsets, case_scan.hot), "case-stays"
    )
    source_stays = stays.withColumnRenamed("onset_ts", "source_onset_ts")
    source_index = IntervalIndex(
        as_case_intervals(source_stays, "source_onset_ts"), case_scan.hot
    )
    pre_onset_stays = source_index.locate(clip_stays(stays, end=col("onset_ts")))
    likely_sources = (
        find_meetings(source_index, pre_onset_stays)
        .filter(col("source_onset_ts") < col("onset_ts"))
        .filter(col("met_ts") < col("parted_ts"))
        .groupBy("person_id", "case_id")
        .agg(
            sum_seconds(seconds_between(col("met_ts"), col("parted_ts"))).alias(
                "shared"
            )
        )
        .groupBy("person_id")
        .agg(F.min(struct(-col("shared"), "case_id"))["case_id"].alias("source_id"))
    )
    parents = case_onsets.select("person_id").join(likely_sources, "person_id", "left")
    return describe_forest(parents.toDF("node", "parent")).toDF(
        "case_id", "source_id", "root_id", "generation", "n_descendants"
    )


def find_common_source_stations(
    events: DataFrame, reports: DataFrame, lookback_days: int = 7, min_cases: int = 2
) -> DataFrame:
    """Find station-days shared by at least ``min_cases`` cases in the days before their onset.

    Returns ``(station_id, day_no, n_cases, n_visitors)``; ``n_visitors`` provides a baseline for
    the case count.
    """
    visits = entries(events).select(
        "station_id", day_number(col("ts")).alias("day_no"), "person_id"
    )
    case_onsets = confirmed_cases(case_records(reports)).select(
        "person_id", day_number(col("onset_ts")).alias("onset_day")
    )
    in_incubation_period = col("day_no").between(
        col("onset_day") - lookback_days, col("onset_day") - 1
    )
    candidate_sources = (
        lookup(visits, case_onsets, "person_id")
        .filter(in_incubation_period)
        .groupBy("station_id", "day_no")
        .agg(count_distinct("person_id").alias("n_cases"))
        .filter(col("n_cases") >= min_cases)
        .withColumnRenamed("day_no", "suspect_day")
    )
    return (
        lookup(visits, materialize(candidate_sources, "suspects"), "station_id")
        .filter(col("day_no") == col("suspect_day"))
        .groupBy("station_id", "day_no", "n_cases")
        .agg(count_distinct("person_id").alias("n_visitors"))
    )
