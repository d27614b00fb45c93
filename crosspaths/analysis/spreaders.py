"""Rank cases by number of contacts to prioritize interviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import Coverage
from crosspaths.operators.crowds import to_distinct_person_stays, with_overlap_sums
from crosspaths.operators.events import drop_null_ids, of_non_cases
from crosspaths.operators.interval_index import IntervalIndex
from crosspaths.operators.joins import anti_join, semi_join, lookup
from crosspaths.operators.meetings import as_case_intervals, find_meetings
from crosspaths.operators.skew import HotKeys
from crosspaths.operators.stays import counted_stays, with_neighbours
from crosspaths.sources.scratch import materialize, materialize_with_metrics


def find_top_spreaders(events: DataFrame, seeds: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` cases by non-case contacts, with the number of stations involved.

    Sweep-line passes count the stations and the contacts exposed in a single stay without
    generating pairs. For repeat contacts, exposed in several stays, they only give bounds. Those
    meetings are enumerated only for cases whose bounds differ and who could still make the top
    ``n``: first the ``n`` with the highest upper bounds, then any that could outrank the last one.
    """
    valid_events = drop_null_ids(events)
    cases = CaseScan.of(valid_events, seeds)
    hot_keys = cases.hot
    case_stays = materialize(
        with_neighbours(counted_stays(cases.events, hot_keys), hot_keys), "case-stays"
    )
    exposed_stays = materialize(
        Coverage.of_stays(case_stays, hot_keys).last_exposure(
            cases.stays_nearby(valid_events)
        ),
        "exposed-stays",
    )
    exposed_people = exposed_stays.groupBy("person_id").agg(
        (count("*") > 1).alias("is_regular")
    )
    non_cases = of_non_cases(exposed_people, seeds, hot_keys)
    contact_stays = materialize(
        lookup(exposed_stays, non_cases, "person_id", hot=hot_keys), "stays-of-contacts"
    )
    repeat_stays = contact_stays.filter("is_regular")
    bounds = materialize(
        _compute_contact_bounds(
            case_stays, contact_stays.filter(~col("is_regular")), repeat_stays, hot_keys
        ),
        "bounds",
    )

    top_candidates = bounds.orderBy(desc("at_most"), "case_id").limit(n)
    top_counts, metrics = materialize_with_metrics(
        _count_exact_contacts(top_candidates, case_stays, repeat_stays, hot_keys),
        "favourites",
        last=F.max(struct((-col("n_contacts")).alias("shortfall"), "case_id")),
    )
    cutoff = struct(*map(lit, metrics["last"] or (0, ""))).cast(
        "struct<n: bigint, id: string>"
    )
    may_beat_cutoff = (
        struct((-col("at_most")).alias("n"), col("case_id").alias("id")) < cutoff
    )
    other_candidates = anti_join(bounds.filter(may_beat_cutoff), top_counts, "case_id")
    counts = top_counts.unionByName(
        _count_exact_contacts(other_candidates, case_stays, repeat_stays, hot_keys)
    )

    sort_order = [desc("n_contacts"), asc("case_id")]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return (
        counts.orderBy(*sort_order)
        .limit(n)
        .select("case_id", rank, "n_contacts", "n_stations")
    )


def _compute_contact_bounds(
    case_stays: DataFrame,
    single_stays: DataFrame,
    repeat_stays: DataFrame,
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute ``n_stations``, ``n_once`` and bounds ``at_least, at_most`` per case with contacts.

    A single-stay contact who also overlaps the case's previous stay was already counted there. To
    avoid double counting, a reversed span over each gap between stays subtracts those contacts.
    """
    stay_and_gap = stack(lit(2), "exit_ts", lit(1), "previous_exit_ts", lit(-1))
    spans = case_stays.select(
        "station_id",
        col("person_id").alias("case_id"),
        col("enter_ts").alias("from_ts"),
        stay_and_gap.alias("to_ts", "sign"),
    ).dropna()
    weight_cols = ["n_once", "n_regulars"]
    weighted_stays = (
        single_stays.select("station_id", "enter_ts", "exit_ts", lit(1).alias("n_once"))
        .unionByName(
            to_distinct_person_stays(repeat_stays, hot_keys, "n_regulars"),
            allowMissingColumns=True,
        )
        .fillna(0, weight_cols)
    )
    n_repeat_contacts = when(col("sign") > 0, col("n_regulars"))
    return (
        with_overlap_sums(spans, weighted_stays, weight_cols, hot_keys)
        .groupBy("case_id", "station_id")
        .agg(
            F.sum(col("sign") * col("n_once")).alias("n_once"),
            F.max(n_repeat_contacts).alias("in_one_stay"),
            F.sum(n_repeat_contacts).alias("in_all_stays"),
        )
        .filter(col("n_once") + col("in_one_stay") > 0)
        .groupBy("case_id")
        .agg(
            count("*").alias("n_stations"),
            F.sum("n_once").alias("n_once"),
            (F.sum("n_once") + F.max("in_one_stay")).alias("at_least"),
            (F.sum("n_once") + F.sum("in_all_stays")).alias("at_most"),
        )
    )


def _count_exact_contacts(
    bounds: DataFrame, case_stays: DataFrame, repeat_stays: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the exact ``(case_id, n_contacts, n_stations)`` for each case in ``bounds``."""
    unresolved_cases = bounds.filter(col("at_least") < col("at_most"))
    index = IntervalIndex(
        semi_join(as_case_intervals(case_stays), unresolved_cases, "case_id"), hot_keys
    )
    repeat_contact_counts = (
        find_meetings(index, index.locate(repeat_stays))
        .groupBy("case_id")
        .agg(count_distinct("person_id").alias("n_regulars"))
    )
    n_contacts = coalesce(col("n_once") + col("n_regulars"), "at_most")
    return bounds.join(repeat_contact_counts, "case_id", "left").select(
        "case_id", n_contacts.alias("n_contacts"), "n_stations"
    )
