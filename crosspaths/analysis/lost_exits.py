"""Measure the impact of missing case exit events, and trace contacts with imputed exits.

A case with no exit event leaves an exposure window open indefinitely, so every later visitor to
that station becomes a contact. In dirty logs, a few missing exits can produce much of the contact
list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_add,
)

from crosspaths.functions.times import MAX_TS
from crosspaths.models.stay_length import estimate_stay_lengths
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.coverage import Coverage, is_exposed
from crosspaths.operators.events import (
    TIMELINE_KEYS,
    exposed_station_events,
    of_non_cases,
    seed_events,
)
from crosspaths.operators.joins import join_on
from crosspaths.operators.meetings import find_first_meetings
from crosspaths.operators.stays import PAIRED, repaired_stays, get_stays_at_stations
from crosspaths.operators.windows import TracingRules, case_instants
from crosspaths.sources.scratch import materialize


def compute_open_window_impact(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Summarize stations with open-ended windows, to choose which exits to request from the carrier.

    ``n_open`` counts the windows that never close, and ``open_since`` is their earliest start. Of
    the ``n_contacts`` people exposed at the station, ``n_doubtful`` are exposed only by those
    windows.
    """
    case_scan = CaseScan.of(events, seeds)
    hot_keys = case_scan.hot
    open_windows = materialize(
        case_instants(case_scan.events, hot_keys)
        .filter(col("entered") > col("n_exits"))
        .groupBy("station_id", (col("n_entries") - col("n_exits")).alias("n_open"))
        .agg(F.min("from_ts").alias("open_since")),
        "endless-windows",
    )
    closed_coverage = Coverage.of_events(
        exposed_station_events(case_scan.events, open_windows, hot_keys),
        hot_keys,
        TracingRules(missing_exits="drop"),
    )
    contact_counts = (
        closed_coverage.last_covered(
            get_stays_at_stations(events, open_windows, hot_keys)
        )
        .filter(is_exposed() | (col("exit_ts") >= col("open_since")))
        .groupBy(*TIMELINE_KEYS)
        .agg(bool_or(is_exposed()).alias("certain"))
        .groupBy("station_id")
        .agg(
            count("*").alias("n_contacts"),
            count_if(~col("certain")).alias("n_doubtful"),
        )
    )
    return join_on(open_windows, contact_counts, ["station_id"], "left").fillna(
        0, ["n_contacts", "n_doubtful"]
    )


def find_contacts_with_estimated_exits(
    events: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Find non-case contacts after pairing events by type and imputing missing exits.

    Returns ``(person_id, first_ts, estimated)``. ``estimated`` is true if each of the person's
    meetings with a case involves a stay with an imputed exit.
    """
    case_scan = CaseScan.of(events, seeds)
    hot_keys = case_scan.hot
    stays = materialize(
        repaired_stays(case_scan.events_nearby(events), hot_keys), "repaired-stays"
    )
    observed_stays = stays.filter(col("status") == PAIRED).drop("status")
    estimated_exit_ts = coalesce(
        try_add("enter_ts", ceil("predicted_seconds")), lit(MAX_TS)
    )
    completed_stays = observed_stays.union(
        estimate_stay_lengths(stays).estimates.select(
            *TIMELINE_KEYS, "enter_ts", estimated_exit_ts
        )
    )

    def find_case_contacts(candidate_stays: DataFrame, *, estimated: bool) -> DataFrame:
        meetings = find_first_meetings(
            of_non_cases(candidate_stays, seeds, hot_keys),
            seed_events(candidate_stays, seeds, hot_keys),
            hot_keys,
        )
        return meetings.withColumn("estimated", lit(estimated))

    return (
        find_case_contacts(completed_stays, estimated=True)
        .unionByName(find_case_contacts(observed_stays, estimated=False))
        .groupBy("person_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            bool_and("estimated").alias("estimated"),
        )
    )
