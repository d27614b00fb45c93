"""Case-contact pairs and case itineraries for contact tracing interviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosspaths.functions.times import seconds_between, sum_seconds
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.crowds import to_distinct_person_stays, with_overlap_sums
from crosspaths.operators.events import drop_null_ids
from crosspaths.operators.joins import lookup
from crosspaths.operators.meetings import as_case_intervals, find_case_meetings
from crosspaths.operators.scan import RunningSum, ordered_scan, materialize_if_skewed
from crosspaths.operators.stays import counted_stays, explode_copies


def contact_pairs(events: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the meeting count, total overlap, and first and last time per case-contact pair."""
    overlap_seconds = seconds_between(col("met_ts"), col("parted_ts"))
    return (
        find_case_meetings(events, seeds)
        .groupBy("case_id", "person_id")
        .agg(
            F.sum(col("copies") * col("case_copies")).alias("n_meetings"),
            sum_seconds(overlap_seconds).alias("shared_seconds"),
            F.min("met_ts").alias("first_ts"),
            F.max("parted_ts").alias("last_ts"),
        )
    )


def build_case_itineraries(
    events: DataFrame, seeds: DataFrame, stations: DataFrame
) -> DataFrame:
    """List each case's stays in order, with site type and count of others present (``n_others``)."""
    valid_events = drop_null_ids(events)
    case_scan = CaseScan.of(valid_events, seeds)
    hot_keys = case_scan.hot
    case_stays = as_case_intervals(
        counted_stays(case_scan.events, hot_keys)
    ).withColumnsRenamed({"case_id": "person_id", "case_copies": "copies"})
    visitor_stays = to_distinct_person_stays(
        case_scan.stays_nearby(valid_events), hot_keys, "n_present"
    )
    stays_with_counts = with_overlap_sums(
        case_stays, visitor_stays, ["n_present"], hot_keys
    )
    numbered_stays = ordered_scan(
        materialize_if_skewed(stays_with_counts, hot_keys.people),
        ["person_id"],
        ["from_ts", "to_ts", "station_id"],
        hot_keys.people,
        n_so_far=RunningSum("copies"),
    ).withColumn("seq_no", col("n_so_far") - col("copies") + 1)
    itineraries = explode_copies(
        numbered_stays, "seq_no", spread=hot_keys.timelines is not None
    )
    return lookup(itineraries, stations, "station_id", "left", hot_keys).select(
        col("person_id").alias("case_id"),
        "seq_no",
        "station_id",
        "district",
        "site_type",
        col("from_ts").alias("enter_ts"),
        col("to_ts").alias("exit_ts"),
        (col("n_present") - 1).alias("n_others"),
    )
