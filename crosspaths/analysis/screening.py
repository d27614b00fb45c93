"""Case and contact follow-up: isolation breaches, follow-up tests and positivity by exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from crosspaths.analysis.exposure import compute_contact_exposure_time
from crosspaths.analysis.mobility import home_stations
from crosspaths.analysis.tracing import get_coverage_and_stays
from crosspaths.functions.times import DAY, MINUTE, floor_div, seconds_between
from crosspaths.operators.case_scan import CaseScan
from crosspaths.operators.events import entries, of_non_cases
from crosspaths.operators.joins import join_on, lookup
from crosspaths.operators.reports import case_records, confirmed_cases
from crosspaths.operators.skew import NO_HOT_KEYS
from crosspaths.sources.scratch import materialize

POSITIVE, NEGATIVE = "positive", "negative"


def filter_conclusive_tests(tests: DataFrame) -> DataFrame:
    """Keep positive and negative tests and add ``sampled_ts``, the sample time in epoch seconds."""
    conclusive_tests = tests.filter(col("outcome").isin(POSITIVE, NEGATIVE))
    return conclusive_tests.withColumn("sampled_ts", unix_seconds("sampled_at"))


def get_outcome_per_person(conclusive_tests: DataFrame) -> DataFrame:
    """Return one row per tested person, with ``positive`` true if any test was positive."""
    return conclusive_tests.groupBy("person_id").agg(
        bool_or(col("outcome") == POSITIVE).alias("positive")
    )


def find_follow_up_tests(
    events: DataFrame, seeds: DataFrame, tests: DataFrame
) -> DataFrame:
    """Return each contact's first conclusive test at or after their last exposure, or nulls."""
    coverage, stays = get_coverage_and_stays(events, seeds)
    exposures = (
        coverage.last_exposure(stays)
        .groupBy("person_id")
        .agg(F.max("last_ts").alias("exposed_ts"))
    )
    exposures = of_non_cases(exposures, seeds, NO_HOT_KEYS)
    is_follow_up = col("sampled_ts") >= col("exposed_ts")
    wait_seconds = seconds_between(col("exposed_ts"), col("first.sampled_ts"))
    return (
        join_on(
            exposures,
            filter_conclusive_tests(tests),
            ["person_id"],
            "left",
            is_follow_up,
        )
        .groupBy("person_id", "exposed_ts")
        .agg(
            F.min(struct("sampled_at", "test_id", "outcome", "sampled_ts")).alias(
                "first"
            )
        )
        .select(
            "person_id",
            "exposed_ts",
            "first.test_id",
            "first.outcome",
            when(col("first.test_id").isNotNull(), wait_seconds).alias("wait_seconds"),
        )
    )


def compute_positivity_by_exposure(
    events: DataFrame,
    seeds: DataFrame,
    tests: DataFrame,
    long_exposure_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Compute the positivity rate per exposure band: long, brief, co-located and none.

    If tracing is effective, positivity decreases in that order. Cases are excluded.
    """
    people = (
        CaseScan.of(events, seeds)
        .flag_nearby(events)
        .groupBy("person_id")
        .agg(bool_or("exposed").alias("colocated"))
        .join(compute_contact_exposure_time(events, seeds), "person_id", "left")
        .join(
            get_outcome_per_person(filter_conclusive_tests(tests)), "person_id", "left"
        )
    )
    band = (
        when(col("exposure_seconds") >= long_exposure_seconds, "long")
        .when(col("exposure_seconds").isNotNull(), "brief")
        .when(col("colocated"), "colocated")
        .otherwise("none")
    )
    return (
        of_non_cases(people, seeds, NO_HOT_KEYS)
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n_people"),
            count("positive").alias("n_tested"),
            count_if("positive").alias("n_positive"),
        )
        .withColumn("positivity", try_divide("n_positive", "n_tested"))
    )


def find_isolation_breaches(
    events: DataFrame, reports: DataFrame, isolation_days: int = 7
) -> DataFrame:
    """Find confirmed cases who entered a non-home station during isolation after diagnosis."""
    confirmed_ts_ceil = -floor_div(-unix_micros("confirmed_at"), 1_000_000)
    isolated_cases = confirmed_cases(case_records(reports)).select(
        "person_id", confirmed_ts_ceil.alias("isolated_from")
    )
    case_events = materialize(
        lookup(events, isolated_cases, "person_id"), "case-events"
    )
    homes = home_stations(case_events).select(
        "person_id", col("station_id").alias("home_station_id")
    )
    start = col("isolated_from")
    isolation_entries = entries(
        case_events.filter(col("ts").between(start, start + isolation_days * DAY - 1))
    )
    is_away_from_home = col("station_id") != col("home_station_id")
    return (
        lookup(isolation_entries.distinct(), homes, "person_id")
        .filter(is_away_from_home)
        .groupBy("person_id", "home_station_id")
        .agg(
            count("*").alias("n_breaches"),
            count_distinct("station_id").alias("n_stations"),
            F.min("ts").alias("first_ts"),
        )
    )
