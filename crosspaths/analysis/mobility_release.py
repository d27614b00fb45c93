"""Figures on how far each district's residents move, fit to be published.

The release names no phone, and leaves out every district and day with too few people. Nor can such
a day be worked out from the others, because comparisons use published rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    var_pop,
)

from crosspaths.analysis.exposure import with_district
from crosspaths.analysis.mobility import home_stations
from crosspaths.functions.times import day_number
from crosspaths.operators.events import (
    TIMELINE_KEYS,
    drop_null_ids,
    drop_null_timestamps,
)
from crosspaths.operators.joins import lookup
from crosspaths.operators.medians import exact_medians
from crosspaths.operators.positions import AXES
from crosspaths.operators.skew import HotKeys, find_hot_keys
from crosspaths.sources.scratch import materialize

_DISTRICT_DAY_KEYS = ["district", "day_no"]


def compute_district_mobility(
    events: DataFrame, stations: DataFrame, min_people: int = 15
) -> DataFrame:
    """One row per district and day on which at least ``min_people`` of its residents had places.

    People reside where their home station lies. ``n_people`` counts those with places,
    ``away_share`` is the fraction of them seen in another district, and ``median_radius_m`` is the
    exact median of their radii. ``week_ratio`` divides that by the median of seven days before; it
    is null if that day is not published or its median is 0.
    """
    hot = find_hot_keys(events)
    homes = with_district(home_stations(events, hot), stations)
    residents = homes.select("person_id", "district").dropna()
    home = col("district")
    was_away = (col("first_district") != home) | (col("last_district") != home)
    days = materialize(
        compute_daily_travel_radius(events, stations, hot)
        .join(residents, "person_id")
        .select(*_DISTRICT_DAY_KEYS, "radius_m", was_away.alias("was_away")),
        "resident-days",
    )
    n_people = count("*")
    counts = n_people.alias("n_people"), (count_if("was_away") / n_people).alias(
        "away_share"
    )
    figures = exact_medians(days, _DISTRICT_DAY_KEYS, "radius_m", *counts)
    published = materialize(
        figures.filter(col("n_people") >= min_people), "district-days"
    )
    week_before = published.select("district", col("day_no") + 7, "median")
    return published.join(
        week_before.toDF(*_DISTRICT_DAY_KEYS, "before"), _DISTRICT_DAY_KEYS, "left"
    ).select(
        *_DISTRICT_DAY_KEYS,
        "n_people",
        "away_share",
        col("median").alias("median_radius_m"),
        try_divide("median", "before").alias("week_ratio"),
    )


def compute_daily_travel_radius(
    events: DataFrame, stations: DataFrame, hot: HotKeys
) -> DataFrame:
    """How far each person ranged on each day: ``(person_id, day_no, radius_m)`` and two districts.

    A day's places are the distinct stations of its rows that the register gives a position. The
    radius is their root mean square distance from their mean. ``first_district`` and
    ``last_district`` are the smallest and the largest of their districts.
    """
    visits = drop_null_timestamps(drop_null_ids(events)).select(
        *TIMELINE_KEYS, day_number(col("ts")).alias("day_no")
    )
    placed = stations.dropna(subset=AXES).select("station_id", "district", *AXES)
    return (
        lookup(visits.distinct(), placed, "station_id", hot=hot)
        .groupBy("person_id", "day_no")
        .agg(
            sqrt(sum(map(_variance, AXES))).alias("radius_m"),
            F.min("district").alias("first_district"),
            F.max("district").alias("last_district"),
        )
    )


def _variance(axis: str) -> Column:
    """From exact sums, so that row order cannot show; only absurd positions overflow those."""
    value = col(axis).cast("decimal(19, 0)")
    n = count("*")
    squares = try_multiply(n, try_sum(value * value))
    spread = try_subtract(squares, try_multiply(F.sum(value), F.sum(value)))
    return coalesce(spread.cast("double") / (n * n), var_pop(axis))
