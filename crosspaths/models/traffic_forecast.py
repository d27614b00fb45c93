"""Forecast hourly entries per station for the coming days."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from crosspaths.functions.times import HOUR, hour_number
from crosspaths.operators.events import entries
from crosspaths.sources.scratch import materialize

_HOURS_PER_WEEK = 7 * 24

# Maps each hour of the week to a slot: 0 to 23 on weekdays and 24 to 47 on weekends. Hours count
# from the Unix epoch, which was a Thursday, so days 2 and 3 are Saturday and Sunday.
_SLOTS = [hour % 24 + 24 * (hour // 24 in (2, 3)) for hour in range(_HOURS_PER_WEEK)]
_N_SLOTS = 48

# Smooth sparse counts by adding this many days at the station's hourly mean to every slot.
_PRIOR_DAYS = 0.5


@dataclass(frozen=True)
class TrafficForecast:
    """Hourly forecasts, with the station's mean entries per training hour as ``baseline``."""

    hours: DataFrame
    horizon: range

    @property
    def forecasts(self) -> DataFrame:
        """Predictions as ``(station_id, hour_no, forecast)``."""
        return self.hours.drop("baseline")

    def evaluate(self, events: DataFrame) -> dict[str, float | None]:
        """Return the sum of squared errors against ``events`` for the model and the baseline."""
        actual = coalesce("n_entries", lit(0))
        metrics = self.hours.join(
            _hourly_entries(events, self.horizon), ["station_id", "hour_no"], "left"
        ).agg(
            F.sum((col("forecast") - actual) ** 2).alias("model_error"),
            F.sum((col("baseline") - actual) ** 2).alias("station_mean_error"),
        )
        return metrics.first().asDict()


def _distinct_entries(events: DataFrame, hours: range) -> DataFrame:
    in_range = col("ts").between(hours.start * HOUR, hours.stop * HOUR - 1)
    return (
        entries(events)
        .filter(in_range)
        .distinct()
        .withColumn("hour_no", hour_number(col("ts")))
    )


def _hourly_entries(events: DataFrame, hours: range) -> DataFrame:
    by_hour = _distinct_entries(events, hours).groupBy("station_id", "hour_no")
    return by_hour.agg(count("*").alias("n_entries"))


def _time_slot() -> Column:
    return get(lit(_SLOTS), pmod("hour_no", lit(_HOURS_PER_WEEK)).cast("int"))


def forecast_station_traffic(
    events: DataFrame, training_hours: range, n_hours: int = 72
) -> TrafficForecast:
    """Forecast the ``n_hours`` after ``training_hours``, given as hours since the Unix epoch.

    Each forecast is the station's mean for that hour of day and day type (weekday or weekend),
    shrunk slightly towards its overall hourly mean. Events after the training period are ignored.
    """
    station_profiles = (
        _distinct_entries(events, training_hours)
        .groupBy("station_id", _time_slot().alias("slot"))
        .count()
        .groupBy("station_id")
        .agg(
            (F.sum("count") / len(training_hours)).alias("baseline"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("per_slot"),
        )
    )
    days_per_slot = Counter(_SLOTS[hour % _HOURS_PER_WEEK] for hour in training_hours)
    n_days = get(lit([days_per_slot[slot] for slot in range(_N_SLOTS)]), "slot")
    n_entries = coalesce(try_element_at("per_slot", "slot"), lit(0))
    forecast = (n_entries + _PRIOR_DAYS * col("baseline")) / (n_days + _PRIOR_DAYS)

    horizon = range(training_hours.stop, training_hours.stop + n_hours)
    horizon_hours = sequence(lit(horizon.start).cast("bigint"), lit(horizon.stop - 1))
    hourly_forecasts = (
        materialize(station_profiles, "traffic-profiles")
        .withColumn("hour_no", explode(horizon_hours))
        .withColumn("slot", _time_slot())
        .select("station_id", "hour_no", forecast.alias("forecast"), "baseline")
    )
    return TrafficForecast(hourly_forecasts, horizon)
