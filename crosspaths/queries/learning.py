"""Machine learning queries, configured for the March 2022 outbreak.

Queries that use a holdout set write the model's evaluation metrics as a side output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crosspaths.functions.times import HOUR
from crosspaths.models import station_usage, unusual_phones
from crosspaths.models.infection_risk import score_infection_risk
from crosspaths.models.station_positions import estimate_positions
from crosspaths.models.stay_length import estimate_stay_lengths
from crosspaths.models.traffic_forecast import forecast_station_traffic
from crosspaths.operators.stays import repaired_stays
from crosspaths.sources.side_results import write_metrics, write_side_table
from crosspaths.sources.tables import Tables


def _march_2022_ts(day: int) -> int:
    return int(datetime(2022, 3, day, tzinfo=timezone.utc).timestamp())


LOG_STARTS_TS = _march_2022_ts(7)
MOVEMENTS_HELD_OUT_FROM_TS = _march_2022_ts(18)
TESTS_HELD_OUT_FROM_TS = _march_2022_ts(23)


def infection_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the infection risk of every non-case phone to prioritize screening."""
    tables = Tables(spark, data_dir)
    risk_result = score_infection_risk(
        tables.events, tables.infected_list, tables.test_results, TESTS_HELD_OUT_FROM_TS
    )
    write_metrics(spark, "infection-risk-accuracy", risk_result.evaluate())
    return risk_result.scores


def missing_exit_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate durations for stays with a missing exit and for complete stays in the holdout set."""
    stays = repaired_stays(Tables(spark, data_dir).events)
    length_result = estimate_stay_lengths(stays, MOVEMENTS_HELD_OUT_FROM_TS)
    write_metrics(spark, "stay-length-error", length_result.evaluate())
    return length_result.estimates


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by their time-of-day arrival profile."""
    clustered_stations = station_usage.station_usage_clusters(
        Tables(spark, data_dir).events
    )
    write_side_table(station_usage.mean_profiles(clustered_stations), "mean-profiles")
    return clustered_stations.drop("profile")


def station_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly arrivals for the three days after the training period."""
    events = Tables(spark, data_dir).events
    training_hours = range(LOG_STARTS_TS // HOUR, MOVEMENTS_HELD_OUT_FROM_TS // HOUR)
    forecast_result = forecast_station_traffic(events, training_hours)
    write_metrics(spark, "forecast-error", forecast_result.evaluate(events))
    return forecast_result.forecasts


def unusual_phone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's movement anomaly score and its top contributing factor."""
    tables = Tables(spark, data_dir)
    return unusual_phones.unusual_phone_scores(tables.events, tables.stations)


def station_position_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station positions from movements and write the imputed register as a side output."""
    tables = Tables(spark, data_dir)
    position_result = estimate_positions(tables.events, tables.stations)
    write_side_table(
        position_result.completed_register(tables.stations), "completed-register"
    )
    write_metrics(spark, "position-offsets", position_result.evaluate())
    return position_result.estimates
