"""Profile new input files: the size of the log and its overlap with the cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from crosspaths.analysis.profile import preview
from crosspaths.operators.events import (
    distinct_seeds,
    exposed_station_events,
    normalize_events,
    with_case_flag,
)
from crosspaths.operators.sieve import DOUBTFUL, flag_bloom_matches
from crosspaths.operators.skew import find_hot_stations
from crosspaths.session import fits_broadcast
from crosspaths.sources.csv_files import SeedListFiles, LogFiles, read_logs
from crosspaths.sources.filesystem import published
from crosspaths.sources.id_lists import read_id_list, write_id_list
from crosspaths.sources.scratch import materialize, scratch_scope

PREVIEW_ROWS = 5


def run_exploration_job(
    spark: SparkSession,
    logs: Sequence[LogFiles],
    seed_files: SeedListFiles,
    output_dir: str,
    *,
    show_preview: bool = False,
) -> DataFrame:
    """Profile a log in two scans, write the results to a new directory and return the summary.

    ``output_dir`` contains ``summary`` (one row), ``exposed_stations`` (sorted text, one id per
    line) and ``exposed_rows`` (all typed rows at those stations). Log rows contain phone numbers,
    so a preview is printed only if ``show_preview`` is set.
    """
    raw_log = read_logs(spark, logs)
    events = normalize_events(raw_log)
    cases = distinct_seeds(seed_files.read(spark))
    with published(spark, output_dir) as staging_dir, scratch_scope(spark):
        if show_preview:
            preview(raw_log, PREVIEW_ROWS).show(truncate=False)
        station_stats = materialize(
            _aggregate_by_station(events, cases), "station-totals"
        )
        exposed = station_stats.filter(col("n_case_rows") > 0).select("station_id")
        write_id_list(
            exposed.toDF("person_id"),
            f"{staging_dir}/exposed_stations",
            single_file=False,
        )
        exposed = read_id_list(spark, f"{staging_dir}/exposed_stations").toDF(
            "station_id"
        )
        hot_keys = None if fits_broadcast(exposed) else find_hot_stations(station_stats)
        exposed_station_events(events, exposed, hot_keys).write.parquet(
            f"{staging_dir}/exposed_rows"
        )
        summary = _build_summary(station_stats, cases)
        summary.write.parquet(f"{staging_dir}/summary")
    return spark.read.schema(summary.schema).parquet(f"{output_dir}/summary")


def _aggregate_by_station(events: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute the row count, timestamp range and case row count per station.

    If the case list is too large to broadcast, events are pre-aggregated before the join: per
    station, one row for everyone the Bloom filter rules out and one for each remaining person.
    """
    agg_exprs = [
        F.sum("n_rows").alias("n_rows"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    ]
    df = events.withColumns(
        {"n_rows": lit(1), "min_ts": col("ts"), "max_ts": col("ts")}
    )
    if not fits_broadcast(cases):
        candidate_id = when(col(DOUBTFUL), col("person_id")).alias("person_id")
        grouped = flag_bloom_matches(df, cases, "person_id").groupBy(
            "station_id", candidate_id
        )
        df = materialize(grouped.agg(*agg_exprs), "subtotals")
    n_case_rows = F.sum(when(col("is_case"), col("n_rows")).otherwise(0)).alias(
        "n_case_rows"
    )
    return with_case_flag(df, cases).groupBy("station_id").agg(*agg_exprs, n_case_rows)


def _build_summary(station_stats: DataFrame, cases: DataFrame) -> DataFrame:
    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    is_exposed = col("n_case_rows") > 0
    return station_stats.unionByName(cases, allowMissingColumns=True).agg(
        sum_or_zero(col("n_rows")).alias("n_rows"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
        count("person_id").alias("n_cases"),
        sum_or_zero(col("n_case_rows")).alias("n_case_rows"),
        count_if(is_exposed).alias("n_exposed_stations"),
        sum_or_zero(when(is_exposed, col("n_rows"))).alias("n_exposed_rows"),
    )
