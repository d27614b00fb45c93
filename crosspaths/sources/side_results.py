"""Writers for a query's side results (metrics and tables). Each output path is logged."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crosspaths.sources import filesystem
from crosspaths.sources.scratch import new_side_result_path

logger = logging.getLogger(__name__)


def write_metrics(
    spark: SparkSession, label: str, metrics: Mapping[str, float | None]
) -> None:
    """Write named metrics to a JSON file."""
    path = f"{new_side_result_path(spark, label)}.json"
    filesystem.write_text(spark, path, json.dumps(metrics))
    logger.info("%s: %s, written to %s", label, metrics, path)


def write_side_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
    path = new_side_result_path(df.sparkSession, label)
    df.write.parquet(path)
    logger.info("%s: written to %s", label, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
