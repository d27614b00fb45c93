"""Rewrite the tracing job's inputs with one canonical id per phone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from crosspaths.analysis.linkage import build_id_mapping, apply_id_mapping
from crosspaths.sources.csv_files import write_presence_log, write_seed_list
from crosspaths.sources.filesystem import published
from crosspaths.sources.scratch import scratch_scope
from crosspaths.sources.tables import Tables

logger = logging.getLogger(__name__)


def run_linkage_job(tables: Tables, output_dir: str) -> DataFrame:
    """Link ids across all tables, write the results to a new directory and return the id mapping.

    ``output_dir`` contains ``spellings`` (the mapping, as Parquet), plus ``log`` and
    ``infected_list`` with canonical ids, in the tracing job's input format.
    """
    spark = tables.spark
    inputs = (tables.presence_log, tables.infected_list)
    with published(spark, output_dir) as staging_dir, scratch_scope(spark):
        other_tables = tables.presence_feed, tables.case_reports, tables.test_results
        build_id_mapping(*inputs, *other_tables).write.parquet(
            f"{staging_dir}/spellings"
        )
        log, seeds = apply_id_mapping(
            spark.read.parquet(f"{staging_dir}/spellings"), *inputs
        )
        output_files = write_presence_log(log, f"{staging_dir}/log")
        output_files.append(write_seed_list(seeds, f"{staging_dir}/infected_list"))
    if any(files.multiline for files in output_files):
        logger.warning(
            "some values hold line breaks, so trace %s with the multiline option",
            output_dir,
        )
    return spark.read.parquet(f"{output_dir}/spellings")
