"""Short digests for detecting inputs that a job has already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from crosspaths.sources.filesystem import to_literal_path

FILE_METADATA_SCHEMA = "file string, length bigint, modified_at timestamp"


def compute_content_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of all rows."""
    row_hash = xxhash64(to_json(struct(*df.columns))).cast("decimal(38, 0)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def read_file_metadata(spark: SparkSession, *paths: str) -> DataFrame:
    """List files under paths or globs as ``FILE_METADATA_SCHEMA`` rows, without reading them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return listing.select(
        col("_metadata.file_path").alias("file"),
        "length",
        col("modificationTime").alias("modified_at"),
    )


def compute_file_metadata_digest(df: DataFrame) -> str:
    """Compute a digest of the path, size and modification time of every input file of ``df``."""
    paths = [to_literal_path(uri) for uri in df.inputFiles()]
    return (
        compute_content_digest(read_file_metadata(df.sparkSession, *paths))
        if paths
        else "no-files"
    )
