"""Result lists: atomically published directories of sorted IDs, one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    substr,
    url_decode,
    url_encode,
    when,
)

from crosspaths.functions.csv_fields import has_line_break
from crosspaths.operators.events import sorted_person_ids

_URL_ENCODED_PREFIX = "url-encoded:"


def write_id_list(people: DataFrame, path: str, *, single_file: bool = True) -> None:
    """Write the distinct IDs of ``people`` in code-point order, with null as an empty first line.

    By default, a single task streams the sorted range partitions into one file. For large lists,
    ``single_file=False`` writes the partitions in parallel to files whose names sort in list
    order. Fails if ``path`` exists.

    IDs that contain a line break or start with ``url-encoded:`` are URL-encoded and given that
    prefix, so every ID takes exactly one line.
    """
    person_id = col("person_id")
    needs_encoding = has_line_break(person_id) | person_id.startswith(
        _URL_ENCODED_PREFIX
    )
    line = when(
        needs_encoding, concat(lit(_URL_ENCODED_PREFIX), url_encode(person_id))
    ).otherwise(person_id)
    ids = sorted_person_ids(people).select(line)
    (ids.coalesce(1) if single_file else ids).write.text(path)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an ID list into a ``person_id`` column, mapping empty lines to null."""
    line = col("value")
    decoded = url_decode(substr(line, lit(len(_URL_ENCODED_PREFIX) + 1)))
    person_id = when(line.startswith(_URL_ENCODED_PREFIX), decoded).when(
        line != "", line
    )
    return spark.read.text(path, lineSep="\n").select(person_id.alias("person_id"))


def read_numbered_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an ID list as ``(line_no, person_id)`` with 1-based line numbers.

    Lines are numbered within each file split, then offset by the row count of preceding splits.
    """
    lines = read_id_list(spark, path).select(
        "person_id",
        replace("_metadata.file_path", "_metadata.file_name").alias("folder"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    split_keys = ["folder", "file_name", "file_block_start"]
    running_count = F.sum("count").over(
        Window.partitionBy("folder").orderBy(*split_keys)
    )
    offsets = (
        lines.groupBy(split_keys)
        .count()
        .withColumn("offset", running_count - col("count"))
    )
    split_row_number = row_number().over(
        Window.partitionBy(split_keys).orderBy("position")
    )
    return (
        lines.withColumn("place", split_row_number)
        .join(offsets, split_keys)
        .select((col("offset") + col("place")).alias("line_no"), "person_id")
    )
