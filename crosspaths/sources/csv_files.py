"""CSV readers and writers for carrier logs, the infected (seed) list and exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    size,
)

from crosspaths.functions.csv_fields import (
    has_unclosed_quote,
    get_field,
    has_line_break,
    is_blank,
    split_fields,
)
from crosspaths.functions.evaluation import prevent_filter_pushdown
from crosspaths.functions.times import int_div
from crosspaths.operators.events import EVENT_COLUMNS
from crosspaths.sources import schemas

# IDs are opaque: surrounding whitespace is significant and backslash is not an escape character.
_VERBATIM_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MULTILINE_OPTIONS = {"multiLine": "true", "lineSep": "\n"}

_LINES_PER_FILE = 1_000_000


@dataclass(frozen=True)
class LogFiles:
    """A carrier log's path (file, directory or glob) and its ``read_presence_log`` options."""

    path: str
    strict: bool = False
    multiline: bool = False


@dataclass(frozen=True)
class SeedListFiles:
    """An infected list's path (file or directory) and its ``read_seed_list`` option."""

    path: str
    multiline: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the person IDs in the list."""
        return read_seed_list(spark, self.path, multiline=self.multiline)


def read_presence_log(
    spark: SparkSession,
    *paths: str,
    strict: bool = False,
    multiline: bool = False,
    with_file: bool = False,
) -> DataFrame:
    """Read headerless ``station,time,kind,person`` CSV files as four string columns.

    Directories are searched recursively. Blank lines are skipped, empty or missing fields become
    null and extra fields are dropped. With ``strict``, a line with the wrong field count fails any
    action that reads it, regardless of column pruning. ``with_file`` adds the source path as a
    ``file`` column.

    Use ``multiline`` for well-formed files with line breaks in quoted fields. Spark's CSV parser
    then reads each file without splitting it, and records must end in LF.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    n_fields = len(EVENT_COLUMNS)
    file_columns = [col("_metadata.file_path").alias("file")] if with_file else []
    if multiline:
        strict_options = {"mode": "FAILFAST", "columnPruning": False} if strict else {}
        reader = reader.schema(schemas.RAW_LOG).options(
            **_VERBATIM_OPTIONS, **_MULTILINE_OPTIONS, **strict_options
        )
        return reader.csv(list(paths)).select(*EVENT_COLUMNS, *file_columns)

    line = col("value")
    lines = reader.text(list(paths)).filter(~is_blank(line))
    if strict:
        error_message = f"[MALFORMED_RECORD] a line does not have {n_fields} fields"
        lines = _require_valid_lines(
            lines, size(split_fields(line)) == n_fields, error_message
        )
    fields = (
        get_field(line, index).alias(name) for index, name in enumerate(EVENT_COLUMNS)
    )
    return lines.select(*fields, *file_columns)


def read_logs(spark: SparkSession, logs: Sequence[LogFiles]) -> DataFrame:
    """Read and union the logs of multiple carriers."""
    log_dfs = (
        read_presence_log(spark, log.path, strict=log.strict, multiline=log.multiline)
        for log in logs
    )
    return reduce(DataFrame.unionByName, log_dfs)


def read_seed_list(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the infected list: one ID per line, no header, duplicates allowed.

    Without ``multiline``, a quoted ID that spans lines is an error, so no case is silently lost.
    """
    if multiline:
        return (
            spark.read.schema(schemas.ID_LIST)
            .options(**_VERBATIM_OPTIONS, **_MULTILINE_OPTIONS)
            .csv(path)
        )
    line = col("value")
    error_message = "a listed id holds a line break, which needs the multiline option"
    lines = _require_valid_lines(
        spark.read.text(path), ~has_unclosed_quote(line), error_message
    )
    return lines.filter(~is_blank(line)).select(
        prevent_filter_pushdown(get_field(line, 0)).alias("person_id")
    )


def write_presence_log(raw_log: DataFrame, path: str) -> list[LogFiles]:
    """Write a log as CSV in parallel and return the ``LogFiles`` needed to read it back.

    Rows containing line breaks go to a separate directory so the other files remain splittable.
    """
    df = raw_log.select(EVENT_COLUMNS)
    observation = Observation()
    is_multiline = has_line_break(concat_ws("", *EVENT_COLUMNS))
    plain_log = LogFiles(f"{path}/plain")
    multiline_log = LogFiles(f"{path}/multiline", multiline=True)
    observed_df = df.withColumn("is_broken", is_multiline).observe(
        observation, bool_or("is_broken")
    )
    observed_df.filter("NOT is_broken").drop("is_broken").write.options(
        **_VERBATIM_OPTIONS
    ).csv(plain_log.path)
    if not any(observation.get.values()):
        return [plain_log]
    df.filter(is_multiline).write.options(**_VERBATIM_OPTIONS).csv(multiline_log.path)
    return [plain_log, multiline_log]


def write_seed_list(people: DataFrame, path: str) -> SeedListFiles:
    """Write person IDs and return the ``SeedListFiles`` needed to read them back.

    All values are quoted so whitespace-only IDs are not skipped as blank lines.
    """
    observation = Observation()
    ids = people.select("person_id").observe(
        observation, bool_or(has_line_break(col("person_id")))
    )
    ids.write.options(**_VERBATIM_OPTIONS, quoteAll=True).csv(path)
    return SeedListFiles(path, multiline=any(observation.get.values()))


def write_log_lines(lines: DataFrame, path: str) -> None:
    """Write raw log lines as text, partitioned by source file and sorted by line number.

    Partition directories use a hash of the file name because readers skip names that look
    temporary. Files with over a million lines are written in chunks by multiple tasks.
    """
    (
        lines.withColumn("file", md5("file_name"))
        .repartition("file", int_div(col("line_no"), _LINES_PER_FILE))
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
        .write.partitionBy("file")
        .text(path)
    )


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a directory as a single CSV file with a header.

    The rows are computed in parallel; only the final write runs in a single task.
    """
    df.repartition(1).write.options(**_VERBATIM_OPTIONS, header=True).csv(path)


def read_single_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_single_csv``, including multiline values."""
    return (
        spark.read.schema(schema)
        .options(**_VERBATIM_OPTIONS, **_MULTILINE_OPTIONS, header=True)
        .csv(path)
    )


def _require_valid_lines(
    lines: DataFrame, is_valid: Column, error_message: str
) -> DataFrame:
    """Add an assertion that fails any action on an invalid line and reports its file path."""
    message = concat(lit(f"{error_message}: "), "_metadata.file_path")
    return lines.filter(assert_true(is_valid, message).isNull())
