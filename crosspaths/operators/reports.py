"""Aggregate health office reports into the current status of each person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, unix_date, unix_seconds, when

from crosspaths.functions.times import DAY, day_number

CONFIRMED, WITHDRAWN = "confirmed", "withdrawn"

RECORD_SCHEMA = (
    "person_id string, report_id bigint, status string, onset_date date, "
    "reported_at timestamp, confirmed_at timestamp"
)


def is_valid_report() -> Column:
    """Return a predicate matching reports with a non-null person ID and status."""
    return col("person_id").isNotNull() & col("status").isNotNull()


def case_records(reports: DataFrame) -> DataFrame:
    """Return each person's latest valid report and first confirmation time (``confirmed_at``)."""
    confirmed_at = when(col("status") == CONFIRMED, col("reported_at"))
    return merge_records(
        reports.filter(is_valid_report()).withColumn("confirmed_at", confirmed_at)
    )


def merge_records(records: DataFrame) -> DataFrame:
    """Merge records by person, keeping the latest report and the earliest ``confirmed_at``.

    Input order and duplicates do not affect the result.
    """
    return (
        records.groupBy("person_id")
        .agg(
            F.max(struct("reported_at", "report_id", "status", "onset_date")).alias(
                "latest"
            ),
            F.min("confirmed_at").alias("confirmed_at"),
        )
        .select(
            "person_id",
            "latest.report_id",
            "latest.status",
            "latest.onset_date",
            "latest.reported_at",
            "confirmed_at",
        )
    )


def confirmed_cases(records: DataFrame) -> DataFrame:
    """Filter to currently confirmed records and add ``onset_ts``.

    Onset is midnight UTC on the reported onset date, falling back to the report date.
    """
    onset_day = coalesce(
        unix_date("onset_date"), day_number(unix_seconds("reported_at"))
    )
    return records.filter(col("status") == CONFIRMED).withColumn(
        "onset_ts", onset_day * DAY
    )
