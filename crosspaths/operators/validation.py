"""Validate raw log rows for jobs that load valid rows and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from crosspaths.functions.evaluation import prevent_filter_pushdown
from crosspaths.functions.parsing import is_known_kind, parse_kind, parse_time
from crosspaths.functions.times import is_plausible, utc_date
from crosspaths.operators.events import EVENT_COLUMNS

LOADED = "loaded"


def validate_rows(raw_rows: DataFrame, *, allow_implausible: bool = False) -> DataFrame:
    """Parse rows and add a ``verdict``: the first failed check, or ``LOADED`` if all pass.

    The original strings of the parsed fields are preserved as ``raw_ts`` and ``raw_kind``.
    """
    parsed = raw_rows.withColumnsRenamed(
        {"ts": "raw_ts", "kind": "raw_kind"}
    ).withColumns(
        {
            "ts": prevent_filter_pushdown(parse_time(col("raw_ts"))),
            "kind": parse_kind(col("raw_kind")),
        }
    )
    is_valid_ts = (
        col("ts").isNotNull() if allow_implausible else is_plausible(col("ts"))
    )
    verdict = (
        when(col("station_id").isNull(), "no_station")
        .when(col("person_id").isNull(), "no_person")
        .when(~is_valid_ts, "bad_time")
        .when(~is_known_kind(col("kind")), "bad_kind")
        .otherwise(LOADED)
    )
    return parsed.withColumns({"verdict": verdict, "event_date": utc_date(col("ts"))})


def usable_rows(judged_rows: DataFrame, *carry: str) -> DataFrame:
    """Return valid rows as typed events, with ``event_date`` and the ``carry`` columns."""
    valid_rows = judged_rows.filter(col("verdict") == LOADED)
    return valid_rows.select(*EVENT_COLUMNS, "event_date", *carry)


def unusable_rows(judged_rows: DataFrame, *carry: str) -> DataFrame:
    """Return rejected rows with their raw string values, ``verdict`` and ``event_date``."""
    return judged_rows.filter(col("verdict") != LOADED).select(
        "station_id",
        col("raw_ts").alias("ts"),
        col("raw_kind").alias("kind"),
        "person_id",
        "verdict",
        "event_date",
        *carry,
    )
