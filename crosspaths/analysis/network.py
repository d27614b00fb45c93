"""The close-contact graph of all phones and its k-core decomposition.

An infection spreads through a densely connected group regardless of who introduces it, so people
with the highest core numbers are worth screening regularly before any case is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosspaths.functions.times import MINUTE
from crosspaths.graphs.cores import compute_core_numbers
from crosspaths.operators.events import TIMELINE_KEYS, drop_null_person_ids
from crosspaths.operators.interval_index import IntervalIndex
from crosspaths.operators.skew import find_hot_keys
from crosspaths.operators.stays import PAIRED, repaired_stays, stay_length


def find_close_links(events: DataFrame, min_seconds: int = 15 * MINUTE) -> DataFrame:
    """Find pairs ``person_id < other_id`` with a single meeting of at least ``min_seconds``.

    Entries and exits are paired by event type, and shorter meetings are not summed. Two stays at a
    station overlap for ``min_seconds`` if and only if they still intersect after both exits are
    moved that much earlier. Short stays, which dominate at hubs, are therefore filtered out first,
    and the join processes few pairs beyond those it returns.
    """
    hot_keys = find_hot_keys(events)
    shortened_stays = (
        repaired_stays(events, hot_keys)
        .filter((col("status") == PAIRED) & (stay_length() >= min_seconds))
        .select(
            *TIMELINE_KEYS, "enter_ts", (col("exit_ts") - min_seconds).alias("exit_ts")
        )
    )
    index = IntervalIndex(
        shortened_stays.toDF("station_id", "other_id", "from_ts", "to_ts"), hot_keys
    )
    return (
        index.overlapping_each_other(other_id="person_id")
        .filter(col("person_id") < col("other_id"))
        .select("person_id", "other_id")
        .distinct()
    )


def compute_network_cores(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(person_id, n_links, core)`` for everyone in the log, with zeros for isolated nodes."""
    core_numbers = compute_core_numbers(edges.toDF("source", "target")).toDF(
        "person_id", "n_links", "core"
    )
    return (
        drop_null_person_ids(events)
        .select("person_id")
        .distinct()
        .join(core_numbers, "person_id", "left")
        .fillna(0)
    )
