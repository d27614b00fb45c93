"""Range join of stays to overlapping intervals, with cost proportional to input plus output size.

At a quiet station every stay is compared with the few intervals there. At a busy one that would be
quadratic, so time is partitioned into cells, and only rows in the same cell are compared. The cut
points are chosen by rank among the interval endpoints. A cell is either a single timestamp or
contains only a few endpoints, regardless of the time unit, outliers or clustered timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from crosspaths.functions.intervals import intervals_overlap
from crosspaths.functions.times import MAX_TS
from crosspaths.operators.joins import join_on, lookup
from crosspaths.operators.scan import (
    NextNonNull,
    RunningSum,
    ordered_scan,
    join_step_as_of,
)
from crosspaths.operators.skew import HotKeys
from crosspaths.operators.stays import get_stays_at_stations
from crosspaths.sources.scratch import materialize, materialize_with_metrics

_ENDS_PER_CELL = 512

_CELL_KEYS = ["station_id", "cell", "starts_here"]


class IntervalIndex:
    """An index of closed intervals ``[from_ts, to_ts]`` by ``station_id``, with any extra columns.

    ``stations`` lists the stations that have intervals, each with an ``is_busy`` flag.
    """

    def __init__(
        self,
        intervals: DataFrame,
        hot: HotKeys,
        endpoints_per_cell: int = _ENDS_PER_CELL,
    ) -> None:
        self._hot = hot
        intervals = materialize(intervals, "intervals")
        is_hot_station = lit(False) if hot.stations is None else hot.stations.rows
        is_busy = is_hot_station | (2 * count("*") > endpoints_per_cell)
        self.stations, metrics = materialize_with_metrics(
            intervals.groupBy("station_id").agg(is_busy.alias("is_busy")),
            "interval-stations",
            n_busy=count_if("is_busy"),
        )
        self._quiet, self._busy = intervals, None
        if metrics["n_busy"]:
            self._quiet, busy_intervals = _split_by_busy_flag(self.locate(intervals))
            self._cuts = materialize(
                _cuts(busy_intervals, hot, endpoints_per_cell), "cuts"
            )
            self._busy = self._over_cells(busy_intervals, "from_ts", "to_ts")

    def locate(self, rows: DataFrame) -> DataFrame:
        """Filter rows to indexed stations and add the ``is_busy`` flag for ``overlapping``."""
        return lookup(rows, self.stations, "station_id", hot=self._hot)

    def located_stays(self, events: DataFrame) -> DataFrame:
        """Pair only the events at indexed stations into counted stays, ready for ``overlapping``."""
        return get_stays_at_stations(events, self.stations, self._hot)

    def overlapping(self, located_stays: DataFrame) -> DataFrame:
        """Join each stay exactly once to each overlapping interval at its station.

        A pair is emitted in the cell where the later of the two starts. A stay that started in an
        earlier cell is therefore compared only with the intervals that start in this one. At a hot
        station, a cell's stays are also salted, and its intervals are replicated for each salt.
        """
        if self._busy is None:
            return self._joined(located_stays.drop("is_busy"), None)
        quiet_stays, busy_stays = _split_by_busy_flag(
            materialize(located_stays, "stays")
        )
        return self._joined(
            quiet_stays, self._over_cells(busy_stays, "enter_ts", "exit_ts")
        )

    def overlapping_each_other(self, **stay_aliases: str) -> DataFrame:
        """Self-join the intervals as in ``overlapping``, without materializing another copy.

        ``stay_aliases`` maps each extra column to its name on the stay side of the join.
        """
        renames = {"from_ts": "enter_ts", "to_ts": "exit_ts", **stay_aliases}
        stays_by_cell = (
            None if self._busy is None else self._busy.withColumnsRenamed(renames)
        )
        return self._joined(self._quiet.withColumnsRenamed(renames), stays_by_cell)

    def _joined(
        self, quiet_stays: DataFrame, stays_by_cell: DataFrame | None
    ) -> DataFrame:
        """Join stays to intervals, by station at quiet stations and by cell at busy ones."""
        overlaps = intervals_overlap(
            *map(col, ("from_ts", "to_ts", "enter_ts", "exit_ts"))
        )
        quiet_matches = join_on(
            quiet_stays, self._quiet, ["station_id"], "inner", overlaps
        )
        if stays_by_cell is None:
            return quiet_matches
        hot_stations = self._hot.stations
        salt = (
            hot_stations.slice_of(col("enter_ts"), spark_partition_id())
            if hot_stations
            else lit(0)
        )
        salted_stays = materialize(stays_by_cell.withColumn("part", salt), "probes")
        matching_flags = when(col("starts_here"), lit([True, False])).otherwise(
            lit([True])
        )
        replicated_intervals = join_on(
            salted_stays.select(*_CELL_KEYS, "part").distinct(),
            self._busy.withColumn("starts_here", explode(matching_flags)).hint("merge"),
            _CELL_KEYS,
        )
        busy_matches = join_on(
            salted_stays, replicated_intervals, [*_CELL_KEYS, "part"], "inner", overlaps
        )
        return quiet_matches.unionByName(busy_matches.drop(*_CELL_KEYS[1:], "part"))

    def _over_cells(self, rows: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Explode each row into one per ``cell`` it spans, flagging the first as ``starts_here``.

        The n-th cut point is cell 2n - 1, and the time up to the next cut point is cell 2n.
        """
        for bound_col, cell_col in ((start_col, "first_cell"), (end_col, "last_cell")):
            cut_cols = {"cut_no": "cut_no", "cut_ts": "from_ts"}
            on_cut = (col("cut_ts") == col(bound_col)).cast("int")
            rows = (
                join_step_as_of(
                    rows, col(bound_col), self._cuts, self._hot.stations, **cut_cols
                )
                .withColumn(cell_col, coalesce(2 * col("cut_no") - on_cut, lit(0)))
                .drop(*cut_cols)
            )
        return (
            rows.withColumn("cell", explode(sequence("first_cell", "last_cell")))
            .withColumn("starts_here", col("cell") == col("first_cell"))
            .drop("first_cell", "last_cell")
        )


def _split_by_busy_flag(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_busy = col("is_busy")
    return rows.filter(~is_busy).drop("is_busy"), rows.filter(is_busy).drop("is_busy")


def _cuts(intervals: DataFrame, hot: HotKeys, endpoints_per_cell: int) -> DataFrame:
    """Return each station's cut points as steps, cutting every ``endpoints_per_cell`` endpoints."""
    endpoint_counts = (
        intervals.select(
            "station_id", explode(array("from_ts", "to_ts")).alias("from_ts")
        )
        .groupBy("station_id", "from_ts")
        .count()
    )
    scan_args = ["station_id"], ["from_ts"], hot.stations
    cut_points = (
        ordered_scan(endpoint_counts, *scan_args, so_far=RunningSum("count"))
        .filter(col("so_far") % endpoints_per_cell < col("count"))
        .select("station_id", "from_ts", lit(1).alias("one"))
    )
    numbered = ordered_scan(
        cut_points, *scan_args, cut_no=RunningSum("one"), next_ts=NextNonNull("from_ts")
    )
    to_ts = coalesce(col("next_ts") - 1, lit(MAX_TS))
    return numbered.select("station_id", "from_ts", to_ts.alias("to_ts"), "cut_no")
