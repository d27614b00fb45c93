"""Parquet tables with atomic, idempotent commits."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from crosspaths.operators.joins import join_on, skew_aware_semi_join
from crosspaths.operators.sieve import MAX_PAGES, fits_bloom_filter, sift
from crosspaths.operators.skew import NO_HOT_KEYS, compute_salt_counts
from crosspaths.session import estimate_partitions
from crosspaths.sources import filesystem
from crosspaths.sources.commit_log import Commit, CommitLog, Layer
from crosspaths.sources.digests import (
    compute_content_digest,
    compute_file_metadata_digest,
)

NUM_BUCKETS_KEY = "spark.crosspaths.storeBuckets"

# Spark's directory name for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Keeps the Bloom filter small, with a false positive rate of a few percent.
_KEYS_PER_FILTER_PAGE = 128

_LANES_PER_TASK = 8

_Scan = Callable[[Sequence[Layer]], DataFrame]


@dataclass(frozen=True)
class RowPacking:
    """Functions to pack each task's rows with equal ``by`` values into fewer, and unpack them."""

    by: Sequence[str]
    pack: Callable[[DataFrame], DataFrame]
    unpack: Callable[[DataFrame], DataFrame]


class StoredTable:
    """A single-writer, merge-on-read table with one Parquet directory (layer) per commit.

    A write becomes visible once it is recorded in the commit log, so a failure at any point leaves
    the previous snapshot readable. Every write has a label, and already committed labels are
    skipped, making replays idempotent. An upsert writes only the changed rows; readers drop the
    older rows for those keys with a single anti join.

    A table with ``totals`` is updated by appending increments, without reading existing data. Rows
    are aggregated by key on read or during compaction, using each column's aggregate function.
    From a large base layer, readers shuffle little more than the rows that have increments.

    Rows are bucketed to limit the I/O of small updates, either by the date or number in the
    ``partition_by`` column or by a hash of the ``bucket_by`` columns. All rows with the same key
    must share a bucket. A new table gets ``n_buckets`` hash buckets, falling back to
    ``spark.crosspaths.storeBuckets`` and then to one per cluster core. A bucket with a single
    layer is read directly, without a join or aggregation.

    When a bucket has more than ``compact_after`` layers, its newest layers are compacted. Each
    write compacts at most a quarter of the buckets. To limit write amplification, an older layer
    is included only once the newer ones reach half its size, so a row is rewritten a few times in
    total rather than on every compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str] = (),
        totals: Mapping[str, Callable[[str], Column]] | None = None,
        bucket_by: Sequence[str] = (),
        n_buckets: int | None = None,
        partition_by: str | None = None,
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._totals = totals
        self._compact_after = compact_after
        self._log = CommitLog(spark, self.path)
        self._own_copies: list[str] = []
        self._file_schema = StructType.fromDDL(
            f"{schema}, _commit_no int, _removed boolean"
        )
        self._columns = self._file_schema.names[:-2]

        default_n_buckets = int(
            spark.conf.get(NUM_BUCKETS_KEY, str(spark.sparkContext.defaultParallelism))
        )
        self.n_buckets = (
            self._log.latest.n_hash_buckets
            if self._log.latest
            else n_buckets or default_n_buckets
        )
        self._bucket_column = partition_by or "bucket"
        self._gather_by = [self._bucket_column] if partition_by or bucket_by else []
        if partition_by:
            self._bucket_value = col(partition_by)
        else:
            self._file_schema.add(self._bucket_column, "integer")
            bucket_hash = xxhash64(*bucket_by) if bucket_by else lit(0)
            self._bucket_value = pmod(bucket_hash, lit(self.n_buckets)).cast("int")

    @property
    def bucket(self) -> Column:
        """Column expression for each row's bucket name."""
        value = coalesce(
            self._bucket_value.cast("string"), lit(_HIVE_DEFAULT_PARTITION)
        )
        return concat(lit(f"{self._bucket_column}="), value)

    @property
    def n_changes(self) -> int:
        """The number of labelled commits."""
        return self._log.latest.n_changes if self._log.latest else 0

    def has(self, label: str) -> bool:
        """Return whether ``label`` has been committed."""
        return self._log.find(label) is not None

    def buckets_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the buckets that ``rows`` map to."""
        return {name for (name,) in rows.select(self.bucket).distinct().collect()}

    def buckets_changed_by(self, label: str) -> set[str]:
        """Return the names of the buckets written by the commit with this label."""
        return set(self._log.find(label).layers[-1].buckets)

    def read(
        self, buckets: Collection[str] | None = None, *, before: str | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit ``before`` if that exists.

        If ``buckets`` is given, only those buckets are read.
        """
        commit = self._log.latest
        if before is not None and (cutoff_commit := self._log.find(before)):
            commit = (
                self._log.read(cutoff_commit.number - 1)
                if cutoff_commit.number
                else None
            )
        layers = _get_commit_layers(commit, buckets)
        if not self._has_few_increments(
            overlapping := _filter_multilayer_buckets(layers)
        ):
            return self._resolve(layers, self._scan)
        return self._folded(overlapping).union(
            self._resolve(_exclude_replaced_buckets(layers, overlapping), self._scan)
        )

    def increments(self, buckets: Collection[str]) -> DataFrame:
        """Read the unmerged rows of a table with ``totals``, for callers that aggregate anyway."""
        return self._scan(_get_commit_layers(self._log.latest, buckets)).select(
            self._columns
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the current rows of the buckets that ``rows`` map to."""
        return self.read(self.buckets_of(rows) if self.n_changes else ())

    def lookup(self, lookup_df: DataFrame, *key_columns: str) -> DataFrame:
        """Return the current rows matching ``lookup_df`` on ``key_columns`` (default: full key).

        Only the relevant buckets are read, and only matching rows are merged across layers.
        """
        keys = lookup_df.select(*(key_columns or self.key)).distinct()
        hot_keys = None if key_columns else NO_HOT_KEYS

        def scan_matching(layers: Sequence[Layer]) -> DataFrame:
            return skew_aware_semi_join(
                self._scan(layers), keys, keys.columns, hot_keys
            )

        pruned_layers = _get_commit_layers(
            self._log.latest, self.buckets_of(lookup_df) if self.n_changes else ()
        )
        return self._resolve(
            pruned_layers, scan_matching if pruned_layers else self._scan
        )

    def changes(self, label: str | None = None) -> DataFrame:
        """Return the rows written by one commit, or by all upserts so far, including tombstones."""
        if label is None:
            commits = map(self._log.read, range(len(self._log)))
            written_layers = (
                commit.layers[-1] for commit in commits if commit.label is not None
            )
            layers = [layer for layer in written_layers if layer.is_upsert]
        else:
            layers = (
                labelled_commit.layers[-1:]
                if (labelled_commit := self._log.find(label))
                else []
            )
        return self._scan(layers).select(self._columns)

    def fill(
        self, label: str, rows: DataFrame, packing: RowPacking | None = None
    ) -> None:
        """Perform the initial load, or verify that an earlier run loaded the same data.

        The content comparison is skipped if the source files are unchanged.
        """
        source_marker = f"{self.path}/_origins/{compute_file_metadata_digest(rows)}"
        expected_df = rows if packing else self._combined(rows).select(self._columns)
        if not self.has(label):
            if self.n_changes:
                raise ValueError(f"{self.path} must be filled before it is changed")
            if packing:
                self._commit(
                    label, packing.pack(self._in_lanes(rows, packing)), is_gathered=True
                )
            elif self._totals:
                self._commit(label, self._combined_in_ranges(rows), is_gathered=True)
            else:
                self.replace(label, rows)
        elif rows.inputFiles() and filesystem.exists(self.spark, source_marker):
            return
        else:
            stored_df = (
                packing.unpack(self.changes(label)) if packing else self.changes(label)
            )
            if compute_content_digest(expected_df) != compute_content_digest(stored_df):
                raise ValueError(f"{self.path} was started from another log")
        filesystem.make_folder(self.spark, source_marker)

    def append(self, label: str, rows: DataFrame) -> None:
        """Append rows, which act as increments if the table has ``totals``."""
        self._commit(label, self._combined(rows))
        self._compact()

    def replace(
        self, label: str, rows: DataFrame, buckets: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given ``buckets``, with ``rows``."""
        if buckets is not None:
            rows = rows.filter(self.bucket.isin(list(buckets)))
        self._commit(
            label,
            self._combined(rows),
            replaced=_get_commit_layers(self._log.latest, buckets),
        )

    def upsert(self, label: str, rows: DataFrame, remove: Column | None = None) -> None:
        """Replace all stored rows for the keys in ``rows``; rows matching ``remove`` are deletes."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        self._commit(label, rows, is_upsert=True, remove=remove)
        self._compact()

    def drop_superseded(self) -> list[str]:
        """Delete superseded and uncommitted directories written by this process.

        Returns the unused directories from earlier runs, which are left for their owner to delete.
        """
        live_buckets = {
            layer.folder: layer.buckets
            for layer in _get_commit_layers(self._log.latest)
        }
        unused_paths = []
        for folder in filesystem.list_child_names(self.spark, self.path, "commit="):
            path = f"{self.path}/{folder}"
            names = filesystem.list_child_names(
                self.spark, path, f"{self._bucket_column}="
            )
            if folder in live_buckets:
                unused_paths += [
                    f"{path}/{name}"
                    for name in names
                    if name not in live_buckets[folder]
                ]
            elif names or not filesystem.exists(self.spark, f"{path}/_SUCCESS"):
                unused_paths.append(path)
        return [
            folder
            for folder in unused_paths
            if not filesystem.discard(self.spark, folder)
        ]

    def _compact(self) -> None:
        live_layers = _get_commit_layers(self._log.latest)
        layers_by_bucket = defaultdict(list)
        for layer in live_layers:
            for name in layer.buckets:
                layers_by_bucket[name].append(layer)
        candidates = sorted(
            layers_by_bucket, key=lambda name: -len(layers_by_bucket[name])
        )[: (len(layers_by_bucket) + 3) // 4]
        if not (
            to_compact := [
                name
                for name in candidates
                if len(layers_by_bucket[name]) > self._compact_after
            ]
        ):
            return

        has_upserts = any(layer.is_upsert for layer in live_layers)
        n_retained = {
            name: self._n_worth_keeping(layers_by_bucket[name], has_upserts)
            for name in to_compact
        }
        merge_buckets = defaultdict(list)
        for name in to_compact:
            for layer in layers_by_bucket[name][n_retained[name] :]:
                merge_buckets[layer.folder].append(name)
        merge_layers = [
            replace(layer, buckets=merge_buckets[layer.folder])
            for layer in live_layers
            if merge_buckets[layer.folder]
        ]
        # Keep tombstones in partially compacted buckets so rows in older layers stay deleted.
        partial_buckets = [name for name in to_compact if n_retained[name]]
        if has_upserts and partial_buckets:
            is_tombstone = col("_removed")
            rows = self._newest(merge_layers, self._scan).filter(
                ~is_tombstone | self.bucket.isin(partial_buckets)
            )
            self._commit(
                None, rows, is_upsert=True, remove=is_tombstone, replaced=merge_layers
            )
        else:
            self._commit(
                None, self._resolve(merge_layers, self._scan), replaced=merge_layers
            )

        # Keep compacted layers that were live until this commit; readers may still be using them.
        for stale_folder in set(self._own_copies) - {
            layer.folder for layer in live_layers
        }:
            filesystem.discard(self.spark, f"{self.path}/{stale_folder}")
            self._own_copies.remove(stale_folder)
        self._own_copies.append(self._log.latest.layers[-1].folder)

    def _n_worth_keeping(self, layers: Sequence[Layer], has_upserts: bool) -> int:
        """Return how many of a bucket's oldest layers are too large to compact with newer ones."""
        sizes = [layer.bytes_per_bucket for layer in layers]
        n_retained = self._compact_after // 2
        while n_retained and sizes[n_retained - 1] <= 2 * sum(sizes[n_retained:]):
            n_retained -= 1
        # A single layer cannot mix append and upsert semantics.
        return (
            n_retained
            if all(layer.is_upsert == has_upserts for layer in layers[n_retained:])
            else 0
        )

    def _combined(self, rows: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        if not self._totals:
            return rows
        aggregates = (agg_fn(name).alias(name) for name, agg_fn in self._totals.items())
        return rows.groupBy(*(group_by or self.key)).agg(*aggregates)

    def _combined_in_ranges(self, rows: DataFrame) -> DataFrame:
        """Aggregate mostly unique keys in one shuffle that also range-partitions by bucket.

        Only hot keys are pre-aggregated, since map-side aggregation of all rows would just spill.
        """
        is_hot_key = compute_salt_counts(rows, self.key) > 1
        rows = rows.select(self._columns)
        bucketed_df = (
            rows.filter(~is_hot_key)
            .unionByName(self._combined(rows.filter(is_hot_key)))
            .withColumn(self._bucket_column, self._bucket_value)
        )
        range_keys = list(dict.fromkeys([self._bucket_column, *self.key]))
        return self._combined(
            bucketed_df.repartitionByRange(estimate_partitions(rows), *range_keys),
            range_keys,
        )

    def _in_lanes(self, rows: DataFrame, packing: RowPacking) -> DataFrame:
        """Rebalance into a few sub-buckets per task, co-locating rows that can be packed."""
        n_tasks = estimate_partitions(rows)
        n_sub_buckets = _LANES_PER_TASK * n_tasks // self.n_buckets + 1
        sub_bucket = F.hash(
            self._bucket_value, pmod(F.hash(*packing.by), lit(n_sub_buckets))
        )
        return (
            rows.withColumn("_lane", sub_bucket)
            .hint("rebalance", n_tasks, "_lane")
            .drop("_lane")
        )

    def _has_few_increments(self, layers: Sequence[Layer]) -> bool:
        """Return whether a Bloom filter is worth using to avoid shuffling the whole base layer."""
        if not (self._totals and layers) or any(layer.is_upsert for layer in layers):
            return False
        base_df = self._scan(layers[:1])
        increments_df = self._scan(layers[1:])
        return base_df.count() > 2 * increments_df.count() and fits_bloom_filter(
            increments_df
        )

    def _folded(self, layers: Sequence[Layer]) -> DataFrame:
        """Merge increments into the base layer; a Bloom filter lets most rows skip the shuffle."""
        base_df = self._scan(layers[:1]).select(self._columns)
        increments_df = self._scan(layers[1:]).select(self._columns)
        n_pages = min(increments_df.count() // _KEYS_PER_FILTER_PAGE + 1, MAX_PAGES)
        candidate_df, unmatched_df = sift(base_df, increments_df, self.key, n_pages)
        return unmatched_df.unionByName(
            self._combined(candidate_df.union(increments_df))
        )

    def _resolve(self, layers: Sequence[Layer], scan: _Scan) -> DataFrame:
        """Return the current rows, merging only the buckets that span multiple layers."""
        overlapping = _filter_multilayer_buckets(layers) if self.key else []
        is_live = ~col("_removed")
        if not overlapping:
            return scan(layers).filter(is_live).select(self._columns)
        rows = self._combined(self._newest(overlapping, scan).filter(is_live)).select(
            self._columns
        )
        non_overlapping = _exclude_replaced_buckets(layers, overlapping)
        return (
            rows.union(self._resolve(non_overlapping, scan))
            if non_overlapping
            else rows
        )

    def _newest(self, layers: Sequence[Layer], scan: _Scan) -> DataFrame:
        """Return the rows not superseded by a later upsert of their key, including tombstones."""
        rows = scan(layers)
        if upserts := [layer for layer in layers[1:] if layer.is_upsert]:
            upsert_keys = scan(upserts).select(
                *self.key, col("_commit_no").alias("_newer_no")
            )
            is_superseded = col("_newer_no") > col("_commit_no")
            rows = join_on(
                rows, upsert_keys.distinct(), self.key, "left_anti", is_superseded
            )
        return rows

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        paths = []
        for layer in (layer for layer in layers if layer.buckets):
            subdirs = [""] if len(layer.buckets) == layer.n_written else layer.buckets
            paths += [f"{self.path}/{layer.folder}/{subdir}" for subdir in subdirs]
        if not paths:
            return self.spark.createDataFrame([], self._file_schema).limit(0)
        reader = self.spark.read.schema(self._file_schema).option("basePath", self.path)
        return reader.parquet(*paths)

    def _commit(
        self,
        label: str | None,
        rows: DataFrame,
        *,
        is_upsert: bool = False,
        is_gathered: bool = False,
        remove: Column | None = None,
        replaced: Sequence[Layer] = (),
    ) -> None:
        if label is not None and self.has(label):
            return
        commit_no = len(self._log)
        path = filesystem.allocate_folder_path(self.path, f"commit={commit_no:010d}")
        metadata_columns = {
            "_commit_no": lit(commit_no),
            "_removed": lit(False) if remove is None else remove,
            self._bucket_column: self._bucket_value,
        }
        output_df = (
            rows.withColumns(metadata_columns)
            .select(self._file_schema.names)
            .to(self._file_schema)
        )
        partitioned_df = (
            output_df if is_gathered else output_df.hint("rebalance", *self._gather_by)
        )
        partitioned_df.write.partitionBy(self._bucket_column).parquet(path)

        buckets = filesystem.list_child_names(
            self.spark, path, f"{self._bucket_column}="
        )
        n_bytes = filesystem.get_folder_size(self.spark, path)
        layer = Layer(
            path.rpartition("/")[2], is_upsert, buckets, len(buckets), n_bytes
        )
        retained_layers = _exclude_replaced_buckets(
            _get_commit_layers(self._log.latest), replaced
        )
        n_changes = self.n_changes + (label is not None)
        self._log.add(
            Commit(
                commit_no, label, n_changes, self.n_buckets, [*retained_layers, layer]
            )
        )


def _exclude_replaced_buckets(
    layers: Sequence[Layer], replaced: Sequence[Layer]
) -> list[Layer]:
    """Remove the ``replaced`` buckets from their layers, dropping layers that become empty."""
    replaced_buckets = {layer.folder: layer.buckets for layer in replaced}
    remaining_layers = (
        replace(
            layer,
            buckets=sorted(
                set(layer.buckets).difference(replaced_buckets.get(layer.folder, ()))
            ),
        )
        for layer in layers
    )
    return [layer for layer in remaining_layers if layer.buckets]


def _filter_multilayer_buckets(layers: Sequence[Layer]) -> list[Layer]:
    """Prune layers to the buckets that appear in more than one layer."""
    layer_counts = Counter(name for layer in layers for name in layer.buckets)
    return _prune_layers(
        layers, [name for name, count in layer_counts.items() if count > 1]
    )


def _get_commit_layers(
    commit: Commit | None, buckets: Collection[str] | None = None
) -> list[Layer]:
    """Return the live layers as of ``commit``, optionally pruned to ``buckets``."""
    return _prune_layers(commit.layers if commit else [], buckets)


def _prune_layers(
    layers: Sequence[Layer], buckets: Collection[str] | None
) -> list[Layer]:
    """Prune layers to the given buckets, dropping empty layers."""
    if buckets is not None:
        bucket_set = set(buckets)
        layers = [
            replace(layer, buckets=sorted(bucket_set.intersection(layer.buckets)))
            for layer in layers
        ]
    return [layer for layer in layers if layer.buckets]
