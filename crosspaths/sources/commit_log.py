"""Commit log that records changes to a stored table.

Each commit holds a full snapshot of the table's metadata, so opening a table reads a single record
regardless of the length of its history.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from crosspaths.sources import filesystem


@dataclass(frozen=True)
class Layer:
    """A commit's data ``folder`` and which of its ``n_written`` buckets are still active."""

    folder: str
    is_upsert: bool
    buckets: list[str]
    n_written: int
    n_bytes: int = 0

    @property
    def bytes_per_bucket(self) -> float:
        return self.n_bytes / self.n_written


@dataclass(frozen=True)
class Commit:
    """A completed write and the resulting table ``layers``, ending with the layer it wrote."""

    number: int
    label: str | None
    n_changes: int
    n_hash_buckets: int
    layers: list[Layer]


class CommitLog:
    """Sequential commit log for the table at ``path``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    @cached_property
    def latest(self) -> Commit | None:
        """The latest commit, found by binary search, or ``None`` if the log is empty."""

        def is_missing(number: int) -> bool:
            return not filesystem.exists(self._spark, self._record_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        n_commits = bisect_left(range(upper_bound), True, key=is_missing)
        return self.read(n_commits - 1) if n_commits else None

    def __len__(self) -> int:
        return self.latest.number + 1 if self.latest else 0

    def read(self, number: int) -> Commit:
        """Read the commit with the given number."""
        fields = json.loads(
            filesystem.read_text(self._spark, self._record_path(number))
        )
        return Commit(
            **{**fields, "layers": [Layer(**layer) for layer in fields["layers"]]}
        )

    def find(self, label: str) -> Commit | None:
        """Find the commit with ``label``, if any, by checking its attempted commit numbers."""
        attempts = map(
            int, filesystem.list_child_names(self._spark, self._attempts_path(label))
        )
        candidates = (self.read(number) for number in attempts if number < len(self))
        return next((commit for commit in candidates if commit.label == label), None)

    def add(self, commit: Commit) -> None:
        """Atomically append a commit to the log."""
        if commit.label is not None:
            attempt_path = f"{self._attempts_path(commit.label)}/{commit.number}"
            filesystem.make_folder(self._spark, attempt_path)
        record = json.dumps(asdict(commit))
        filesystem.write_text(self._spark, self._record_path(commit.number), record)
        self.latest = commit

    def _record_path(self, number: int) -> str:
        return f"{self._path}/_commits/{number:010d}.json"

    def _attempts_path(self, label: str) -> str:
        return f"{self._path}/_labels/{hashlib.sha256(label.encode()).hexdigest()}"
