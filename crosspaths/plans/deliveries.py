"""Split a table of messages into deliveries for incremental processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from crosspaths.operators.joins import anti_join
from crosspaths.sources import schemas
from crosspaths.sources.scratch import materialize_with_metrics, release
from crosspaths.sources.stored_table import StoredTable


@dataclass(frozen=True)
class Delivery:
    """New messages from one batch, and the commit label that identifies them in stored tables."""

    label: str
    batch_no: int
    messages: DataFrame


class FeedJournal:
    """Write-ahead log of accepted messages, used to apply each ``record_id`` exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._accepted = StoredTable(spark, path, schemas.FEED, partition_by="batch_no")

    def deliveries(self, feed: DataFrame) -> Iterator[Delivery]:
        """Yield new messages in ascending batch order, including late arrivals for past batches.

        Each delivery is persisted before it is yielded, and must be applied before the next is
        requested. The previous run's last delivery is replayed first, in case it was interrupted.
        """
        if self._accepted.n_changes:
            yield self._last_delivery()
        new_messages, metrics = materialize_with_metrics(
            anti_join(feed.distinct(), self._accepted.near(feed), "record_id"),
            "unseen-messages",
            batches=collect_set("batch_no"),
        )
        for batch_no in sorted(metrics["batches"]):
            label = f"delivery-{self._accepted.n_changes + 1}"
            self._accepted.append(
                label, new_messages.filter(col("batch_no") == batch_no)
            )
            yield Delivery(label, batch_no, self._accepted.changes(label))
        release(new_messages)

    def _last_delivery(self) -> Delivery:
        label = f"delivery-{self._accepted.n_changes}"
        messages = self._accepted.changes(label)
        return Delivery(label, messages.first()["batch_no"], messages)


def split_by_id(messages: DataFrame, id_column: str, n_parts: int) -> list[DataFrame]:
    """Split messages into ``n_parts`` ascending, equal-width ranges of a non-null numeric id."""
    min_id, max_id = (
        value or 0 for value in messages.agg(F.min(id_column), F.max(id_column)).first()
    )
    boundaries = [
        min_id + (max_id - min_id + 1) * part // n_parts for part in range(n_parts + 1)
    ]
    return [
        messages.filter(col(id_column).between(start, next_start - 1))
        for start, next_start in zip(boundaries, boundaries[1:])
    ]
