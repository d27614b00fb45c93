"""A persisted contact list, updated incrementally per delivery so only changes are emitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from crosspaths.operators.events import normalize_events
from crosspaths.operators.joins import join_on
from crosspaths.plans.deliveries import FeedJournal
from crosspaths.plans.exposure_ledger import HISTORY, RAISED, WITHDRAWN, ExposureLedger
from crosspaths.sources.stored_table import StoredTable

ADDED, REMOVED = "added", "removed"


class ContactList:
    """The current contacts, each with the number of stations where they were exposed."""

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame, seeds: DataFrame
    ) -> None:
        self.history = history
        self._journal = FeedJournal(spark, f"{path}/messages")
        self.ledger = ExposureLedger(spark, path, seeds)
        self.people = StoredTable(
            spark,
            f"{path}/contacts",
            "person_id string, n_stations bigint, batch_no int, change_type string",
            key=["person_id"],
            bucket_by=["person_id"],
        )

    def update(self, feed: DataFrame) -> None:
        """Initialize the list from the history, then apply new feed messages in batch order.

        Steps completed by an earlier run are skipped, so restarts never lose or duplicate changes.
        """
        self.ledger.start(self.history)
        self._follow_ledger(HISTORY, None)
        for delivery in self._journal.deliveries(feed):
            self.ledger.append(delivery.label, normalize_events(delivery.messages))
            self._follow_ledger(delivery.label, delivery.batch_no)

    def current(self) -> DataFrame:
        """Return the contacts for all events processed so far."""
        return self.people.read().select("person_id")

    def changes(self) -> DataFrame:
        """Return the contacts ``added`` or ``removed`` by each batch."""
        contact_changes = self.people.changes().dropna(
            subset=["batch_no", "change_type"]
        )
        return contact_changes.select("batch_no", "person_id", "change_type")

    def _follow_ledger(self, label: str, batch_no: int | None) -> None:
        if self.people.has(label):
            return
        change = col("change")
        deltas = (
            self.ledger.exposures.changes(label)
            .groupBy("person_id")
            .agg(
                (count_if(change == RAISED) - count_if(change == WITHDRAWN)).alias(
                    "gain"
                )
            )
            .filter(col("gain") != 0)
        )
        old_count = coalesce("n_stations", lit(0))
        new_count = old_count + col("gain")
        updated = join_on(
            deltas, self.people.near(deltas), ["person_id"], "left"
        ).select(
            "person_id",
            new_count.alias("n_stations"),
            lit(batch_no).cast("int").alias("batch_no"),
            when(old_count == 0, ADDED)
            .when(new_count == 0, REMOVED)
            .alias("change_type"),
        )
        self.people.upsert(label, updated, remove=col("n_stations") == 0)
