"""Alerts raised when live events show an exposure, and withdrawn when later ones disprove it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosspaths.operators.events import EVENT_COLUMNS, normalize_events, of_non_cases
from crosspaths.plans.exposure_ledger import ExposureLedger
from crosspaths.streaming.job import UpsertJob, deduplicate_messages


class ContactAlerts(UpsertJob):
    """Maintains ``(station_id, person_id, first_ts)`` for exposed people, excluding known cases.

    The feed continues the stored ``history``, so a stay may span both sources.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame, seeds: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self.history = history
        self.seeds = seeds
        self.ledger = ExposureLedger(spark, path, seeds)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.ledger.start(self.history)
        return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return normalize_events(deduplicate_messages(stream)).select(EVENT_COLUMNS)

    def apply(self, label: str, batch: DataFrame) -> None:
        self.ledger.append(label, batch)

    def result(self) -> DataFrame:
        return of_non_cases(self.ledger.exposures.read(), self.seeds).drop("change")

    def notices(self) -> DataFrame:
        """Return the alert changelog; ``change`` is ``raised``, ``revised`` or ``withdrawn``."""
        return of_non_cases(self.ledger.exposures.changes(), self.seeds)
