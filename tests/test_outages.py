"""Check tracing results under repeated shuffle file loss, with broadcast joins disabled."""

from __future__ import annotations

import pytest

from crosspaths.queries.catalog import QUERIES
from tests.outages import losing_machines
from tests.support import bag, run_reference_query


def test_executor_loss_forces_shuffle_recomputation(spark, measured):
    shuffled_df = spark.range(1_000).repartition(3, "id")
    shuffled_df.collect()
    assert measured(shuffled_df.collect).scanned == 0

    with losing_machines(spark):
        spark.sql("SELECT reflect('java.lang.Thread', 'sleep', 500L)").collect()

    assert measured(shuffled_df.collect).scanned == 1_000


@pytest.mark.parametrize(
    "name", ["colocated_people", "exposed_station_events", "tracing_job"]
)
def test_executor_loss_does_not_drop_or_duplicate_rows(
    cluster_like, awkward_tables, name
):
    with losing_machines(cluster_like):
        rows = bag(QUERIES[name](cluster_like, awkward_tables))

    assert rows == run_reference_query(name, awkward_tables)
