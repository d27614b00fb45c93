"""Check every catalog query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from crosspaths.queries.catalog import QUERIES, get_reference_sql
from crosspaths.sources.scratch import scratch_scope
from tests.support import bag, connect_duckdb, physical_plan, recorded_plans

# Maps each dataset fixture to the Spark session fixture used to query it.
SESSION_BY_DATASET = {
    "small_sample": "spark",
    "awkward_tables": "cluster_like",
    "empty_tables": "spark",
}

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT[]": "array<bigint>"}

UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


@dataclass
class QueryResult:
    rows: Counter
    dtypes: list[tuple[str, str]]
    plan: str


def run_query(session, name: str, folder: str) -> QueryResult:
    """Return a query's rows and dtypes, with the plans of its result and every table it writes."""
    with scratch_scope(session), recorded_plans() as plans:
        result_df = QUERIES[name](session, folder)
        plan = "\n".join([*plans, physical_plan(result_df)])
        return QueryResult(bag(result_df), result_df.dtypes, plan)


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected queries concurrently, since a single query would leave most cores idle."""
    items = [item for item in request.session.items if item.parent is request.node]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (params["name"], params["tables"]): pool.submit(
                run_query,
                request.getfixturevalue(SESSION_BY_DATASET[params["tables"]]),
                params["name"],
                request.getfixturevalue(params["tables"]),
            )
            for params in (item.callspec.params for item in items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SESSION_BY_DATASET)
def test_query_has_scalable_plan_and_matches_reference_sql(
    request, outcomes, name, tables
):
    actual = outcomes[name, tables].result()

    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in actual.plan
    ] == []
    if reference_sql := get_reference_sql(name):
        with connect_duckdb(request.getfixturevalue(tables)) as connection:
            expected = connection.sql(reference_sql)
            types = [
                SPARK_TYPES.get(str(dtype), str(dtype).lower())
                for dtype in expected.types
            ]
            assert actual.dtypes == list(zip(expected.columns, types))
            assert actual.rows == bag(expected.fetchall())
        assert actual.rows or tables != "awkward_tables"
