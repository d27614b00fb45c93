"""Check the close-contact network against SQL and its k-cores against sequential peeling."""

from __future__ import annotations

import random
from itertools import combinations, pairwise, product
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crosspaths.analysis.network import find_close_links, compute_network_cores
from crosspaths.graphs import cores
from crosspaths.graphs.within_task import peel
from crosspaths.queries.mobility import CLOSE_LINKS_SQL, contact_network_cores
from crosspaths.sources.scratch import SIDE_RESULTS_DIR_KEY
from tests.brute_force import k_core_decomposition
from tests.support import (
    bag,
    connect_duckdb,
    make_events_df,
    run_reference_query,
    make_df,
    make_visit,
)
from tests.workload import write_synthetic_log

LINKS_SCHEMA = "source long, target long"


def test_link_requires_continuous_fifteen_minute_overlap_at_one_station(spark):
    log = make_visit("A", "a", 0, 2_000) + make_visit("A", "exactly", 1_100, 5_000) * 2
    log += (
        make_visit("A", "nearly", -50, 899)
        + make_visit("B", "elsewhere", 0, 2_000)
        + "A,0,1,no-exit"
    )
    log += (
        make_visit("A", "twice", 0, 500)
        + make_visit("A", "twice", 501, 1_001)
        + make_visit("A", "", 0, 2_000)
    )
    log += (
        make_visit("C", "a", 0, 900)
        + make_visit("C", "exactly", 0, 900)
        + make_visit("C", "third", 0, 900)
    )
    events = make_events_df(spark, log + " ,,,untimed")

    links = find_close_links(events)

    triangle = ["a", "exactly", "third"]
    isolated_nodes = ["nearly", "elsewhere", "no-exit", "twice", "untimed"]
    assert bag(links) == bag(combinations(triangle, 2))
    assert bag(compute_network_cores(events, links)) == bag(
        [
            *((name, 2, 2) for name in triangle),
            *((name, 0, 0) for name in isolated_nodes),
        ]
    )


@pytest.mark.parametrize(
    ("session", "tables"),
    [("spark", "medium_sample"), ("cluster_like", "awkward_tables")],
)
def test_written_network_and_core_numbers_match_reference(
    request, tmp_path, session, tables
):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    with connect_duckdb(data_dir) as connection:
        links = connection.sql(CLOSE_LINKS_SQL).fetchall()
    expected = {
        person: (0, 0)
        for (person,) in run_reference_query("sorted_person_ids", data_dir)
    }
    expected |= {
        person: (degree, core) for person, degree, core in k_core_decomposition(links)
    }
    del expected[None]

    spark.conf.set(SIDE_RESULTS_DIR_KEY, str(tmp_path))
    try:
        result_df = contact_network_cores(spark, data_dir)
    finally:
        spark.conf.unset(SIDE_RESULTS_DIR_KEY)

    (network_path,) = tmp_path.glob("*contact-network*")
    assert bag(spark.read.parquet(str(network_path))) == bag(links)
    assert bag(result_df) == bag((person, *stats) for person, stats in expected.items())


@settings(max_examples=200, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.sets(st.sampled_from(list(combinations(range(9), 2))), min_size=1),
    st.integers(1, 9),
)
def test_blockwise_peeling_converges_to_exact_core_numbers(links, n_blocks):
    arcs = [*links, *(link[::-1] for link in links)]
    bounds = {node: degree for node, degree, _ in k_core_decomposition(links)}
    schema = pa.schema(
        dict.fromkeys("node bound neighbour far_bound n_links".split(), pa.int64())
    )

    def peel_block(block):
        rows = [
            (
                node,
                bounds[node],
                *((dst, None) if dst % n_blocks == block else (None, bounds[dst])),
                1,
            )
            for node, dst in arcs
            if node % n_blocks == block
        ]
        return zip(
            *peel(pa.table(list(zip(*rows)), schema=schema)).to_pydict().values()
        )

    while updates := [
        row for block in {n % n_blocks for n in bounds} for row in peel_block(block)
    ]:
        bounds.update(updates)

    assert bounds == {node: core for node, _, core in k_core_decomposition(links)}


def test_core_numbers_match_reference_with_small_blocks(spark):
    rng = random.Random(3)
    links = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(200)}
    links |= {
        *combinations(range(100, 125), 2),
        (0, 100),
        *((-1, leaf) for leaf in range(150)),
    }

    result_df = cores.compute_core_numbers(
        make_df(spark, links, LINKS_SCHEMA), block_links=400
    )

    assert bag(result_df) == bag(k_core_decomposition(links))


def test_long_chain_adds_no_passes_after_dense_subgraph_converges(spark):
    links = [*combinations(range(-120, 0), 2), *pairwise(range(-1, 2_000))]

    with patch.object(cores, "_lowered", wraps=cores._lowered) as pass_spy:
        result_df = cores.compute_core_numbers(
            make_df(spark, links, LINKS_SCHEMA), block_links=5_000
        )

    assert bag(result_df.select("core")) == {(119,): 120, (1,): 2_000}
    assert pass_spy.call_count <= 4


def test_converged_links_are_not_rewritten_on_every_pass(spark, measured):
    cliques = [
        link
        for start in range(0, 600, 40)
        for link in combinations(range(start, start + 40), 2)
    ]
    # The chain and band peel from their ends, with core numbers below and above the cliques'.
    chain = list(pairwise(range(-14, 0)))
    layers = [range(start, start + 25) for start in range(1_000, 1_300, 25)]
    band = [
        link
        for layer, next_layer in pairwise(layers)
        for link in product(layer, next_layer)
    ]
    links = cliques + chain + band

    metrics = measured(
        lambda: bag(
            cores.compute_core_numbers(
                make_df(spark, links, LINKS_SCHEMA), block_links=1_000
            )
        )
    )

    assert metrics.result == bag(k_core_decomposition(links))
    assert metrics.written < 3 * 2 * len(links)


def test_high_degree_node_is_split_across_tasks(unaided, measured):
    star_graph = unaided.range(1, 40_001).selectExpr("0L AS source", "id AS target")

    metrics = measured(
        lambda: bag(
            cores.compute_core_numbers(star_graph, block_links=1_000).select("core")
        )
    )

    assert metrics.result == {(1,): 40_001}
    assert metrics.most_in_one_task < 40_000 / 4


def test_short_stays_are_filtered_before_pairing(spark, measured):
    events = write_synthetic_log(
        spark, 30_000, "'hub'", "id", "id % 100", "if(id < 3, 1000, 800)"
    )

    metrics = measured(lambda: find_close_links(events).count())

    assert metrics.result == 3
    assert metrics.shuffled < 1.1 * 60_000
