"""Tests for graph algorithms on topologies that are hard for iterative methods."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from crosspaths.analysis.outbreak import (
    find_earliest_exposure_chains,
    find_multi_hop_contacts,
)
from crosspaths.graphs.communities import detect_communities
from crosspaths.graphs.components import connected_components, label_groups
from crosspaths.graphs.forests import describe_forest
from crosspaths.graphs.pagerank import pagerank
from crosspaths.queries.mobility import mobility_zones, station_flow_rank
from tests.brute_force import louvain, matrix_pagerank, modularity, count_transitions
from tests.support import bag, make_events_df, make_seeds_df, make_df, make_visit

EDGES_SCHEMA = "source string, target string, weight bigint"


def make_edges_df(spark, weights: Counter):
    return make_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGES_SCHEMA
    )


def test_connected_components_of_long_shuffled_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample([f"c{i:03d}" for i in range(200)], 200)
    leaves = [f"r{i:02d}" for i in range(50)]
    weights = Counter([*pairwise(chain), *(("z", leaf) for leaf in leaves), ("z", "z")])
    nodes_df = make_df(spark, zip([*chain, *leaves, "z", "alone"]), "node string")

    components_df = label_groups(
        connected_components(nodes_df, make_edges_df(spark, weights))
    )

    assert bag(components_df) == bag(
        [
            *((node, "c000", 200) for node in chain),
            *((node, "r00", 51) for node in [*leaves, "z"]),
            ("alone", "alone", 1),
        ]
    )


def test_computes_roots_depths_and_descendant_counts_for_deep_forest(spark):
    rng = random.Random(2)
    parent = {
        n: None if n % 60 == 0 else n - rng.randint(1, min(n % 60, 3))
        for n in range(121)
    }

    def get_ancestors(node):
        return (
            [] if parent[node] is None else [parent[node], *get_ancestors(parent[node])]
        )

    n_descendants = Counter(
        ancestor for node in parent for ancestor in get_ancestors(node)
    )

    assert bag(
        describe_forest(make_df(spark, parent.items(), "node int, parent int"))
    ) == bag(
        (
            node,
            parent[node],
            [node, *get_ancestors(node)][-1],
            len(get_ancestors(node)),
            n_descendants[node],
        )
        for node in parent
    )


def test_multi_hop_contacts_traverse_clique_and_find_all_reachable_people(spark):
    clique_log = "".join(
        make_visit("hall", person, 0, 9) for person in ("s", "a", "b", "p1")
    )
    chain_log = "".join(
        make_visit("gate", f"p{n}", 10 * n, 10 * n + 10) for n in range(1, 7)
    )
    events_df = make_events_df(
        spark, clique_log + chain_log + make_visit("gate", "late", 71, 80)
    )

    assert bag(
        find_multi_hop_contacts(events_df, make_seeds_df(spark, "s absent"))
    ) == bag(
        [
            ("s", 0),
            ("absent", 0),
            ("a", 1),
            ("b", 1),
            *((f"p{n}", n) for n in range(1, 7)),
        ]
    )


def test_exposure_chains_respect_time_order_and_prefer_earliest_over_shortest(spark):
    contact_ts = {"s-a": 10, "a-before": 9, "a-b": 10, "b-c": 12, "s-c": 50}
    log = "".join(
        make_visit(pair, person, ts, ts)
        for pair, ts in contact_ts.items()
        for person in pair.split("-")
    )

    chains_df = find_earliest_exposure_chains(
        make_events_df(spark, log), make_seeds_df(spark, "s")
    )

    assert bag(chains_df) == bag([("a", 10, 1), ("b", 10, 2), ("c", 12, 3)])


@pytest.mark.parametrize("edges", ["ab ba bc bc ca", "ab ab ac bc bd ea ba"])
def test_pagerank_matches_matrix_reference_with_and_without_dangling_nodes(
    spark, edges
):
    weights = Counter(map(tuple, edges.split()))

    scores = dict(pagerank(make_edges_df(spark, weights), iterations=7).collect())

    assert scores == pytest.approx(matrix_pagerank(weights, iterations=7), rel=1e-12)


def test_salted_pagerank_avoids_key_collisions_among_hubs_and_dangling_nodes(
    cluster_like,
):
    hubs = ["", "0", "0:0"]
    spokes = [str(i) for i in range(1, 200)]
    weights = Counter(
        {(hub, spoke): len(hub + spoke) for hub in hubs for spoke in spokes}
    )
    weights.update((spoke, hub) for hub in hubs[:2] for spoke in spokes[::2])

    scores = dict(
        pagerank(make_edges_df(cluster_like, weights), iterations=3).collect()
    )

    assert scores == pytest.approx(matrix_pagerank(weights, iterations=3), rel=1e-12)


def test_pagerank_avoids_task_skew_from_hubs_and_dangling_nodes(
    spark, unaided, measured
):
    n_spokes = 24_000
    weights = Counter(("hub", f"s{i}") for i in range(n_spokes))
    weights.update((f"s{i}", "hub") for i in range(n_spokes) if i % 4)

    metrics = measured(
        lambda: dict(pagerank(make_edges_df(unaided, weights), iterations=2).collect())
    )

    assert metrics.most_in_one_task < n_spokes / 3
    baseline_scores = dict(
        pagerank(make_edges_df(spark, weights), iterations=2).collect()
    )
    assert metrics.result == pytest.approx(baseline_scores, rel=1e-9)


def test_station_pagerank_matches_matrix_reference(cluster_like, awkward_tables):
    scores = dict(station_flow_rank(cluster_like, awkward_tables).collect())

    assert scores == pytest.approx(
        matrix_pagerank(count_transitions(awkward_tables)), rel=1e-12
    )


def test_detects_one_community_per_clique_in_ring_of_cliques(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcdefgh"]
    weights = Counter(edge for clique in cliques for edge in combinations(clique, 2))
    weights.update(
        (left[0], right[1]) for left, right in pairwise([*cliques, cliques[0]])
    )

    communities_df = label_groups(detect_communities(make_edges_df(spark, weights)))

    assert bag(communities_df) == bag(
        (node, clique[0], 6) for clique in cliques for node in clique
    )


def test_communities_converge_to_local_modularity_optimum_with_zero_tolerance(spark):
    rng = random.Random(3)
    weights = Counter(
        tuple(f"n{n}" for n in rng.sample(range(24), 2)) for _ in range(90)
    )

    labels = dict(
        detect_communities(make_edges_df(spark, weights), tolerance=0).collect()
    )

    candidates = (
        {**labels, node: label} for node in labels for label in set(labels.values())
    )
    assert (
        max(modularity(weights, c) for c in candidates)
        < modularity(weights, labels) + 1e-7
    )


@pytest.mark.parametrize("tables", ["medium_sample", "awkward_tables"])
def test_zone_modularity_is_close_to_louvain(request, spark, tables):
    tables_dir = request.getfixturevalue(tables)
    weights = count_transitions(tables_dir)

    zones = {
        row["station_id"]: row["zone_id"]
        for row in mobility_zones(spark, tables_dir).collect()
    }

    assert set(zones) == {station for edge in weights for station in edge}
    assert modularity(weights, zones) >= 0.85 * modularity(weights, louvain(weights))


def test_zones_are_independent_of_partitioning(spark, cluster_like, small_sample):
    zones = bag(mobility_zones(spark, small_sample))

    assert bag(mobility_zones(cluster_like, small_sample)) == zones
