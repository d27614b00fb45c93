"""Single-machine reference implementations of calculations that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np

from crosspaths.queries.definitions import LOG_SQL
from tests.support import connect_duckdb


def known_events(data_dir: str) -> list[tuple]:
    """Return the typed ``(station, ts, kind, person)`` rows with a non-null station and person."""
    query = f"WITH {LOG_SQL} FROM log WHERE station_id IS NOT NULL AND person_id IS NOT NULL"
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def distinct_entries(data_dir: str) -> set[tuple]:
    """Return the distinct ``(person, ts, station)`` of entries with a non-null timestamp."""
    events = known_events(data_dir)
    return {
        (person, ts, station)
        for station, ts, kind, person in events
        if kind == 1 and ts is not None
    }


def count_transitions(data_dir: str) -> Counter:
    """Count the transitions between each ordered pair of distinct stations."""
    entry_pairs = pairwise(sorted(distinct_entries(data_dir)))
    return Counter(
        (a[2], b[2]) for a, b in entry_pairs if a[0] == b[0] and a[2] != b[2]
    )


def matrix_pagerank(weights: Counter, iterations: int = 20) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.array([[weights[a, b] for b in nodes] for a in nodes], dtype=float)
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ matrix
    return dict(zip(nodes, scores))


def modularity(weights: Counter, labels: dict) -> float:
    total, volume = sum(weights.values()), Counter()
    for edge, weight in weights.items():
        for node in edge:
            volume[labels[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if labels[a] == labels[b]
    )
    return internal_weight / total - sum(
        (vol / 2 / total) ** 2 for vol in volume.values()
    )


def louvain(weights: Counter) -> dict:
    """Detect communities with the sequential Louvain method (Blondel et al., 2008)."""
    adjacency = defaultdict(Counter)
    for (a, b), weight in weights.items():
        adjacency[a][b] += weight
        adjacency[b][a] += weight
    labels = {node: node for node in adjacency}
    degree = {node: sum(adjacency[node].values()) for node in adjacency}
    volume, total = dict(degree), sum(degree.values())

    moved = True
    while moved:
        moved = False
        for node, current in labels.items():
            volume[current] -= degree[node]
            weight_to = Counter({current: 0})
            for neighbour, weight in adjacency[node].items():
                weight_to[labels[neighbour]] += weight * (neighbour != node)
            best = max(
                weight_to, key=lambda c: weight_to[c] * total - volume[c] * degree[node]
            )
            volume[best] += degree[node]
            labels[node], moved = best, moved or best != current
    if len(set(labels.values())) == len(labels):
        return labels

    contracted = Counter()
    for (a, b), weight in weights.items():
        contracted[labels[a], labels[b]] += weight
    parent_labels = louvain(contracted)
    return {node: parent_labels[community] for node, community in labels.items()}


def similar_pairs(events: list[tuple]) -> dict[tuple, float]:
    """Return all pairs of routes with ten or more stops and Jaccard similarity of at least 0.6."""
    routes = defaultdict(set)
    for station, ts, _, person in events:
        if ts is not None:
            routes[person].add((station, ts // 3_600))
    people = sorted(person for person in routes if len(routes[person]) >= 10)
    overlaps = (
        ((a, b), len(routes[a] & routes[b])) for a, b in combinations(people, 2)
    )
    scores = {
        (a, b): n / (len(routes[a]) + len(routes[b]) - n) for (a, b), n in overlaps if n
    }
    return {pair: score for pair, score in scores.items() if score >= 0.6}


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_kmeans_inertia(points: np.ndarray, k: int, n_starts: int) -> float:
    inertias = []
    for seed in range(n_starts):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(within_cluster_sum_of_squares(points, labels))
    return min(inertias)


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def k_core_decomposition(edges: list[tuple]) -> list[tuple]:
    """Compute ``(node, degree, core)`` by repeatedly removing a node of minimum degree."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    degrees = {node: len(neighbours) for node, neighbours in adjacency.items()}
    core = 0
    result = []
    while adjacency:
        node = min(adjacency, key=lambda candidate: len(adjacency[candidate]))
        core = max(core, len(adjacency[node]))
        result.append((node, degrees[node], core))
        for neighbour in adjacency.pop(node):
            adjacency[neighbour].remove(node)
    return result


def sequential_cover(sets: dict[str, set]) -> list[str]:
    """Return the IDs selected by sequential greedy set cover, breaking ties by lowest ID."""
    uncovered, selected = set().union(*sets.values()), []
    while uncovered:
        selected.append(
            min(sets, key=lambda set_id: (-len(sets[set_id] & uncovered), set_id))
        )
        uncovered -= sets[selected[-1]]
    return selected
