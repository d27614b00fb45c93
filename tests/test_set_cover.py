"""Check the tiled set cover's size and pass count, using sequential greedy as the baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from crosspaths.graphs.set_cover import MAX_TILE_ROWS, greedy_set_cover
from crosspaths.operators.positions import with_tiles
from tests.brute_force import sequential_cover
from tests.support import make_df


def make_path_graph_sets(n_homes: int) -> dict[str, set]:
    """Build sets for stations numbered along a path, each covering itself and its neighbours."""
    homes = [(1_000 * (n - 40), 0) for n in range(n_homes)]
    return {f"s{n:05d}": set(homes[max(n - 1, 0) : n + 2]) for n in range(n_homes)}


def make_urban_rural_sets(seed: int) -> dict[str, set]:
    rng = random.Random(seed)
    side_lengths = [8_000] * 400 + [40_000] * 900
    homes = [
        (rng.randrange(-side, side) // 2, rng.randrange(-side, side) // 2)
        for side in side_lengths
    ]
    return {
        f"s{n}": {home for home in homes if math.dist(site, home) <= 1_000}
        for n, site in enumerate(homes)
    }


def run_and_validate_cover(spark, sets, tile_rows, seed=0) -> dict[str, int]:
    """Run the set cover, assert full coverage and return each selected set's pass number."""
    rows = [(set_id, *home, 1) for set_id, homes in sets.items() for home in homes]
    random.Random(seed).shuffle(rows)
    memberships = make_df(spark, rows, "set_id string, x_m long, y_m long, weight long")
    selected = dict(greedy_set_cover(memberships, tile_rows).collect())
    assert set().union(*map(sets.get, selected)) == set().union(*sets.values())
    return selected


@pytest.mark.parametrize("n_homes", [300, 3_000])
def test_single_tile_path_graph_matches_greedy_cover_in_one_pass(spark, n_homes):
    sets = make_path_graph_sets(n_homes)

    assert run_and_validate_cover(spark, sets, MAX_TILE_ROWS) == dict.fromkeys(
        sequential_cover(sets), 1
    )


@pytest.mark.parametrize("n_homes", [300, 3_000])
def test_multi_tile_path_graph_gets_near_optimal_cover_in_few_passes(spark, n_homes):
    selected = run_and_validate_cover(
        spark, make_path_graph_sets(n_homes), tile_rows=400
    )

    assert max(selected.values()) <= 3
    assert len(selected) <= 1.05 * n_homes / 3


def test_small_tile_cover_is_near_greedy_size_and_independent_of_row_order(
    spark, cluster_like
):
    sets = make_urban_rural_sets(seed=1)

    selected = run_and_validate_cover(spark, sets, tile_rows=2_500)

    assert len(selected) <= 1.05 * len(sequential_cover(sets))
    assert (
        run_and_validate_cover(cluster_like, sets, tile_rows=2_500, seed=1) == selected
    )


def test_tile_size_is_bounded_unless_rows_share_one_position(spark):
    rng = random.Random(2)
    points = [
        (rng.randrange(-side, side), rng.randrange(side))
        for side in [50_000, 10**7] * 900
    ]
    points += [(7, 7)] * 150 + [(-(2**63), 2**63 - 1)]

    tiled_rows = with_tiles(
        make_df(spark, points, "x_m long, y_m long"), max_rows=100
    ).collect()

    tile_sizes = sorted(Counter(row["tile"] for row in tiled_rows).values())
    assert sum(tile_sizes) == len(points)
    assert tile_sizes[-1] == 150 and 30 < tile_sizes[-2] <= 100
