"""Test regions, basins and the underlying graph algorithms against simple reference searches."""

import random
from collections import Counter
from itertools import product

import numpy as np

from skytally.operators.graphs import connected_components, resolve_roots
from skytally.operators.regions import find_basins, find_regions
from skytally.queries import maps
from tests.helpers import assert_same_rows, make_df, collect_tuples, read_valid_photons

COUNTS_SCHEMA = "cell_ra int, cell_dec int, n_photons bigint"


def get_neighbours(cell, counts):
    candidates = (
        ((cell[0] + d_ra) % 3600, cell[1] + d_dec)
        for d_ra, d_dec in product((-1, 0, 1), repeat=2)
    )
    return [neighbour for neighbour in candidates if neighbour in counts]


def find_peak_cell(cells, counts):
    return min(cells, key=lambda cell: (-counts[cell], cell[1], cell[0]))


def flood_fill(counts):
    rows, unvisited = [], set(counts)
    while unvisited:
        region = [unvisited.pop()]
        for cell in region:
            neighbours = unvisited.intersection(get_neighbours(cell, counts))
            unvisited -= neighbours
            region.extend(neighbours)
        peak = find_peak_cell(region, counts)
        rows.append(
            (*peak, counts[peak], len(region), sum(counts[cell] for cell in region))
        )
    return rows


def make_counts_df(spark, counts):
    return make_df(spark, [(*cell, n) for cell, n in counts.items()], COUNTS_SCHEMA)


def test_bright_regions_match_flood_fill(spark, data_dir):
    photons = read_valid_photons(data_dir)
    ra, dec = (
        np.rint(10 * photons[name]).astype(int) for name in ("ra_deg", "dec_deg")
    )
    counts = Counter(zip(ra % 3600, dec))
    bright_cells = {
        cell: n for cell, n in counts.items() if n * len(counts) >= 2 * len(photons)
    }
    assert bright_cells
    assert_same_rows(maps.bright_regions(spark, data_dir), flood_fill(bright_cells))


def test_regions_connect_across_block_edges_corners_and_ra_wraparound(spark):
    rng = random.Random(6)
    zigzag_ring = [(ra, 500 + abs(ra % 200 - 100)) for ra in range(3600)]
    diagonal = [(step, step) for step in range(170, 190)]
    random_cells = [
        (ra % 3600, dec)
        for ra, dec in product(range(-40, 40), repeat=2)
        if rng.random() < 0.42
    ]
    counts = {
        cell: rng.randint(1, 3)
        for cell in [*zigzag_ring, *diagonal, *random_cells, (7, 900), (7, -900)]
    }
    assert_same_rows(find_regions(make_counts_df(spark, counts)), flood_fill(counts))


def test_find_basins_follows_ascent_paths_spanning_half_the_sky(spark):
    steps_to_peak = {ra: min(ra, 3600 - ra) for ra in range(3600)}
    counts = {(ra, -180): 2000 - n_steps for ra, n_steps in steps_to_peak.items()}
    expected = [
        (ra, -180, 2000 - n_steps, 0, -180, n_steps)
        for ra, n_steps in steps_to_peak.items()
    ]
    assert_same_rows(find_basins(make_counts_df(spark, counts)), expected)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 130), 200], 100),
    }
    assert (
        dict(
            collect_tuples(
                connected_components(make_df(spark, edges, "a bigint, b bigint"))
            )
        )
        == expected
    )


def test_resolve_roots_returns_root_and_path_length(spark):
    edges = make_df(
        spark,
        [(node, node + 1, 1) for node in range(21)],
        "node bigint, target bigint, n_steps int",
    )
    assert_same_rows(
        resolve_roots(edges), [(node, 21, 21 - node) for node in range(21)]
    )
