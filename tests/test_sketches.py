"""Test that approximate results stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from skytally.operators.sketches import find_hot_cells
from skytally.queries import estimates
from tests.helpers import assert_same_rows, collect_tuples, read_valid_photons


def rank_error(sorted_values, value, target_rank):
    """Return the distance from the target rank to the closest 1-based rank of the value."""
    first = np.searchsorted(sorted_values, value, "left") + 1
    last = np.searchsorted(sorted_values, value, "right")
    assert first <= last, f"{value} is not one of the values"
    return max(first - target_rank, target_rank - last, 0)


def scaled_cells(photons, scale):
    return list(
        zip(
            np.rint(scale * photons.ra_deg).astype(int),
            np.rint(scale * photons.dec_deg).astype(int),
        )
    )


def assert_hot_cells(rows, counts):
    total = sum(counts.values())
    estimated_counts = {(ra, dec): n_estimate for ra, dec, n_estimate, _ in rows}
    assert len(estimated_counts) == len(rows) and {row[-1] for row in rows} == {total}
    assert {cell for cell, n in counts.items() if n > total / 1000} <= set(
        estimated_counts
    )
    for cell, n_estimate in estimated_counts.items():
        assert (
            counts[cell] >= total / 2000
            and 0 <= counts[cell] - n_estimate <= total / 4000
        )


def test_quantiles_are_input_energies_within_rank_error_bound(
    spark, data_dir, many_tasks
):
    by_cell = read_valid_photons(data_dir).groupby(["cell_ra", "cell_dec"]).energy_mev
    energies = {cell: np.sort(values) for cell, values in by_cell}
    rows = collect_tuples(estimates.approx_energy_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*cell, len(values)) for cell, values in energies.items()
    )
    for ra, dec, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert rank_error(energies[ra, dec], value, probability * n) <= 0.01 * n + 1


def test_coverage_estimates_are_within_tolerance(spark, data_dir):
    expected, seen = [], set()
    for week, photons in read_valid_photons(data_dir).groupby("week_no"):
        cells = set(scaled_cells(photons, 100))
        seen |= cells
        expected.append(
            (
                week,
                len(photons),
                *(
                    pytest.approx(len(group), rel=0.05, abs=2)
                    for group in (cells, seen)
                ),
            )
        )
    assert (
        sorted(collect_tuples(estimates.approx_sky_coverage(spark, data_dir)))
        == expected
    )


def test_every_hot_cell_is_found(spark, data_dir, many_tasks):
    counts = Counter(scaled_cells(read_valid_photons(data_dir), 10))
    assert_hot_cells(
        collect_tuples(estimates.approx_hot_cells(spark, data_dir)), counts
    )


def test_hot_cell_near_threshold_is_found_when_cardinality_exceeds_sketch_size(spark):
    photons = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id % 990 = 0, 5D, id % 3600 / 10) AS ra_deg",
        "if(id % 990 = 0, -5D, (id div 3600) / 10) AS dec_deg",
        "100D AS energy_mev",
    )
    rows = collect_tuples(find_hot_cells(photons))
    assert_hot_cells(rows, Counter(scaled_cells(photons.toArrow().to_pandas(), 10)))
    assert [row[:2] for row in rows] == [(50, -50)]


def test_sample_is_unbiased_and_independent_of_partitioning(
    spark, data_dir, with_settings
):
    photons = read_valid_photons(data_dir)
    counts = Counter(
        zip(photons.ra_deg // 10 % 36, np.minimum(photons.dec_deg // 10, 8))
    )
    rows = collect_tuples(estimates.sampled_quick_look(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 648
    for ra, dec, n_sampled, n_estimate in rows:
        n = counts[ra, dec]
        assert (
            n_sampled <= n
            and n_estimate == 20 * n_sampled
            and abs(n_estimate - n) <= 6 * (19 * n) ** 0.5 + 100
        )
    assert (
        abs(sum(row[3] for row in rows) - len(photons))
        <= 6 * (19 * len(photons)) ** 0.5
    )

    with_settings({"spark.sql.files.maxPartitionBytes": "10000"})
    assert_same_rows(estimates.sampled_quick_look(spark, data_dir), rows)


def test_equal_frequency_bins_have_exact_counts(spark, data_dir, many_tasks):
    energies = read_valid_photons(data_dir).energy_mev
    sorted_values = np.sort(energies[energies.between(0, 400_000, inclusive="left")])
    bin_numbers, starts, ends, counts = zip(
        *sorted(collect_tuples(estimates.equal_count_energy_bins(spark, data_dir)))
    )
    assert (
        bin_numbers == tuple(range(40))
        and starts[0] == 0
        and ends == (*starts[1:], 400_000)
    )
    assert (
        list(counts)
        == np.diff(np.searchsorted(sorted_values, [*starts, 400_000])).tolist()
    )
    for k in bin_numbers[1:]:
        assert (
            rank_error(sorted_values, starts[k], k * len(sorted_values) / 40)
            <= 0.001 * len(sorted_values) + 1
        )
