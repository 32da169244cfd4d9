"""Tests for exposure, periods, event lists and pair counts against NumPy reference implementations."""

import numpy as np
import pytest

from skytally.models.periods import find_dominant_periods
from skytally.plans.extracts import export_event_lists
from skytally.queries import estimates, markers
from skytally.sources.photon_store import cone_search, write_by_position
from skytally.sources.tables import MEASURE_HEADERS, SCHEMAS, read_photons, read_table
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    angular_distances,
    make_df,
    load,
    filter_valid_positions,
    read_valid_markers,
    read_valid_photons,
)


def read_pointing_intervals(data_dir):
    pointing = load(data_dir, "pointing_history").drop_duplicates()
    pointing = pointing.query(
        "data_quality == 1 and 0 < livetime_s < inf and 0 <= start_met < stop_met <= 1e10"
    )
    return filter_valid_positions(
        pointing.rename(columns={"axis_ra_deg": "ra_deg", "axis_dec_deg": "dec_deg"})
    )


def exposure_seconds(pointing, marker):
    return pointing.livetime_s * np.maximum(
        np.cos(np.radians(angular_distances(pointing, marker.ra_deg, marker.dec_deg))),
        0,
    )


def test_weekly_exposure_is_computed_at_marker_position(spark, data_dir):
    pointing = read_pointing_intervals(data_dir)
    rates = markers.marker_weekly_rates(spark, data_dir).toPandas()
    weeks = (pointing.start_met - 233_712_000) // 604_800
    for marker in read_valid_markers(data_dir).itertuples():
        actual = (
            rates[rates.marker_id == marker.marker_id].set_index("week_no").exposure_s
        )
        expected = exposure_seconds(pointing, marker).groupby(weeks).sum()
        assert set(expected.index) <= set(actual.index)
        np.testing.assert_allclose(
            actual, expected.reindex(actual.index, fill_value=0), rtol=1e-9, atol=1e-9
        )


def test_period_search_finds_power_spectrum_peak(spark, data_dir):
    pointing = read_pointing_intervals(data_dir)
    photons = read_valid_photons(data_dir, timed=True)
    n_started_intervals = np.searchsorted(
        np.sort(pointing.start_met), photons.time_met, "right"
    )
    good_time_photons = photons[
        n_started_intervals
        > np.searchsorted(np.sort(pointing.stop_met), photons.time_met, "right")
    ]
    results_by_marker = {
        row.marker_id: row
        for row in markers.marker_period_search(spark, data_dir).collect()
    }
    assert results_by_marker
    for marker in read_valid_markers(data_dir).itertuples():
        times = good_time_photons.time_met[
            angular_distances(good_time_photons, marker.ra_deg, marker.dec_deg)
            <= marker.radius_deg + 1e-9
        ]
        if (
            len(times) >= 10
            and (exposure := exposure_seconds(pointing, marker)).sum() >= 1
        ):
            time_bins = (np.concatenate([times, pointing.start_met]) // 600).astype(int)
            excess = np.concatenate(
                [np.ones(len(times)), -len(times) * exposure / exposure.sum()]
            )
            row, spectrum = results_by_marker.pop(marker.marker_id), np.fft.fft(
                np.bincount(time_bins % 32_768, excess, 32_768)
            )
            fourier_coefficient = np.sum(
                excess * np.exp(2j * np.pi * time_bins * 600 / row.period_s)
            )
            powers = (
                2
                * np.array([np.abs(spectrum[1:]).max(), abs(fourier_coefficient)]) ** 2
                / len(times)
            )
            assert row.n_photons == len(times) and powers == pytest.approx(
                row.top_power
            )
    assert not results_by_marker


def test_finds_source_period_despite_stronger_exposure_modulation(spark):
    # Synthetic data: the detector points away in every other time bin, and the source brightens for 4 of every 16 bins.
    pointing = [
        (
            0,
            600.0 * time_bin,
            600.0 * time_bin + 600,
            600.0,
            10.0 + 180 * (time_bin % 2),
            0.0,
            1,
        )
        for time_bin in range(4096)
    ]
    photons = [
        (0, 600.0 * time_bin, 10.0, 0.0, 100.0)
        for time_bin in range(0, 4096, 2)
        for _ in range(1 + (time_bin % 16 < 4))
    ]
    tables = {
        "photons": photons,
        "sky_markers": [(1, None, 10.0, 0.0, 1.0, None)],
        "pointing_history": pointing,
    }
    result = find_dominant_periods(
        *(make_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items())
    ).first()
    # Sampling every other bin causes aliasing: periods of 16 and 16/7 bins are indistinguishable.
    assert result.n_photons == 2560 and round(9600 / result.period_s, 6) in (1, 7)


def test_event_lists_are_exported_in_order_across_files(
    spark, awkward_dir, tmp_path, many_tasks
):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("photons", "sky_markers", "pointing_history")
    )
    events = (
        export_event_lists(*tables, f"{tmp_path}/lists")
        .toPandas()
        .sort_values("event_no")
    )
    assert len(list(tmp_path.rglob("*.csv"))) > events.marker_id.nunique()
    for marker_id, marker_events in events.groupby("marker_id"):
        exported = np.array(
            read_csv_rows(f"{tmp_path}/lists/marker_id={marker_id}", MEASURE_HEADERS),
            float,
        )
        assert np.array_equal(exported, marker_events.iloc[:, 2:])


def test_cone_search_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, tmp_path, with_settings, capsys
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    write_by_position(read_photons(spark, awkward_dir), f"{tmp_path}/store")
    photons = read_valid_photons(awkward_dir)
    for ra, dec, radius in (
        (359.9, 0, 12),
        (200, 89.7, 1),
        (10, -20, 90),
        (128, -45, 9),
    ):
        actual_df = cone_search(spark, f"{tmp_path}/store", ra, dec, radius).select(
            "ra_deg", "dec_deg"
        )
        expected = photons[angular_distances(photons, ra, dec) <= radius + 1e-9]
        assert_same_rows(actual_df, list(zip(expected.ra_deg, expected.dec_deg)))
    actual_df.explain()
    scan_filters = capsys.readouterr().out.partition("PartitionFilters")[2]
    assert (
        ">= -6)" in scan_filters
        and "<= -4)" in scan_filters
        and "GreaterThanOrEqual(ra_deg,115.2" in scan_filters
    )


def test_pair_counts_match_brute_force_within_angle_tolerance(spark, awkward_dir):
    photons = read_valid_photons(awkward_dir)
    actual = estimates.photon_pair_correlation(spark, awkward_dir).toPandas()
    assert len(actual) == 12
    for band, rows in actual.groupby("band"):
        band_photons = photons[(photons.energy_mev < 10_000) == (band == "soft")]
        separations = np.concatenate(
            [
                angular_distances(band_photons[:i], *position)
                for i, position in enumerate(
                    zip(band_photons.ra_deg, band_photons.dec_deg)
                )
            ]
        )
        for row in rows.itertuples():
            angle = row.angle_arcmin / 60
            assert (
                (separations <= 0.9 * angle).sum()
                <= row.n_pairs
                <= (separations <= 1.1 * angle).sum()
            )
            n_uniform_pairs = len(separations) * np.sin(np.radians(angle) / 2) ** 2
            assert row.n_photons == len(band_photons)
            assert (row.n_even, row.excess) == pytest.approx(
                (n_uniform_pairs, row.n_pairs / n_uniform_pairs - 1)
            )
