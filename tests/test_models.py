"""Test fitted models against brute force, on held-out data, and on a synthetic sky with known sources."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.functions.grid import WRAPPED_DEGREE_GRID
from skytally.models import diffuse, marker_kinds
from skytally.models.catalogue import fit_catalogue
from skytally.operators.counts import count_by_cell
from skytally.queries import estimates
from skytally.sources.tables import read_photons, read_table
from tests import model_sky
from tests.helpers import (
    assert_same_rows,
    angular_distances,
    collect_tuples,
    read_valid_markers,
    read_valid_photons,
)


@pytest.fixture(scope="module")
def sky_dir(tmp_path_factory):
    return model_sky.write(tmp_path_factory.mktemp("sky"))


@pytest.fixture(scope="module")
def catalogue(spark, sky_dir):
    return estimates.all_sky_source_fit(spark, sky_dir).toPandas()


def log_likelihoods(energies, spectral_indices):
    norm = (spectral_indices - 1) / (
        200.0 ** (1 - spectral_indices) - 400_000.0 ** (1 - spectral_indices)
    )
    return len(energies) * np.log(norm) - spectral_indices * np.log(energies).sum()


def test_fitted_spectral_index_maximises_likelihood(spark, data_dir):
    photons = read_valid_photons(data_dir).query("200 <= energy_mev < 400000")
    cells = {
        cell: values
        for cell, values in photons.groupby(["cell_ra", "cell_dec"]).energy_mev
        if len(values) >= 5
    }
    rows = collect_tuples(estimates.cell_spectral_index(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*cell, len(values)) for cell, values in cells.items()
    )
    candidates = np.linspace(1.01, 6, 49_901)
    for ra, dec, _, index, log_likelihood in rows:
        assert index == pytest.approx(
            candidates[log_likelihoods(cells[ra, dec], candidates).argmax()], abs=1e-4
        )
        assert log_likelihood == pytest.approx(log_likelihoods(cells[ra, dec], index))


def test_cells_are_assigned_to_nearest_cluster_centroid(spark, data_dir):
    expected = [
        (
            *cell,
            len(values),
            *(
                np.histogram(values, [-np.inf, 300, 1000, 10_000, np.inf])[0]
                / len(values)
            ).tolist(),
        )
        for cell, values in read_valid_photons(data_dir)
        .groupby(["cell_ra", "cell_dec"])
        .energy_mev
        if len(values) >= 5
    ]
    rows = collect_tuples(estimates.cluster_cell_spectra(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], expected)

    fractions = np.array([row[3:-1] for row in rows])
    cluster_ids, assignments = np.unique([row[-1] for row in rows], return_inverse=True)
    centroids = np.array(
        [fractions[assignments == k].mean(axis=0) for k in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(fractions[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert set(cluster_ids) <= set(range(5)) and np.all(
        assigned_distances <= distances.min(axis=1) + 0.02
    )
    assert (assigned_distances**2).sum() <= 0.6 * (
        (fractions - fractions.mean(axis=0)) ** 2
    ).sum()


def test_classifier_beats_majority_baseline_on_held_out_markers(spark, large_dir):
    classified = (
        estimates.classify_markers(spark, large_dir)
        .toPandas()
        .merge(read_valid_markers(large_dir))
    )
    majority = classified.query("fold == 'train'").source_kind.mode()[0]
    held_out = classified.query("fold == 'test' and n_photons >= 30")
    assert len(held_out) >= 40
    assert (held_out.predicted_kind == held_out.source_kind).mean() >= (
        held_out.source_kind == majority
    ).mean() + 0.3


def test_classifier_labels_every_marker_without_test_label_leakage(spark, awkward_dir):
    photons = read_photons(spark, awkward_dir)
    markers = read_table(spark, awkward_dir, "sky_markers")
    altered_label = F.when(marker_kinds.fold() == "test", "made-up kind").otherwise(
        F.col("source_kind")
    )
    classified = marker_kinds.classify(photons, markers)
    relabelled = marker_kinds.classify(
        photons, markers.withColumn("source_kind", altered_label)
    )
    assert_same_rows(classified.drop("source_kind"), relabelled.drop("source_kind"))

    actual = classified.toPandas().sort_values("marker_id")
    timed = read_valid_photons(awkward_dir, timed=True)
    marker_rows = read_valid_markers(awkward_dir).itertuples()
    expected = [
        (angular_distances(timed, m.ra_deg, m.dec_deg) <= m.radius_deg + 1e-9).sum()
        for m in marker_rows
    ]
    assert actual.n_photons.tolist() == expected
    assert set(actual.predicted_kind) <= set(
        actual.query("fold == 'train'").source_kind
    )


@pytest.mark.parametrize("label", ["pulsar", None])
def test_classifier_predicts_constant_for_single_class_or_null_labels(
    spark, awkward_dir, label
):
    markers = read_table(spark, awkward_dir, "sky_markers").withColumn(
        "source_kind", F.lit(label).cast("string")
    )
    classified = marker_kinds.classify(read_photons(spark, awkward_dir), markers)
    assert set(collect_tuples(classified.select("predicted_kind"))) == {(label,)}


@pytest.mark.parametrize(
    "tables, most_unexplained", [("mission_dir", 0.85), ("large_dir", 0.6)]
)
def test_background_model_generalises_to_held_out_cells(
    spark, request, tables, most_unexplained
):
    data_dir = request.getfixturevalue(tables)
    cells = estimates.diffuse_background_model(spark, data_dir).toArrow().to_pandas()
    held_out = cells[cells.held_out]
    assert len(cells) == 360 * 181 and cells.n_photons.sum() == len(
        read_valid_photons(data_dir)
    )
    assert (
        cells.held_out == ((cells.cell_ra + 2 * cells.cell_dec) % 5 == 0)
    ).all() and (cells.predicted >= 0).all()
    actual = np.log1p(held_out.n_photons)
    assert np.mean(
        (np.log1p(held_out.predicted) - actual) ** 2
    ) <= most_unexplained * np.var(actual)


def test_held_out_counts_do_not_leak_into_background_model(spark, awkward_dir):
    counts = count_by_cell(read_photons(spark, awkward_dir), WRAPPED_DEGREE_GRID)
    predictions = [
        diffuse.predict_counts(input_df)
        .toArrow()
        .to_pandas()
        .sort_values(["cell_ra", "cell_dec"])
        .predicted
        for input_df in (counts, counts.where(~diffuse.is_held_out()))
    ]
    np.testing.assert_allclose(*predictions, atol=1e-9)


@pytest.mark.parametrize("source", model_sky.SOURCES)
def test_joint_fit_recovers_each_source(catalogue, source):
    distances = angular_distances(catalogue, source.ra, source.dec)
    fitted = catalogue.iloc[distances.argmin()]
    assert distances.min() < min(0.03, 5 * fitted.position_error_deg)
    assert fitted.n_photons == pytest.approx(source.n_photons, rel=0.08)
    assert fitted.width_deg == pytest.approx(source.width, rel=0.1)
    assert fitted.spectral_index == pytest.approx(source.index, abs=0.1)
    fraction_above = (np.array([200, 300, 1000, 10_000, np.inf]) / 200) ** (
        1 - source.index
    )
    assert np.array(fitted.range_photons) / fitted.n_photons == pytest.approx(
        -np.diff(fraction_above), abs=0.05
    )


def test_joint_fit_recovers_very_wide_source(catalogue):
    source = model_sky.VERY_WIDE_SOURCE
    distances = angular_distances(catalogue, source.ra, source.dec)
    fitted = catalogue.iloc[distances.argmin()]
    assert distances.min() < 5 * fitted.position_error_deg
    assert (fitted.n_photons, fitted.width_deg) == pytest.approx(
        (source.n_photons, source.width), rel=0.1
    )


def test_joint_fit_has_no_false_positives_at_markers_on_empty_sky(catalogue):
    assert sorted(catalogue.marker_id.dropna()) == [1, 2, 3, 6, 7, 8]
    assert (catalogue.significance >= 5).sum() == len(
        [*model_sky.SOURCES, model_sky.VERY_WIDE_SOURCE]
    )


def test_unconverged_fit_is_flagged_and_logged(spark, sky_dir, catalogue, caplog):
    tables = (
        read_table(spark, sky_dir, name)
        for name in ("photons", "pointing_history", "sky_markers")
    )
    assert not fit_catalogue(*tables, max_iterations=1).toPandas().is_settled.all()
    assert "had not settled" in caplog.text and catalogue.is_settled.all()


def test_source_rates_count_good_time_only(catalogue):
    (rate,) = catalogue[catalogue.marker_id == 1].rate_hz
    assert rate == pytest.approx(model_sky.STEADY_SOURCE.n_photons / 2 / 800, rel=0.08)


def test_joint_fit_stays_finite_on_edge_case_tables(spark, awkward_dir):
    sources = estimates.all_sky_source_fit(spark, awkward_dir).toPandas()
    assert np.isfinite(
        sources.drop(columns=["range_photons", "rate_hz", "marker_id"])
    ).all(axis=None)
    assert sources.n_photons.sum() <= len(read_valid_photons(awkward_dir))
    assert (
        angular_distances(sources, 128.25, -45.25).min() < 0.05
        and angular_distances(sources, 200.0, 89.7).min() < 0.05
    )
