import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.models import sky_model
from skytally.models.patch_index import PatchIndex
from tests.helpers import make_df


def test_e_step_on_zone_matrices_matches_per_pixel_reference(spark):
    rng = np.random.default_rng(0)
    samples = zip(
        rng.uniform(-3, 3, 2000) % 360,
        rng.uniform(-3, 3, 2000),
        rng.choice([100.0, 5000.0], 2000),
    )
    photons_df = make_df(spark, [(840, 0.0, *sample) for sample in samples]).withColumn(
        "is_good", F.lit(True)
    )
    pixels_df = sky_model.aggregate_by_pixel(photons_df).select(
        "zone", *(F.col(name).cast("double") for name in sky_model.PIXEL_SUMS)
    )
    zones, *columns = map(np.asarray, pixels_df.toArrow().columns)
    sums = np.column_stack(columns)
    counts = columns[0]
    centres = sums[:5, 3:6] / np.linalg.norm(sums[:5, 3:6], axis=1, keepdims=True)
    brightness = rng.uniform(5, 50, (5, 4))
    variance = np.radians(rng.uniform(0.05, 0.5, (5, 4))) ** 2
    background = np.tile([12.0, 0.3, -0.2], (sky_model.N_ZONES, 1))

    pixel_idx, source_idx = PatchIndex(
        centres, sky_model.CUTOFF_RADIUS_WIDTHS * np.sqrt(variance.max(axis=1))
    ).near(sums[:, 3:6])
    param_idx = (source_idx, zones[pixel_idx] % 4)
    intensity = np.zeros((5, len(counts)))
    falloff = np.exp(
        (np.vecdot(sums[pixel_idx, 3:6], centres[source_idx]) / counts[pixel_idx] - 1)
        / variance[param_idx]
    )
    intensity[source_idx, pixel_idx] = (
        brightness[param_idx] / (2 * np.pi * variance[param_idx]) * falloff
    )
    diffuse = np.exp(sums[:, :3] @ background[0] / counts)
    total = intensity.sum(axis=0) + diffuse

    matrices = sky_model._build_zone_matrices(pixels_df)
    sources = sky_model.Sources(np.arange(5), centres, brightness, variance)
    assert matrices.count() == 8
    actual = list(zip(*sky_model._run_e_step(matrices, sources, background)))
    assert sorted(row[:2] for row in actual) == sorted(
        set(zip(source_idx, zones[pixel_idx]))
    )
    for source_id, zone, weighted_sums in actual:
        responsibility = intensity[source_id] / total * (zones == zone)
        assert weighted_sums == pytest.approx(
            responsibility
            @ np.column_stack(
                [
                    sums,
                    responsibility * counts,
                    diffuse / total * counts,
                    diffuse * counts,
                ]
            )
        )
