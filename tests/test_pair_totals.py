import numpy as np
from pyspark.sql import functions as F

from skytally.functions.sphere import Vector, degrees_to_squared_chord
from skytally.operators import pairs
from tests.helpers import make_df


def test_prefix_sum_pair_counts_match_brute_force(spark, with_settings, capsys):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    rng = np.random.default_rng(0)
    near_ra_wrap = zip(rng.uniform(-6, 6, 900) % 360, rng.uniform(-6, 6, 900))
    near_poles = zip(
        rng.uniform(0, 360, 900),
        np.minimum(rng.uniform(84, 90.2, 900), 90) * rng.choice([-1, 1], 900),
    )
    photons = make_df(
        spark, [(840, 0.0, ra, dec, 500.0) for ra, dec in (*near_ra_wrap, *near_poles)]
    )
    correlation = pairs.compute_pair_correlation(photons, (30, 77, 300))
    correlation.explain()
    assert "Join" not in capsys.readouterr().out
    for row in correlation.filter("band = 'soft'").collect():
        cells = pairs._cells(
            photons.withColumns(
                {"band": F.lit("soft"), "angle_arcmin": F.lit(row.angle_arcmin)}
            )
        )
        cell_vectors = cells.select(
            "n", degrees_to_squared_chord(F.col("angle_arcmin") / 60), *Vector.toward()
        )
        counts, max_squared_chord, *axes = map(
            np.asarray, cell_vectors.toArrow().columns
        )
        in_radius = (
            sum((axis[:, None] - axis) ** 2 for axis in axes) <= max_squared_chord
        )
        assert row.n_pairs == (counts @ in_radius @ counts - counts.sum()) // 2
