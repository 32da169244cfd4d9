"""DuckDB reference SQL for the queries in ``markers``."""

from skytally.queries.shared_sql import (
    GOOD_INTERVALS,
    GOOD_TIME_FILTER,
    VALID_MARKERS,
    POINTING_INTERVALS,
    PHOTONS_WITH_DAY,
    VALID_PHOTONS,
    count_where,
    angular_distance,
    near,
)

_X = "cos(radians(p.dec_deg)) * cos(radians(p.ra_deg))"
_Y = "cos(radians(p.dec_deg)) * sin(radians(p.ra_deg))"
_Z = "sin(radians(p.dec_deg))"
_INTERVAL_EXPOSURE = (
    f"livetime_s * greatest(0, cos(radians({angular_distance('good', 'm')})))"
)


def _mean_shift_step_sql(step: int) -> str:
    return f"""centres_{step + 1} AS MATERIALIZED (
        SELECT marker_id, radius_deg, coalesce(degrees(atan2(y, x)) + 360, ra_deg) % 360 AS ra_deg,
            coalesce(degrees(atan2(z, sqrt(x * x + y * y))), dec_deg) AS dec_deg, coalesce(n, 0) AS n_photons
        FROM centres_{step} LEFT JOIN (
            SELECT marker_id, sum({_X}) AS x, sum({_Y}) AS y, sum({_Z}) AS z, count(*) AS n
            FROM {near(VALID_PHOTONS, f"centres_{step}")} p GROUP BY ALL
        ) USING (marker_id)
    )"""


def _em_step_sql(step: int) -> str:
    return f"""fit_{step + 1} AS MATERIALIZED (
        SELECT marker_id, n, avg(w) AS f, greatest(0.01, sqrt(sum(w * d * d) / (2 * sum(w)))) AS s
        FROM (
            SELECT marker_id, n, d, exp(-d * d / (2 * s * s)) / (2 * s * s) AS g,
                f * g / (f * g + (1 - f) / (radius_deg * radius_deg)) AS w
            FROM inside JOIN fit_{step} USING (marker_id)
        )
        GROUP BY ALL
    )"""


MARKER_LIGHT_CURVES = f"""
    SELECT marker_id, day_no, count(energy_mev) AS n_photons, {count_where("energy_mev >= 10000")} AS n_hard,
        avg(energy_mev) AS average_energy
    FROM (SELECT marker_id, unnest((SELECT list(DISTINCT day_no) FROM {PHOTONS_WITH_DAY})) AS day_no FROM {VALID_MARKERS})
    LEFT JOIN {near(PHOTONS_WITH_DAY)} USING (marker_id, day_no) GROUP BY ALL
"""

MARKER_WEEKLY_RATES = f"""
    WITH good AS {POINTING_INTERVALS}, detected AS (
        SELECT marker_id, floor((time_met - 233712000) / 604800)::INT AS week_no, count(*) AS n
        FROM {near(PHOTONS_WITH_DAY)} WHERE {GOOD_TIME_FILTER} GROUP BY 1, 2
    ), exposed AS (
        SELECT marker_id, floor((start_met - 233712000) / 604800)::INT AS week_no, sum({_INTERVAL_EXPOSURE}) AS seconds
        FROM {VALID_MARKERS} m, good GROUP BY 1, 2
    )
    SELECT marker_id, week_no, coalesce(n, 0) AS n_good, coalesce(seconds, 0) AS exposure_s,
        CASE WHEN exposure_s >= 1 THEN n_good / exposure_s END AS rate_hz
    FROM detected FULL JOIN exposed USING (marker_id, week_no)
"""

MARKER_PHOTON_EXTRACTS = f"""
    WITH good AS {GOOD_INTERVALS}
    SELECT marker_id,
        row_number() OVER (PARTITION BY marker_id ORDER BY time_met, ra_deg, dec_deg, energy_mev) AS event_no,
        time_met, ra_deg, dec_deg, energy_mev
    FROM {near(PHOTONS_WITH_DAY)} WHERE {GOOD_TIME_FILTER}
"""

MARKER_SPECTRA = f"""
    SELECT marker_id, bin_no, {count_where("d <= radius_deg + 1e-9")} AS n_inside, count(d) - n_inside AS n_ring,
        n_ring * (1 - cos(r)) / (cos(r) - cos(2 * r)) AS background
    FROM (SELECT marker_id, radians(radius_deg) AS r, unnest(range(40))::INT AS bin_no FROM {VALID_MARKERS})
    LEFT JOIN {near(VALID_PHOTONS, n_radii=2)} USING (marker_id, bin_no) GROUP BY marker_id, bin_no, r
"""

REFINE_MARKER_CENTROIDS = f"""
    WITH centres_0 AS {VALID_MARKERS}, {", ".join(map(_mean_shift_step_sql, range(5)))}
    SELECT marker_id, ra_deg, dec_deg, n_photons FROM centres_5
"""

MARKER_MIXTURE_FIT = f"""
    WITH inside AS MATERIALIZED {near(VALID_PHOTONS)}, fit_0 AS (
        SELECT marker_id, count(*) AS n, 0.5::DOUBLE AS f, radius_deg / 4 AS s FROM inside GROUP BY ALL HAVING n >= 10
    ), {", ".join(map(_em_step_sql, range(10)))}
    SELECT marker_id, n AS n_photons, f AS source_share, s AS width_deg FROM fit_10
"""
