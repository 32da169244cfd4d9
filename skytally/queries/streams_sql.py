"""DuckDB reference SQL for the results of the queries in ``streams`` once all input has arrived."""

from skytally.queries.shared_sql import (
    EQUAL_BANDS,
    PHOTONS_WITH_CELL,
    ROUNDED_CELL_COLUMNS,
    SOFT_AND_HARD_BANDS,
    TILE_COLUMNS,
    PHOTONS_WITH_DAY,
    count_where,
    long_counts,
    near,
    render_pixels,
)

STREAM_RUNNING_TOTALS = f"""
    SELECT cell_ra, cell_dec, bin_no, sum(n)::BIGINT AS n_photons
    FROM (FROM {long_counts("stored_totals")} UNION ALL BY NAME SELECT cell_ra, cell_dec, bin_no, 1 AS n FROM {PHOTONS_WITH_CELL})
    WHERE bin_no >= 0 AND n > 0 GROUP BY ALL
"""

STREAM_DAILY_BAND_COUNTS = f"SELECT day_no, {TILE_COLUMNS}, count(*) AS n_photons, {EQUAL_BANDS} FROM {PHOTONS_WITH_DAY} GROUP BY ALL"

STREAM_DISTINCT_PHOTONS = f"""
    SELECT DISTINCT time_met + 0.0 AS time_met, ra_deg + 0.0 AS ra_deg, dec_deg + 0.0 AS dec_deg,
        energy_mev + 0.0 AS energy_mev
    FROM {PHOTONS_WITH_DAY}
"""

STREAM_MARKER_ALERTS = f"""
    WITH daily AS MATERIALIZED (SELECT marker_id, day_no, count(*) AS n FROM {near(PHOTONS_WITH_DAY)} GROUP BY ALL)
    SELECT d.marker_id, d.day_no, d.n AS n_photons, coalesce(sum(b.n), 0)::BIGINT AS n_before
    FROM daily d LEFT JOIN daily b ON b.marker_id = d.marker_id AND b.day_no BETWEEN d.day_no - 7 AND d.day_no - 1
    WHERE d.n >= 5 AND d.day_no >= (SELECT min(day_no) + 7 FROM {PHOTONS_WITH_DAY})
    GROUP BY ALL HAVING 7 * d.n >= 3 * n_before
"""

STREAM_CELL_BURSTS = f"""
    WITH gaps AS (
        SELECT {ROUNDED_CELL_COLUMNS}, energy_mev, floor(time_met)::BIGINT AS sec,
            sec - lag(sec) OVER (PARTITION BY cell_ra, cell_dec ORDER BY sec) AS gap
        FROM {PHOTONS_WITH_DAY}
    )
    SELECT cell_ra, cell_dec, min(sec) AS first_second, max(sec) AS last_second, count(*) AS n_photons,
        max(energy_mev) AS top_energy_mev
    FROM (SELECT *, {count_where("gap > 600")} OVER (PARTITION BY cell_ra, cell_dec ORDER BY sec) AS run_no FROM gaps)
    GROUP BY cell_ra, cell_dec, run_no HAVING n_photons >= 3
"""

STREAM_SKY_IMAGE = render_pixels(
    f"SELECT cell_ra, cell_dec, {SOFT_AND_HARD_BANDS} FROM {PHOTONS_WITH_CELL} GROUP BY ALL"
)
