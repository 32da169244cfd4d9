"""DuckDB reference SQL for the queries in ``maps``."""

from skytally.queries.shared_sql import (
    ALL_TILES,
    GOOD_INTERVALS,
    GOOD_TIME_FILTER,
    PHOTONS_WITH_CELL,
    POINTING_INTERVALS,
    TENTH_DEGREE_CELL_COLUMNS,
    TILE_COLUMNS,
    PHOTONS_WITH_DAY,
    VALID_PHOTONS,
    count_where,
    angular_distance,
)

_WEEKLY = f"(SELECT week_no, cell_ra, cell_dec, count(*) AS n FROM {PHOTONS_WITH_CELL} GROUP BY ALL)"

_FULL_MAP = f"""(
    SELECT cell_ra, cell_dec, coalesce(n, 0) AS n
    FROM (SELECT (range % 360)::INT AS cell_ra, (range // 360 - 90)::INT AS cell_dec FROM range(360 * 181))
    LEFT JOIN (SELECT cell_ra % 360 AS cell_ra, cell_dec, count(*) AS n FROM {PHOTONS_WITH_CELL} GROUP BY ALL)
    USING (cell_ra, cell_dec)
)"""

_FINE_MAP = f"""(
    SELECT ra10 % 3600 AS cell_ra, dec10 AS cell_dec, count(*) AS n FROM (SELECT {TENTH_DEGREE_CELL_COLUMNS} FROM {VALID_PHOTONS}) GROUP BY ALL
)"""

_BLUR_WEIGHT = "[1, 4, 6, 4, 1][i + 3] * [1, 4, 6, 4, 1][j + 3] / 256"


def _neighbour_join_sql(cells: str, radius: int, n_ra_cells: int) -> str:
    """Build a self-join of each cell ``c`` to the cells ``o`` at offsets ``i``, ``j`` within ``radius``, wrapping RA."""
    offsets = f"unnest(range({-radius}, {radius + 1}))"
    return f"""
        (SELECT *, {offsets} AS j FROM (SELECT *, {offsets} AS i FROM {cells})) c
        JOIN {cells} o ON o.cell_ra = (c.cell_ra + i + {n_ra_cells}) % {n_ra_cells} AND o.cell_dec = c.cell_dec + j
    """


def _deconvolution_step_sql(step: int) -> str:
    return f"""
        ratio_{step} AS MATERIALIZED (
            SELECT c.cell_ra, c.cell_dec, c.n, c.u, c.n / sum({_BLUR_WEIGHT} * o.u) AS ratio
            FROM {_neighbour_join_sql(f"estimate_{step}", 2, 3600)} GROUP BY c.cell_ra, c.cell_dec, c.n, c.u
        ), estimate_{step + 1} AS MATERIALIZED (
            SELECT c.cell_ra, c.cell_dec, c.n, c.u * sum({_BLUR_WEIGHT} * o.ratio) AS u
            FROM {_neighbour_join_sql(f"ratio_{step}", 2, 3600)} GROUP BY c.cell_ra, c.cell_dec, c.n, c.u
        )
    """


ROLLING_FOUR_WEEK_COUNTS = f"""
    SELECT w.week_no, cell_ra, cell_dec, sum(if(c.week_no = w.week_no, n, 0))::BIGINT AS n_week,
        sum(n)::BIGINT AS n_window, n_week - sum(if(c.week_no = w.week_no - 1, n, 0))::BIGINT AS n_change
    FROM (SELECT DISTINCT week_no FROM {VALID_PHOTONS}) w JOIN {_WEEKLY} c ON c.week_no BETWEEN w.week_no - 3 AND w.week_no
    GROUP BY w.week_no, cell_ra, cell_dec
"""

BRIGHTEST_CELLS = f"""
    SELECT week_no, band,
        row_number() OVER (PARTITION BY week_no, band ORDER BY n_photons DESC, cell_dec, cell_ra)::INT AS place,
        cell_ra, cell_dec, n_photons, n_photons / sum(n_photons) OVER (PARTITION BY week_no, band) AS band_share
    FROM (
        SELECT week_no, ['red', 'green', 'blue'][bin_no // 6 + 1] AS band, cell_ra, cell_dec, count(*) AS n_photons
        FROM {PHOTONS_WITH_CELL} WHERE bin_no < 18 GROUP BY ALL
    )
    QUALIFY place <= 20
"""

FLARING_CELLS = f"""
    SELECT week_no, cell_ra, cell_dec, n AS n_photons,
        (sum(n) OVER (PARTITION BY cell_ra, cell_dec) - n + 1)
            / nullif(count(DISTINCT week_no) OVER () - 1, 0) AS expected,
        (n - expected) / sqrt(expected) AS score
    FROM {_WEEKLY} QUALIFY n >= 5 AND score >= 5
"""

SMOOTHED_SKY_MAP = f"""
    WITH cells AS {_FULL_MAP}
    SELECT c.cell_ra, c.cell_dec, c.n AS n_photons, sum({_BLUR_WEIGHT} * o.n) AS smoothed,
        smoothed / degrees(sin(radians(least(90, c.cell_dec + 0.5))) - sin(radians(greatest(-90, c.cell_dec - 0.5))))
            AS per_sq_deg
    FROM {_neighbour_join_sql("cells", 2, 360)} GROUP BY c.cell_ra, c.cell_dec, c.n
"""

SOURCE_CANDIDATES = f"""
    WITH cells AS {_FULL_MAP}
    SELECT c.cell_ra, c.cell_dec, c.n AS n_photons,
        (sum(o.n) FILTER (greatest(abs(i), abs(j)) > 1) + 1)
            / {count_where("greatest(abs(i), abs(j)) > 1")} AS background,
        (c.n - background) / sqrt(background) AS score
    FROM {_neighbour_join_sql("cells", 3, 360)} WHERE c.n >= 5 GROUP BY c.cell_ra, c.cell_dec, c.n
    HAVING score >= 5
        AND bool_and((-o.n, o.cell_dec, o.cell_ra) > (-c.n, c.cell_dec, c.cell_ra))
            FILTER (greatest(abs(i), abs(j)) = 1)
"""

CLIPPED_BACKGROUND = f"""
    WITH RECURSIVE counts AS (
        SELECT {TILE_COLUMNS}, floor(ra_deg)::INT % 360 AS ra, least(89, floor(dec_deg)) AS de, count(*) AS n
        FROM {VALID_PHOTONS} GROUP BY ALL
    ), passes AS (
        SELECT tile_ra, tile_dec, 0 AS n_rounds, list_resize(list(coalesce(n, 0)), 100, 0) AS kept
        FROM {ALL_TILES} LEFT JOIN counts USING (tile_ra, tile_dec) GROUP BY ALL
        UNION ALL
        SELECT tile_ra, tile_dec, n_rounds + 1, [c FOR c IN kept IF k * c - s <= 3 * greatest(k, sqrt(k * q - s * s))]
        FROM (SELECT *, len(kept) AS k, list_sum(kept) AS s, list_sum([c * c FOR c IN kept]) AS q FROM passes)
        WHERE k * list_max(kept) - s > 3 * greatest(k, sqrt(k * q - s * s))
    )
    SELECT tile_ra, tile_dec, min(len(kept))::INT AS n_kept, arg_max(list_avg(kept), n_rounds) AS background,
        (max(list_sum(kept)) - min(list_sum(kept)))::BIGINT AS n_clipped_photons, max(n_rounds) AS n_rounds
    FROM passes GROUP BY tile_ra, tile_dec
"""

PEAK_BASINS = f"""
    WITH RECURSIVE cells AS {_FINE_MAP}, pointers AS MATERIALIZED (
        SELECT c.cell_ra, c.cell_dec, o.cell_ra AS next_ra, o.cell_dec AS next_dec FROM {_neighbour_join_sql("cells", 1, 3600)}
        QUALIFY row_number() OVER (PARTITION BY c.cell_ra, c.cell_dec ORDER BY o.n DESC, o.cell_dec, o.cell_ra) = 1
            AND (i != 0 OR j != 0)
    ), walks AS (
        SELECT cell_ra AS ra10, cell_dec AS dec10, n AS n_photons,
            cell_ra AS peak_ra10, cell_dec AS peak_dec10, 0 AS n_steps
        FROM cells
        UNION ALL
        SELECT ra10, dec10, n_photons, next_ra, next_dec, n_steps + 1
        FROM walks JOIN pointers ON peak_ra10 = cell_ra AND peak_dec10 = cell_dec
    )
    FROM walks QUALIFY n_steps = max(n_steps) OVER (PARTITION BY ra10, dec10)
"""

DECONVOLVED_SKY_MAP = f"""
    WITH estimate_0 AS MATERIALIZED (SELECT *, n::DOUBLE AS u FROM {_FINE_MAP}), {", ".join(map(_deconvolution_step_sql, range(5)))}
    SELECT cell_ra AS ra10, cell_dec AS dec10, n AS n_photons, u AS sharpened FROM estimate_5
"""

ADAPTIVE_SKY_GRID = f"""
    WITH levels AS (
        SELECT depth::INT AS depth, least(pow(2, depth) - 1, floor(pow(2, depth) * ra_deg / 360))::INT AS ix,
            least(pow(2, depth) - 1, floor(pow(2, depth) * (dec_deg + 90) / 180))::INT AS iy,
            count(*) AS n_photons, avg(energy_mev) AS average_energy
        FROM (SELECT *, unnest(range(17)) AS depth FROM {VALID_PHOTONS}) GROUP BY ALL
    ), split AS (
        FROM levels WHERE depth < 16 AND n_photons > (SELECT greatest(20, count(*) / 10000) FROM {VALID_PHOTONS})
    )
    FROM levels c ANTI JOIN split USING (depth, ix, iy)
    WHERE depth = 0 OR EXISTS (FROM split p WHERE p.depth = c.depth - 1 AND p.ix = c.ix // 2 AND p.iy = c.iy // 2)
"""

GOOD_TIME_RATES = f"""
    WITH good AS {GOOD_INTERVALS}
    SELECT day_no, coalesce(n, 0) AS n_photons, coalesce(n_in, 0) AS n_good, coalesce(live, 0) AS livetime_s,
        n_good / live AS rate_hz
    FROM (SELECT day_no, count(*) AS n, {count_where(GOOD_TIME_FILTER)} AS n_in FROM {PHOTONS_WITH_DAY} GROUP BY day_no)
    FULL JOIN (SELECT floor(start_met / 86400)::INT AS day_no, sum(livetime_s) AS live FROM good GROUP BY ALL)
    USING (day_no)
"""

EXPOSURE_CORRECTED_MAP = f"""
    WITH good AS {POINTING_INTERVALS}, exposed AS (
        SELECT tile_ra, tile_dec, (
            SELECT coalesce(sum(livetime_s * greatest(0, cos(radians({angular_distance("good", "t")})))), 0) FROM good
        ) AS exposure_s
        FROM (SELECT *, 10 * tile_ra + 5 AS ra_deg, 10 * tile_dec + 5 AS dec_deg FROM {ALL_TILES}) t
    )
    SELECT tile_ra, tile_dec, coalesce(n, 0) AS n_good, exposure_s,
        CASE WHEN exposure_s >= 1 THEN n_good / exposure_s END AS rate_hz
    FROM exposed
    LEFT JOIN (SELECT {TILE_COLUMNS}, count(*) AS n FROM {PHOTONS_WITH_DAY} WHERE {GOOD_TIME_FILTER} GROUP BY ALL) USING (tile_ra, tile_dec)
"""
