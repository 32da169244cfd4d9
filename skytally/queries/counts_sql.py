"""DuckDB reference SQL for the queries in ``counts``."""

from skytally.queries.shared_sql import (
    BIN_LABEL,
    BIN_NO,
    PHOTONS_WITH_GALACTIC_COORDS,
    VALID_POSITION_FILTER,
    PHOTONS_WITH_CELL,
    TRUNCATED_CELL_COLUMNS,
    VALID_PHOTONS,
    count_where,
    per_bin_columns,
    round_half_even,
)

_BIN_COUNTS = per_bin_columns(count_where("bin_no = {k}"))

_AT_THREE_PRECISIONS = f"""(
    SELECT *, {round_half_even("ra_deg", "grid_precision")} AS cell_ra,
        {round_half_even("dec_deg", "grid_precision")} AS cell_dec
    FROM (SELECT *, unnest([0, 1, 2]) AS grid_precision FROM {VALID_PHOTONS})
)"""

COUNTS_BY_BIN = f"SELECT cell_ra, cell_dec, bin_no, count(*) AS n_photons FROM {PHOTONS_WITH_CELL} WHERE bin_no >= 0 GROUP BY ALL"

PHOTON_CELLS_AND_BINS = f"""
    SELECT week_no, time_met, ra_deg, dec_deg, energy_mev,
        trunc(ra)::INT AS trunc_ra, trunc(de)::INT AS trunc_dec,
        round_even(ra, 0)::INT AS round_ra, round_even(de, 0)::INT AS round_dec,
        {round_half_even("ra", 1)} AS fine_ra, {round_half_even("de", 1)} AS fine_dec,
        {BIN_NO} AS bin_no, 10000 * bin_no AS bin_start_mev, 10000 * bin_no + 10000 AS bin_end_mev
    FROM (SELECT *, CASE WHEN {VALID_POSITION_FILTER} THEN ra_deg END AS ra, CASE WHEN {VALID_POSITION_FILTER} THEN dec_deg END AS de FROM photons)
"""

WEEKLY_AVERAGE_ENERGY = f"""
    SELECT week_no, {TRUNCATED_CELL_COLUMNS}, count(*) AS n_photons, avg(energy_mev) AS average_energy FROM {VALID_PHOTONS} GROUP BY ALL
"""

AVERAGE_ENERGY_FINE_GRID = f"""
    SELECT {round_half_even("ra_deg", 1)} AS cell_ra, {round_half_even("dec_deg", 1)} AS cell_dec,
        count(*) AS n_photons, avg(energy_mev) AS average_energy
    FROM {VALID_PHOTONS} GROUP BY ALL
"""

ENERGY_SPECTRUM = f"""
    SELECT week_no, bin_no, 10000 * bin_no AS bin_start_mev, 10000 * bin_no + 10000 AS bin_end_mev,
        {BIN_LABEL} AS bin_label, coalesce(n, 0) AS n_photons,
        sum(n_photons) OVER (PARTITION BY week_no ORDER BY bin_no DESC)::BIGINT AS n_at_or_above
    FROM (SELECT week_no, unnest(range(40))::INT AS bin_no FROM (SELECT DISTINCT week_no FROM {VALID_PHOTONS}))
    LEFT JOIN (SELECT week_no, bin_no, count(*) AS n FROM {VALID_PHOTONS} GROUP BY ALL) USING (week_no, bin_no)
"""

GALACTIC_COUNTS_MAP = f"""
    SELECT (floor(longitude)::INT + 360) % 360 AS cell_lon, least(89, floor(latitude))::INT AS cell_lat, bin_no,
        count(*) AS n_photons
    FROM {PHOTONS_WITH_GALACTIC_COORDS} WHERE bin_no >= 0 GROUP BY ALL
"""

SKY_COVERAGE = f"""
    SELECT grid_precision, week_no, count(*) AS n_cells, {count_where("week_no = first_week")} AS n_new,
        sum(n_new) OVER (PARTITION BY grid_precision ORDER BY week_no)::BIGINT AS n_so_far,
        (64800 * pow(100, grid_precision))::BIGINT AS n_nominal, n_so_far / n_nominal AS coverage
    FROM (
        SELECT DISTINCT grid_precision, cell_ra, cell_dec, week_no,
            min(week_no) OVER (PARTITION BY grid_precision, cell_ra, cell_dec) AS first_week
        FROM {_AT_THREE_PRECISIONS}
    )
    GROUP BY grid_precision, week_no
"""

MULTI_RESOLUTION_COUNTS = f"""
    SELECT grid_precision, cell_ra, cell_dec, bin_no, count(*) AS n_photons
    FROM {_AT_THREE_PRECISIONS} WHERE bin_no >= 0 GROUP BY ALL
"""

WEEKLY_COUNTS_EXPORT = f"SELECT week_no, cell_ra, cell_dec, {_BIN_COUNTS} FROM {PHOTONS_WITH_CELL} GROUP BY ALL"

WEEKLY_COUNTS_BY_POSITION = f"""
    SELECT week_no, cell_ra, cell_dec, {_BIN_COUNTS} FROM {PHOTONS_WITH_CELL} GROUP BY week_no, cell_ra, cell_dec, ra_deg, dec_deg
"""

UNEVEN_BIN_COUNTS = f"""
    SELECT cell_ra, cell_dec, {per_bin_columns(count_where("energy_mev >= 30000 * {k} AND energy_mev < 30000 * ({k} + 1)"), 14)}
    FROM {PHOTONS_WITH_CELL} GROUP BY ALL
"""

SKY_ORDERED_CELLS = f"""
    SELECT row_number() OVER (ORDER BY cell_dec, cell_ra) - 1 AS row_no, *
    FROM (
        SELECT {round_half_even("ra_deg", 2)} AS cell_ra, {round_half_even("dec_deg", 2)} AS cell_dec,
            count(bin_no) AS n_photons
        FROM {VALID_PHOTONS} GROUP BY ALL
    )
"""
