"""DuckDB SQL fragments shared by the ``<topic>_sql`` modules, written for clarity rather than performance."""

from __future__ import annotations

# Check for NaN explicitly: Parquet statistics exclude it, and DuckDB skips range filters that the statistics satisfy.
VALID_POSITION_FILTER = "ra_deg BETWEEN 0 AND 360 AND dec_deg BETWEEN -90 AND 90 AND NOT isnan(ra_deg + dec_deg)"
VALID_TIME_FILTER = "time_met BETWEEN 0 AND 1e10 AND NOT isnan(time_met)"
ENERGY_RANGE_FILTER = (
    "energy_mev >= 0 AND energy_mev < 400000 AND NOT isnan(energy_mev)"
)
BIN_NO = f"CASE WHEN {ENERGY_RANGE_FILTER} THEN floor(energy_mev / 10000)::INT END"

ROUNDED_CELL_COLUMNS = "round_even(ra_deg::DOUBLE, 0)::INT AS cell_ra, round_even(dec_deg::DOUBLE, 0)::INT AS cell_dec"
TRUNCATED_CELL_COLUMNS = (
    "trunc(ra_deg)::INT AS cell_ra, trunc(dec_deg)::INT AS cell_dec"
)
TENTH_DEGREE_CELL_COLUMNS = (
    "round_even(ra_deg * 10, 0)::INT AS ra10, round_even(dec_deg * 10, 0)::INT AS dec10"
)
TILE_COLUMNS = "floor(ra_deg / 10)::INT % 36 AS tile_ra, least(8, floor(dec_deg / 10))::INT AS tile_dec"

VALID_PHOTONS = f"(SELECT *, {BIN_NO} AS bin_no FROM photons WHERE {VALID_POSITION_FILTER} AND isfinite(energy_mev))"
PHOTONS_WITH_DAY = f"(SELECT *, floor(time_met / 86400)::INT AS day_no FROM {VALID_PHOTONS} WHERE {VALID_TIME_FILTER})"
PHOTONS_WITH_CELL = f"(SELECT *, {ROUNDED_CELL_COLUMNS} FROM {VALID_PHOTONS})"
VALID_MARKERS = f"(SELECT * FROM sky_markers WHERE {VALID_POSITION_FILTER} AND radius_deg > 0 AND radius_deg <= 90)"
PHOTONS_WITH_GALACTIC_COORDS = f"""(
    SELECT *, 122.93192 - degrees(atan2(cos(d) * sin(a), sin(d) * cos(p) - cos(d) * sin(p) * cos(a))) AS longitude,
        degrees(asin(greatest(-1, least(1, sin(d) * sin(p) + cos(d) * cos(p) * cos(a))))) AS latitude
    FROM (SELECT *, radians(ra_deg - 192.85948) AS a, radians(dec_deg) AS d, radians(27.12825) AS p FROM {VALID_PHOTONS})
)"""
ALL_TILES = "(SELECT (range % 36)::INT AS tile_ra, (range // 36 - 9)::INT AS tile_dec FROM range(648))"

GOOD_INTERVALS = """(
    SELECT DISTINCT * FROM pointing_history
    WHERE data_quality = 1 AND isfinite(livetime_s) AND livetime_s > 0
        AND 0 <= start_met AND start_met < stop_met AND stop_met <= 1e10
)"""
POINTING_INTERVALS = f"""(
    SELECT *, axis_ra_deg AS ra_deg, axis_dec_deg AS dec_deg FROM {GOOD_INTERVALS}
    WHERE axis_ra_deg BETWEEN 0 AND 360 AND axis_dec_deg BETWEEN -90 AND 90
)"""
GOOD_TIME_FILTER = (
    "EXISTS (FROM good WHERE start_met <= time_met AND time_met < stop_met)"
)

BIN_LABEL = "printf('%d.0-%d.0 GeV', 10 * bin_no, 10 * bin_no + 10)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def band(start_mev: int, end_mev: int) -> str:
    return count_where(f"energy_mev >= {start_mev} AND energy_mev < {end_mev}")


EQUAL_BANDS = f"{band(0, 60000)} AS red, {band(60000, 120000)} AS green, {band(120000, 180000)} AS blue"
SOFT_AND_HARD_BANDS = (
    f"{band(0, 10000)} AS red, {band(10000, 70000)} AS green, 0 AS blue"
)


def per_bin_columns(template: str, n_bins: int = 40) -> str:
    """Build one column expression per bin, replacing ``{k}`` in the template with the bin number."""
    return ", ".join(
        f"{template.replace('{k}', str(k))} AS bin_{k}" for k in range(n_bins)
    )


def sum_bins(first_bin: int, last_bin: int) -> str:
    return (
        f"sum({' + '.join(f'bin_{k}' for k in range(first_bin, last_bin + 1))})::BIGINT"
    )


def round_half_even(value: str, decimal_places: str | int) -> str:
    """Build SQL that applies half-even rounding to a double's exact binary value using ``printf``."""
    return f"printf('%.' || {decimal_places} || 'f', {value})::DOUBLE + 0.0"


def parse_decimal(text: str) -> str:
    is_well_formed = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_well_formed} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def select_integer_counts(table: str) -> str:
    """Build SQL that selects a wide float table's rows with valid positions, with cell columns and integer counts."""
    count_template = "CASE WHEN bin_{k}::DOUBLE BETWEEN 0 AND 1e12 AND bin_{k} = floor(bin_{k}) THEN bin_{k}::BIGINT ELSE 0 END"
    return f"(SELECT * REPLACE ({per_bin_columns(count_template)}), {ROUNDED_CELL_COLUMNS} FROM {table} WHERE {VALID_POSITION_FILTER})"


def long_counts(table: str) -> str:
    unpivoted = f"UNPIVOT {select_integer_counts(table)} ON COLUMNS('^bin_') INTO NAME name VALUE n"
    return f"(SELECT *, name[5:]::INT AS bin_no FROM ({unpivoted}))"


def angular_distance(left: str, right: str) -> str:
    """Build SQL for the haversine distance, in degrees, between the positions in two tables."""
    haversine = (
        f"pow(sin(radians({left}.dec_deg - {right}.dec_deg) / 2), 2) "
        f"+ cos(radians({left}.dec_deg)) * cos(radians({right}.dec_deg)) * pow(sin(radians({left}.ra_deg - {right}.ra_deg) / 2), 2)"
    )
    return f"degrees(2 * asin(least(1, sqrt({haversine}))))"


def near(photons: str, markers: str = VALID_MARKERS, n_radii: int = 1) -> str:
    """Build a spatial join of each photon to all markers within ``n_radii`` marker radii, with distance ``d``."""
    return f"""(
        SELECT p.*, m.marker_id, m.radius_deg, {angular_distance("p", "m")} AS d
        FROM {photons} p JOIN {markers} m
        ON p.dec_deg BETWEEN m.dec_deg - {n_radii} * m.radius_deg - 0.1 AND m.dec_deg + {n_radii} * m.radius_deg + 0.1
        WHERE d <= {n_radii} * m.radius_deg + 1e-9
    )"""


def render_pixels(
    cells: str, px: str = "cell_ra + 3", scale: int = 1, frame: str = ""
) -> str:
    """Build SQL that rasterises cells with ``red``, ``green`` and ``blue`` columns.

    ``frame`` lists any additional partition keys, with a trailing comma.
    """
    return f"""
        WITH coloured AS MATERIALIZED ({cells})
        SELECT {frame} ({px} + dx)::INT AS x, (cell_dec + {90 * scale + 3} + dy)::INT AS y,
            least(red, 255)::INT AS red, least(green, 255)::INT AS green, least(blue, 255)::INT AS blue
        FROM (SELECT *, unnest([-1, -1, 0, 0]) AS dx, unnest([-1, 0, -1, 0]) AS dy FROM coloured)
        WHERE x BETWEEN 0 AND {360 * scale - 1} AND y BETWEEN 0 AND {180 * scale - 1}
        QUALIFY row_number() OVER (PARTITION BY {frame} x, y ORDER BY cell_dec DESC, cell_ra DESC) = 1
    """
