"""DuckDB reference SQL for the queries in ``pictures``."""

from skytally.queries.shared_sql import (
    EQUAL_BANDS,
    PHOTONS_WITH_GALACTIC_COORDS,
    PHOTONS_WITH_CELL,
    SOFT_AND_HARD_BANDS,
    TENTH_DEGREE_CELL_COLUMNS,
    VALID_PHOTONS,
    sum_bins,
    count_where,
    render_pixels,
    select_integer_counts,
)

_COLOURS = ("red", "green", "blue")
_BANDS = (
    f"SELECT cell_ra, cell_dec, {EQUAL_BANDS} FROM {PHOTONS_WITH_CELL} GROUP BY ALL"
)
_FINE_BANDS = f"SELECT {TENTH_DEGREE_CELL_COLUMNS}, {EQUAL_BANDS} FROM {VALID_PHOTONS} GROUP BY ALL"
_SUMMED_BANDS = f"{sum_bins(0, 0)} AS red, {sum_bins(1, 6)} AS green, 0 AS blue"


def _per_colour_sql(template: str) -> str:
    return ", ".join(
        f"{template.format(c=f'cells.{colour}')} AS {colour}" for colour in _COLOURS
    )


SKY_IMAGE_FROM_TOTALS = f"""
    WITH cells AS MATERIALIZED (
        {render_pixels(f"SELECT cell_ra, cell_dec, {_SUMMED_BANDS} FROM {select_integer_counts('stored_totals')} GROUP BY ALL")}
    )
    SELECT x, y, {_per_colour_sql("coalesce({c}, 0)")}, 255 AS alpha
    FROM (SELECT (range % 360)::INT AS x, (range // 360)::INT AS y FROM range(64800)) LEFT JOIN cells USING (x, y)
"""

SKY_IMAGE_MARKED = f"""
    SELECT x, y, {_per_colour_sql("if((x - 131) ** 2 + (y - 48) ** 2 BETWEEN 73 AND 85, 255, {c})")}, alpha
    FROM ({SKY_IMAGE_FROM_TOTALS}) cells
"""

SKY_IMAGE_BANDS_AND_RADII = f"""
    WITH pictures AS (SELECT unnest([9, 18, 40]) AS n_bins), channels AS (
        SELECT n_bins, radius, cell_ra, cell_dec,
            least({count_where("bin_no // (n_bins // 3) = radius - 1")}, 255)::INT AS level
        FROM {PHOTONS_WITH_CELL}, pictures, (SELECT unnest([1, 2, 3]) AS radius) GROUP BY 1, 2, 3, 4
    ), coats AS (
        SELECT n_bins, radius, cell_ra + 3 + dx AS x, cell_dec + 93 + dy AS y,
            arg_max(level, 1000 * cell_dec + cell_ra) AS level
        FROM channels, range(-3, 3) across(dx), range(-3, 3) up(dy)
        WHERE dx >= -radius AND dx < radius AND dy >= -radius AND dy < radius GROUP BY ALL
    )
    SELECT n_bins, x, y, coalesce(max(level) FILTER (radius = 1), 0) AS red,
        coalesce(max(level) FILTER (radius = 2), 0) AS green, coalesce(max(level) FILTER (radius = 3), 0) AS blue
    FROM (SELECT n_bins, (range % 360)::INT AS x, (range // 360)::INT AS y FROM pictures, range(64800))
    LEFT JOIN coats USING (n_bins, x, y) GROUP BY ALL
"""

SKY_IMAGE_NORMALISED = render_pixels(
    f"SELECT cell_ra, cell_dec, {_per_colour_sql('255 * {c} // greatest(1, max({c}) OVER ())')} FROM ({_BANDS}) cells"
)

SKY_IMAGE_FINE_GRID = render_pixels(
    f"SELECT ra10 AS cell_ra, dec10 AS cell_dec, {_per_colour_sql('100 * {c}')} FROM ({_FINE_BANDS}) cells",
    scale=10,
)

SKY_IMAGE_CURVED = render_pixels(
    _BANDS,
    px="floor(cell_ra * if(abs(cell_dec) = 60, 0.5, cos(radians(cell_dec)))) + 3",
)

WEEKLY_IMAGE_FRAMES = render_pixels(
    f"""
    WITH counts AS {select_integer_counts("archived_counts")}
    SELECT frames.week_no, cell_ra, cell_dec, {_SUMMED_BANDS}
    FROM (SELECT DISTINCT week_no FROM counts) frames JOIN counts ON counts.week_no <= frames.week_no GROUP BY ALL
    """,
    frame="week_no,",
)

_EQUALISED_CHANNELS = _per_colour_sql(
    "(255 * count(nullif({c}, 0)) OVER (ORDER BY {c}) // greatest(1, count(nullif({c}, 0)) OVER ()))::INT"
)

EQUALISED_CELL_COLOURS = (
    f"SELECT ra10, dec10, {_EQUALISED_CHANNELS} FROM ({_FINE_BANDS}) cells"
)

SKY_IMAGE_GALACTIC = f"""
    SELECT x, y, {_EQUALISED_CHANNELS}
    FROM (
        SELECT least(719, floor(360 - 360 * cos(b) * sin(l / 2) / sqrt(1 + cos(b) * cos(l / 2))))::INT AS x,
            least(359, floor(180 + 180 * sin(b) / sqrt(1 + cos(b) * cos(l / 2))))::INT AS y, {EQUAL_BANDS}
        FROM (SELECT *, radians(longitude - 360 * round(longitude / 360)) AS l, radians(latitude) AS b FROM {PHOTONS_WITH_GALACTIC_COORDS})
        GROUP BY ALL
    ) cells
"""

BAND_SUMS = f"""
    SELECT cell_ra, cell_dec, {sum_bins(0, 39)} AS n_all, {sum_bins(0, 17)} AS n_first18,
        {sum_bins(0, 5)} AS red, {sum_bins(6, 11)} AS green, {sum_bins(12, 17)} AS blue,
        {sum_bins(0, 0)} AS n_soft, {sum_bins(1, 6)} AS n_hard, (n_hard - n_soft) / nullif(n_hard + n_soft, 0) AS hardness
    FROM {select_integer_counts("archived_counts")} GROUP BY cell_ra, cell_dec
"""

BAND_MAXIMA = f"""
    SELECT band, n AS max_count, cell_ra, cell_dec, count(*) OVER same_band AS n_cells,
        {count_where("n > 0")} OVER same_band AS n_lit, {count_where("n > 255")} OVER same_band AS n_saturated
    FROM (UNPIVOT ({_BANDS}) ON red, green, blue INTO NAME band VALUE n)
    WINDOW same_band AS (PARTITION BY band)
    QUALIFY row_number() OVER (PARTITION BY band ORDER BY n DESC, cell_dec, cell_ra) = 1
"""

CLIPPED_IMAGE_CELLS = f"""
    SELECT cell_ra, cell_dec, cell_ra + 3 AS px, cell_dec + 93 AS py,
        ((px <= 359)::INT + (px - 1 <= 359)::INT) * ((py <= 179)::INT + (py - 1 <= 179)::INT) AS n_pixels, n_photons
    FROM (SELECT cell_ra, cell_dec, count(*) AS n_photons FROM {PHOTONS_WITH_CELL} GROUP BY ALL)
    WHERE n_pixels < 4
"""

MARKER_CIRCLE_COUNTS = f"""
    SELECT week_no, sum(inside)::BIGINT AS n_cells, sum(inside * n)::BIGINT AS n_photons,
        {_per_colour_sql("sum(inside * {c})::BIGINT")}, n_photons / sum(n) AS sky_share
    FROM (
        SELECT week_no, (pow(cell_ra - 128, 2) + pow(cell_dec + 45, 2) <= 81)::INT AS inside,
            count(*) AS n, {EQUAL_BANDS}
        FROM {PHOTONS_WITH_CELL} GROUP BY week_no, cell_ra, cell_dec
    ) cells
    GROUP BY week_no
"""

EVERY_NTH_CELL = f"""
    SELECT row_number() OVER (ORDER BY dec10, ra10) - 1 AS row_no, ra10, dec10, ra10 + 3 AS px, dec10 + 903 AS py,
        least(red, 255)::INT AS red, least(green, 255)::INT AS green
    FROM (SELECT {TENTH_DEGREE_CELL_COLUMNS}, {SOFT_AND_HARD_BANDS} FROM {VALID_PHOTONS} GROUP BY ALL)
    QUALIFY row_no % greatest(1, count(*) OVER () // 10) = 0
"""
