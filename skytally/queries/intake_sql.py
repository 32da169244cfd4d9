"""DuckDB reference SQL for the queries in ``intake``."""

from skytally.queries.shared_sql import (
    BIN_NO,
    ENERGY_RANGE_FILTER,
    VALID_POSITION_FILTER,
    ROUNDED_CELL_COLUMNS,
    count_where,
    parse_decimal,
)

_PADDING = "' ' || chr(9) || chr(13)"

PARSED_LINES = f"""(
    SELECT file_id, line_no, week_no, line_text,
        {parse_decimal("fields[1]")} AS time_met, {parse_decimal("fields[2]")} AS ra_deg,
        {parse_decimal("fields[3]")} AS dec_deg, {parse_decimal("fields[4]")} AS energy_mev,
        CASE
            WHEN len(fields) != 4 THEN 'field_count'
            WHEN ra_deg IS NULL OR dec_deg IS NULL OR energy_mev IS NULL THEN 'not_a_number'
            WHEN NOT ({VALID_POSITION_FILTER}) THEN 'off_sky'
        END AS reason
    FROM (SELECT *, [trim(field, {_PADDING}) FOR field IN string_split(line_text, ',')] AS fields FROM photon_lines)
    WHERE trim(line_text, {_PADDING}) NOT IN ('', 'TIME,RA,DEC,ENERGY', 'No EVENTS found.')
)"""

LOAD_PHOTON_CSV = f"""
    SELECT file_id, line_no, week_no, time_met, ra_deg, dec_deg, energy_mev FROM {PARSED_LINES} WHERE reason IS NULL
"""

WEEKLY_COUNTS_FROM_CSV_FOLDER = f"""
    WITH split AS (SELECT * REPLACE (unnest(string_split(line_text, chr(10))) AS line_text) FROM photon_lines)
    SELECT week_no, {ROUNDED_CELL_COLUMNS}, {BIN_NO} AS bin_no, count(*) AS n_photons
    FROM ({LOAD_PHOTON_CSV.replace("photon_lines", "split")}) WHERE bin_no >= 0 GROUP BY ALL
"""

QUARANTINE_CSV_LINES = f"""
    SELECT file_id, line_no, week_no, reason, line_text FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

VALIDATE_PHOTONS = f"""
    SELECT week_no, count(*) AS n_rows,
        {count_where("NOT measured")} AS n_missing,
        {count_where("measured AND NOT usable")} AS n_off_sky,
        {count_where("usable")} AS n_usable,
        {count_where(f"usable AND NOT ({ENERGY_RANGE_FILTER})")} AS n_out_of_range,
        {count_where("usable AND time_met >= 0 AND time_met < 233712000 + 604800 * week_no::BIGINT")} AS n_late,
        n_usable - count(DISTINCT (time_met, ra_deg, dec_deg, energy_mev)) FILTER (usable) AS n_repeated
    FROM (
        SELECT *, coalesce(isfinite(ra_deg) AND isfinite(dec_deg) AND isfinite(energy_mev), false) AS measured,
            measured AND {VALID_POSITION_FILTER} AS usable
        FROM photons
    )
    GROUP BY week_no
"""

PHOTONS_FOR_WEEK = (
    "SELECT time_met, ra_deg, dec_deg, energy_mev FROM photons WHERE week_no = 865"
)

PREVIEW_PHOTONS = """
    SELECT row_number() OVER (ORDER BY week_no, time_met, ra_deg, dec_deg, energy_mev)::INT AS row_no,
        *, count(*) OVER () AS n_rows
    FROM photons QUALIFY row_no <= 10
"""
