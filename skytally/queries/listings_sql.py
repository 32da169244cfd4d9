"""DuckDB reference SQL for the queries in ``listings``."""

from skytally.queries.shared_sql import (
    ENERGY_RANGE_FILTER,
    VALID_POSITION_FILTER,
    TRUNCATED_CELL_COLUMNS,
    VALID_PHOTONS,
    parse_decimal,
    per_bin_columns,
)

_PLAIN_ENERGY = """
    CASE WHEN contains(energy_mev::VARCHAR, 'e-')
        THEN '0.' || repeat('0', split_part(energy_mev::VARCHAR, 'e-', 2)::INT - 1)
            || replace(split_part(energy_mev::VARCHAR, 'e-', 1), '.', '')
        ELSE energy_mev::VARCHAR
    END
"""
_AS_TEXT = f"(SELECT *, {_PLAIN_ENERGY} AS entry FROM {VALID_PHOTONS})"
_BIN_LISTS = per_bin_columns(
    "coalesce(string_agg(entry, ';' ORDER BY energy_mev) FILTER (bin_no = {k}), '')"
)
_BINNED = f"(SELECT {TRUNCATED_CELL_COLUMNS}, bin_no, energy_mev FROM {VALID_PHOTONS} WHERE bin_no >= 0)"

_PARSED_LISTINGS = f"""(
    SELECT week_no, {TRUNCATED_CELL_COLUMNS}, name[5:]::INT AS bin_no, {parse_decimal("trim(entry, ' ')")} AS energy_mev
    FROM (
        SELECT * EXCLUDE (entries), unnest(string_split(entries, ';')) AS entry
        FROM (UNPIVOT archived_listings ON COLUMNS('^bin_') INTO NAME name VALUE entries)
    )
    WHERE {VALID_POSITION_FILTER} AND energy_mev IS NOT NULL
)"""

WEEKLY_ENERGY_LISTING = f"SELECT week_no, {TRUNCATED_CELL_COLUMNS}, {_BIN_LISTS} FROM {_AS_TEXT} GROUP BY ALL"

PAGED_WEEKLY_LISTING = f"""
    SELECT week_no, cell_ra, cell_dec, if(bin_no IS NULL, 0, (place - 1) // 1000)::INT AS page_no, {_BIN_LISTS}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY week_no, cell_ra, cell_dec, bin_no ORDER BY energy_mev) AS place
        FROM (SELECT *, {TRUNCATED_CELL_COLUMNS} FROM {_AS_TEXT})
    )
    GROUP BY 1, 2, 3, 4
"""

WEEKLY_LISTING_BY_POSITION = f"""
    SELECT week_no, ra_deg + 0.0 AS ra_deg, dec_deg + 0.0 AS dec_deg, {_BIN_LISTS} FROM {_AS_TEXT} GROUP BY ALL
"""

ENERGIES_BY_BIN = f"""
    SELECT cell_ra, cell_dec, bin_no, count(*) AS n_photons, list_sort(list(energy_mev)) AS energies
    FROM {_BINNED} GROUP BY ALL
"""

PAGED_ENERGIES_BY_BIN = f"""
    SELECT cell_ra, cell_dec, bin_no, (place - 1) // 1000 AS page_no, list_sort(list(energy_mev)) AS energies
    FROM (
        SELECT *, row_number() OVER (PARTITION BY cell_ra, cell_dec, bin_no ORDER BY energy_mev) AS place FROM {_BINNED}
    )
    GROUP BY ALL
"""

MERGE_ENERGY_LISTINGS = f"""
    SELECT cell_ra, cell_dec, bin_no, count(DISTINCT week_no)::INT AS n_weeks, count(*) AS n_photons,
        list_sort(list(energy_mev)) AS energies
    FROM {_PARSED_LISTINGS} GROUP BY ALL
"""

REBIN_ENERGY_LISTINGS = f"""
    SELECT cell_ra, cell_dec, floor(energy_mev / 1000)::INT AS bin_no, count(*) AS n_photons
    FROM {_PARSED_LISTINGS} WHERE {ENERGY_RANGE_FILTER} GROUP BY ALL
"""

SPARSE_CELL_SPECTRA = f"""
    SELECT cell_ra, cell_dec, list(bin_no ORDER BY bin_no) AS bin_nos, list(n ORDER BY bin_no) AS counts
    FROM (
        SELECT cell_ra, cell_dec, bin_no, count(*) AS n
        FROM (FROM {_PARSED_LISTINGS} UNION ALL BY NAME FROM {_BINNED}) GROUP BY ALL
    )
    GROUP BY ALL
"""
