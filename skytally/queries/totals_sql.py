"""DuckDB reference SQL for the queries in ``totals``."""

from skytally.queries.intake_sql import LOAD_PHOTON_CSV
from skytally.queries.shared_sql import (
    BIN_LABEL,
    BIN_NO,
    PHOTONS_WITH_CELL,
    ROUNDED_CELL_COLUMNS,
    VALID_PHOTONS,
    count_where,
    long_counts,
    per_bin_columns,
    round_half_even,
    select_integer_counts,
)

_BIN_COUNTS = per_bin_columns(count_where("bin_no = {k}"))
_BIN_SUMS = per_bin_columns("sum(bin_{k})::BIGINT")

MERGE_INTO_RUNNING_TOTALS = f"""
    SELECT cell_ra, cell_dec, {_BIN_SUMS}
    FROM (
        FROM {select_integer_counts("stored_totals")}
        UNION ALL BY NAME SELECT cell_ra, cell_dec, {_BIN_COUNTS} FROM {PHOTONS_WITH_CELL} GROUP BY ALL
    )
    GROUP BY ALL
"""

OVERWRITE_RUNNING_TOTALS = f"""
    SELECT cell_ra, cell_dec, {_BIN_COUNTS} FROM {PHOTONS_WITH_CELL}
    WHERE week_no = (SELECT max(week_no) FROM photons) GROUP BY ALL
"""

FIRST_TOTALS_FROM_CSV = f"""
    SELECT {ROUNDED_CELL_COLUMNS}, {_BIN_COUNTS} FROM (SELECT *, {BIN_NO} AS bin_no FROM ({LOAD_PHOTON_CSV})) GROUP BY ALL
"""

BACKFILL_WEEKS_WITH_RESTART = f"""
    SELECT cell_ra, cell_dec, bin_no, count(*) AS n_photons, count(DISTINCT week_no)::INT AS n_weeks,
        max(week_no) AS last_week
    FROM {PHOTONS_WITH_CELL} WHERE bin_no >= 0 GROUP BY ALL
"""

REPLAY_RUN_REQUESTS = f"""
    WITH accepted AS (
        SELECT *, count(*) FILTER (overwrite_counts) OVER (
            PARTITION BY grid_precision, bin_width_mev, max_energy_mev ORDER BY submitted_at, request_id
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS later_overwrites
        FROM run_requests
        WHERE week_no IS NOT NULL AND grid_precision BETWEEN 0 AND 6 AND bin_width_mev > 0 AND max_energy_mev > 0
    ), wanted AS (
        SELECT grid_precision, bin_width_mev, max_energy_mev, week_no, count(*) AS times
        FROM accepted WHERE later_overwrites = 0 GROUP BY ALL
    )
    SELECT grid_precision, bin_width_mev, max_energy_mev,
        {round_half_even("ra_deg", "grid_precision")} AS cell_ra, {round_half_even("dec_deg", "grid_precision")} AS cell_dec,
        floor(energy_mev / bin_width_mev)::INT AS bin_no, count(*) AS n_photons, sum(times)::BIGINT AS n_added
    FROM {VALID_PHOTONS} JOIN wanted USING (week_no)
    WHERE energy_mev >= 0 AND floor(energy_mev / bin_width_mev) * bin_width_mev < max_energy_mev
    GROUP BY ALL
"""

SUM_ARCHIVED_COUNTS = f"SELECT cell_ra, cell_dec, {_BIN_SUMS} FROM {select_integer_counts('archived_counts')} GROUP BY ALL"

UNPIVOT_ARCHIVED_COUNTS = f"""
    SELECT week_no, cell_ra, cell_dec, bin_no, {BIN_LABEL} AS bin_label, sum(n)::BIGINT AS n_photons
    FROM {long_counts("archived_counts")} WHERE n > 0 GROUP BY ALL
"""

MISSION_TOTALS = f"""
    SELECT cell_ra, cell_dec, bin_no, coalesce(sum(in_store), 0)::BIGINT AS n_stored,
        coalesce(sum(archived), 0)::BIGINT AS n_archived, count(recent) AS n_recent,
        n_stored + n_archived + n_recent AS n_total
    FROM (
        SELECT cell_ra, cell_dec, bin_no, n AS in_store FROM {long_counts("stored_totals")}
        UNION ALL BY NAME SELECT cell_ra, cell_dec, bin_no, n AS archived FROM {long_counts("archived_counts")}
        UNION ALL BY NAME SELECT cell_ra, cell_dec, bin_no, 1 AS recent FROM {PHOTONS_WITH_CELL} WHERE bin_no >= 0
    )
    GROUP BY cell_ra, cell_dec, bin_no HAVING n_total > 0
"""
