"""Helpers for reading tables without Spark and comparing results."""

import math
import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.sources.tables import SCHEMAS


def make_df(spark, rows, schema=SCHEMAS["photons"]):
    """Create a DataFrame from tuples, using the photons schema by default."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql).arrow())


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def filter_valid_positions(pdf):
    return pdf[pdf.ra_deg.between(0, 360) & pdf.dec_deg.between(-90, 90)]


def read_valid_photons(data_dir, timed=False):
    photons = filter_valid_positions(load(data_dir, "photons"))
    photons = photons[
        np.isfinite(photons.energy_mev)
        & (photons.time_met.between(0, 1e10) | (not timed))
    ]
    return photons.assign(
        cell_ra=np.rint(photons.ra_deg).astype(int),
        cell_dec=np.rint(photons.dec_deg).astype(int),
    )


def read_valid_markers(data_dir):
    markers = filter_valid_positions(load(data_dir, "sky_markers"))
    return markers[(markers.radius_deg > 0) & (markers.radius_deg <= 90)].sort_values(
        "marker_id"
    )


def angular_distances(photons, ra, dec):
    """Return each photon's haversine distance from (ra, dec), in degrees."""
    axis_haversines = (
        np.sin(np.radians([photons.dec_deg - dec, photons.ra_deg - ra]) / 2) ** 2
    )
    haversine = (
        axis_haversines[0]
        + np.cos(np.radians(photons.dec_deg))
        * math.cos(math.radians(dec))
        * axis_haversines[1]
    )
    return np.degrees(2 * np.arcsin(np.sqrt(np.clip(np.asarray(haversine), 0, 1))))


def read_csv_rows(directory, header=None):
    """Read rows from a directory of CSV files in filename order, checking and skipping ``header`` in each if given."""
    rows = []
    for file in sorted(Path(directory).glob("*.csv")):
        lines = [line.split(",") for line in file.read_text().splitlines()]
        if header is not None:
            assert lines.pop(0) == list(header)
        rows += lines
    return rows


def read_png(data):
    """Decode an unfiltered PNG into a (height, width, 4) RGBA array, verifying each chunk's checksum."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    offset, chunks = 8, {}
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4])
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(data[end : end + 4])
        chunks[data[offset + 4 : offset + 8]] = data[offset + 8 : end]
        offset = end + 4
    width, height, *format_fields = struct.unpack(">II5B", chunks[b"IHDR"])
    rows = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, 1 + 4 * width
    )
    assert (
        format_fields == [8, 6, 0, 0, 0]
        and list(chunks)[-1] == b"IEND"
        and not rows[:, 0].any()
    )
    return rows[:, 1:].reshape(height, width, 4)


def get_file_mtimes(directory):
    """Map each file under ``directory`` to its modification time, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_key(value):
    if isinstance(value, list):
        return 1, tuple(map(_sort_key, value))
    if value is None or value != value:
        return (0, 0) if value is None else (2, 0)
    return 1, value


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        if actual == expected == 0:
            return math.copysign(1, actual) == math.copysign(1, expected)
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            actual != actual and expected != expected
        )
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Doubles are compared with a tolerance, but signed zeros must match."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda row: (tuple(map(_sort_key, row)), repr(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
