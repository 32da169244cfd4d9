"""Locate the event table in a FITS file so that a task can view its rows as a NumPy array.

Implements the subset of the FITS standard (version 4.0, sections 3, 4 and 7.3) needed to read four numeric
columns from a binary table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skytally.sources.tables import MEASURE_HEADERS, MEASURE_COLUMNS

BLOCK_BYTES = 2880
CARD_BYTES = 80
EVENT_EXTENSION = "EVENTS"
ROWS_PER_BATCH = 65_536

# Binary table format codes: bits per element, and NumPy dtypes for the numeric formats.
FORMAT_BITS = dict(
    L=8, X=1, B=8, I=16, J=32, K=64, A=8, E=32, D=64, C=64, M=128, P=64, Q=128
)
NUMERIC_FORMATS = dict(B="u1", I=">i2", J=">i4", K=">i8", E=">f4", D=">f8")

OK = "ok"
UNREADABLE = "unreadable"
NO_EVENTS = "no_events"
MISSING_COLUMN = "missing_column"

Header = dict[str, str]


class InvalidEventFileError(Exception):
    """Raised when events cannot be read from a file. ``status`` holds the reason."""

    def __init__(self, status: str) -> None:
        super().__init__(status)
        self.status = status


@dataclass(frozen=True)
class Field:
    """A numeric column's byte offset within a row, dtype, and scaling from stored to physical values."""

    offset: int
    dtype: str
    scale: float
    zero: float

    def values(self, buffer: pa.Buffer, row_bytes: int) -> np.ndarray:
        raw = np.ndarray(
            len(buffer) // row_bytes, self.dtype, buffer, self.offset, (row_bytes,)
        ).astype(np.float64)
        return (
            raw if (self.scale, self.zero) == (1, 0) else raw * self.scale + self.zero
        )


@dataclass(frozen=True)
class EventTable:
    """The byte offset and row layout of the event table in a file."""

    start: int
    row_bytes: int
    n_rows: int
    fields: tuple[Field, ...]

    def rows_starting_in(self, first_byte: int, end_byte: int) -> range:
        """Return the indices of rows that start in a byte range. Adjacent ranges have no overlaps or gaps."""
        first_row, end_row = (
            -((self.start - offset) // self.row_bytes)
            for offset in (first_byte, end_byte)
        )
        return range(max(first_row, 0), min(end_row, self.n_rows))

    def batches(
        self, file: pa.NativeFile, row_range: range
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the 1-based ``row_no`` and the four measures in batches of at most ``ROWS_PER_BATCH`` rows."""
        for first_row in row_range[::ROWS_PER_BATCH]:
            batch_size = min(ROWS_PER_BATCH, row_range.stop - first_row)
            file.seek(self.start + first_row * self.row_bytes)
            data = file.read_buffer(batch_size * self.row_bytes)
            measures = {
                name: field.values(data, self.row_bytes)
                for name, field in zip(MEASURE_COLUMNS, self.fields)
            }
            yield {
                "row_no": np.arange(first_row + 1, first_row + batch_size + 1),
                **measures,
            }


def find_event_table(file: pa.NativeFile) -> EventTable:
    """Locate the last EVENTS extension, reading only headers. Raise ``InvalidEventFileError`` if missing or invalid."""
    try:
        extensions = list(_iter_hdus(file))[1:]
        event_hdus = [
            hdu
            for hdu in extensions
            if hdu[0].get("EXTNAME", "").upper() == EVENT_EXTENSION
        ]
        if not event_hdus:
            raise InvalidEventFileError(NO_EVENTS)
        header, data_offset = event_hdus[-1]
        fields = _numeric_fields(header) if header["XTENSION"] == "BINTABLE" else {}
        if not all(name in fields for name in MEASURE_HEADERS):
            raise InvalidEventFileError(MISSING_COLUMN)
        measures = tuple(fields[name] for name in MEASURE_HEADERS)
        table = EventTable(
            data_offset,
            _parse_count(header, "NAXIS1"),
            _parse_count(header, "NAXIS2"),
            measures,
        )
        if data_offset + table.row_bytes * table.n_rows > file.size():
            raise ValueError("the file ends inside the event table")
        return table
    except (KeyError, ValueError) as error:
        raise InvalidEventFileError(UNREADABLE) from error


def _iter_hdus(file: pa.NativeFile) -> Iterator[tuple[Header, int]]:
    """Yield the header and data offset of each header/data unit (HDU)."""
    size, position = file.size(), 0
    if file.read_at(min(size, CARD_BYTES), 0)[:9] != b"SIMPLE  =":
        raise ValueError("not a FITS file")
    while position == 0 or (
        position < size and b"XTENSION".startswith(file.read_at(8, position))
    ):
        file.seek(position)
        header = _read_header(file)
        data_offset = file.tell()
        length = _data_bytes(header)
        if data_offset + length > size:
            raise ValueError("the file ends inside its data")
        yield header, data_offset
        position = data_offset + length + -length % BLOCK_BYTES


def _read_header(file: pa.NativeFile) -> Header:
    header: Header = {}
    while len(block := file.read(BLOCK_BYTES).decode("latin-1")) == BLOCK_BYTES:
        for offset in range(0, BLOCK_BYTES, CARD_BYTES):
            keyword = block[offset : offset + 8].rstrip()
            if keyword == "END":
                return header
            if block[offset + 8] == "=":
                value = block[offset + 9 : offset + CARD_BYTES].lstrip()
                value = (
                    value.split("'")[1]
                    if value.startswith("'")
                    else value.partition("/")[0]
                )
                header.setdefault(keyword, value.strip())
    raise ValueError("the file ends inside a header")


def _parse_count(header: Header, keyword: str, default: str = "") -> int:
    value = int(header.get(keyword, default))
    if value < 0:
        raise ValueError(f"{keyword} is negative")
    return value


def _data_bytes(header: Header) -> int:
    axes = [
        _parse_count(header, f"NAXIS{axis + 1}")
        for axis in range(_parse_count(header, "NAXIS"))
    ]
    n_elements = (
        _parse_count(header, "GCOUNT", "1")
        * (_parse_count(header, "PCOUNT", "0") + math.prod(axes))
        if axes
        else 0
    )
    return abs(int(header["BITPIX"])) // 8 * n_elements


def _numeric_fields(header: Header) -> dict[str, Field]:
    """Return the scalar numeric columns, keyed by uppercase name."""
    fields: dict[str, Field] = {}
    offset = 0
    for n in range(1, _parse_count(header, "TFIELDS") + 1):
        digits, code = re.match(r"([0-9]*)(.?)", header[f"TFORM{n}"].upper()).groups()
        repeat = int(digits or 1)
        if repeat == 1 and code in NUMERIC_FORMATS:
            scaling = (header.get(f"TSCAL{n}", "1"), header.get(f"TZERO{n}", "0"))
            scale, zero = (float(text.upper().replace("D", "E")) for text in scaling)
            fields.setdefault(
                header.get(f"TTYPE{n}", "").upper(),
                Field(offset, NUMERIC_FORMATS[code], scale, zero),
            )
        offset += (repeat * FORMAT_BITS[code] + 7) // 8
    if offset > _parse_count(header, "NAXIS1"):
        raise ValueError("the columns are wider than a row")
    return fields
