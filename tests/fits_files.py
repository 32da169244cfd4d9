"""Test helpers for building FITS event files and parsing them row by row."""

import math
import re
import struct

STRUCT_CODES = {"E": "f", "D": "d", "B": "B", "I": "h", "J": "i", "K": "q"}
DEFAULT_COLUMNS = (
    ("ENERGY", "E"),
    ("RA", "E"),
    ("DEC", "E"),
    ("EVENT_CLASS", "32X"),
    ("TIME", "D"),
)
MEASURE_COLUMNS = ("TIME", "RA", "DEC", "ENERGY")


def struct_code(tform):
    repeat = int(tform[:-1] or 1)
    type_code = tform[-1]
    if repeat == 1 and type_code in STRUCT_CODES:
        return STRUCT_CODES[type_code]
    n_bytes = (
        math.ceil(repeat / 8)
        if type_code == "X"
        else repeat * struct.calcsize(STRUCT_CODES.get(type_code, "c"))
    )
    return f"{n_bytes}s"


def build_hdu(cards, data=b""):
    lines = [
        f"{key:8}= {value!r:>20} / made up for the test" for key, value in cards.items()
    ]
    header = "".join(
        line.replace("True", "   T").ljust(80) for line in [*lines, "END"]
    ).encode()
    return header + b" " * (-len(header) % 2880) + data + bytes(-len(data) % 2880)


def primary(n_values=0):
    axes = {"NAXIS": 1, "NAXIS1": n_values} if n_values else {"NAXIS": 0}
    return build_hdu({"SIMPLE": True, "BITPIX": 16, **axes}, bytes(2 * n_values))


def table(events, columns=DEFAULT_COLUMNS, name="EVENTS", heap=b"", **more_cards):
    """A binary table of (time, ra, dec, energy) rows. Further columns are filled with zeros."""
    row_struct = struct.Struct(
        ">" + "".join(struct_code(tform) for _, tform in columns)
    )
    data = b""
    for event in events:
        values = dict(zip(MEASURE_COLUMNS, event))
        data += row_struct.pack(
            *(
                values.get(c.upper(), b"" if struct_code(tform)[-1] == "s" else 0)
                for c, tform in columns
            )
        )
    cards = {
        "XTENSION": "BINTABLE",
        "BITPIX": 8,
        "NAXIS": 2,
        "NAXIS1": row_struct.size,
        "NAXIS2": len(events),
    }
    cards |= {"PCOUNT": len(heap), "GCOUNT": 1, "TFIELDS": len(columns)}
    for n, (column, tform) in enumerate(columns, 1):
        cards |= {f"TTYPE{n}": column, f"TFORM{n}": tform}
    return build_hdu({**cards, **more_cards, "EXTNAME": name}, data + heap)


def event_file(events, **table_options):
    return primary() + table(events, **table_options)


def read(data):
    """The status of a file and its (time, ra, dec, energy) rows."""
    if not data or not data.startswith(b"SIMPLE"):
        return "unreadable", []
    offset, events_hdu = 0, None
    while offset < len(data):
        cards = {}
        while (card := data[offset : offset + 80].decode("latin-1")).strip() != "END":
            if len(card) < 80:
                return "unreadable", []
            if match := re.match(r"(\w+) *= *'?([^'/]*)", card):
                cards[match[1]] = match[2].strip().upper()
            offset += 80
        offset += 2880 - offset % 2880
        axes = [int(cards[f"NAXIS{n + 1}"]) for n in range(int(cards["NAXIS"]))]
        size = (
            (math.prod(axes) + int(cards.get("PCOUNT", 0)))
            * abs(int(cards["BITPIX"]))
            // 8
            if axes
            else 0
        )
        if offset + size > len(data):
            return "unreadable", []
        if cards.get("EXTNAME") == "EVENTS":
            events_hdu = cards, data[offset : offset + math.prod(axes)]
        offset += math.ceil(size / 2880) * 2880
    if events_hdu is None:
        return "no_events", []
    cards, table_bytes = events_hdu
    field_numbers = range(1, int(cards["TFIELDS"]) + 1)
    names = [cards[f"TTYPE{n}"] for n in field_numbers]
    if not set(MEASURE_COLUMNS) <= set(names):
        return "missing_column", []
    row_format = ">" + "".join(struct_code(cards[f"TFORM{n}"]) for n in field_numbers)
    return "ok", [
        tuple(float(row[names.index(name)]) for name in MEASURE_COLUMNS)
        for row in struct.iter_unpack(row_format, table_bytes)
    ]
