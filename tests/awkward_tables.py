"""Small mission tables that cover edge cases. All rows, including the corrupt ones, are synthetic test data."""

import itertools
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from skytally.sources.tables import SCHEMAS
from tests import fits_files

NAN, INF = math.nan, math.inf
WEEKS = (858, 859, 860, 863, 864, 865)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def week_start(week):
    return 233_712_000.0 + 604_800 * week


def timestamp_at(hours):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def photons():
    rng = random.Random(1)

    def make_photon(ra, dec, energy=None):
        week = rng.choice(WEEKS)
        energy = (
            round(min(100 / rng.random() ** 2, 5e5), 2) if energy is None else energy
        )
        return week, week_start(week) + rng.uniform(0, 604_800), ra, dec, energy

    rows = [make_photon(rng.uniform(0, 360), rng.uniform(-90, 90)) for _ in range(600)]
    for ra, dec, sigma in [
        (128.2, -45.2, 0.1),
        (0.0, 14.0, 0.15),
        (18.0, 0.0, 0.15),
        (200.0, 89.7, 0.1),
    ]:
        rows += [
            make_photon(rng.gauss(ra, sigma) % 360, min(rng.gauss(dec, sigma), 90.0))
            for _ in range(250)
        ]
    ras = (-0.0, 0.05, 0.5, 1.5, 2.675, 123.45, 356.9, 357.6, 359.5, 359.96, 360.0)
    decs = (-90.0, -60.0, -0.9, -0.3, -0.0, 0.25, 0.35, 60.0, 87.0, 88.5, 90.0)
    rows += [make_photon(ra, dec) for ra, dec in itertools.product(ras, decs)]
    energies = (
        -5.0,
        -1e-320,
        0.0,
        1.2e-5,
        200.0,
        math.nextafter(1e4, 0),
        1e4,
        6e4,
        7e4,
        18e4,
        4e5,
        41e4,
        42e4,
        2.5e7,
    )
    rows += [make_photon(40.0 + k, 10.0, energy) for k, energy in enumerate(energies)]
    rows += [make_photon(70.0, 10.0, energy) for energy in energies]
    # A strip of increasing counts across two block boundaries, and photons on the boundaries of marker circles.
    rows += [
        make_photon(171.0 + k / 10, 30.0)
        for k in range(200)
        for _ in range(1 + k // 50)
    ]
    rows += [
        make_photon(128.0, -36.0),
        make_photon(128.0, -35.9999999),
        make_photon(128.0, -27.0),
        make_photon(251.0, 0.0),
    ]
    for column_index, bad_value in itertools.product(
        range(1, 5), (None, NAN, INF, -INF, -999.0, 360.25, 1e300)
    ):
        row = list(make_photon(10.0, 10.0))
        row[column_index] = bad_value
        rows += [tuple(row)] * 2
    # Runs with gaps of exactly 600 and 601 seconds, one spanning a period boundary and one merged by a late photon.
    boundary = 312 * 4 * 604_800.0
    offsets_by_week = {858: (-1200, -600), 865: (0.9,), 863: (600, 1201, 1202, 1203)}
    rows += [
        (week, boundary + offset, 300.0, -20.0, 500.0)
        for week, offsets in offsets_by_week.items()
        for offset in offsets
    ]
    rows += [(865, *row[1:]) for row in rows[:40]]
    rows += [(860, week_start(860), zero, zero, 150.0) for zero in (0.0, -0.0)]
    rows += [(864, week_start(864) + 5, 128.25, -45.25, 215.25)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows + [(870, NAN, NAN, 0.0, 1.0)] + [(871, week_start(871), 5.0, 5.0, 9e5)]


def event_files():
    rng = random.Random(2)

    def make_events(n):
        return [
            (
                week_start(860) + k,
                rng.uniform(0, 3),
                rng.uniform(-2, 2),
                100 / rng.random() ** 2,
            )
            for k in range(n)
        ]

    make_file = fits_files.event_file
    primary = fits_files.primary
    table = fits_files.table
    edge_cases = [
        (NAN, 1.0, 1.0, 5.0),
        (INF, NAN, 0.0, 5.0),
        (1.0, 360.0, -0.0, -INF),
        (2.0, -999.0, 0.0, 5.0),
    ] * 2
    mixed_case_columns = (("station", "8A"), ("time", "1D"), ("ok", "L"), ("Dec", "D"))
    mixed_case_columns += (("Ra", "1E"), ("id", "K"), ("Energy", "D"))
    long_header = {f"NOTE{n}": n for n in range(60)}
    deliveries = [
        (858, "a.fits", 5, make_file(make_events(40))),
        (858, "a.fits", 9, make_file(make_events(30))),
        (858, "a.fits", 12, b"<html>503</html>"),
        (858, "A.fits", 9, make_file(edge_cases + [(3.0, 50.0, 50.0, 4e5)])),
        (859, "b.fits", 1, make_file(make_events(200))[:6000]),
        (
            859,
            "b.fits",
            2,
            primary(2000)
            + table(make_events(20), mixed_case_columns, "Events", **long_header),
        ),
        (860, "same time", 3, make_file(make_events(10))),
        (860, "same time", 3, make_file(make_events(11))),
        (860, "dir/é.fits", 8, make_file(make_events(12))),
        (865, "dir/é.fits", 7, make_file(make_events(13))),
        (863, "emptied", 1, make_file(make_events(9))),
        (863, "emptied", 2, make_file([])),
        (
            864,
            "two tables",
            1,
            primary()
            + table(make_events(5))
            + table(make_events(7))
            + table(make_events(3), name="GTI"),
        ),
        (864, "no events", 1, make_file(make_events(3), name="GTI")),
        (
            864,
            "no energy",
            1,
            make_file(make_events(3), columns=fits_files.DEFAULT_COLUMNS[1:]),
        ),
        (
            864,
            "cut after events",
            1,
            make_file(make_events(3)) + table(make_events(3), name="GTI")[:500],
        ),
        (865, "cut header", 1, make_file(make_events(3))[:3380]),
        (865, "", 1, None),
        (866, "no bytes", 1, b""),
    ]
    return [
        (k - 3, week, name, timestamp_at(hour), data)
        for k, (week, name, hour, data) in enumerate(deliveries)
    ]


def photon_lines():
    fields = ("", " ", "nan", "NaN", "Infinity", "1e999", "1d", "5 MeV", "0x10", "١٢")
    fields += (".", "e5", "1e", "--1", "1_0", '"5"')
    fields += (
        "\x0b5",
        "5 ",
        "1 2",
        "+.5",
        "5.",
        "1E+1",
        "\t-0.0 ",
        "007",
        "360",
        "360.25",
        "-90.25",
        "1e-400",
    )
    lines = [
        "TIME,RA,DEC,ENERGY",
        " TIME,RA,DEC,ENERGY\r",
        "time,ra,dec,energy",
        "",
        "\r",
        "No EVENTS found.",
        ",,,",
    ]
    lines += ["1,2,3", "1,2,3,4,", "1;2;3;4", '"1,2",3,4', "1,2,3,4\r", "1,2\r,3,4"]
    lines += ["1,2,3,4", "1,2,3,4" * 400, "1,2,3,4\n"]
    for column_index, field in itertools.product(range(4), fields):
        lines.append(",".join(field if k == column_index else "12.5" for k in range(4)))
    rows = [(k % 3, WEEKS[k % 3], k // 3 + 1, line) for k, line in enumerate(lines)]
    return rows + [(7, 864, 1, "No EVENTS found."), (8, 865, 1, "1,77,7,400000")]


def make_float_counts():
    rng = random.Random(3)
    values = (0.0,) * 12 + (
        1.0,
        2.0,
        300.0,
        -0.0,
        None,
        NAN,
        INF,
        -1.0,
        2.5,
        2.0**24 + 2,
        123456792.0,
        1e12,
        2e12,
    )
    ras = (-0.0, 0.5, 1.5, 2.0, 123.4, 357.0, 359.5, 360.0, 360.25, None, NAN)
    decs = (-90.0, -0.5, -0.0, 1.0, 87.0, 90.0, -999.0, None)
    rows = [
        (ra, dec, *rng.choices(values, k=40))
        for ra, dec in itertools.product(ras, decs)
    ]
    return (
        rows + rows[:20] + [(50.0, 50.0, *[0.0] * 40), (51.0, 50.0, 3.0, *[None] * 39)]
    )


def archived_listings():
    rng = random.Random(4)
    energy_lists = ("",) * 9 + (
        None,
        "100.0",
        "5.5;5.5;1",
        ";; 7.25 ;",
        "nan;#####;1e3;1e999",
        "-3;400000;399999.5",
        "\t8;9d",
    )
    positions = itertools.product(
        (0.9, 128.2, 128.7, 360.0, None, -999.0), (-0.9, 0.9, -45.2, 90.0, NAN)
    )
    rows = [
        (rng.choice((816, 817, 820)), ra, dec, *rng.choices(energy_lists, k=40))
        for ra, dec in positions
    ]
    return rows + rows[:5]


def pointing_history():
    rng = random.Random(5)
    rows = []
    for week, interval_index in itertools.product(WEEKS, range(60)):
        start = week_start(week) + interval_index * 10_000
        stop = start + rng.choice((0, -300, 5000, 10_000, 10_000, 15_000))
        livetime = rng.choice((270.5,) * 8 + (0.0, -1.0, None, NAN, INF))
        pointing = rng.choice(
            [(rng.uniform(0, 360), rng.uniform(-90, 90))] * 8
            + [(None, 0.0), (10.0, 90.25)]
        )
        rows.append(
            (week, start, stop, livetime, *pointing, rng.choice((1,) * 8 + (0, None)))
        )
    rows += [
        (859, week_start(859) + 50, week_start(859) + 4 * 86_400, 9.0, 0.0, 90.0, 1)
    ]
    rows += [(859, -5.0, INF, 9.0, 0.0, 0.0, 1)]
    rows += [(864, week_start(864), week_start(864) + 5, 4.0, 1.0, 1.0, 1)]
    rows += [(880, week_start(880), 1e9, 4.0, 1.0, 1.0, 1)]
    return rows + rows[:30]


def sky_markers():
    circles = [
        (128.0, -45.0, 9.0, "pulsar"),
        (128.0, -45.0, 0.5, "pulsar"),
        (128.6, -45.0, 0.6, "blazar"),
        (360.0, 14.3, 1.0, "blazar"),
        (0.0, 14.3, 2.0, None),
        (20.0, 89.5, 1.5, "remnant"),
        (77.0, -90.0, 3.0, "remnant"),
        (252.0, 0.0, 1.0, None),
        (250.0, 0.0, 1.0, "background"),
        (30.0, 5.0, 90.0, "background"),
        (360.0, -70.0, 0.01, "Pulsar "),
        (10.0, 10.0, 0.0, "pulsar"),
        (10.0, 10.0, -1.0, None),
        (10.0, 10.0, 90.5, None),
        (10.0, 10.0, None, None),
        (10.0, 10.0, NAN, None),
        (None, 10.0, 1.0, None),
        (10.0, 90.25, 1.0, None),
    ]
    return [(k - 4, "made-up marker", *circle) for k, circle in enumerate(circles)]


def run_requests():
    defaults = (0, 10_000, 400_000)
    max_int = 2**31 - 1
    requests = [
        (1, 858, *defaults, False),
        (2, 860, *defaults, False),
        (2, 859, *defaults, True),
        (2, 863, *defaults, None),
        (5, 859, *defaults, False),
        (6, None, *defaults, True),
        (1, 864, 1, 30_000, 400_000, False),
        (1, 865, 6, 1, max_int, False),
        (1, 865, 2, max_int, 1, False),
        (1, 864, 2, 100, 300, False),
        (2, 900, 2, 100, 300, True),
        (9, 858, 7, 10_000, 400_000, True),
        (9, 858, None, 10_000, 400_000, True),
        (9, 858, 0, 0, 400_000, False),
        (9, 858, 0, 10_000, -1, False),
    ]
    return [(k, timestamp_at(hour), *rest) for k, (hour, *rest) in enumerate(requests)]


def to_arrow_table(name, rows):
    schema = pa.schema(
        [
            (field.split()[0], ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(", ")
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(folder, name, rows):
    pq.write_table(
        to_arrow_table(name, rows), f"{folder}/{name}.parquet", row_group_size=500
    )


def write(folder, empty=False):
    tables = {
        "photons": photons(),
        "event_files": event_files(),
        "photon_lines": photon_lines(),
        "stored_totals": make_float_counts(),
        "archived_counts": [
            ((828, 829, 833)[k % 3], *row) for k, row in enumerate(make_float_counts())
        ],
        "archived_listings": archived_listings(),
        "pointing_history": pointing_history(),
        "sky_markers": sky_markers(),
        "run_requests": run_requests(),
    }
    for name, rows in tables.items():
        write_table(folder, name, [] if empty else rows)
    return str(folder)
