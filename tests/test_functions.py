"""Test column expressions against Python's arithmetic and formatting."""

import math
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally import CellRule, EnergyBins, Grid, Settings
from skytally.functions.sphere import to_galactic
from skytally.functions.text import parse_decimal, plain_decimal, format_plain_decimals
from tests.helpers import make_df, collect_tuples

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, values, value_type, *columns):
    return collect_tuples(
        make_df(spark, [(value,) for value in values], f"value {value_type}").select(
            *columns
        )
    )


def format_plain_decimal(value):
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else f"{text}.0"


@few_large_examples
@given(st.lists(st.floats(-90, 360), min_size=200, max_size=200))
def test_grid_rounds_exact_value_half_to_even(spark, samples):
    near_ties = [
        (k + 0.5) / 10**precision
        for precision in range(7)
        for k in (-3, -1, 0, 1, 2, 267, 1234)
    ]
    values = (
        samples
        + near_ties
        + [
            math.nextafter(tie, direction)
            for tie in near_ties
            for direction in (-1e9, 1e9)
        ]
    )
    grids = [Grid(precision) for precision in range(7)]
    cells = evaluate(
        spark,
        values,
        "double",
        *(grid.degrees(grid.step(F.col("value"))) for grid in grids),
    )
    assert cells == [
        tuple(round(value, precision) for precision in range(7)) for value in values
    ]


def test_grid_step_applies_each_cell_rule(spark):
    grids = [
        Grid(),
        Grid(rule=CellRule.TRUNCATE),
        Grid(1),
        Grid(1, CellRule.SCALE_THEN_ROUND),
    ]
    steps = evaluate(
        spark,
        [-0.9, 0.5, 1.5, 0.35, 359.5],
        "double",
        *(grid.step(F.col("value")) for grid in grids),
    )
    assert steps == [
        (-1, 0, -9, -9),
        (0, 0, 5, 5),
        (2, 1, 15, 15),
        (0, 0, 3, 4),
        (360, 359, 3595, 3595),
    ]


def test_bins_are_half_open_and_last_bin_is_not_truncated(spark):
    energies = [
        -5.0,
        -0.0,
        math.nextafter(3e4, 0),
        3e4,
        41e4,
        42e4,
        math.nan,
        math.inf,
        None,
    ]
    photons = make_df(spark, [(energy,) for energy in energies], "energy_mev double")
    bin_numbers = [
        bin_no
        for (bin_no,) in collect_tuples(photons.select(EnergyBins(30_000).number()))
    ]
    assert bin_numbers == [None, 0, 0, 1, 13, None, None, None, None]


@pytest.mark.parametrize(
    "bins", [EnergyBins(), EnergyBins(30_000), EnergyBins(250, 1000)]
)
def test_bin_label_column_matches_header_labels(spark, bins):
    labels = spark.range(1).select(bins.every_number()).select(bins.label())
    assert [label for (label,) in collect_tuples(labels)] == bins.labels
    assert bins.labels[0] == f"0.0-{bins.width / 1000} GeV"


@pytest.mark.parametrize(
    "make",
    [
        lambda: Grid(7),
        lambda: Grid(-1),
        lambda: EnergyBins(0),
        lambda: EnergyBins(1, -1),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()


def test_settings_build_partition_path():
    path = Settings(Grid(1), EnergyBins(500, 9000)).folder("out")
    assert path == "out/grid_precision=1/bin_width_mev=500/max_energy_mev=9000"


@few_large_examples
@given(
    st.lists(st.floats(0, 2**31) | st.floats(1e-300, 1e-3), min_size=200, max_size=200)
)
def test_energies_format_as_shortest_plain_decimal(spark, samples):
    values = [
        *samples,
        0.0,
        100.0,
        215.25,
        1e-3,
        1.2e-5,
        1e7,
        12345678.9,
        -2.5e7,
        2.0**-24,
        5e-324,
    ]
    formatted = evaluate(spark, values, "double", plain_decimal(F.col("value")))
    assert [text for (text,) in formatted] == [
        format_plain_decimal(value) for value in values
    ]


def test_arrays_format_small_and_large_values_without_scientific_notation(spark):
    arrays = [[], [5.0, 7.25], [1e-4, 5.0], [5.0, 1e7]]
    formatted = evaluate(
        spark, arrays, "array<double>", format_plain_decimals(F.col("value"), ";")
    )
    assert formatted == [("",), ("5.0;7.25",), ("0.0001;5.0",), ("5.0;10000000.0",)]


@few_large_examples
@given(
    st.lists(st.text("0123456789+-.eEdfx \t", max_size=6), min_size=300, max_size=300)
)
def test_parse_decimal_accepts_only_finite_decimals(spark, samples):
    def reference_parse(text):
        is_number = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_number and math.isfinite(float(text)) else None

    texts = [
        *samples,
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1.7e308",
        "0x1p3",
        "5\n",
        "-0.0",
        "1e-400",
    ]
    parsed = evaluate(spark, texts, "string", parse_decimal(F.col("value")))
    assert [repr(number) for (number,) in parsed] == [
        repr(reference_parse(text)) for text in texts
    ]


def test_to_galactic_matches_known_positions(spark):
    galactic_centre = (266.40499, -28.93617)
    vela_pulsar = (128.83606, -45.17643)
    celestial_pole = (0.0, 90.0)
    positions = make_df(
        spark, [galactic_centre, vela_pulsar, celestial_pole], "ra double, dec double"
    )
    galactic = positions.select(*to_galactic(F.col("ra"), F.col("dec")))
    actual = [
        (round(lon, 2) % 360, round(lat, 2)) for lon, lat in collect_tuples(galactic)
    ]
    assert actual == [(0, 0), (263.55, -2.79), (122.93, 27.13)]
