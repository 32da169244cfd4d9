"""Test each query against its reference SQL, where one exists, on real, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally import queries
from tests.helpers import assert_same_rows, run_sql

QUERIES = queries.get_query_registry()
EMPTY_INPUT_ROW_COUNTS = {
    "sampled_quick_look": 36 * 18,
    "diffuse_background_model": 360 * 181,
    "photon_pair_correlation": 12,
}


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def get_column_types(table):
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def assert_matches_sql(actual, data_dir, name):
    expected = run_sql(data_dir, get_reference_sql(name))
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def folders(mission_dir, awkward_dir, empty_dir):
    return {"mission": mission_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Yield a dict of result futures, keyed by each selected (query name, tables) pair.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["mission", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(runs, folders, name, tables):
    actual = runs[name, tables].result()
    assert_matches_sql(actual, folders[tables], name)
    assert actual.num_rows > 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(runs, folders, name, tables):
    actual = runs[name, tables].result()
    if get_reference_sql(name):
        assert_matches_sql(actual, folders[tables], name)
    else:
        assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    [
        "marker_light_curves",
        "marker_spectra",
        "good_time_rates",
        "replay_run_requests",
        "adaptive_sky_grid",
        "paged_energies_by_bin",
        "equalised_cell_colours",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, no_broadcasts, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir).toArrow(), awkward_dir, name)
