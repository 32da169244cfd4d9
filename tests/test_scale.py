"""Test scalability: shuffle counts, column pruning, broadcast size checks and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally import Grid, Settings
from skytally.functions.grid import EXACT_POSITIONS
from skytally.operators import joins
from skytally.operators.circles import recentre_markers
from skytally.operators.counts import (
    count_by_cell,
    build_wide_counts,
    build_wide_position_counts,
)
from skytally.operators.joins import join_lookup
from skytally.operators.listings import paginate_energies
from skytally.operators.ordering import with_sky_row_number
from skytally.queries import counts, estimates, markers, pictures
from skytally.session import run_concurrently
from skytally.sources.event_files import decode, read_deliveries
from skytally.sources.tables import SCHEMAS, read_photons
from skytally.streaming.counts import AlertStream
from tests.helpers import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


@pytest.mark.parametrize(
    "query",
    [
        counts.counts_by_bin,
        counts.average_energy_fine_grid,
        counts.galactic_counts_map,
        counts.equal_area_counts,
        pictures.clipped_image_cells,
        estimates.cell_spectral_index,
        estimates.approx_energy_quantiles,
    ],
)
def test_cell_summaries_use_one_pruned_scan_partial_aggregation_and_one_shuffle(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert find_shuffles(plan) == ["hashpartitioning"] and "partial_" in plan
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<ra_deg:double,dec_deg:double,energy_mev:double>"
    ]
    assert "PushedFilters: [IsNotNull" in plan and not re.search("Python|Arrow", plan)


def test_pivot_and_sort_share_a_shuffle(spark, awkward_dir, plan_of):
    photons = read_photons(spark, awkward_dir)
    assert find_shuffles(plan_of(build_wide_counts(photons, by=["week_no"]))) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert find_shuffles(plan_of(build_wide_counts(photons))) == [
        "shufflepartitionidpassthrough",
        "hashpartitioning",
    ]


@pytest.mark.parametrize("grid", [Grid(0), Grid(1), Grid(2), EXACT_POSITIONS])
def test_wide_counts_are_sorted_by_dec_and_ra_across_partitions(
    spark, awkward_dir, many_tasks, grid
):
    wide_df = build_wide_counts(read_photons(spark, awkward_dir), Settings(grid))
    rows = collect_tuples(wide_df.select("cell_dec", "cell_ra", F.spark_partition_id()))
    assert [row[:2] for row in rows] == sorted({row[:2] for row in rows})
    assert {partition_id for *_, partition_id in rows} == set(range(8))


@pytest.mark.parametrize(
    "query",
    [
        markers.marker_spectra,
        markers.nearest_marker_counts,
        markers.marker_weekly_rates,
    ],
)
def test_marker_queries_use_equi_joins_and_one_photon_scan(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop", plan)
    assert len(re.findall(r"ReadSchema: \S+energy_mev", plan)) == 1


def test_file_contents_are_decoded_without_a_shuffle(
    spark, awkward_dir, tmp_path, plan_of
):
    deliveries = read_deliveries(spark, awkward_dir).restored_to(str(tmp_path))
    assert deliveries.is_scattered and not find_shuffles(
        plan_of(decode(deliveries.contents))
    )


def test_thousands_of_small_markers_are_broadcast(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        joins, "_salted", lambda *_: pytest.fail("the photons were shuffled")
    )
    markers_df = make_df(
        spark,
        [(i, None, i / 14, i % 160 - 80.0, 0.5, None) for i in range(5000)],
        SCHEMAS["sky_markers"],
    )
    photons = read_photons(spark, awkward_dir)
    stream = AlertStream(spark, str(tmp_path), markers_df)
    stream.process(photons, 0)
    assert recentre_markers(photons, markers_df, n_moves=2).count() == 5000


def test_nearest_marker_search_is_not_recomputed_in_join(spark, awkward_dir, plan_of):
    assert not re.search(
        r"Join.*lambdafunction",
        plan_of(markers.nearest_marker_counts(spark, awkward_dir)),
    )


def test_row_numbering_does_not_collapse_to_one_partition(
    spark, awkward_dir, many_tasks
):
    numbered = with_sky_row_number(
        count_by_cell(read_photons(spark, awkward_dir), Grid(2)), Grid(2)
    )
    row_numbers, partition_ids = zip(
        *collect_tuples(numbered.select("row_no", F.spark_partition_id()))
    )
    assert row_numbers == tuple(range(len(row_numbers)))
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_when_too_large_to_broadcast(
    spark, no_broadcasts, how
):
    facts = make_df(
        spark,
        [(1, 0)] * 90 + [(None, 0)] * 30 + [(key, key) for key in range(9)],
        "key int, fact int",
    )
    lookup = make_df(
        spark, [(1, 10), (1, 11), (2, 20), (None, 30), (77, 40)], "key int, found int"
    )
    assert_same_rows(
        join_lookup(facts, lookup, "key", 5, how), facts.join(lookup, "key", how)
    )


def test_hot_key_rows_are_spread_across_partitions(spark, no_broadcasts, many_tasks):
    skewed_df = spark.range(3200, numPartitions=32).selectExpr("id div 3200 AS key")
    joined = join_lookup(skewed_df, spark.range(3).toDF("key"), "key", 3)
    partition_sizes = [
        n for _, n in collect_tuples(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 3200 / 3


def test_only_hot_key_counts_are_checkpointed(spark, no_broadcasts, monkeypatch):
    checkpointed_rows = []
    monkeypatch.setattr(
        joins,
        "checkpointed",
        lambda df: checkpointed_rows.extend(collect_tuples(df)) or df,
    )
    facts = spark.range(1000).selectExpr("greatest(id, 299) AS key")
    assert join_lookup(facts, spark.range(301).toDF("key"), "key", 301).count() == 301
    assert checkpointed_rows == [(299, 300)]


def test_duplicate_energies_span_page_boundaries(spark):
    energies = make_df(
        spark, [(0, 5.0)] * 7 + [(0, 4.0), (0, 900.0)], "cell int, energy_mev double"
    )
    pages = sorted(collect_tuples(paginate_energies(energies, 4, keys=["cell"])))
    assert pages == [(0, 0, [4.0, 5.0, 5.0, 5.0]), (0, 1, [5.0] * 4), (0, 2, [900.0])]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    def fail():
        raise OSError("made-up failure")

    results = []
    with pytest.raises(OSError, match="made-up failure"):
        run_concurrently(spark, [fail, lambda: results.append(spark.range(3).count())])
    assert results == [3]


def test_positions_are_sorted_before_pivot_in_bounded_partitions(
    spark, with_settings, plan_of
):
    with_settings({"spark.skytally.counts.positionsPerTask": "100"})
    photons = make_df(
        spark,
        [(840, 0.0, 128 + i / 10_000, -45.0, 10_000.0 * (i % 3)) for i in range(3000)],
    )
    wide_df = build_wide_position_counts(photons, by=["week_no"])
    assert "bin_39" not in plan_of(wide_df).partition("Sort [")[2]
    rows = collect_tuples(wide_df.select(F.spark_partition_id(), "ra_deg", "bin_1"))
    assert [row[1:] for row in rows] == [
        (128 + i / 10_000, int(i % 3 == 1)) for i in range(3000)
    ]
    assert max(Counter(row[0] for row in rows).values()) <= 200
