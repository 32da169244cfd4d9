"""Check binary event file jobs against a row-by-row reference reader. Files built here are synthetic."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skytally.plans.ingest import EventArchive
from skytally.plans.redelivery import COUNTS, CurrentCounts
from skytally.queries import intake, streams, totals, totals_sql
from skytally.queries.shared_sql import select_integer_counts
from skytally.sources.event_files import Deliveries, decode, read_deliveries
from skytally.sources.fits_source import read_fits_events
from skytally.sources.photon_csv import read_photon_csv
from skytally.sources.tables import MEASURE_HEADERS, MEASURE_COLUMNS, SCHEMAS
from tests import fits_files
from tests.awkward_tables import timestamp_at
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    get_file_mtimes,
    make_df,
    load,
    run_sql,
    collect_tuples,
)

EVENTS = [(float(k), k / 8, -k / 16, 100.0 + k) for k in range(1000)]


class Delivery(NamedTuple):
    delivery_id: int
    week_no: int
    status: str
    events: list

    def usable(self):
        return [
            e
            for e in self.events
            if 0 <= e[1] <= 360 and -90 <= e[2] <= 90 and math.isfinite(e[3])
        ]

    def binned(self):
        return [
            (round(ra), round(dec), int(mev // 1e4))
            for _, ra, dec, mev in self.usable()
            if 0 <= mev < 4e5
        ]


def group_deliveries_by_name(data_dir):
    """Return deliveries grouped by file name, with each group in arrival order."""
    deliveries_by_name = defaultdict(list)
    for row in (
        load(data_dir, "event_files")
        .sort_values(["received_at", "delivery_id"])
        .itertuples()
    ):
        deliveries_by_name[row.file_name].append(
            Delivery(row.delivery_id, row.week_no, *fits_files.read(row.file_bytes))
        )
    return list(deliveries_by_name.values())


def latest_valid_delivery_counts(data_dir):
    counts = Counter()
    for deliveries in group_deliveries_by_name(data_dir):
        for latest in [delivery for delivery in deliveries if delivery.status == "ok"][
            -1:
        ]:
            counts.update((latest.week_no, *key) for key in latest.binned())
    return [(*key, n) for key, n in counts.items()]


def test_report_covers_every_delivery(spark, data_dir):
    expected = []
    for deliveries in group_deliveries_by_name(data_dir):
        for arrival_rank, delivery in enumerate(deliveries, 1):
            times = [event[0] for event in delivery.events if math.isfinite(event[0])]
            time_range = min(times, default=None), max(times, default=None)
            expected.append(
                (
                    delivery.delivery_id,
                    arrival_rank,
                    delivery.status,
                    len(delivery.events),
                    len(delivery.usable()),
                    *time_range,
                )
            )
    assert_same_rows(intake.event_file_report(spark, data_dir), expected)


def test_ingest_keeps_earliest_delivery_per_file_name(spark, data_dir):
    first_deliveries = [
        deliveries[0] for deliveries in group_deliveries_by_name(data_dir)
    ]
    expected = [
        (d.delivery_id, n, d.week_no, *event)
        for d in first_deliveries
        for n, event in enumerate(d.events, 1)
    ]
    assert_same_rows(intake.ingest_event_files(spark, data_dir), expected)


def test_volume_counts_every_readable_delivery(spark, awkward_dir):
    stats_by_week = defaultdict(list)
    for row in load(awkward_dir, "event_files").itertuples():
        if (
            delivery := Delivery(
                row.delivery_id, row.week_no, *fits_files.read(row.file_bytes)
            )
        ).status == "ok":
            stats_by_week[row.week_no].append(
                (1, len(row.file_bytes), len(delivery.events), len(delivery.usable()))
            )
    assert any(
        n_events == 0
        for file_stats in stats_by_week.values()
        for _, _, n_events, _ in file_stats
    )
    expected = [
        (week, *map(sum, zip(*file_stats)))
        for week, file_stats in stats_by_week.items()
    ]
    assert_same_rows(intake.delivered_event_volume(spark, awkward_dir), expected)


def test_ledger_records_every_run(spark, awkward_dir):
    counts_by_week = defaultdict(list)
    for first, *_ in group_deliveries_by_name(awkward_dir):
        counts_by_week[first.week_no].append(len(first.binned()))

    def get_counts_as_of_run(week, run_no):
        return [
            n
            for i, n in enumerate(counts_by_week[week])
            if 3 * i // len(counts_by_week[week]) <= run_no
        ]

    expected = [
        (
            run_no,
            week,
            len(counts),
            sum(counts),
            sum(counts) - sum(get_counts_as_of_run(week, run_no - 1)),
            n_exported,
        )
        for run_no in range(3)
        for n_exported in [
            sum(sum(get_counts_as_of_run(week, run_no)) for week in counts_by_week)
        ]
        for week in counts_by_week
        for counts in [get_counts_as_of_run(week, run_no)]
    ]
    ledger = totals.totals_run_ledger(spark, awkward_dir)
    assert_same_rows(ledger, expected)
    root = Path(urlparse(ledger.inputFiles()[0]).path.partition("/ledger/")[0])
    assert len(list((root / "totals").rglob("totals/version=*"))) == 1


def test_upsert_uses_latest_valid_delivery(spark, data_dir):
    assert_same_rows(
        intake.upsert_redelivered_files(spark, data_dir),
        latest_valid_delivery_counts(data_dir),
    )


def test_out_of_order_redeliveries_update_only_affected_weeks(
    spark, awkward_dir, tmp_path
):
    deliveries = read_deliveries(spark, awkward_dir)
    counts = CurrentCounts(spark, str(tmp_path))
    is_early_delivery = F.col("received_at") == timestamp_at(7)
    counts.apply(
        deliveries._replace(
            log=deliveries.log.filter(
                ~is_early_delivery & (F.col("file_name") != "b.fits")
            )
        )
    )
    paths_before = counts.store.paths(COUNTS)
    assert counts.apply(deliveries) == [859]
    assert set(paths_before) < set(counts.store.paths(COUNTS))
    assert_same_rows(counts.read(), latest_valid_delivery_counts(awkward_dir))


def test_streamed_spectra_deduplicate_by_file_name(spark, data_dir):
    photon_counts, file_counts = Counter(), Counter()
    for first, *_ in group_deliveries_by_name(data_dir):
        spectrum = Counter((first.week_no, bin_no) for *_, bin_no in first.binned())
        photon_counts.update(spectrum)
        file_counts.update(spectrum.keys())
    expected = [(*key, n, file_counts[key]) for key, n in photon_counts.items()]
    assert_same_rows(streams.stream_event_file_spectra(spark, data_dir), expected)


def test_weekly_run_adds_all_events_to_stored_totals(spark, awkward_dir):
    stored_totals_sql = totals_sql.SUM_ARCHIVED_COUNTS.replace(
        select_integer_counts("archived_counts"), select_integer_counts("stored_totals")
    )
    counts_by_cell = defaultdict(
        lambda: [0] * 40,
        {
            row[:2]: list(row[2:])
            for row in collect_tuples(run_sql(awkward_dir, stored_totals_sql))
        },
    )
    for first, *_ in group_deliveries_by_name(awkward_dir):
        for _, ra, dec, mev in first.usable():
            counts = counts_by_cell[round(ra), round(dec)]
            if 0 <= mev < 4e5:
                counts[int(mev // 1e4)] += 1
    expected = [(*cell, *counts) for cell, counts in counts_by_cell.items()]
    assert_same_rows(totals.weekly_run_from_files(spark, awkward_dir), expected)


def test_published_csv_round_trips_and_ingest_is_idempotent(
    spark, awkward_dir, tmp_path
):
    deliveries = read_deliveries(spark, awkward_dir)
    archive = EventArchive(spark, str(tmp_path))
    archive.take_in(deliveries)
    assert_same_rows(
        read_photon_csv(spark, archive.csv_folder),
        archive.events().select("week_no", *MEASURE_COLUMNS),
    )
    assert (
        len(
            read_csv_rows(
                f"{archive.csv_folder}/week_no=864/batch_no=1", MEASURE_HEADERS
            )
        )
        == 7
    )
    assert_same_rows(
        archive.skipped().select("delivery_id", "status"),
        [
            (first.delivery_id, first.status)
            for first, *_ in group_deliveries_by_name(awkward_dir)
            if first.status != "ok"
        ],
    )
    mtimes_before = get_file_mtimes(tmp_path)
    EventArchive(spark, str(tmp_path)).take_in(deliveries)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_large_files_are_decoded_in_splits_across_tasks(spark, tmp_path):
    (tmp_path / "large one_w865_v1.fits").write_bytes(fits_files.event_file(EVENTS))
    (tmp_path / "cut_w865_v1.fits").write_bytes(fits_files.event_file(EVENTS)[:20_000])
    (tmp_path / "small_w866_v1.fits").write_bytes(fits_files.event_file(EVENTS[:5]))
    decoded_df = decode(
        Deliveries.from_folder(spark, str(tmp_path), piece_bytes=9001).contents
    )
    assert_same_rows(
        decoded_df, decode(Deliveries.from_folder(spark, str(tmp_path)).contents)
    )
    large_file_df = decoded_df.filter("week_no = 865 AND row_no IS NOT NULL")
    assert_same_rows(
        large_file_df.select("row_no", *MEASURE_COLUMNS),
        [(n, *event) for n, event in enumerate(EVENTS, 1)],
    )
    assert large_file_df.select(F.spark_partition_id()).distinct().count() > 1


def test_files_of_other_weeks_are_not_opened(spark, tmp_path):
    for week in (865, 866):
        (tmp_path / f"photons_w{week}_v1.fits").write_bytes(
            fits_files.event_file(EVENTS[:5])
        )
    deliveries = Deliveries.from_folder(spark, str(tmp_path))
    (tmp_path / "photons_w865_v1.fits").unlink()
    assert decode(deliveries.contents_of([866])).count() == 6


def test_scaled_integer_columns_are_decoded(spark):
    columns = (("TIME", "K"), ("RA", "I"), ("DEC", "J"), ("ENERGY", "B"))
    data = fits_files.event_file(
        [(7, 40, -8, 200)], columns=columns, heap=b"heap", TSCAL2=0.25, TZERO4=1000
    )
    deliveries = Deliveries.from_table(
        make_df(spark, [(1, 865, "a", timestamp_at(0), data)], SCHEMAS["event_files"])
    )
    assert collect_tuples(
        decode(deliveries.contents).filter("row_no = 1").select(*MEASURE_COLUMNS)
    ) == [(7, 10, -8, 1200)]


def test_data_source_splits_files_and_skips_or_fails_on_corrupt_input(spark, tmp_path):
    (tmp_path / "good.fits").write_bytes(fits_files.event_file(EVENTS))
    (tmp_path / "other.fits").write_bytes(fits_files.event_file(EVENTS, name="GTI"))
    (tmp_path / "page.fits").write_bytes(b"<html>404</html>")
    events = read_fits_events(spark, str(tmp_path), split_bytes=7001).withColumn(
        "task", F.spark_partition_id()
    )
    rows = collect_tuples(events.select("task", "row_no", *MEASURE_COLUMNS))
    assert_same_rows(
        [row[1:] for row in rows], [(n, *event) for n, event in enumerate(EVENTS, 1)]
    )
    assert len({row[0] for row in rows}) > 3
    with pytest.raises(PySparkException, match="page.fits: unreadable"):
        read_fits_events(spark, str(tmp_path), on_error="fail").count()
