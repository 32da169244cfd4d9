"""Photon CSV: a header ``TIME,RA,DEC,ENERGY`` and one photon per line, in a folder or a file per week.

Files are read as lines and split here, because Spark's CSV reader gives meaning to quotes and accepts
numbers such as ``1d``, and because a rejected line has to be kept exactly as it came.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.quality import is_on_sky
from skytally.functions.text import parse_decimal, add_pushdown_barrier
from skytally.sources.tables import MEASURE_HEADERS, MEASURE_COLUMNS, write_csv
from skytally.storage.folders import FileSystem

PADDING = " \t\r"

# Naming convention for weekly files in an unpartitioned folder.
WEEKLY_FILE = "photon_events_data_{}.txt"
WEEK_IN_FILE_NAME = r"\Aphoton_events_data_(-?[0-9]+)\.txt\z"

# Lines that are skipped rather than rejected: blanks, headers, and the placeholder in files with no events.
IGNORED_LINES = ("", ",".join(MEASURE_HEADERS), "No EVENTS found.")


def write_photon_csv(photons: DataFrame, folder: str) -> None:
    """Write CSV with a header, partitioned by week. Doubles round-trip exactly, including NaN and infinities."""
    csv_df = photons.select("week_no", *MEASURE_COLUMNS).toDF(
        "week_no", *MEASURE_HEADERS
    )
    write_csv(csv_df, folder, by=["week_no"])


def read_photon_csv(
    spark: SparkSession, path: str, week: int | None = None
) -> DataFrame:
    """Read well-formed photon CSV: the output of ``write_photon_csv``, or the files of a single ``week``.

    A malformed line fails the job. Use ``read_lines`` and ``parse_lines`` for files that may contain such lines.
    """
    fields = [f"{name} double" for name in MEASURE_HEADERS] + (
        ["week_no int"] if week is None else []
    )
    csv_df = spark.read.csv(path, ", ".join(fields), header=True, mode="FAILFAST")
    return csv_df.select(
        "week_no" if week is None else F.lit(week), *MEASURE_HEADERS
    ).toDF("week_no", *MEASURE_COLUMNS)


def restore_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines as text partitioned by week, escaping line feeds to keep each record on one line."""
    escaped_text = F.replace("line_text", F.lit("\n"), F.lit(r"\n"))
    lines.select("week_no", escaped_text.alias("line_text")).write.partitionBy(
        "week_no"
    ).text(folder, lineSep="\n")


def restore_weekly_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines in order to one file per week. This limits parallelism to one task per week."""
    file_system = FileSystem(lines.sparkSession, folder)
    file_system.make_folder(folder)
    sorted_lines = lines.repartition("week_no").sortWithinPartitions(
        "week_no", "file_id", "line_no"
    )
    with file_system.staging(folder) as staging_path:
        sorted_lines.select("week_no", "line_text").write.partitionBy("week_no").option(
            "maxRecordsPerFile", 0
        ).text(staging_path)
        for week_dir in file_system.names_in(staging_path):
            (part_file,) = file_system.names_in(f"{staging_path}/{week_dir}")
            file_system.move_unless_taken(
                f"{staging_path}/{week_dir}/{part_file}",
                f"{folder}/{WEEKLY_FILE.format(week_dir.partition('=')[2])}",
            )


def read_lines(
    spark: SparkSession, folder: str, weeks: Collection[int] | None = None
) -> DataFrame:
    """Read every line in a folder as ``line_text`` and ``week_no``. Files outside ``weeks`` are pruned.

    The week comes from the ``week_no=<week>`` partition or, in an unpartitioned folder, from a file name such as
    ``photon_events_data_865.txt``. In the latter case, files with non-matching names are skipped.
    """
    lines = spark.read.schema("line_text string").text(folder, lineSep="\n")
    week_from_name = F.regexp_extract("_metadata.file_name", WEEK_IN_FILE_NAME, 1)
    lines = lines.withColumn(
        "week_no",
        (F.col("week_no") if "week_no" in lines.columns else week_from_name).try_cast(
            "int"
        ),
    )
    return lines.filter(
        F.isnotnull("week_no") if weeks is None else F.col("week_no").isin(list(weeks))
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like ``read_lines``, adding ``file_path``, its hash ``file_id``, and a 1-based ``line_no``.

    Large files are still read in parallel: each task numbers its own split, and a first pass over the files
    computes each split's line offset.
    """
    lines = read_lines(spark, folder).select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_no"),
    )
    split_keys = ["file_path", "file_block_start"]
    split_stats = lines.groupBy(split_keys).agg(
        F.count("*").alias("n_lines"), F.min("read_no").alias("first_read_no")
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("n_lines")
    offsets = split_stats.select(
        *split_keys, (lines_before + 1 - F.col("first_read_no")).alias("shift")
    )
    return lines.join(offsets, split_keys).select(
        "file_path",
        F.xxhash64("file_path").alias("file_id"),
        (F.col("read_no") + F.col("shift")).alias("line_no"),
        "week_no",
        "line_text",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop ignored lines and parse the rest, adding the four measures and a rejection ``reason``.

    The reason is ``field_count``, ``not_a_number`` or ``off_sky``, or null for a valid photon. An unparseable time
    becomes null and does not reject the line.
    """
    measures = {
        name: parse_decimal(F.get("fields", i), PADDING)
        for i, name in enumerate(MEASURE_COLUMNS)
    }
    reason = (
        F.when(F.col("n_fields") != len(MEASURE_COLUMNS), "field_count")
        .when(
            F.isnull("ra_deg") | F.isnull("dec_deg") | F.isnull("energy_mev"),
            "not_a_number",
        )
        .when(~is_on_sky(), "off_sky")
    )
    data_lines = lines.filter(
        ~F.btrim("line_text", F.lit(PADDING)).isin(*IGNORED_LINES)
    )
    tokenized_lines = data_lines.withColumn("fields", F.split("line_text", ","))
    parsed_lines = tokenized_lines.select(
        *lines.columns, add_pushdown_barrier(n_fields=F.size("fields"), **measures)
    )
    return parsed_lines.withColumn("reason", reason).drop("n_fields")


def extract_valid_photons(lines: DataFrame) -> DataFrame:
    """Return the valid photon records, with parsed measures in place of the raw text."""
    return parse_lines(lines).filter(F.isnull("reason")).drop("reason", "line_text")
