"""Schemas and I/O for the mission's Parquet tables. Explicit schemas avoid a schema inference job per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.functions.energy import DEFAULT_BINS, EnergyBins

MEASURE_COLUMNS = ("time_met", "ra_deg", "dec_deg", "energy_mev")
MEASURES_SCHEMA = ", ".join(f"{name} double" for name in MEASURE_COLUMNS)

# Column names of the four measures in event files and photon CSV files.
MEASURE_HEADERS = ("TIME", "RA", "DEC", "ENERGY")

# Write empty lists as empty fields. Numbers need no trimming, which would double the cost of writing them.
CSV_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Min/max statistics are enough for row group pruning. For range predicates on measured values, dictionary
# filtering never prunes a row group and takes longer than reading it.
PARQUET_READ_OPTIONS = {"parquet.filter.dictionary.enabled": "false"}


def bin_schema(value_type: str, bins: EnergyBins = DEFAULT_BINS) -> str:
    """Return the DDL schema string for the bin columns of a wide table."""
    return ", ".join(f"{name} {value_type}" for name in bins.columns)


SCHEMAS = {
    "photons": f"week_no int, {MEASURES_SCHEMA}",
    "event_files": "delivery_id bigint, week_no int, file_name string, received_at timestamp, file_bytes binary",
    "photon_lines": "file_id bigint, week_no int, line_no bigint, line_text string",
    "stored_totals": f"ra_deg float, dec_deg float, {bin_schema('float')}",
    "archived_counts": f"week_no int, ra_deg float, dec_deg float, {bin_schema('float')}",
    "archived_listings": f"week_no int, ra_deg double, dec_deg double, {bin_schema('string')}",
    "pointing_history": (
        "week_no int, start_met double, stop_met double, livetime_s double, "
        "axis_ra_deg double, axis_dec_deg double, data_quality int"
    ),
    "sky_markers": (
        "marker_id bigint, marker_name string, ra_deg double, dec_deg double, radius_deg double, source_kind string"
    ),
    "run_requests": (
        "request_id bigint, submitted_at timestamp, week_no int, "
        "grid_precision int, bin_width_mev int, max_energy_mev int, overwrite_counts boolean"
    ),
}


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet file or folder with all columns, including partition columns, in schema order."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(struct_type).options(**PARQUET_READ_OPTIONS).parquet(path)
    return df if df.columns == struct_type.names else df.selectExpr(struct_type.names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a mission table, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a mission table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_photons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photons")


def write_table(df: DataFrame, folder: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table partitioned on the ``by`` columns and read it back."""
    df.write.partitionBy(*by).parquet(folder)
    return read_parquet(df.sparkSession, folder, df.schema)


def write_csv(df: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new folder, partitioned on the ``by`` columns."""
    df.write.partitionBy(*by).options(**CSV_WRITE_OPTIONS).csv(folder, header=True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).selectExpr(null_exprs).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read a path, returning an empty DataFrame if it does not exist. All other errors propagate."""
    try:
        return spark.read.load(path, format, schema, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, schema)
