"""Weekly data quality metrics for the photon table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.energy import DEFAULT_BINS, EnergyBins
from skytally.functions.mission_time import week_start
from skytally.functions.quality import defect
from skytally.sources.tables import MEASURE_COLUMNS


def build_quality_report(
    photons: DataFrame, bins: EnergyBins = DEFAULT_BINS
) -> DataFrame:
    """Count each week's rows by defect type, plus the valid rows that are out of bin range, late or duplicates."""

    def count_where(condition: Column, weight: Column = F.col("n_copies")) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    deduplicated = photons.groupBy("week_no", *MEASURE_COLUMNS).agg(
        F.count("*").alias("n_copies")
    )
    is_valid = F.isnull("defect")
    is_late = (F.col("time_met") >= 0) & (F.col("time_met") < week_start())
    return (
        deduplicated.withColumn("defect", defect())
        .groupBy("week_no")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count_where(F.col("defect") == "missing").alias("n_missing"),
            count_where(F.col("defect") == "off_sky").alias("n_off_sky"),
            count_where(is_valid).alias("n_usable"),
            count_where(is_valid & ~bins.covers()).alias("n_out_of_range"),
            count_where(is_valid & is_late).alias("n_late"),
            count_where(is_valid, F.col("n_copies") - 1).alias("n_repeated"),
        )
    )
