"""Classify the source kind of each marker from aggregate features of the photons in its circle."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.mission_time import WEEK, period_number
from skytally.functions.quality import is_valid_timed_photon
from skytally.operators.circles import (
    join_photons_to_circles,
    filter_usable_markers,
    max_squared_chord,
)
from skytally.storage.workspace import checkpointed

ENERGY_THRESHOLDS_MEV = (300, 1000, 3000, 10_000)
DISTANCE_THRESHOLDS_DEG = (0.1, 0.2, 0.4)
TEST_SPLIT_MODULUS = 4


def fold() -> Column:
    """Assign the split: ``unlabelled`` if ``source_kind`` is null, ``test`` for every fourth marker id, else ``train``."""
    is_test = F.col("marker_id") % TEST_SPLIT_MODULUS == 0
    return (
        F.when(F.isnull("source_kind"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )


def build_marker_features(photons: DataFrame, markers: DataFrame) -> DataFrame:
    """Compute count, density, spectrum, spread and variability features for each marker that has photons."""
    energy = F.col("energy_mev")
    squared_chord = F.col("squared_chord")
    photon_features = {
        "log_energy": F.log(F.greatest(energy, F.lit(1.0))),
        "spread": squared_chord / F.col("reach"),
        **{
            f"harder_{k}": (energy >= mev).cast("int")
            for k, mev in enumerate(ENERGY_THRESHOLDS_MEV)
        },
        **{
            f"closer_{k}": (squared_chord <= max_squared_chord(F.lit(d))).cast("int")
            for k, d in enumerate(DISTANCE_THRESHOLDS_DEG)
        },
    }
    weekly_totals = (
        join_photons_to_circles(
            photons.filter(is_valid_timed_photon()), filter_usable_markers(markers)
        )
        .groupBy("marker_id", "reach", period_number(WEEK))
        .agg(
            F.count("*").alias("n"),
            *(F.sum(feature).alias(name) for name, feature in photon_features.items()),
        )
    )
    weekly_count = F.col("n").cast("double")
    total_count = F.sum("n")
    # Probability that two photons fall in the same week. Unbiased by Poisson noise, so faint sources are comparable.
    same_week_prob = F.try_divide(
        F.sum(weekly_count * (weekly_count - 1)), total_count * (total_count - 1.0)
    )
    return weekly_totals.groupBy("marker_id").agg(
        total_count.alias("n_photons"),
        (total_count / F.max("reach")).alias("density"),
        same_week_prob.alias("variability"),
        *((F.sum(name) / total_count).alias(name) for name in photon_features),
    )


def classify(
    photons: DataFrame, markers: DataFrame, n_trees: int = 40, seed: int = 0
) -> DataFrame:
    """Train a random forest and return each usable marker with its ``fold``, ``source_kind`` and ``predicted_kind``."""
    features = build_marker_features(photons, markers)
    feature_cols = features.columns[1:]
    labels = filter_usable_markers(markers).select(
        "marker_id", fold().alias("fold"), "source_kind"
    )
    examples = checkpointed(
        labels.join(features, "marker_id", "left").fillna(0, feature_cols)
    )
    train = examples.filter(F.col("fold") == "train")
    if train.isEmpty():
        predictions = examples.withColumn("predicted_kind", F.lit(None).cast("string"))
    else:
        label_indexer = StringIndexer(inputCol="source_kind", outputCol="label").fit(
            train
        )
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            RandomForestClassifier(
                numTrees=n_trees, maxDepth=5, minInstancesPerNode=2, seed=seed
            ),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_kind",
                labels=label_indexer.labels,
            ),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(label_indexer.transform(train))
            .transform(examples)
        )
    return predictions.select(
        "marker_id", "n_photons", "fold", "source_kind", "predicted_kind"
    )


def accuracy(predictions: DataFrame, min_photons: int = 30) -> DataFrame:
    """Return one row with the test accuracy, both overall and for markers with at least ``min_photons``."""
    is_correct = (F.col("predicted_kind") == F.col("source_kind")).cast("double")
    is_bright = F.col("n_photons") >= min_photons
    return predictions.filter(F.col("fold") == "test").agg(
        F.count("*").alias("n_test"),
        F.avg(is_correct).alias("accuracy"),
        F.count_if(is_bright).alias("n_bright_test"),
        F.avg(F.when(is_bright, is_correct)).alias("bright_accuracy"),
    )
