"""Cluster senders by transaction behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.numbers import ETHER, exact_mean, wei_to_units, sum_or_zero
from ledgermill.sources.tables import TXS
from ledgermill.storage.scratch import save

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12
# K-means always converges, so an iteration limit could only stop it prematurely.
_UNLIMITED_ITERATIONS = 2**31 - 1


def build_sender_features(txs: DataFrame) -> DataFrame:
    """Aggregate transaction count, distinct recipients, total value and mean gas per sender.

    Transactions with a null sender or gas are excluded.
    """
    return (
        txs.where(all_not_null("from_address", "gas"))
        .groupBy("from_address")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_distinct("to_address").alias("recipients"),
            sum_or_zero("value").alias("total_value"),
            exact_mean("gas").alias("avg_gas"),
        )
    )


def segment_senders(
    txs: DataFrame, segments: int = 6, num_starts: int = 2
) -> DataFrame:
    """Return each sender's features and ``segment``, using k-means on standardised log features.

    Each fit runs to convergence but may reach a poor local optimum, so the lowest-cost model from
    ``num_starts`` initialisations is used.
    """
    features = [
        F.log1p(metric)
        for metric in (
            "tx_count",
            "recipients",
            wei_to_units("total_value", ETHER),
            "avg_gas",
        )
    ]
    senders = save(
        build_sender_features(txs),
        **{f"mean_{i}": F.avg(feature) for i, feature in enumerate(features)},
        **{f"spread_{i}": F.stddev_pop(feature) for i, feature in enumerate(features)},
    )
    scaled_features = [
        (feature - senders.measures[f"mean_{i}"]) / stddev
        for i, feature in enumerate(features)
        if (stddev := senders.measures[f"spread_{i}"] or 0) > _MIN_SPREAD
    ]
    if not scaled_features:
        return senders.frame.withColumn("segment", F.lit(0))

    features_df = senders.frame.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, solver="row", maxIter=_UNLIMITED_ITERATIONS, predictionCol="segment"
    )
    models = (
        kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(num_starts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def sender_segments(spark: SparkSession, data_dir: str, segments: int = 6) -> DataFrame:
    """Segment senders by transaction count, distinct recipients, value and gas."""
    return segment_senders(TXS.read(spark, data_dir), segments)
