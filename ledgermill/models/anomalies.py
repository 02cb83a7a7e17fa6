"""Transaction anomaly scoring against per-sender, per-recipient and per-day baselines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.dates import utc_day
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.feed import PAYMENT_COLUMNS, get_latest_transactions
from ledgermill.sources.tables import TXS
from ledgermill.storage.scratch import save

_METRICS = ("value", "gas", "gas_price")
# Each entry is (peer group name, grouping key, metrics to score).
_PEER_GROUPS = (
    ("day", "day", ("gas_price",)),
    ("sender", "from_address", _METRICS),
    ("recipient", "to_address", ("value", "gas")),
)
# Weight of the global prior in pseudo-observations, to avoid overfitting small peer groups.
_PRIOR_PEERS = 3
# Variance floor, so differences of a few percent are never anomalous even among uniform peers.
_MIN_LOG_VARIANCE = 0.01


def score_anomalies(txs: DataFrame) -> DataFrame:
    """Compute anomaly scores for the latest version of each transaction.

    Value, gas and gas price are compared with the transaction's peer groups on a log scale. Peer
    statistics are leave-one-out so that a large outlier cannot mask itself. Zeros and nulls are
    not scored. ``value_z``, ``gas_z`` and ``gas_price_z`` hold each metric's most extreme z-score,
    ``anomaly_score`` is their Euclidean norm, and ``reason`` names the largest contributor, such as
    'value for sender'.
    """
    latest = get_latest_transactions(txs, *PAYMENT_COLUMNS, "gas", "gas_price")
    log_columns = {
        f"log_{metric}": F.ln(F.col(metric).cast("double")) for metric in _METRICS
    }
    features = save(
        latest.withColumns({"day": utc_day(), **log_columns}),
        **{f"mean_{metric}": F.avg(f"log_{metric}") for metric in _METRICS},
        **{f"variance_{metric}": F.var_pop(f"log_{metric}") for metric in _METRICS},
    )
    scored = features.frame
    metric_scores = {metric: [] for metric in _METRICS}
    for group, key, metrics in _PEER_GROUPS:
        moments = [
            _moments(metric, features.measures).alias(f"{group}_{metric}")
            for metric in metrics
        ]
        peer_stats = features.frame.groupBy(key).agg(*moments)
        scored = lookup_join(scored, peer_stats, key, "left", counted_on=features.frame)
        for metric in metrics:
            name = f"{group}_{metric}"
            scored = scored.withColumn(
                name, _peer_z_score(metric, F.col(name), features.measures)
            )
            metric_scores[metric].append(
                _anomaly_struct(F.col(name), f"{metric} for {group}")
            )

    max_scores = {
        f"{metric}_finding": F.greatest(*metric_scores[metric]) for metric in _METRICS
    }
    top_score = F.greatest(*max_scores)
    return scored.withColumns(max_scores).select(
        *latest.columns,
        *(F.col(f"{metric}_finding.z").alias(f"{metric}_z") for metric in _METRICS),
        F.sqrt(sum(F.col(f"{name}.size") ** 2 for name in max_scores)).alias(
            "anomaly_score"
        ),
        F.when(top_score["size"] > 0, top_score["reason"]).alias("reason"),
    )


def _deviation(metric: str, global_stats: Mapping[str, float | None]) -> Column:
    return F.col(f"log_{metric}") - (global_stats[f"mean_{metric}"] or 0.0)


def _moments(metric: str, global_stats: Mapping[str, float | None]) -> Column:
    """Aggregate the count, sum and sum of squares of a group's deviations from the global mean."""
    deviation = _deviation(metric, global_stats)
    return F.struct(
        F.count(deviation).alias("count"),
        F.sum(deviation).alias("sum"),
        F.sum(deviation**2).alias("squares"),
    )


def _peer_z_score(
    metric: str, moments: Column, global_stats: Mapping[str, float | None]
) -> Column:
    """Compute a row's leave-one-out z-score within its peer group."""
    deviation = _deviation(metric, global_stats)
    effective_count = moments["count"] - 1 + _PRIOR_PEERS
    mean = (moments["sum"] - deviation) / effective_count
    prior_sum_sq = _PRIOR_PEERS * (global_stats[f"variance_{metric}"] or 0.0)
    # The prior contributes its variance, but a group's offset from the global mean is part of its
    # baseline and must not count as variance.
    peer_count = F.greatest(moments["count"] - 1, F.lit(1))
    sum_sq = (
        moments["squares"]
        - deviation**2
        - (moments["sum"] - deviation) ** 2 / peer_count
    )
    variance = F.greatest(
        (sum_sq + prior_sum_sq) / effective_count, F.lit(_MIN_LOG_VARIANCE)
    )
    return (deviation - mean) / F.sqrt(variance)


def _anomaly_struct(z_score: Column, reason: str) -> Column:
    magnitude = F.coalesce(F.abs(z_score), F.lit(0.0))
    return F.struct(
        magnitude.alias("size"), z_score.alias("z"), F.lit(reason).alias("reason")
    )


def tx_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transaction value, gas and gas price against sender, recipient and daily baselines."""
    return score_anomalies(TXS.read(spark, data_dir))
