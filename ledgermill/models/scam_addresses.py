"""Classify scam recipient addresses from their transaction behaviour."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.functions.dates import DAY_SECONDS
from ledgermill.functions.numbers import ETHER, wei_to_units
from ledgermill.functions.text import normalize_address
from ledgermill.reports.addresses import explode_parties
from ledgermill.sources.feed import PAYMENT_COLUMNS, distinct_addresses
from ledgermill.sources.tables import CONTRACTS, LISTINGS, TXS
from ledgermill.storage.runs import Run
from ledgermill.storage.scratch import save

_MIN_DISTINCT_SENDERS = 3
_HOLDOUT_SUFFIXES = ("0", "1", "2", "3")
# Manually entered amounts tend to be multiples of 0.01 ether; bots forward arbitrary balances.
_ROUND_AMOUNT_SUFFIX = "0" * 16


def build_recipient_features(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build ``features`` for each non-contract address with at least three distinct senders.

    A scam address typically receives round amounts from many new accounts within a few weeks, then
    sends its balance to a few addresses in a few transactions. No feature uses the scam list.
    """
    log_value = F.log1p(wei_to_units("value", ETHER // 1000))
    is_round_amount = F.col("value").cast("string").endswith(_ROUND_AMOUNT_SUFFIX)
    direction_stats = F.struct(
        F.count("*").alias("txs"),
        F.count_distinct("other").alias("parties"),
        F.avg(log_value).alias("log_value"),
        F.stddev_pop(log_value).alias("value_spread"),
        F.avg(is_round_amount.cast("int")).alias("typed_share"),
        F.avg(F.log1p("nonce")).alias("log_nonce"),
        F.min("block_timestamp").alias("first"),
        F.max("block_timestamp").alias("last"),
    )
    is_sender = F.col("is_sender")
    return (
        explode_parties(txs.select(*PAYMENT_COLUMNS, "nonce"))
        .groupBy("address", is_sender)
        .agg(direction_stats.alias("side"))
        .groupBy("address")
        .agg(
            F.max(F.when(~is_sender, F.col("side"))).alias("got"),
            F.max(F.when(is_sender, F.col("side"))).alias("sent"),
        )
        .where(F.col("got.parties") >= _MIN_DISTINCT_SENDERS)
        .join(distinct_addresses(contracts), "address", "left_anti")
        .select("address", _feature_array().alias("features"))
    )


def _feature_array() -> Column:
    def log_span_days(direction: str) -> Column:
        return F.log1p(
            (F.col(f"{direction}.last") - F.col(f"{direction}.first")) / DAY_SECONDS
        )

    stat_names = ("log_value", "typed_share", "log_nonce")
    features = [
        *(
            F.log1p(name)
            for name in ("got.txs", "got.parties", "sent.txs", "sent.parties")
        ),
        *(
            F.col(f"{direction}.{name}")
            for direction in ("got", "sent")
            for name in stat_names
        ),
        F.col("got.value_spread"),
        log_span_days("got"),
        log_span_days("sent"),
        F.isnull("sent"),
        F.col("sent.first") < F.col("got.first"),
        F.col("sent.last") >= F.col("got.last"),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def score_recipients(
    txs: DataFrame, listings: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Estimate each eligible recipient's probability of being listed, using logistic regression.

    Addresses ending in 0 to 3 are held out, so their labels do not affect any score. Listed
    addresses are matched ignoring case and surrounding spaces.

    Columns: ``address``, ``is_listed``, ``held_out`` and ``score``.
    """
    listed_addresses = listings.select(
        normalize_address("address").alias("listed")
    ).distinct()
    is_training = ~F.col("held_out")
    is_listed = F.col("is_listed")
    recipients = save(
        build_recipient_features(txs, contracts)
        .join(listed_addresses, normalize_address("address") == F.col("listed"), "left")
        .select(
            "address",
            all_not_null("listed").alias("is_listed"),
            F.right("address", F.lit(1)).isin(*_HOLDOUT_SUFFIXES).alias("held_out"),
            "features",
        ),
        listed_share=F.avg(F.when(is_training, is_listed.cast("int"))),
    )
    columns = ("address", "is_listed", "held_out")
    listed_share = recipients.measures["listed_share"] or 0.0
    if listed_share in (0.0, 1.0):
        return recipients.frame.select(*columns, F.lit(listed_share).alias("score"))

    examples = recipients.frame.withColumns(
        {"features": array_to_vector("features"), "label": is_listed.cast("double")}
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, tol=1e-4, predictionCol="score"
    )
    return (
        regression.fit(examples.where(is_training))
        .transform(examples)
        .select(*columns, "score")
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: ``addresses``, ``listed`` and ``area_under_roc``."""
    holdout = scores.where("held_out").selectExpr("double(is_listed) AS label", "score")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        holdout
    )
    has_both_classes = F.min("label") < F.max("label")
    return holdout.agg(
        F.count("*").alias("addresses"),
        F.count_if(F.col("label") == 1).alias("listed"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )


def scam_address_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score addresses by behavioural similarity to listed scams to detect unlisted ones."""
    txs = TXS.read(spark, data_dir)
    listings = LISTINGS.read(spark, data_dir)
    scores = score_recipients(txs, listings, CONTRACTS.read(spark, data_dir))
    Run(spark, "scam_address_classifier", output_dir).write_json(
        "quality", evaluate_scores(scores)
    )
    return scores
