"""Predict a scam's category from the words in its names and URLs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import all_not_null
from ledgermill.operators.joins import lookup_join
from ledgermill.sources.tables import LISTINGS
from ledgermill.storage.runs import Run
from ledgermill.storage.scratch import MaterializedFrame, checkpoint, save

CATEGORIES = ("Phishing", "Scamming", "Fake ICO")


def predict_categories(listings: DataFrame, min_scams_per_word: int = 3) -> DataFrame:
    """Return ``known_category``, ``held_out`` and ``predicted_category`` for each scam.

    A category is known if all of a scam's non-null categories agree on one of ``CATEGORIES``. The
    model is naive Bayes on each scam's distinct words. Scams whose id ends in 0 or 5 are held out
    of training. The vocabulary stays in a DataFrame, so it scales with the listings. Words found in
    fewer than ``min_scams_per_word`` training scams are ignored to avoid overfitting to individual
    scams.
    """
    unique_category = F.when(F.min("category") == F.max("category"), F.min("category"))
    label = F.when(~F.col("held_out"), F.col("known_category"))
    scams = save(
        listings.groupBy("scam_id")
        .agg(
            F.when(unique_category.isin(*CATEGORIES), unique_category).alias(
                "known_category"
            )
        )
        .withColumn("held_out", F.right("scam_id", F.lit(1)).isin("0", "5")),
        **{category: F.count_if(label == category) for category in CATEGORIES},
    )
    train_categories = [category for category in CATEGORIES if scams.measures[category]]
    if not train_categories:
        return scams.frame.withColumn("predicted_category", F.lit(None).cast("string"))

    words = checkpoint(_tokenize_listings(listings))
    vocabulary = save(
        lookup_join(words, scams.where(all_not_null(label)), "scam_id")
        .groupBy("word")
        .agg(
            *(
                F.count_if(label == category).alias(category)
                for category in train_categories
            )
        )
        .where(
            sum(F.col(category) for category in train_categories) >= min_scams_per_word
        ),
        **{category: F.sum(category) for category in train_categories},
    )
    log_likelihoods = [
        F.sum(_log_likelihood(name, vocabulary)).alias(name)
        for name in train_categories
    ]
    category_scores = (
        lookup_join(words, vocabulary, "word").groupBy("scam_id").agg(*log_likelihoods)
    )
    log_posteriors = [
        F.struct(
            (
                F.coalesce(category, F.lit(0.0)) + math.log(scams.measures[category])
            ).alias("score"),
            F.lit(category).alias("category"),
        )
        for category in train_categories
    ]
    prediction = F.array_max(F.array(*log_posteriors))["category"].alias(
        "predicted_category"
    )
    return scams.frame.join(category_scores, "scam_id", "left").select(
        *scams.frame.columns, prediction
    )


def _tokenize_listings(listings: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", "scam_name", "url"))
    word = F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)).alias("word")
    return listings.select("scam_id", word).distinct()


def _log_likelihood(category: str, vocabulary: MaterializedFrame) -> Column:
    """Return the log-likelihood of a word given a category, with Laplace (add-one) smoothing."""
    smoothed_total = (vocabulary.measures[category] or 0) + vocabulary.rows
    return F.log1p(category) - math.log(max(smoothed_total, 1))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled holdout ``scams`` and the ``accuracy`` on them."""
    is_correct = F.col("predicted_category") == F.col("known_category")
    return predictions.where(F.col("held_out") & all_not_null("known_category")).agg(
        F.count("*").alias("scams"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def scam_category_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_scams_per_word: int = 3,
) -> DataFrame:
    """Predict scam categories from names and URLs to fill in missing or invalid ones."""
    predictions = checkpoint(
        predict_categories(LISTINGS.read(spark, data_dir), min_scams_per_word)
    )
    run = Run(spark, "scam_category_classifier", output_dir)
    run.write_json("quality", evaluate_predictions(predictions))
    return predictions
