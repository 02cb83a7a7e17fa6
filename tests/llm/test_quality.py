"""Tests for quality filters and their robust estimators. Low-quality samples are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgermill.llm.documents import read_table
from ledgermill.llm.jobs import document_quality
from ledgermill.llm.quality import drop_low_quality, evaluate_quality
from ledgermill.llm.robust import fit_mcd
from ledgermill.storage.scratch import checkpoint
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_rows,
    prose,
)

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_distinct_words(count: int) -> str:
    return " ".join(map(str, range(count)))


def test_statistics_and_base_rules_match_reference(spark):
    boundary_texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        *(f"{make_distinct_words(n)} {make_distinct_words(5)}" for n in (44, 45)),
    ]
    assert [reference_statistics(text)[-1] for text in boundary_texts] == [
        True,
        False,
        True,
        False,
    ]
    rows = make_edge_case_rows(
        [
            *boundary_texts,
            "a b\n\n \n \na b\na b \na b\r\n#é*",
            "x x x x x",
            "x x x x x x",
        ]
    )
    statistics = [(doc_id, *reference_statistics(text or "")) for doc_id, text in rows]
    # There are too few documents to form a peer group, so only the base rules apply.
    expected = [(*row, not row[-1], None) for row in statistics]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    assert_rows_equal(
        quality_df.select("doc_id", *BASE_STAT_COLUMNS, "kept", "distance"), expected
    )


def test_outliers_are_detected_per_language_and_source(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    good_rows = [
        *((n, prose(n, 60 + 3 * n), "en", "news") for n in range(80)),
        *((n, make_table_text(n), "en", None) for n in range(100, 180)),
        *((n, prose(n, n - 100), None, f"blog{n}") for n in range(200, 280)),
        *[(None, prose(300), "en", "news")] * 2,
    ]
    bad_rows = [
        *((n, make_table_text(n), "en", "news") for n in range(12)),
        *((n, make_table_text(400), "en", "news") for n in range(400, 600)),
        (None, make_table_text(600), None, "blog200"),
        (601, prose(601), "en", None),
        (602, None, "en", "news"),
    ]
    docs_df = make_documents_df(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text", "lang", "source"), good_rows)


def test_small_sources_and_rare_languages_fall_back_to_broader_groups(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    good_rows = [
        *((n, prose(n, 60 + n), "en", f"news{n % 2}") for n in range(300)),
        *((n, make_table_text(n), "de", "prices") for n in range(300, 360)),
        # Tabular text is typical for this language, though not for the corpus as a whole.
        (360, make_table_text(360), "de", "blog"),
        (361, prose(361), "en", "blog"),
        (362, prose(362), "eu", "blog"),
        (363, prose(363), None, None),
    ]
    bad_rows = [
        *((n, make_table_text(n), "en", "spam") for n in range(400, 405)),
        *((n, make_table_text(n % 3), "en", "copies") for n in range(500, 700)),
        *((n, make_table_text(700), "eu", f"mirror{n}") for n in range(700, 760)),
        (760, make_table_text(760), None, None),
        (761, prose(761), "de", "blog"),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, good_rows + bad_rows))
    expected = [(row[0], row in good_rows, False, True) for row in good_rows + bad_rows]
    assert_rows_equal(
        quality_df.select("doc_id", "kept", "base_failed", F.isnotnull("distance")),
        expected,
    )


def reference_concentration_steps(
    points: np.ndarray, initial_subset: np.ndarray
) -> np.ndarray:
    subset = initial_subset
    for _ in range(50):
        centered = points - subset.mean(axis=0)
        distances = (centered @ np.linalg.inv(np.cov(subset.T)) * centered).sum(axis=1)
        subset = points[distances.argsort()[: len(points) * 3 // 4]]
    return subset


def test_mcd_estimate_matches_exact_concentration_steps(spark, as_if_large):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.6], [1.6, 1]])
    clean = rng.multivariate_normal([10, -3], covariance, 4000)
    # The added outliers are in the normal range on each axis and only violate the correlation.
    contaminated = np.vstack([clean[:800], rng.normal([13, -5], 0.3, (150, 2))])
    groups = {"clean": clean, "tainted": contaminated, "constant": np.ones((5, 2))}
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points = checkpoint(
        spark.createDataFrame(rows, "group string, point array<double>")
    )
    models = dict(fit_mcd(points, [0.01, 0.01]).collect())

    def get_fitted_covariance(name: str) -> np.ndarray:
        whitening = np.reshape(models[name].whitening, (2, 2))
        return np.linalg.inv(whitening.T @ whitening)

    subsets = [
        reference_concentration_steps(contaminated, rng.choice(contaminated, 5, False))
        for _ in range(20)
    ]
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    np.testing.assert_allclose(
        models["tainted"].center, best_subset.mean(axis=0), atol=0.03
    )
    scale = get_fitted_covariance("tainted") / np.cov(best_subset.T)
    np.testing.assert_allclose(scale, scale.mean(), rtol=0.02)
    np.testing.assert_allclose(get_fitted_covariance("clean"), covariance, rtol=0.1)
    np.testing.assert_allclose(
        get_fitted_covariance("constant"), np.eye(2) * 1e-4, atol=1e-12
    )


def test_quality_filter_agrees_with_labels(spark, big_sample_ledger):
    labels_df = read_table(spark, big_sample_ledger, "labels")
    base_passed_df = document_quality(spark, big_sample_ledger).where("NOT base_failed")
    labelled_df = base_passed_df.join(labels_df, "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.02


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_empty_documents_df(spark)).collect() == []
