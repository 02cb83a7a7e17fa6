"""Document quality filters: two fixed rules, plus outlier detection per language and source.

Fixed thresholds on word length or symbol ratio suit one kind of text but reject all of another.
Instead, each document's statistics are compared with those of its peer group, using a robust
estimator that tolerates up to 25% contamination.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName
from ledgermill.llm.documents import to_keyed_rows, row_key, sanitize_text
from ledgermill.llm.robust import fit_mcd, squared_mahalanobis
from ledgermill.llm.workers import apply_scalar_udf
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import as_table, save

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Far above the usual Gaussian cutoffs, because the statistics of good text are heavy-tailed.
MAX_DISTANCE = 7.0
MIN_PEERS = 50

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_INPUT_COLUMNS = ("text", "lang", "source")

# Feature expressions and the minimum spread a model assumes for each. Log and arcsine square root
# transforms make the features roughly normal; the added constants smooth them for short texts.
_FEATURE_MIN_SPREADS = {
    "ln(1 + n_words)": 0.5,
    "ln((word_chars + 100) / (n_words + 20))": 0.05,
    "asin(sqrt(n_symbols / (word_chars + 100)))": 0.025,
    "asin(sqrt(n_dup_lines / (n_lines + 2)))": 0.1,
    "asin(sqrt(n_repeat_words / (n_words + 20)))": 0.1,
}


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, all 0 for null text.

    Words are split on ASCII whitespace. ``word_chars`` counts the code points in the ``n_words``
    words, and ``n_symbols`` counts those in ``#*$%&|<>``. ``n_lines`` counts non-blank lines, of
    which ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    a 5-gram that occurs more than once.
    """
    return_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return apply_scalar_udf(
        _compute_text_counts, sanitize_text(text).cast("binary"), return_schema
    )


def evaluate_quality(
    docs: DataFrame, max_distance: float = MAX_DISTANCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return each document's ``doc_id``, text statistics and ``kept`` flag.

    ``base_failed`` is true if a document has fewer than ten words (including null or empty text)
    or more than 20% repeated words. Other documents are kept unless their Mahalanobis ``distance``
    from their peer group exceeds ``max_distance``. Peers are documents that passed the base rules
    and share a ``lang`` and ``source``, compared null-safely. A source with fewer than
    ``min_peers`` falls back to its language, and then to the whole corpus. If the corpus also has
    too few, ``distance`` is null and no outliers are flagged. Documents with identical statistics
    count as one peer, so heavy duplication doesn't bias the model.

    Returns one row per input row, including duplicates, with a ``row_key`` for joining back. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stats_df = as_table(
        docs.select(
            row_key(*_INPUT_COLUMNS),
            "lang",
            "source",
            text_statistics("text").alias("counts"),
        )
        .select("row_key", F.struct("lang", "source").alias("origin"), "counts.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    ).withColumn("point", F.array(*map(F.expr, _FEATURE_MIN_SPREADS)))
    models_df = _fit_peer_models(stats_df.where(~F.col("base_failed")), min_peers)
    is_outlier = F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return (
        lookup_join(stats_df, models_df, "origin", "left")
        .withColumn("distance", F.sqrt(squared_mahalanobis(len(_FEATURE_MIN_SPREADS))))
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .select(
            "row_key.doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "distance",
            "row_key",
        )
    )


def drop_low_quality(
    docs: DataFrame, max_distance: float = MAX_DISTANCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all of their original columns."""
    rejected_df = (
        evaluate_quality(docs, max_distance, min_peers)
        .where(~F.col("kept"))
        .select("row_key")
    )
    keyed_df = to_keyed_rows(docs, *_INPUT_COLUMNS)
    return lookup_join(keyed_df, rejected_df.distinct(), "row_key", "left_anti").select(
        "row.*"
    )


def _fit_peer_models(passed_df: DataFrame, min_peers: int) -> DataFrame:
    """Fit a ``model`` for each ``origin`` on its most specific group with enough peers."""
    lang = F.col("origin.lang")
    source = F.col("origin.source")
    null_col = F.lit(None)
    # The width field distinguishes an actual null language or source from a rolled-up one.
    rollup_groups = (
        F.struct(
            F.lit(level).alias("width"), keys[0].alias("lang"), keys[1].alias("source")
        )
        for level, keys in enumerate(
            [(lang, source), (lang, null_col), (null_col, null_col)]
        )
    )
    group = F.explode(F.array(*rollup_groups)).alias("group")
    members_df = as_table(passed_df.select(group, "point").distinct())
    eligible_df = members_df.groupBy("group").count().where(F.col("count") >= min_peers)
    candidates_df = lookup_join(
        passed_df.select("origin").distinct().select("*", group), eligible_df, "group"
    )
    origin_groups = save(
        candidates_df.groupBy("origin").agg(F.min("group").alias("group"))
    )
    selected_groups_df = origin_groups.frame.select("group").distinct()
    peers_df = save(
        lookup_join(members_df, selected_groups_df, "group", "left_semi")
    ).frame
    models_df = fit_mcd(peers_df, list(_FEATURE_MIN_SPREADS.values()))
    return lookup_join(origin_groups.frame, models_df, "group").select(
        "origin", "model"
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    # On bytes, split() and strip() only recognize ASCII whitespace.
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(_WINDOW_WORDS)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), int) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS)))
