"""Tests for sharding: exact shard sizes, uniform shuffling, and plans without Python UDFs."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgermill.llm.hypergeometric import hypergeometric
from ledgermill.llm.sharding import (
    sample_allocation_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_empty_documents_df,
    make_edge_case_rows,
)


def sample_count_matrices(
    spark, partition_sizes: list[int], shard_sizes: list[int], trials: int
) -> np.ndarray:
    sources_df = spark.createDataFrame(
        enumerate(partition_sizes), "source int, rows long"
    )
    shard_sizes_col = F.lit(shard_sizes).cast("array<long>")
    totals_df = spark.range(trials).select(
        F.col("id").alias("seed"), shard_sizes_col.alias("line")
    )
    matrix_rows = [
        counts
        for _, _, counts in sorted(
            collect_rows(sample_allocation_matrix(sources_df, totals_df))
        )
    ]
    return np.array(matrix_rows).reshape(trials, len(partition_sizes), len(shard_sizes))


def sample_hypergeometric(
    spark, param_sets: list[tuple[int, int, int]], trials: int
) -> np.ndarray:
    params_col = F.lit([list(params) for params in param_sets]).cast(
        "array<array<long>>"
    )[F.col("id") % len(param_sets)]
    trials_df = spark.range(trials * len(param_sets)).withColumn("urn", params_col)
    count_col = hypergeometric(*(F.col("urn")[i] for i in range(3)), F.col("id"))
    return (
        trials_df.select(count_col.alias("count"))
        .toArrow()["count"]
        .to_numpy()
        .reshape(trials, -1)
        .T
    )


def test_rows_get_unique_slots_and_shard_sizes_differ_by_at_most_one(
    spark, at_any_size
):
    rows = make_edge_case_rows() + [(7, "a third of the rows are this one")] * 11
    docs_df = make_documents_df(spark, rows)
    sharded_df = shuffle_into_shards(docs_df, 4)
    assert sharded_df.columns == [
        *docs_df.drop("shard", "slot").columns,
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual], rows)
    expected_positions = [(i % 4, i // 4) for i in range(len(rows))]
    assert_rows_equal([(row.shard, row.slot) for row in actual], expected_positions)


def test_handles_small_or_empty_input_and_rejects_zero_shards(spark):
    assert_rows_equal(
        shuffle_into_shards(spark.range(2), 5).drop("id"), [(0, 0), (1, 0)]
    )
    assert shuffle_into_shards(make_empty_documents_df(spark), 8).collect() == []
    with pytest.raises(ValueError):
        shuffle_into_shards(spark.range(2), 0)


def test_shuffle_is_uniform_and_deterministic_per_seed(spark):
    def collect_shuffled_ids(seed: int) -> np.ndarray:
        sharded_df = shuffle_into_shards(spark.range(8000, numPartitions=5), 4, seed)
        return np.array(sorted(collect_rows(sharded_df.select("shard", "slot", "id"))))[
            :, 2
        ]

    ids = collect_shuffled_ids(1)
    assert (ids == collect_shuffled_ids(1)).all() and (
        ids == collect_shuffled_ids(2)
    ).sum() < 10
    bin_counts = np.histogram2d(np.arange(8000), ids, 20)[0]
    # Chi-squared with 361 degrees of freedom, within four standard deviations of the mean.
    assert 250 < ((bin_counts - 20) ** 2 / 20).sum() < 470
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05


def test_samples_follow_hypergeometric_distribution(spark):
    param_sets = [
        (0, 0, 0),
        (5, 0, 3),
        (4, 4, 8),
        (1, 1, 1),
        (7, 3, 6),
        (1, 999, 500),
        (990, 10, 950),
    ]
    param_sets += [(3, 5000, 400), (300, 700, 450)]
    trials = 20_000
    for (num_good, num_bad, num_draws), samples in zip(
        param_sets, sample_hypergeometric(spark, param_sets, trials)
    ):
        outcome_counts = [
            math.comb(num_good, n) * math.comb(num_bad, num_draws - n)
            for n in range(num_draws + 1)
        ]
        expected_pmf = np.array(
            [
                count / math.comb(num_good + num_bad, num_draws)
                for count in outcome_counts
            ]
        )
        empirical_pmf = np.bincount(samples, minlength=num_draws + 1) / trials
        assert not empirical_pmf[expected_pmf == 0].any()
        # Kolmogorov-Smirnov critical value at a significance level of 0.001.
        assert np.abs((empirical_pmf - expected_pmf).cumsum()).max() < 1.95 / math.sqrt(
            trials
        )


def test_hypergeometric_mean_and_stddev_hold_for_trillions_of_items(spark):
    num_good = 10**12
    num_bad = 3 * 10**12
    num_draws = 2 * 10**12
    (samples,) = sample_hypergeometric(spark, [(num_good, num_bad, num_draws)], 40_000)
    z_scores = (samples - num_draws // 4) / math.sqrt(num_draws * 1 / 4 * 3 / 4 * 1 / 2)
    assert abs(z_scores.mean()) < 0.02 and abs(z_scores.std() - 1) < 0.02


def test_allocation_matrix_distribution_matches_uniform_shuffle(spark):
    partition_sizes = [3, 1, 2]
    shard_sizes = [2, 2, 2]
    trials = 6000
    matrices = (
        tuple(map(tuple, sample))
        for sample in sample_count_matrices(spark, partition_sizes, shard_sizes, trials)
    )
    margin_factor = math.prod(
        map(math.factorial, partition_sizes + shard_sizes)
    ) / math.factorial(6)
    total_probability = 0
    for matrix, count in Counter(matrices).items():
        probability = margin_factor / math.prod(map(math.factorial, sum(matrix, ())))
        assert abs(count - trials * probability) < 4 * math.sqrt(trials * probability)
        total_probability += probability
    assert total_probability == pytest.approx(1)


def test_allocation_matrix_totals_are_exact_for_billions_of_rows(spark):
    partition_sizes = [10**8] * 300 + [0, 8]
    shard_sizes = [3_750_000_001] * 8
    (matrix,) = sample_count_matrices(spark, partition_sizes, shard_sizes, 1)
    assert (
        matrix.sum(axis=1).tolist() == partition_sizes
        and matrix.sum(axis=0).tolist() == shard_sizes
    )


def test_allocation_matrix_plan_uses_equi_joins_without_python_udfs(spark, capsys):
    sources_df = spark.range(4).selectExpr("int(id) AS source", "5L AS rows")
    sample_allocation_matrix(
        sources_df, spark.sql("SELECT 0 AS seed, array(10L, 10L) AS line")
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_shards_are_written_in_slot_order_without_python_udfs(spark, tmp_path, capsys):
    sharded_df = shuffle_into_shards(spark.range(100), 3)
    sharded_df.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)
    write_shards(sharded_df, str(tmp_path / "shards"))
    tables = [pq.read_table(path) for path in tmp_path.glob("shards/shard=0/*.parquet")]
    slots_per_file = [table["slot"].to_pylist() for table in tables]
    assert all(slots == sorted(slots) for slots in slots_per_file) and sorted(
        sum(slots_per_file, [])
    ) == list(range(34))
