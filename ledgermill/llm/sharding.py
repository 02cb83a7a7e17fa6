"""Shuffle rows uniformly at random into shards of exact sizes, without a global sort.

Implements Gustedt's method ("Efficient sampling of random permutations", 2008). Under a uniform
shuffle, the row counts sent from each partition to each shard form a matrix with a hypergeometric
distribution. That matrix is sampled first. Each partition then permutes its rows and distributes
them according to its row of the matrix, and each shard permutes the rows it receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm.hypergeometric import multivariate_hypergeometric
from ledgermill.operators.joins import lookup_join
from ledgermill.settings import SHUFFLE_PARTITIONS
from ledgermill.storage.scratch import as_table, save

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
_SLICES_PER_TASK = 8
_MATRIX_ROWS_PER_TASK = 64


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one, with larger shards first, and every such assignment is
    equally likely. Row contents, including nulls, long texts and duplicates, don't affect the
    assignment. Empty input returns an empty DataFrame. Existing ``shard`` or ``slot`` columns are
    replaced. The result is deterministic for a given seed, input partitioning and row order.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_id = F.monotonically_increasing_id()
    # Materialize so that positions stay stable even if a retry would reorder the input.
    permuted_df = as_table(
        df.select(
            F.struct("*").alias("row"), F.xxhash64(F.lit(seed), row_id).alias("draw")
        )
        .sortWithinPartitions("draw")
        .select("row", F.spark_partition_id().alias("source"), row_id.alias("place"))
    )
    position = F.col("place").bitwiseAND(2**_POSITION_BITS - 1)
    assigned_df = lookup_join(
        permuted_df, _communication_matrix(permuted_df, num_shards, seed), "source"
    ).select(
        "row",
        "place",
        _find_shard_index(position, num_shards).alias("shard"),
        F.xxhash64(F.lit(~seed), "place").alias("draw"),
    )
    return _permute_shards(assigned_df, num_shards).select(
        *(F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_allocation_matrix(sources_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Sample how many of each ``source`` partition's ``rows`` go to each shard, as ``line``.

    Each row of ``totals_df`` has a ``seed`` and the overall shard sizes in ``line``, and produces
    one matrix. The partitions are bisected recursively: the left half samples its allocation
    without replacement, and the right half gets the remainder. Allocations at the same level are
    sampled in parallel.
    """
    source_counts = save(sources_df, last=F.max("source"))
    num_levels = (source_counts.measures["last"] or 0).bit_length()
    splits = save(
        source_counts.frame.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(num_levels)))
        )
        .groupBy("level", F.expr("shiftright(source, level + 1) AS source"))
        .agg(F.expr("sum(if(getbit(source, level) = 0, rows, 0)) AS first_rows"))
    )
    split_seed = F.xxhash64("seed", "level", "source")
    left_counts = multivariate_hypergeometric(
        F.col("line"), F.col("first_rows"), split_seed
    )
    right_counts = F.zip_with("line", "first", lambda total, left: total - left)
    max_partitions = SHUFFLE_PARTITIONS.of(sources_df.sparkSession)

    # Catalyst would constant-fold a plain literal, leaving the first join without a join key.
    matrix_df = totals_df.withColumn("source", F.explode(F.array(F.lit(0))))
    for depth in range(num_levels):
        if 2**depth > _MATRIX_ROWS_PER_TASK:
            matrix_df = matrix_df.repartition(
                min(2**depth // _MATRIX_ROWS_PER_TASK, max_partitions), "source"
            )
        level_splits = splits.where(
            F.col("level") == num_levels - 1 - depth, rows=2**depth
        )
        matrix_df = (
            lookup_join(matrix_df, level_splits, "source")
            .withColumn("first", left_counts)
            .select(
                "seed",
                "source",
                F.posexplode(F.array("first", right_counts)).alias("half", "line"),
            )
            .select(
                "seed", (2 * F.col("source") + F.col("half")).alias("source"), "line"
            )
        )
    return matrix_df.join(source_counts.frame, "source", "left_semi").select(
        "seed", "source", "line"
    )


def _communication_matrix(
    permuted_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the end offset of each shard's rows within each ``source`` partition."""
    source_counts = save(
        permuted_df.groupBy("source").agg(F.count("*").alias("rows")),
        total=F.sum("rows"),
    )
    base_size, remainder = divmod(source_counts.measures["total"] or 0, num_shards)
    totals_df = permuted_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(seed).alias("seed"),
        F.expr(
            f"transform(sequence(1, {num_shards}), n -> {base_size}L + int(n <= {remainder})) AS line"
        ),
    )

    def append_end_offset(acc: Column, row_count: Column) -> Column:
        return F.array_append(
            acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + row_count
        )

    end_offsets = F.aggregate(
        "line", F.array().cast("array<bigint>"), append_end_offset
    )
    return sample_allocation_matrix(source_counts.frame, totals_df).select(
        "source", end_offsets.alias("ends")
    )


def _find_shard_index(position: Column, num_shards: int) -> Column:
    """Binary search for the shard index: the number of ``ends`` at or before ``position``."""
    steps = F.lit([2**power for power in reversed(range(num_shards.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get("ends", index + step - 1) <= position, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _permute_shards(assigned_df: DataFrame, num_shards: int) -> DataFrame:
    """Number each shard's rows by ``draw``, whose leading bits split the shard across tasks."""
    slices_per_shard = (
        _SLICES_PER_TASK * SHUFFLE_PARTITIONS.of(assigned_df.sparkSession) // num_shards
    )
    sliced_df = assigned_df.withColumn(
        "slice", F.shiftright("draw", 64 - max(slices_per_shard.bit_length(), 1))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    offsets_df = (
        sliced_df.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", (running_count - F.col("count")).alias("first_slot"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("draw", "place")
    )
    slot = F.col("first_slot") + rank - 1
    return lookup_join(sliced_df, offsets_df, ["shard", "slice"]).withColumn(
        "slot", slot
    )
