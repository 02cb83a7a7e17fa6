"""An exact set similarity self-join.

Combines prefix filtering (Xiao et al., WWW 2008) with partition-based filtering (Deng et al.,
VLDB 2015).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.numbers import integer_divide
from ledgermill.operators.joins import SkewedJoinSide, lookup_join
from ledgermill.storage.scratch import MaterializedFrame, checkpoint, save

# Each probe fans out to every set indexed under its element, so shards are far smaller than usual.
_PROBES_PER_TASK = 500
_LARGE_SET_THRESHOLD = 1_000
# Caps the number of signatures per set. Sets that need more parts use prefix filtering only.
_MAX_PARTS = 16


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct sets whose Jaccard similarity is at least ``threshold``.

    ``members`` has distinct rows of ``owner`` and ``element``. Identical sets are deduplicated and
    identified by their smallest owner, so duplicates add no pairs.

    Candidates must pass two filters. Prefix filter: with elements sorted by ascending frequency,
    similar sets must share a prefix element. Partition filter: with elements hashed into more parts
    than the allowed number of differences, similar sets must have an identical part. Together they
    yield few candidates, even for sets of only frequent elements, and no false negatives.

    Columns: the owners ``first`` and ``second``, in order, then ``shared`` and ``similarity``.
    """
    sets = _deduplicate_sets(save(members), threshold)
    size = F.col("size")

    def build_signatures(side: str, min_overlap: Column, max_size: Column) -> DataFrame:
        """Build each set's join keys for partners ranging from its own size to ``max_size``."""
        prefix = F.slice("elements", 1, (size - min_overlap + 1).cast("int"))
        return sets.frame.select(
            "*", _explode_part_digests(size, max_size, threshold)
        ).select(
            F.col("owner").alias(side),
            size.alias(f"{side}_size"),
            "part",
            F.posexplode(prefix).alias(f"{side}_at", "element"),
        )

    # Sets of sizes a and b are similar iff they share at least (a + b) * overlap_ratio elements.
    overlap_ratio = threshold / (1 + threshold)
    max_match_size = _ceil_multiply(size, 1 / threshold)
    probes = build_signatures("larger", _ceil_multiply(size, threshold), size)
    index = build_signatures(
        "smaller", _ceil_multiply(size, 2 * overlap_ratio), max_match_size
    )
    larger_size = F.col("larger_size")
    smaller_size = F.col("smaller_size")
    required_overlap = _ceil_multiply(larger_size + smaller_size, overlap_ratio)
    max_overlap = F.least(
        larger_size - F.col("larger_at"), smaller_size - F.col("smaller_at")
    )
    is_ordered = (smaller_size < larger_size) | (
        (smaller_size == larger_size) & (F.col("smaller") < F.col("larger"))
    )
    pairs = candidates = checkpoint(
        SkewedJoinSide(probes, ["element", "part"], rows_per_task=_PROBES_PER_TASK)
        .join(index)
        .where(is_ordered & (max_overlap >= required_overlap))
        .select("larger", "smaller", "larger_size", "smaller_size")
        .distinct()
    )
    for side in ("larger", "smaller"):
        lookup = sets.select(
            F.col("owner").alias(side), F.col("elements").alias(f"{side}_set")
        )
        pairs = lookup_join(pairs, lookup, side, counted_on=candidates)

    shared = F.col("shared")
    return (
        pairs.withColumn(
            "shared", F.size(F.array_intersect("larger_set", "smaller_set"))
        )
        .where(shared >= required_overlap)
        .select(
            F.least("larger", "smaller").alias("first"),
            F.greatest("larger", "smaller").alias("second"),
            shared,
            (shared / (larger_size + smaller_size - shared)).alias("similarity"),
        )
    )


def _explode_part_digests(
    min_size: Column, max_size: Column, threshold: Fraction
) -> Column:
    """Explode ``elements`` into one digest per ``part``, for each partitioning in a size range."""
    diff_ratio = 2 * (1 - threshold) / (1 + threshold)

    def count_parts(size: Column) -> Column:
        max_diff = integer_divide(
            size.cast("bigint") * diff_ratio.numerator, diff_ratio.denominator
        )
        return F.least(max_diff + 1, F.lit(_MAX_PARTS + 1)).cast("int")

    def hash_parts(num_parts: Column) -> Column:
        def hash_part(part: Column) -> Column:
            part_elements = F.filter(
                "elements", lambda x: F.pmod(F.xxhash64(x), num_parts) == part
            )
            return F.xxhash64(num_parts, part, part_elements)

        digests = F.transform(F.sequence(F.lit(0), num_parts - 1), hash_part)
        return F.when(num_parts <= _MAX_PARTS, digests).otherwise(F.array(F.lit(0)))

    digest_lists = F.transform(
        F.sequence(count_parts(min_size), count_parts(max_size)), hash_parts
    )
    return F.explode(F.flatten(digest_lists)).alias("part")


def _deduplicate_sets(
    members: MaterializedFrame, threshold: Fraction
) -> MaterializedFrame:
    """Return each distinct set's smallest ``owner``, ``size`` and ``elements`` (rarest first)."""
    frequencies = members.frame.groupBy("element").count()
    sorted_elements = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ]
    return save(
        SkewedJoinSide(_drop_size_outliers(members.frame, threshold), "element")
        .join_sized(frequencies, members.size)
        .groupBy("owner")
        .agg(sorted_elements.alias("elements"))
        .groupBy("elements")
        .agg(F.min("owner").alias("owner"))
        .withColumn("size", F.size("elements"))
    )


def _drop_size_outliers(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop very large sets that cannot match because no other set is close enough in size.

    This avoids collecting a huge array for an owner that holds a large share of all elements.
    """
    size = F.col("size")
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    large_sets = save(sizes.where(size >= int(_LARGE_SET_THRESHOLD * threshold)))
    if not large_sets.rows:
        return members
    # Size buckets are wide enough that similar sets fall in the same or adjacent buckets.
    bucket = F.floor(F.log(float(2 / threshold), size))
    nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_class")
    isolated_buckets = (
        large_sets.frame.select(nearby_buckets)
        .groupBy("_class")
        .count()
        .where("count = 1")
    )
    oversized_sets = large_sets.frame.where(size > _LARGE_SET_THRESHOLD).withColumn(
        "_class", bucket
    )
    outliers = oversized_sets.join(isolated_buckets, "_class", "left_semi")
    return lookup_join(members, outliers, "owner", "left_anti")


def _ceil_multiply(number: Column, factor: Fraction) -> Column:
    """Compute ``ceil(number * factor)`` in integer arithmetic to keep pairs at the threshold."""
    scaled = number.cast("bigint") * factor.numerator
    return integer_divide(scaled + (factor.denominator - 1), factor.denominator)
