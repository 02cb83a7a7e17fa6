"""Union cardinalities for many unions that have large sets in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import lookup_join
from ledgermill.storage.scratch import MaterializedFrame, checkpoint, save

# Maximum fan-out (output rows per input row) for which a direct join is used.
_MAX_GROWTH = 8


def count_reachable_elements(
    links: MaterializedFrame, members: MaterializedFrame, name: str
) -> DataFrame:
    """Count the distinct elements in the union of each owner's sets.

    ``links`` holds distinct (owner, set) rows and ``members`` distinct (set, element) rows, under
    any column names. The result has the owner and the count; owners with no elements are omitted.

    A direct join produces the cross product of each set's owners and elements, so it is avoided for
    hot sets, which have many of both. Instead, owners and elements are each grouped into equivalence
    classes by their hot sets. Only the classes are joined, and the element class sizes are summed.
    """
    owner_col, set_col = links.frame.columns
    _, element_col = members.frame.columns
    by_set = union_all([links.frame, members.frame]).groupBy(set_col)
    set_sizes = by_set.agg(
        F.count(owner_col).alias("_owners"), F.count(element_col).alias(name)
    )
    pair_count = (
        set_sizes.agg(F.sum(F.col("_owners").cast("double") * F.col(name))).first()[0]
        or 0
    )
    if pair_count <= _MAX_GROWTH * (links.rows + members.rows):
        large, small = sorted(
            [links, members], key=lambda side: side.rows, reverse=True
        )
        joined = lookup_join(large.frame, small, set_col)
        return joined.groupBy(owner_col).agg(F.count_distinct(element_col).alias(name))

    # A cube-root threshold balances the size of the class join against that of the direct join
    # on the remaining (cold) sets.
    hot_threshold = (links.rows + members.rows) ** (1 / 3)
    hot_sets = save(
        set_sizes.where(F.least("_owners", name) > hot_threshold).select(set_col)
    )
    owner_classes, class_links = _build_equivalence_classes(
        links.frame, hot_sets, owner_col, "_owner_class"
    )
    element_classes, class_members = _build_equivalence_classes(
        members.frame, hot_sets, element_col, "_element_class"
    )
    class_pairs = save(
        lookup_join(class_links, class_members, set_col).drop(set_col).distinct()
    )
    class_sizes = element_classes.frame.groupBy("_element_class").agg(
        F.count("*").alias(name)
    )
    counts_by_owner_class = (
        lookup_join(class_pairs.frame, class_sizes, "_element_class")
        .groupBy("_owner_class")
        .agg(F.sum(name).alias(name))
    )
    hot_counts = lookup_join(owner_classes.frame, counts_by_owner_class, "_owner_class")
    cold_only_counts = (
        lookup_join(
            members.frame,
            lookup_join(links.frame, hot_sets, set_col, "left_anti"),
            set_col,
        )
        .select(owner_col, element_col)
        .distinct()
        .transform(checkpoint)
        .transform(lookup_join, owner_classes, owner_col, "left")
        .transform(lookup_join, element_classes, element_col, "left")
        .transform(
            lookup_join, class_pairs, ["_owner_class", "_element_class"], "left_anti"
        )
        .select(owner_col, F.lit(1).alias(name))
    )
    counts = cold_only_counts.unionByName(hot_counts.select(owner_col, name))
    return counts.groupBy(owner_col).agg(F.sum(name).alias(name))


def _build_equivalence_classes(
    rows: DataFrame, crowded: MaterializedFrame, item_col: str, label: str
) -> tuple[MaterializedFrame, DataFrame]:
    """Group the items of the hot sets in ``crowded`` by which of those sets they belong to.

    Returns the item-to-class mapping and the distinct (set, class) pairs. The class ID is a 128-bit
    digest of its sets, which avoids collecting them into an array.
    """
    (set_col,) = crowded.frame.columns
    rows = lookup_join(rows, crowded, set_col, "left_semi")
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), set_col)).alias(f"half{seed}")
        for seed in range(2)
    )
    classes = save(rows.groupBy(item_col).agg(F.struct(*hashes).alias(label)))
    return (
        classes,
        lookup_join(rows, classes, item_col).select(set_col, label).distinct(),
    )
