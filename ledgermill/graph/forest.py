"""Compute roots, depths and longest paths in a forest using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.joins import fits_broadcast, lookup_join
from ledgermill.storage.scratch import MaterializedFrame, checkpoint, save, save_step


def longest_paths(nodes: DataFrame) -> DataFrame:
    """Find each node's root and depth, and flag the longest root-to-leaf path in each tree.

    ``nodes`` has a bigint ``id``, a unique ``name`` and a ``parent`` id (null for roots). Ties
    between equally deep leaves are broken by the smallest name. Takes O(log depth) iterations.

    Output columns: ``name``, ``root_name``, ``depth`` and ``on_path``.
    """
    nodes = checkpoint(nodes)
    jump_tables = build_jump_tables(nodes)
    depths = jump_tables[-1].frame.select(
        "id", F.col("target").alias("root"), "distance"
    )
    tree_nodes = checkpoint(nodes.select("id", "name").join(depths, "id"))

    depth = F.col("distance")
    trees = save(
        tree_nodes.groupBy("root").agg(
            F.min_by("name", depth).alias("root_name"),
            F.min_by("id", F.struct(-depth, "name")).alias("tip"),
            F.max(depth + 1).alias("path_length"),
        ),
        on_paths=F.sum("path_length"),
    )
    # The only node at a given depth must be on the path, so only forks need to be resolved.
    levels = tree_nodes.groupBy("root", depth).agg(
        F.min("id").alias("id"), F.count("*").alias("peers")
    )
    seed_ids = levels.where("peers = 1").select("id").union(trees.frame.select("tip"))
    path_ids = _with_ancestors(seed_ids, jump_tables, trees.measures["on_paths"] or 0)
    return (
        lookup_join(tree_nodes, trees.select("root", "root_name"), "root")
        .join(path_ids.withColumn("marked", F.lit(True)), "id", "left")
        .select(
            "name",
            "root_name",
            depth.alias("depth"),
            F.isnotnull("marked").alias("on_path"),
        )
    )


def build_jump_tables(nodes: DataFrame) -> list[MaterializedFrame]:
    """Build jump tables mapping each ``id`` to an ancestor (``target``) and its ``distance``.

    Each table jumps further than the previous one, stopping at the root. In the last table, every
    node that has a root points to it and has ``arrived`` set.
    """
    is_root = F.isnull("parent")
    pointers = nodes.select(
        "id",
        F.coalesce("parent", "id").alias("target"),
        (~is_root).cast("bigint").alias("distance"),
        is_root.alias("arrived"),
    )
    tables, pending_count = [], None
    while True:
        tables.append(save_step(pointers, travelling=F.count_if(~F.col("arrived"))))
        prev_pending_count = pending_count
        pending_count = tables[-1].measures["travelling"]
        # If no new pointer reached a root, the remaining ones are stuck in cycles.
        if pending_count in (0, prev_pending_count):
            return tables
        pointers = tables[-1].frame
        next_pointers = tables[-1].select(
            F.col("id").alias("target"),
            F.struct("target", "distance", "arrived").alias("next"),
        )
        for _ in range(_jumps_per_step(tables[-1])):
            pointers = lookup_join(pointers, next_pointers, "target").selectExpr(
                "id",
                "next.target",
                "distance + next.distance AS distance",
                "next.arrived",
            )


def _jumps_per_step(jump_table: MaterializedFrame) -> int:
    """Return the number of pointer jumps per iteration.

    One jump doubles the distance covered. Extra jumps are only worthwhile if the table can be
    broadcast to avoid a shuffle.
    """
    return 3 if fits_broadcast(jump_table.frame.sparkSession, jump_table.size) else 1


def _with_ancestors(
    ids: DataFrame, jump_tables: list[MaterializedFrame], expected_count: int
) -> DataFrame:
    """Expand ``ids`` with their ancestors until there are ``expected_count`` distinct nodes."""
    for table in jump_tables:
        for _ in range(_jumps_per_step(table)):
            joined = lookup_join(ids, table.select("id", "target"), "id")
            ids = joined.select(F.explode(F.array("id", "target")).alias("id"))
        distinct_ids = save_step(ids.distinct())
        ids = distinct_ids.frame
        if distinct_ids.rows == expected_count:
            break
    return ids
