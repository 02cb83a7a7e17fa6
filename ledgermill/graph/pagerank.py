"""PageRank with a guaranteed relative error bound for every vertex.

A dangling vertex (one without outgoing edges) distributes its score uniformly, exactly as
teleportation does, so scores are proportional to the solution of
``rank = 1 + damping * contributions``. That form needs no global sum between iterations, and
dangling vertices can be deferred until the rest of the graph has converged.

Every other vertex has a ``rank`` and a ``residual`` that it has yet to propagate, initially 0 and
1. The solution is linear in the residuals, so once none exceeds ``e``, each rank underestimates its
true value by a relative error of at most ``e``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.graph.edges import Graph, with_endpoint_labels
from ledgermill.operators.frames import union_all
from ledgermill.operators.joins import SkewedJoinSide, fits_broadcast
from ledgermill.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from ledgermill.storage.scratch import checkpoint, save, save_step

# Iterations in the same query plan reuse one shuffle of the edges, but increase planning time.
_ITERATIONS_PER_STEP = 4
# Deactivate a vertex only well below the allowed residual, or neighbours would keep reactivating it.
_INACTIVE_FRACTION = 0.02


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Return the vertices with their PageRank ``score``, within relative error ``tolerance``."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must lie in [0, 1) and the tolerance must be positive."
        )
    vertices = graph.vertices.frame
    spark = vertices.sparkSession
    # Shard each hub's edges to limit skew, capping a shard at half of an average task's rows.
    shard_size = max(
        HOT_KEY_ROWS.of(spark), graph.edges.rows // (2 * SHUFFLE_PARTITIONS.of(spark))
    )

    out_degrees = graph.vertices.select("id", F.col("out_degree").alias("label"))
    links = (
        with_endpoint_labels(graph.edges.frame, out_degrees)
        .where(F.col("dst_label") > 0)
        .select(
            "src",
            F.pmod(F.hash("dst"), F.ceil(F.col("src_label") / shard_size)).alias(
                "shard"
            ),
            "dst",
            (damping / F.col("src_label")).alias("share"),
        )
    )
    out_degree = F.col("out_degree")
    sources = vertices.where(out_degree > 0).select(
        F.col("id").alias("src"),
        out_degree,
        F.ceil(out_degree / shard_size).alias("shards"),
    )
    ranks = _propagate_until_converged(
        sources, checkpoint(links), allowed_residual=tolerance / (1 + tolerance)
    )

    contributions = ranks.select(
        "src", (damping * F.col("rank") / out_degree).alias("share")
    )
    incoming_totals = (
        SkewedJoinSide(graph.edges.frame, "src")
        .join_sized(contributions, graph.vertices.size)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("share").alias("passed"))
    )
    rank = 1 + F.coalesce("passed", F.lit(0))
    ranked = save(vertices.join(incoming_totals, "id", "left"), total=F.sum(rank))
    return ranked.frame.withColumn(
        "score", rank / F.lit(ranked.measures["total"])
    ).drop("passed")


def _propagate_until_converged(
    sources: DataFrame, all_links: DataFrame, allowed_residual: float
) -> DataFrame:
    """Propagate residuals until none exceeds ``allowed_residual``; return each source's ``rank``.

    Each step uses only the links of active vertices, whose residual is still significant. Most of a
    payment graph converges early, so later steps process only its few cycles.
    """
    is_active = F.col("residual") > allowed_residual * _INACTIVE_FRACTION
    metrics = {
        "unsettled": F.count_if(F.col("residual") > allowed_residual),
        "active": F.count_if(is_active),
        "active_hubs": F.count_if(is_active & (F.col("shards") > 1)),
        "resting_links": F.sum(F.when(is_active, 0).otherwise(F.col("out_degree"))),
    }
    spark = sources.sparkSession
    links_by_src = SkewedJoinSide(all_links, "src")
    state = save(
        sources.withColumns({"rank": F.lit(0.0), "residual": F.lit(1.0)}), **metrics
    )
    while state.measures["unsettled"]:
        active = state.where(is_active, state.measures["active"])
        links = all_links
        if state.measures["resting_links"] > HOT_KEY_ROWS.of(spark):
            links = checkpoint(links_by_src.join(active.select("src"), "left_semi"))
        residuals = active.frame.selectExpr("src", "residual AS amount", "shards")
        sharded = state.measures["active_hubs"] > 0
        # A hash join's table can't spill, so each partition of active sources must fit in memory.
        use_hash_join = fits_broadcast(
            spark, active.size // SHUFFLE_PARTITIONS.of(spark)
        )
        send = partial(
            _send_contributions, links=links, sharded=sharded, hashed=use_hash_join
        )
        state = save_step(_propagate_residuals(state.frame, residuals, send), **metrics)
    return state.frame.withColumn("rank", F.col("rank") + F.col("residual"))


def _propagate_residuals(
    state: DataFrame, residuals: DataFrame, send: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate the active ``residuals`` for several iterations and return the updated state."""
    amounts = residuals
    for _ in range(_ITERATIONS_PER_STEP - 1):
        # Only rows from ``residuals`` have non-null shards, which identifies the active vertices.
        amounts = (
            residuals.union(send(amounts))
            .groupBy("src")
            .agg(F.sum("amount").alias("amount"), F.max("shards").alias("shards"))
            .where("shards IS NOT NULL")
        )
    sent = amounts.selectExpr("src", "amount AS rank", "-amount AS residual")
    received = send(amounts).selectExpr("src", "amount AS residual")
    return (
        union_all([state, sent, received])
        .groupBy("src")
        .agg(
            *(F.max(name).alias(name) for name in ("out_degree", "shards")),
            *(F.sum(name).alias(name) for name in ("rank", "residual")),
        )
    )


def _send_contributions(
    amounts: DataFrame, links: DataFrame, sharded: bool, hashed: bool
) -> DataFrame:
    """Return each link's contribution to its destination, with the schema of ``amounts``."""
    join_keys = ["src"]
    if sharded:
        join_keys.append("shard")
        amounts = amounts.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    joined = links.join(amounts.hint("shuffle_hash" if hashed else "merge"), join_keys)
    return joined.selectExpr(
        "dst AS src", "amount * share AS amount", "bigint(NULL) AS shards"
    )
