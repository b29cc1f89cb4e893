"""Community detection in a weighted graph by greedy modularity optimization.

This is the local moving phase of the Louvain method (Blondel et al., "Fast unfolding of communities in large
networks", 2008), with all nodes updated synchronously.
"""

import logging
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, rint, struct, when, xxhash64

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.cooccurrence import both_ways
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import Relay, stage

logger = logging.getLogger(__name__)

# Gains are rounded to multiples of this value, so that floating-point summation order doesn't break ties.
_EPSILON = 1e-9


class _CommunityAssignment(NamedTuple):
    """Each node's current (``home``) and ``best`` community, and the modularity of the current assignment.

    ``restless`` counts the nodes that would gain by moving, and ``first_restless`` is the lowest of their ids.
    """

    nodes: DataFrame
    modularity: float
    restless: int
    first_restless: object


def find_communities(edges: DataFrame) -> DataFrame:
    """Return the ``community`` of each ``node``, given each undirected edge once as ``a``, ``b`` and ``weight``.

    Iteration stops when no node would gain by moving. Moves that each improve modularity can reduce it when applied
    together, so such an iteration is rolled back and retried with fewer nodes. Every accepted iteration therefore
    increases modularity.
    """
    directed_edges = both_ways(stage(edges)).withColumnRenamed("a", "node")
    strengths = stage(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    )
    total_weight = strengths.agg(F.sum("strength")).first()[0] or 1
    best = col("best.option")
    current = col("home.option")

    def evaluate_assignment(
        nodes: DataFrame, checkpointer: Relay
    ) -> _CommunityAssignment:
        scored = checkpointer.stage(
            _with_best_community(nodes, directed_edges, total_weight)
        )
        improvable_node = when(best != current, col("node"))
        metrics = scored.agg(
            sum_or_zero("home.gain") / total_weight,
            F.count(improvable_node),
            F.min(improvable_node),
        )
        return _CommunityAssignment(scored, *metrics.first())

    checkpointer, trial_checkpointer = Relay(), Relay()
    assignment = evaluate_assignment(
        strengths.withColumn("community", col("node")), checkpointer
    )
    move_fraction = 1.0
    for iteration in count():
        if not assignment.restless:
            break
        # A node may always join a larger community. Other moves alternate between lower and higher community ids
        # on each iteration, so that two singletons don't just swap communities.
        can_move = (col("best.size") > col("home.size")) | (
            (best < current) == (iteration % 2 == 0)
        )
        is_sampled = pmod(
            xxhash64("node", lit(iteration)), lit(1 << 40)
        ) < move_fraction * (1 << 40)
        should_move = can_move & is_sampled | (
            col("node") == assignment.first_restless
        ) & lit(move_fraction < 1)
        trial = evaluate_assignment(
            assignment.nodes.withColumn(
                "community", when(should_move, best).otherwise(current)
            ),
            trial_checkpointer,
        )
        if trial.modularity > assignment.modularity:
            assignment, move_fraction, checkpointer, trial_checkpointer = (
                trial,
                min(1.0, 2 * move_fraction or 1.0),
                trial_checkpointer,
                checkpointer,
            )
        elif move_fraction:
            move_fraction = (
                move_fraction / 2 if move_fraction * assignment.restless > 1 else 0.0
            )
        else:
            # Even the gain from a single move is lost to rounding error.
            break
    logger.info(
        "Communities settled after %d sweeps, at a modularity of %.4f",
        iteration,
        assignment.modularity,
    )
    return assignment.nodes.select("node", current.alias("community"))


def _with_best_community(
    nodes: DataFrame, edges: DataFrame, total_weight: float
) -> DataFrame:
    memberships = nodes.select(
        "node", "strength", col("community").alias("option"), lit(True).alias("is_home")
    )
    volumes = memberships.groupBy("option").agg(
        F.sum("strength").alias("volume"), F.count("*").alias("size")
    )
    # Both lookup tables grow with the graph. A broadcast would collect them on the driver in every iteration.
    node_communities = lookup_join(
        memberships, volumes.hint("shuffle_hash"), ["option"]
    )
    neighbours = lookup_join(
        edges,
        node_communities.select(col("node").alias("b"), *volumes.columns).hint(
            "shuffle_hash"
        ),
        ["b"],
    )
    passthrough_aggs = (
        F.max(name).alias(name) for name in ("strength", "volume", "size")
    )
    # Repartition by node so that both aggregations share one shuffle.
    candidates = (
        union_all([neighbours.drop("b"), node_communities])
        .repartition("node")
        .groupBy("node", "option")
        .agg(
            sum_or_zero("weight").alias("weight"),
            (F.count("is_home") > 0).alias("is_home"),
            *passthrough_aggs
        )
    )
    volume_without_node = col("volume") - when(
        col("is_home"), col("strength")
    ).otherwise(0)
    gain = col("weight") - col("strength") * volume_without_node / total_weight
    ranking_key = struct(rint(gain / _EPSILON), "is_home", -col("option"))
    return (
        candidates.withColumn(
            "strength", F.max("strength").over(Window.partitionBy("node"))
        )
        .groupBy("node", "strength")
        .agg(
            max_by(struct("option", "size", gain.alias("gain")), "is_home").alias(
                "home"
            ),
            max_by(struct("option", "size"), ranking_key).alias("best"),
        )
    )
