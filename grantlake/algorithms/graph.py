"""PageRank and shortest distances implemented as iterative joins and aggregations.

Several iterations share one query plan, so Spark shuffles or broadcasts the edges only once per plan. Each plan is
checkpointed to a scratch table in shared storage, which truncates lineage and limits recomputation after executor
loss to one checkpoint interval. Edges of high-degree nodes are salted across tasks to mitigate skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.frames import union_all
from grantlake.core.partitioning import KeySkew
from grantlake.core.scratch import materialize, scratch_space

_CHECKPOINT_INTERVAL = 5


def _iterate_frontier(
    frontier_df: DataFrame, step_fn: Callable[[DataFrame], DataFrame], steps: range
) -> DataFrame:
    """Apply ``step_fn`` once per step and union the resulting frontiers, each tagged with its ``step``."""
    frontiers = []
    for step in steps:
        # The next join implies this filter. Making it explicit gives both consumers the same plan, so it runs once.
        frontier_df = step_fn(frontier_df).filter("node IS NOT NULL")
        frontiers.append(frontier_df.withColumn("step", F.lit(step)))
    return union_all(frontiers)


def _compute_walk_weights(mass_by_step: list[float]) -> list[float]:
    """Compute a weight per walk length from the mass totals so that each iteration's scores sum to 1."""
    n_nodes = mass_by_step[0] or 1.0
    weights = [1 / n_nodes]
    for _ in mass_by_step[1:]:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, mass_by_step[1:])
        )
        weights = [(1 - propagated_mass) / n_nodes, *weights]
    return weights


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each node's PageRank ``score``, given distinct nodes and their distinct ``node`` to ``target`` edges.

    Scores start uniform, and the mass of dangling nodes is redistributed uniformly. Because every node receives
    the same amount this way, the final score is a weighted sum of the mass reaching a node via walks of each
    length. Only those walks need a join per iteration, and longer walks reach fewer nodes.
    """
    skew = KeySkew(edges_df, "node")
    with scratch_space(nodes_df.sparkSession, "page-rank") as scratch:
        edges_with_degree_df = skew.join(edges_df, edges_df.groupBy("node").count())
        transitions_df = materialize(
            edges_with_degree_df.select(
                "node", "target", (damping / F.col("count")).alias("share")
            ),
            scratch,
        )

        def propagate_mass(frontier_df: DataFrame) -> DataFrame:
            contributions_df = skew.join(transitions_df, frontier_df).selectExpr(
                "target AS node", "mass * share AS mass"
            )
            return contributions_df.groupBy("node").agg(F.sum("mass").alias("mass"))

        walks = [
            nodes_df.select("node", F.lit(1.0).alias("mass"), F.lit(0).alias("step"))
        ]
        for completed_steps in range(0, iterations, _CHECKPOINT_INTERVAL):
            frontier_df = (
                walks[-1].filter(F.col("step") == completed_steps).drop("step")
            )
            steps = range(
                completed_steps + 1,
                min(completed_steps + _CHECKPOINT_INTERVAL, iterations) + 1,
            )
            walks.append(
                materialize(
                    _iterate_frontier(frontier_df, propagate_mass, steps), scratch
                )
            )

        walk_mass_df = union_all(walks)
        mass_by_step = dict(walk_mass_df.groupBy("step").sum("mass").collect())
        weights = _compute_walk_weights(
            [mass_by_step.get(step, 0.0) for step in range(iterations + 1)]
        )
        score = F.sum(F.col("mass") * F.get(F.lit(weights), "step"))
        return materialize(walk_mass_df.groupBy("node").agg(score.alias("score")))


def shortest_distances(
    sources_df: DataFrame, edges_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute the shortest ``distance`` to every ``node`` reachable from each group's source nodes.

    Edges are directed from ``node`` to ``target`` and have a non-negative ``length``. After each checkpoint, the
    search resumes only from nodes whose distance improved and that have not been expanded since.
    """
    skew = KeySkew(edges_df, "node")

    def relax_edges(frontier_df: DataFrame) -> DataFrame:
        paths_df = skew.join(edges_df, frontier_df).selectExpr(
            group_col, "target AS node", "distance + length AS distance"
        )
        return paths_df.groupBy(group_col, "node").agg(
            F.min("distance").alias("distance")
        )

    min_expanded_distance = F.min(
        F.when(F.col("step") < _CHECKPOINT_INTERVAL, F.col("distance"))
    )
    is_open = ~F.min("distance").eqNullSafe(min_expanded_distance)
    with scratch_space(sources_df.sparkSession, "distances") as scratch:
        distances_df = frontier_df = materialize(
            sources_df.select(group_col, "node", F.lit(0).alias("distance")), scratch
        )
        while not frontier_df.isEmpty():
            candidates_df = _iterate_frontier(
                frontier_df, relax_edges, range(1, _CHECKPOINT_INTERVAL + 1)
            )
            grouped = union_all(
                [distances_df.withColumn("step", F.lit(0)), candidates_df]
            ).groupBy(group_col, "node")
            checkpoint_df = materialize(
                grouped.agg(
                    F.min("distance").alias("distance"), is_open.alias("is_open")
                ),
                scratch,
            )
            distances_df, frontier_df = checkpoint_df.drop(
                "is_open"
            ), checkpoint_df.filter("is_open").drop("is_open")
        return materialize(distances_df)
