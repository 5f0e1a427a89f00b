"""Weighted PageRank.

In each iteration a node's score is the mass it receives along edges, plus a uniform term (teleport and
dangling-node mass) that makes the scores sum to 1. Computing that term would take a job, and another shuffle
of the edges, per iteration. But the update is linear, so a unit mass on every node is propagated along the
edges repeatedly, one step (the ``wave`` column) per iteration. The final scores are the sum of the steps
weighted by the uniform terms, which can be derived from the total mass of each step alone.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import union_all
from caregraph.workspace import materialize

_STEPS_PER_JOB = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node``'s ``score`` after exactly ``iterations`` iterations from uniform scores. Scores sum to 1.

    ``nodes`` has one column; ``edges`` has ``src``, ``dst`` and ``weight``. A dangling node (one with no
    outgoing edges) distributes its score evenly over all nodes.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, "src").select(
        "src", "dst", damping * F.col("weight") / F.col("total")
    )
    step_masses = _propagate_mass(
        nodes,
        materialize(transitions.toDF("node", "dst", "share"), "shares"),
        iterations,
    )

    step_totals = dict(step_masses.groupBy("wave").sum("amount").collect())
    weights = _uniform_score_terms(step_totals, iterations)[::-1]
    return step_masses.groupBy("node").agg(
        F.sum(F.lit(weights)[F.col("wave")] * F.col("amount")).alias("score")
    )


def _propagate_mass(
    nodes: DataFrame, transitions: DataFrame, n_steps: int
) -> DataFrame:
    """Return the mass (``amount``) on each ``node`` at every step (``wave``) from 0 to ``n_steps``."""
    mass = nodes.toDF("node").selectExpr("node", "1D AS amount", "0 AS wave")
    completed, pending = [mass], []
    for step in range(1, n_steps + 1):
        incoming_mass = (
            lookup_join(transitions, mass, "node")
            .groupBy("dst")
            .agg(F.expr("sum(amount * share) AS amount"))
        )
        mass = incoming_mass.selectExpr("dst AS node", "amount", f"{step} AS wave")
        pending.append(mass)
        if len(pending) == _STEPS_PER_JOB or step == n_steps:
            completed.append(materialize(union_all(pending), "waves"))
            mass = completed[-1].filter(F.col("wave") == step)
            pending = []
    return union_all(completed)


def _uniform_score_terms(
    step_totals: Mapping[int, float], iterations: int
) -> list[float]:
    """Return the uniform score added to every node initially and per iteration. Step 0's total is the node count."""
    terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * step_totals.get(step, 0.0)
            for step, term in enumerate(reversed(terms), start=1)
        )
        terms.append((1 - propagated_mass) / step_totals.get(0, 1.0))
    return terms
