"""Connected components of a bipartite graph, as iterated DataFrame joins.

Each left node starts labelled with its own id. A round gives every right
node the least label among its left neighbours, gives every left node the
least label among its right neighbours, and then jumps each label to its
own label (pointer jumping), which shortens long chains fast. Rounds stop
when no label changes. Each round's labels are checkpointed to the shared
checkpoint folder, so the plan never grows with the number of rounds.
Aggregations are partial (map-side), so a right node with very many
neighbours (a contingency machine) does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.runtime import shared_root


def bipartite_components(
    left: DataFrame, edges: DataFrame, left_col: str, right_col: str, max_rounds: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Component label of every left node and right node.

    ``left`` has one row per left node (``left_col``), including isolated
    ones; ``edges`` has distinct (``left_col``, ``right_col``) pairs with
    no NULLs. The label of a component is its least left id. Returns
    (left_col, component) and (right_col, component).

    Labels only ever decrease, so the rounds always end; ``max_rounds``
    turns a run that needs more rounds into an error, never into partial
    labels.
    """
    labels = left.select(F.col(left_col).alias("node"), F.col(left_col).alias("component"))
    e = edges.select(F.col(left_col).alias("node"), F.col(right_col).alias("right"))
    shared_root(left.sparkSession)
    labels = labels.checkpoint()
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        right_lab = e.join(labels, "node").groupBy("right").agg(F.min("component").alias("r_comp"))
        via_right = e.join(right_lab, "right").groupBy("node").agg(F.min("r_comp").alias("cand"))
        step = labels.join(via_right, "node", "left").select(
            "node", F.least("component", F.coalesce("cand", "component")).alias("component"))
        # Pointer jumping: a label is itself a left node; take that node's label.
        jumped = step.alias("s").join(step.alias("t"), F.col("s.component") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"),
            F.least(F.col("s.component"), F.coalesce(F.col("t.component"), F.col("s.component"))).alias("component"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("component", "old"), "node").where(
            F.col("component") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    right_labels = e.join(labels, "node").groupBy("right").agg(F.min("component").alias("component"))
    return (labels.select(F.col("node").alias(left_col), "component"),
            right_labels.select(F.col("right").alias(right_col), "component"))
