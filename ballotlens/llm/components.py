"""Connected components of a link table, as rounds of joins and aggregates.

Each round lets every node choose, among itself and its neighbours, the node
with the least hash (another hash each round), and merges it into that node. A
constant share of the nodes goes each round whatever the shape, so long chains
end as fast as stars. Choices are made by partial aggregates, so a node with
very many links does not overload one task, and each round is checkpointed to
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.runtime import shared_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``.

    ``component`` is the least node that can be reached, the node itself
    included. Links with a null end are ignored; links may repeat, and may join
    a node with itself.
    """
    shared_root(links.sparkSession)
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a <> b").distinct().checkpoint()
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(merges))
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = edges.select(F.explode(ends).alias("e")).select(F.col("e.a").alias("node"), F.col("e.b").alias("to"))
        ranked = F.struct(F.xxhash64(seed, "to").alias("rank"), "to")
        best = both.groupBy("node").agg(F.min(ranked).alias("best"))
        chosen = F.when(F.col("best.rank") < F.xxhash64(seed, "node"), F.col("best.to")).otherwise(F.col("node"))
        merge = best.select("node", chosen.alias("to")).checkpoint()
        merges.append(merge)
        edges = (
            edges.join(merge.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(merge.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    if not merges:
        return nodes.select("node", F.col("node").alias("component"))
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = merges.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    roots = roots.checkpoint()
    least = roots.groupBy("to").agg(F.min("node").alias("component"))
    found = roots.join(least, "to").select("node", "component")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
