"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstats.llm.corpus import broadcast_or_salted_join
from civicstats.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list (two long columns) to ``root``, the representative node of its component.

    Each round contracts every node into its minimum-hash neighbour. For any graph this is expected to remove at
    least a quarter of the nodes, so the number of rounds is logarithmic in the size of the largest component. Each
    round is materialised in the shared directory, and no task holds a whole component or a node's adjacency list.
    """
    edges = materialize(edge_list.toDF("a", "b"), "edges")
    contractions = []
    parallelism = edge_list.sparkSession.sparkContext.defaultParallelism
    while num_edges := edges.count():
        num_partitions = max(parallelism, num_edges // EDGES_PER_TASK)
        parents = materialize(
            _select_parents(edges, seed=len(contractions)).coalesce(num_partitions),
            "parents",
        )
        contractions.append((parents, 2 * num_edges))
        for endpoint in "ab":
            edges = broadcast_or_salted_join(
                edges, parents.toDF(endpoint, "root"), 2 * num_edges, endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("root", endpoint)
        edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = materialize(edges.coalesce(num_partitions), "edges")

    roots, max_root_rows = (
        contractions.pop() if contractions else (edges.toDF("node", "root"), 0)
    )
    for parents, max_parent_rows in reversed(contractions):
        joined = broadcast_or_salted_join(
            parents, roots.toDF("root", "later_root"), max_root_rows, "root", "left"
        )
        roots = joined.select("node", F.coalesce("later_root", "root").alias("root"))
        max_root_rows = max_parent_rows
    return roots


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's parent: the minimum-hash node among itself and its neighbours."""
    hashes = {name: F.xxhash64(F.lit(seed), name) for name in ("a", "b", "least")}
    min_hash_node = F.when(hashes["a"] < hashes["b"], F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("least")
    )
    return candidates.groupBy("node").agg(
        F.min_by("least", hashes["least"]).alias("root")
    )
