"""Distributed connected components for graphs of any size."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, struct, xxhash64

from tillwise.llm.corpus import store, stored_step


@stored_step
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with the `root` that identifies its component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the
    first node of its neighborhood under a new random ordering, then drops self-loops. The graph shrinks
    by a constant factor even if it is one long chain. The first iteration uses the nodes' natural
    ordering, which immediately resolves stars centered on their smallest node.
    """
    mappings = []
    for iteration in count():
        neighbors = edges.select(
            expr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
        )
        sort_key = xxhash64(lit(iteration), "other") if iteration else lit(0)
        mapping = store(
            neighbors.groupBy("node").agg(
                F.min(struct(sort_key, "other"))["other"].alias("root")
            )
        )
        mappings.append(mapping)
        edges = store(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("root", "final"), "root", "left")
        roots = joined.select("node", coalesce("final", "root").alias("root"))
    return roots
