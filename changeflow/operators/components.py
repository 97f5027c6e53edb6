"""Connected components by randomized contraction.

In each iteration, every node selects its neighbour with the lowest hash as its parent, or that
neighbour's own selection if its hash is lower still. Nodes with the same parent are merged, and
the edges are remapped to the parents. An iteration collapses any hub, more than halves a chain and
never adds edges, so the number of iterations is logarithmic. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize_with_stats
from changeflow.runtime.sizes import Sized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` linked to another node.

    ``edges`` has bigint columns ``a`` and ``b``. A component is identified by its minimum node ID.
    Each iteration is materialized to shared storage, so losing an executor only recomputes part
    of one iteration.
    """
    remaining_edges = _deduplicate_edges(edges)
    contractions: list[Sized] = []
    while remaining_edges.row_count or not contractions:
        contractions.append(
            materialize_with_stats(
                _choose_parents(remaining_edges.rows, seed=len(contractions))
            )
        )
        remaining_edges = _deduplicate_edges(
            _contract_edges(remaining_edges.rows, contractions[-1])
        )

    roots = contractions.pop().renamed("node", "root")
    for parents in reversed(contractions):
        with_roots = join_many_to_one(
            parents.rows, roots.renamed("parent", "root"), ["parent"]
        )
        # A parent with no remaining edges is the root of its component.
        roots = materialize_with_stats(
            with_roots.select("node", coalesce("root", "parent").alias("root"))
        )

    components = roots.rows.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_many_to_one(
        roots.rows, materialize_with_stats(components), ["root"], "inner"
    ).drop("root")


def _deduplicate_edges(edges: DataFrame) -> Sized:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_with_stats(
        edges.where(col("a") != col("b")).select(*endpoints).distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    bidirectional_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    first_hops = materialize_with_stats(
        bidirectional_edges.groupBy("node").agg(
            min_by("neighbour", hash_node("neighbour")).alias("first")
        )
    )
    two_hop_paths = join_many_to_one(
        first_hops.rows, first_hops.renamed("first", "second"), ["first"], "inner"
    )
    parent = when(hash_node("second") < hash_node("first"), col("second")).otherwise(
        col("first")
    )
    return two_hop_paths.select("node", parent.alias("parent"))


def _contract_edges(edges: DataFrame, parents: Sized) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        endpoint_parents = parents.renamed(endpoint, f"parent_{endpoint}")
        joined = join_many_to_one(
            joined, endpoint_parents, [endpoint], "inner", sized_by=edges
        )
    return joined.select(col("parent_a").alias("a"), col("parent_b").alias("b"))
