"""Graph traversal in a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.storage.scratch import materialize


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """For each `node` with one `successor`, find the `end` of its chain and the number of `hops` to it.

    Both are null if the chain leads into a cycle. Uses pointer jumping, which doubles the path length
    each iteration. If an iteration resolves no new chains, all remaining chains lead into cycles.
    """
    non_terminal_nodes = successors.selectExpr("node AS end", "true AS goes_on")
    paths = materialize(
        successors.selectExpr("node", "successor AS end")
        .join(non_terminal_nodes, "end", "left")
        .selectExpr("node", "end", "1L AS hops", "goes_on IS NULL AS done")
    )
    unresolved_count = paths.where("NOT done").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_paths = paths.selectExpr(
            "node AS end", "end AS further", "hops AS more", "done AS arrives"
        )
        extended_paths = (
            paths.where("NOT done")
            .join(next_paths, "end")
            .selectExpr(
                "node", "further AS end", "hops + more AS hops", "arrives AS done"
            )
        )
        paths = materialize(paths.where("done").unionByName(extended_paths))
        unresolved_count, previous_count = (
            paths.where("NOT done").count(),
            unresolved_count,
        )
    return paths.selectExpr(
        "node", "if(done, end, NULL) AS end", "if(done, int(hops), NULL) AS hops"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the minimum node of its component as `root`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node.
    """
    edges = materialize(
        edge_list.where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = materialize(_min_neighbours(edges)).withColumnRenamed(
        "high", "low"
    )
    return (
        edges.join(min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    return (
        edges.join(materialize(_min_neighbours(edges)), "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count_if("is_high").alias("lesser"), F.count("*").alias("degree")
    )
    return degrees.where("lesser > 0 AND degree > 1").isEmpty()
