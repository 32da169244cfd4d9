"""Pointer jumping and connected components using iterative joins. Both converge in O(log n) iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.storage.workspace import checkpointed


def advance_pointers(pointers: DataFrame, links: DataFrame) -> DataFrame:
    """Advance each row's ``target`` along its outgoing link, if any, and accumulate ``n_steps``."""
    next_hops = links.selectExpr(
        "node AS target", "target AS next_target", "n_steps AS more_steps"
    )
    updates = {
        "target": F.coalesce("next_target", "target"),
        "n_steps": F.col("n_steps") + F.zeroifnull("more_steps"),
    }
    return (
        pointers.join(next_hops, "target", "left")
        .withColumns(updates)
        .select(pointers.columns)
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """Point every node at its root. The links (``node``, ``target``, ``n_steps``) must be acyclic."""
    links = checkpointed(links)
    while not links.join(
        links.selectExpr("node AS target"), "target", "left_semi"
    ).isEmpty():
        links = checkpointed(advance_pointers(links, links))
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to the smallest node in its ``component``, which gets no row itself.

    Each iteration links every node to its smallest lower-valued neighbour and contracts the resulting trees.
    """
    edges = _deduplicate_edges(edges)
    contracted = edges.selectExpr("a AS node", "b AS target", "0 AS n_steps").limit(0)
    while not edges.isEmpty():
        roots = resolve_roots(
            edges.groupBy("a")
            .min("b")
            .toDF("node", "target")
            .withColumn("n_steps", F.lit(1))
        )
        contracted = checkpointed(
            advance_pointers(contracted, roots).unionByName(roots)
        )
        for endpoint in ("a", "b"):
            with_root = edges.join(
                roots.selectExpr(f"node AS {endpoint}", "target"), endpoint, "left"
            )
            edges = with_root.withColumn(endpoint, F.coalesce("target", endpoint)).drop(
                "target"
            )
        edges = _deduplicate_edges(edges)
    return contracted.selectExpr("node", "target AS component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpointed(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
