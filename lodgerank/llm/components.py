"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.operators.lookup import salted_join
from lodgerank.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    The number of steps is logarithmic in component size, and each step is materialized to shared storage. No step
    collects adjacency lists: minima are pre-aggregated and joined back, with high-degree nodes salted to avoid skew.
    """
    pairs = edges.toDF("one", "other").filter("one != other")
    links = materialize(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = links.selectExpr(
        "inline(array(struct(node AS id, 1 AS roots), struct(root AS id, 0 AS roots)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").count() == 0


def _min_roots(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("count")
        )
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's own minimum root, if it has one."""
    min_roots = _min_roots(links).selectExpr("node AS root", "lowest")
    joined = salted_join(links, min_roots, links.groupBy("root").count())
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's minimum root."""
    min_roots = _min_roots(links)
    joined = salted_join(
        links, min_roots.drop("count"), min_roots.drop("lowest"), "inner"
    )
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
