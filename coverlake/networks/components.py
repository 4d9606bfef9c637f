"""Connected components in a logarithmic number of iterations.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each step is a per-node min aggregation and a join, so
the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialise, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the endpoint columns ``a`` and ``b``. Root nodes get no output row of their own.
    """
    oriented_edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    links = materialise(
        oriented_edges.filter("node != root").distinct(), "component-links"
    )
    while not _is_star_forest(links):
        previous_links = links
        links = materialise(_small_star(_large_star(links)), "component-links")
        release(previous_links)
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link to its root's smallest neighbour, if that is smaller than the root."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, min_roots, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    joined = lookup_join(links, _min_root_per_node(links), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    is_internal_node = bool_or("has_root") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_internal_node.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
