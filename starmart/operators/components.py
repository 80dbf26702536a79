"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). The
graph shrinks by a constant factor per iteration, so even a long chain converges in a logarithmic
number of iterations, and the total cost is a small multiple of the first iteration's.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from starmart.lake.scratch import materialize
from starmart.operators.joins import join_lookups, lookup_join

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every `node` of the undirected edges `(a, b)` to the smallest node of its `component`.

    Nodes that only have self-loops are excluded.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        log.debug("Finished contraction pass %d", len(mappings))
    if not mappings:
        return edges.toDF("node", "component")

    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, roots.toDF("target", "root"), ["target"])
        roots = materialize(
            joined.select("node", coalesce("root", "target").alias("target"))
        )

    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, ["target"]).drop("target")


def group_by_shared_links(pairs: DataFrame, member: str, link: str) -> DataFrame:
    """Group members that share a link, directly or transitively.

    `pairs` holds (member, link) rows and is evaluated several times. Null links are ignored.
    Returns one row per member, with the smallest member of its group as `group_id`.
    Members of a link are connected to a single anchor rather than pairwise, so even a
    high-frequency link adds only one edge per member.
    """
    linked = pairs.filter(col(link).isNotNull())
    anchors = linked.groupBy(link).agg(F.min(member).alias("anchor"))
    edges = lookup_join(linked, anchors, [link]).select(member, "anchor").toDF("a", "b")
    components = connected_components(edges).toDF(member, "component")
    return (
        pairs.select(member)
        .distinct()
        .join(components, member, "left")
        .select(member, coalesce("component", member).alias("group_id"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `target` within two hops that has a low random rank.

    Using two hops contracts a hub and all its leaves to the same target in one iteration.
    """

    def random_rank(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("lot"), col(node).alias("node"))

    adjacency = edges.toDF("node", "neighbour").unionByName(
        edges.toDF("neighbour", "node")
    )
    one_hop = materialize(
        adjacency.groupBy("node").agg(
            F.min(random_rank("neighbour")).node.alias("pick")
        )
    )
    two_hop = lookup_join(one_hop, one_hop.toDF("pick", "next_pick"), ["pick"])
    return two_hop.select(
        "node",
        least(random_rank("pick"), random_rank("next_pick")).node.alias("target"),
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    lookups = {
        endpoint: representatives.toDF(endpoint, f"new_{endpoint}")
        for endpoint in ("a", "b")
    }
    return _normalize_edges(
        join_lookups(edges, lookups).select("new_a", "new_b").toDF("a", "b")
    )
