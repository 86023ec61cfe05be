"""Connected components and nearest-seed label propagation over paths of any length.

Both algorithms alternate two steps: each task fully solves its local subgraph, then a shuffle
exchanges the results between partitions. They therefore need only a few iterations rather than
one per hop. Each iteration is checkpointed, and both algorithms run until convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, shiftright

from gridmatch.kernels.subgraphs import (
    ONE_HOP,
    UNREACHED,
    contract_to_stars,
    relax_distances,
)
from gridmatch.operators.lookup import lookup_join
from gridmatch.session import materialize, materialize_with_metrics


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root is itself a child."""
    roles = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_child)")
    role_count = F.sum("is_child") + F.max(1 - col("is_child"))
    return (
        roles.groupBy("node")
        .agg(role_count.alias("duties"))
        .where("duties > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum ID.

    Contracting each task's edges subsumes the small-star step of Kiveris et al. (2014), and
    repointing each edge to its root's root is their large-star step.

    :param edges: two columns of node IDs. All edges from a node to smaller nodes go to one task,
        so connect the members of a large group to its smallest member rather than pairwise.
    """
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        partitioned = edges.repartitionByRange("node").sortWithinPartitions("node")
        stars = materialize(
            partitioned.mapInPandas(contract_to_stars, partitioned.schema)
        )
        if _is_star_forest(stars):
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = lookup_join(stars, parents, ["root"], "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def with_component_id(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ID in each node's component, possibly the node's own."""
    roots = connected_components(edges).toDF(node_col, output_col)
    return lookup_join(nodes, roots, [node_col], "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def propagate_labels(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, hops, label)`` for each reachable node, using its nearest seed's label.

    Ties go to the smallest label. Nodes are adjacent if they share a hub, so a high-degree hub is
    never expanded into pairwise edges.

    :param links: ``node``, ``hub`` and ``place`` of the nodes to label. Rows are range-partitioned
        by ``place`` for locality, which saves iterations and does not affect the result.
    :param seeds: ``hub`` and integer ``label`` of the nodes that are already labelled.
    """
    label_offset = ONE_HOP // 2
    links = materialize(links)
    messages = seeds.select(
        "hub", (col("label").cast("bigint") + label_offset).alias("offer")
    )
    while True:
        min_messages = messages.groupBy("hub").agg(F.min("offer").alias("offer"))
        partitioned = (
            lookup_join(links, min_messages, ["hub"], "left")
            .repartitionByRange("place", "node")
            .sortWithinPartitions("place", "node")
            .select("node", "hub", coalesce("offer", lit(UNREACHED)).alias("offer"))
        )
        schema = partitioned.withColumn("distance", col("offer")).schema
        relaxed, updated_count = materialize_with_metrics(
            partitioned.mapInPandas(relax_distances, schema),
            "count_if(distance < offer)",
        )
        if not updated_count:
            break
        messages = relaxed.select("hub", least("offer", "distance").alias("offer"))
    distance = col("distance")
    reachable = (
        relaxed.where(distance < UNREACHED).select("node", "distance").distinct()
    )
    return reachable.select(
        "node",
        shiftright(distance, 32).cast("int").alias("hops"),
        (distance % ONE_HOP - label_offset).cast("int").alias("label"),
    )
