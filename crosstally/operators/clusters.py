"""Connected components of the crosswalk's ID graph.

Nodes are IDs tagged by kind (``ads:900`` and ``creative:900`` differ); each
crosswalk line links the nodes it carries. Components are found with the
alternating large-star / small-star contraction of Kiveris et al. (2014),
which needs O(log^2 n) rounds however long the chains are. Every round is a
pair of distributed aggregates and joins; the edge table is checkpointed to
the shared folder between rounds so lineage stays short, and the only value
that reaches the driver is whether the edges changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.sources.sinks import ensure_checkpoint_dir

ID_COLUMNS = {"creative": "creative_id", "rm": "rm_id", "ads": "ads_id"}


def id_nodes(mapping: DataFrame) -> DataFrame:
    """Per crosswalk line, its non-NULL IDs as ``kind:id`` nodes."""
    tagged = [
        F.when(F.col(c).isNotNull(), F.struct(F.lit(k).alias("id_kind"), F.col(c).alias("id"))) for k, c in ID_COLUMNS.items()
    ]
    return mapping.select("row_no", F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())).alias("n")).select(
        "row_no", "n.id_kind", "n.id", F.concat_ws(":", "n.id_kind", "n.id").alias("node")
    )


def line_edges(mapping: DataFrame) -> DataFrame:
    """Each line's nodes linked to the line's least node (a star spans the line)."""
    nodes = F.filter(F.array(*_tagged_texts()), lambda x: x.isNotNull())
    return (
        mapping.select(nodes.alias("nodes"))
        .select(F.explode("nodes").alias("u"), F.array_min("nodes").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _tagged_texts() -> list[Column]:
    return [F.concat(F.lit(f"{kind}:"), F.col(column)) for kind, column in ID_COLUMNS.items()]


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least node of u's neighbourhood."""
    both = _undirected(edges)
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    both = _undirected(edges)
    smaller = both.where(F.col("v") < F.col("u"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _normalized(edges: DataFrame) -> DataFrame:
    """Edges oriented from the larger to the smaller node, without repeats."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and a sum of their hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has a ``node`` column, ``edges`` columns ``u`` and ``v`` of the same type.
    Ends when a round changes nothing, however many rounds that takes.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = _normalized(edges).where(F.col("u") != F.col("v")).checkpoint()
    before = None
    while (now := _fingerprint(current)) != before:
        before = now
        current = _small_star(_large_star(current)).checkpoint()
    # At convergence every component is a star around its least node.
    centre = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("centre"))
    return nodes.select("node").distinct().join(centre, "node", "left").select(
        "node", F.coalesce("centre", "node").alias("cluster_id")
    )


def mapping_id_clusters(mapping: DataFrame) -> DataFrame:
    """Every crosswalk node with its cluster (least node text) and the cluster's size."""
    nodes = id_nodes(mapping)
    labels = connected_components(nodes, line_edges(mapping))
    kinds = nodes.select("node", "id_kind", "id").distinct()
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(kinds, "node").join(sizes, "cluster_id").select(
        "node", "id_kind", "id", "cluster_id", "cluster_size"
    )
