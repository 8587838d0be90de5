"""Near-duplicate embeddings, found with a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction at the median. Near
the cut a vector goes to both sides (spill), so that close pairs seldom part, and several
trees cut at different places. Vectors are compared only within a leaf, with others of
their label, and every compared pair is verified by its cosine in double precision.

The trees are fitted on a bounded sample; all vectors are sent down them. Equal vectors
are compared once. A leaf that many vectors share is compared in blocks, each pair of
blocks in a task of its own, so no task grows with the size of a group. A pair that shares
several leaves counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.shared import through_shared_folder
from crosstally.operators.clusters import connected_components

MIN_COSINE = 0.98
TREES = 8
#: Vectors that the trees are fitted on at most, and those of them that a leaf holds.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 200
#: Half the width of the strip around a cut that goes to both sides, in spreads of its projections.
SPILL = 0.12
#: Vectors of a block, of which a task compares two.
BLOCK_ROWS = 1_500

#: A tree: (direction, cut, half width, left, right), or None for a leaf.
Tree = tuple | None


def fit_forest(sample: np.ndarray, seed: int = 0, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> list[Tree]:
    """Trees of random splits over the rows of ``sample``, which have length 1."""
    rng = np.random.default_rng(seed)

    def split(rows: np.ndarray) -> Tree:
        if len(rows) <= leaf_rows:
            return None
        direction = rng.standard_normal(rows.shape[1])
        places = rows @ (direction / np.linalg.norm(direction))
        cut, width = float(np.median(places)), SPILL * float(places.std())
        left, right = places <= cut + width, places > cut - width
        if left.mean() > 0.8 or right.mean() > 0.8:
            return None  # too many equal or near-equal vectors for a cut to part
        return direction / np.linalg.norm(direction), cut, width, split(rows[left]), split(rows[right])

    return [split(sample) for _ in range(trees)]


def leaves_of(forest: list[Tree], rows: np.ndarray) -> list[list[int]]:
    """The numbers of the leaves, over all trees, that each row reaches."""
    found: list[list[int]] = [[] for _ in rows]
    number = 0

    def descend(tree: Tree, at: np.ndarray) -> None:
        nonlocal number
        if tree is None:
            for i in at.tolist():
                found[i].append(number)
            number += 1
            return
        direction, cut, width, left, right = tree
        places = rows[at] @ direction
        descend(left, at[places <= cut + width])
        descend(right, at[places > cut - width])

    for tree in forest:
        descend(tree, np.arange(len(rows)))
    return found


def _unit_rows(vectors: list) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_blocks(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links among the vectors of one leaf's pair of blocks: each vector's number of links, and a
    vector it is connected with."""
    rows = rows.sort_values("node", ignore_index=True)
    units, leaf, first, second = _unit_rows(rows["vector"].to_list()), *(int(rows[c].iloc[0]) for c in ("leaf", "first", "second"))
    linked = units @ units.T >= min_cosine
    block = rows["block"].to_numpy()
    np.fill_diagonal(linked, False)
    if first != second:  # pairs within one of the two blocks belong to another task
        linked &= block[:, None] != block[None, :]
    earlier = sorted({x for leaves in rows["leaves"] for x in leaves if x < leaf})
    if earlier and linked.any():
        member = np.zeros((len(rows), len(earlier)), dtype=np.float32)
        for i, leaves in enumerate(rows["leaves"]):
            member[i, np.searchsorted(earlier, [x for x in leaves if x < leaf])] = 1
        linked &= member @ member.T == 0
    links = linked @ rows["copies"].to_numpy(np.int64)
    least = np.arange(len(rows))
    while True:  # the least vector reachable by links
        nearby = np.where(linked, least[None, :], len(rows)).min(axis=1, initial=len(rows))
        now = np.minimum(least, nearby)
        now = now[now]
        if (now == least).all():
            break
        least = now
    found = links > 0
    return pd.DataFrame({"node": rows["node"][found], "links": links[found], "root": rows["node"].to_numpy()[least[found]]})


def link_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Every vector's number of links and its component: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, label and embedding. Two vectors are linked when their labels are equal
    and not NULL and their cosine is at least ``min_cosine``. ``component_id`` is the smallest
    ``vec_id`` that links reach, and only that vector is ``kept``. A vector that is NULL, empty or
    zero, or holds NULL or non-finite components, has no links and is kept, as are vectors without
    a label or a ``vec_id``. Vectors of different lengths aren't compared.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    comparable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound
    usable = vectors.where(comparable).select("vec_id", "label", values.alias("vector"))
    different = through_shared_folder(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "embeddings/different"
    )
    placed = through_shared_folder(_in_leaves(different), "embeddings/leaves")
    parts = placed.groupBy("label", "leaf", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    blocks = (
        placed.join(parts, ["label", "leaf", "size"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )
    links = through_shared_folder(
        blocks.groupBy("label", "leaf", "size", "first", "second").applyInPandas(
            lambda rows: compare_blocks(rows, min_cosine), "node long, links long, root long"
        ),
        "embeddings/links",
    )
    edges = links.where("node != root").select(F.col("node").alias("u"), F.col("root").alias("v")).distinct()
    components = connected_components(links.select("node"), edges)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = different.join(counts, "node", "left").join(components, "node", "left")
    members = usable.join(known, ["label", "vector"]).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("cluster_id", "node").alias("component_id"),
    )
    alone = vectors.where(~F.coalesce(comparable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return members.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _in_leaves(different: DataFrame) -> DataFrame:
    """A row for each vector and leaf, with all leaves of the vector."""
    sample = different.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    forests = {size: fit_forest(_unit_rows(rows.to_list())) for size, rows in sample.groupby(sample.map(len))}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, part in rows.groupby(rows["vector"].map(len)):
                forest = forests.get(size, [None])
                yield part.assign(leaves=leaves_of(forest, _unit_rows(part["vector"].to_list())))

    placed = different.mapInPandas(place, different.select("*", F.array().cast("array<int>").alias("leaves")).schema)
    return placed.select("*", F.size("vector").alias("size"), F.explode("leaves").alias("leaf"))
