"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again at the median of their projections on
a random direction. Vectors close to a split go to both sides, so near pairs
are rarely separated, and hardly ever in all trees. Vectors are compared with
the others in their leaves only; every pair found is checked exactly, counted
in the first leaf it shares, and joined into components.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.llm.components import connected_components
from petrolake.session import materialize

TREES = 8
# Vectors, chosen by hash, that the splits are fitted on. All vectors are indexed.
SAMPLE = 20_000
# Rows of the whole table that a leaf should hold.
LEAF_ROWS = 2_000
# Rows of a leaf that one task compares with as many others.
BLOCK_ROWS = 4_096


def _matrix(vectors: list, dims: int | None = None) -> np.ndarray:
    """Vectors as rows of unit length, cut or padded with zeros to ``dims``."""
    dims = dims or max(map(len, vectors))
    rows = np.zeros((len(vectors), dims))
    for i, v in enumerate(vectors):
        v = np.asarray(v, np.float64)
        # Scaled first, so that squares neither overflow nor vanish.
        v = v / np.abs(v).max()
        rows[i, : len(v)] = (v / np.linalg.norm(v))[:dims]
    return rows


def spill_for(threshold: float, dims: int) -> float:
    """Distance from a split, along its direction, within which a vector goes both ways.

    Half the typical distance, along a random direction, of two unit vectors
    whose cosine is the threshold.
    """
    return 0.5 * math.sqrt(2 * (1 - threshold) / dims)


def grow_forest(sample: np.ndarray, leaf: int, trees: int, spill: float, seed: int = 42) -> list[list]:
    """Trees as lists of nodes (direction, split, left, right); a leaf is None."""
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        nodes: list = [None]
        waiting = [(0, np.arange(len(sample)))]
        while waiting:
            at, rows = waiting.pop()
            if len(rows) <= leaf:
                continue
            for _ in range(8):
                direction = rng.normal(size=sample.shape[1])
                direction /= np.linalg.norm(direction)
                along = sample[rows] @ direction
                split = np.median(along)
                left, right = rows[along <= split + spill], rows[along >= split - spill]
                # A split that sends most rows both ways does not help.
                if max(len(left), len(right)) <= 0.8 * len(rows):
                    nodes[at] = (direction, split, len(nodes), len(nodes) + 1)
                    waiting += [(len(nodes), left), (len(nodes) + 1, right)]
                    nodes += [None, None]
                    break
        forest.append(nodes)
    return forest


def route(rows: np.ndarray, forest: list[list], spill: float) -> list[list[int]]:
    """Leaves of every row, over all trees, in increasing order of their codes."""
    leaves: list[list[int]] = [[] for _ in rows]
    for tree, nodes in enumerate(forest):
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            at, members = waiting.pop()
            if nodes[at] is None:
                for m in members:
                    leaves[m].append(tree * 2**24 + at)
                continue
            direction, split, left, right = nodes[at]
            along = rows[members] @ direction
            waiting += [(left, members[along <= split + spill]), (right, members[along >= split - spill])]
    return [sorted(codes) for codes in leaves]


def _first_shared(leaves: np.ndarray, a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether ``leaf`` is the first leaf that rows a and b have in common."""
    earlier = np.zeros(len(a), bool)
    for i in range(leaves.shape[1]):
        code = leaves[a, i]
        earlier |= (code >= 0) & (code < leaf) & (leaves[b] == code[:, None]).any(axis=1)
    return ~earlier


def compare_block(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of each vector of a leaf's block, and the smallest vector it reaches there."""
    rows = _matrix(group["vector"].tolist())
    nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
    leaf, across = int(group["leaf"].iloc[0]), group["low"].iloc[0] != group["high"].iloc[0]
    width = max(map(len, group["leaves"]))
    leaves = np.array([[*codes, *[-1] * (width - len(codes))] for codes in group["leaves"]])
    links = np.zeros(len(rows), np.int64)
    pairs = []
    for start in range(0, len(rows), 512):
        a, b = np.nonzero(rows[start : start + 512] @ rows.T >= threshold)
        a += start
        # Inside a block every pair counts; between blocks only those across.
        keep = (a < b) & ((block[a] != block[b]) | (not across))
        a, b = a[keep], b[keep]
        new = _first_shared(leaves, a, b, leaf)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
        pairs.append((a, b))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    reached = nodes.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, a, reached[b])
        np.minimum.at(reached, b, reached[a])
        if (before == reached).all():
            break
    return pd.DataFrame({"node": nodes, "links": links, "reached": reached})


def near_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str, threshold: float = 0.98, trees: int = TREES
) -> DataFrame:
    """Links and components among vectors of equal label.

    Two vectors are linked if their labels are equal and not NULL, they have
    the same length and their cosine, in double precision, is at least
    ``threshold``. Vectors that are NULL, empty or zero, or that hold a NULL
    or non-finite component, have no links. Returns one row per row: the id,
    ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own).
    Equal vectors are compared once and counted as often as they occur. Rows
    without an id have no links and a NULL component, and are kept. An empty
    table gives an empty result.
    """
    table = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    keyed = table.withColumn("key", F.when(usable, F.md5(F.to_json(F.struct("label", "vector")))))
    nodes = (
        keyed.filter("key is not null").groupBy("key")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    )
    nodes = materialize(nodes, "vectors")
    count = nodes.count()
    # Chosen by node alone, so that only the chosen vectors reach the driver.
    chosen = nodes.select("node").orderBy(F.xxhash64("node"), "node").limit(SAMPLE)
    sample = nodes.join(F.broadcast(chosen), "node").orderBy("node").select("vector").toPandas()["vector"].tolist()
    fitted = _matrix(sample) if sample else np.zeros((0, 1))
    dims = fitted.shape[1]
    spill = spill_for(threshold, dims)
    forest = vectors.sparkSession.sparkContext.broadcast(
        grow_forest(fitted, max(16, LEAF_ROWS * len(sample) // max(1, count)), trees, spill)
    )

    @F.arrow_udf("array<int>")
    def leaves_of(batch: pa.Array) -> pa.Array:
        return pa.array(route(_matrix(batch.to_pylist(), dims), forest.value, spill), pa.list_(pa.int32()))

    placed = nodes.withColumn("leaves", leaves_of("vector")).withColumn("leaf", F.explode("leaves"))
    placed = materialize(placed.withColumn("size", F.size("vector")), "leaves")
    cell = ["label", "size", "leaf"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A row of a large leaf meets every block of it, each in a task of its own.
    dealt = (
        placed.join(blocks, cell).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    found = dealt.groupBy(*cell, "low", "high").applyInPandas(
        lambda group: compare_block(group, threshold), f"node {node_type}, links long, reached {node_type}"
    )
    found = materialize(found, "vector-links")
    components = connected_components(found.filter("node != reached").select("node", "reached"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    results = (
        nodes.select("key", "node", "copies").join(links, "node", "left").join(components, "node", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    component = F.coalesce("component", "id")
    return keyed.select("id", "key").join(results, "key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
