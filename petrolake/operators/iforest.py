"""Isolation forest anomaly flags on Spark.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): each tree is
grown on psi = min(256, n) rows drawn without replacement, splitting on a
random feature at a random value between the node's minimum and maximum, up
to depth ceil(log2 psi). A row's score is 2^(-E[h] / c(psi)), where h is its
leaf depth plus c(leaf size) and c(m) is the average path length of an
unsuccessful binary-search-tree lookup among m points.

How the work is laid out on Spark:

* Sample: each tree takes the psi rows of the whole table with the smallest
  hash of (seed, tree, record_id). Rows are copied only for trees that are
  likely to take them, so the copies do not grow with the table.
* Fit: ``groupBy("tree").applyInPandas`` grows one tree per group with NumPy;
  a forest is at most trees x (2 psi - 1) nodes, which is collected and
  broadcast to the executors.
* Score: a vectorised ``pandas_udf`` walks all trees for an Arrow batch at a
  time.
* Flag: the exact 90th percentile of all scores is found by distributed
  range refinement over the checkpointed scores, so no task ever holds all
  scores.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.functions.stats import exact_quantile
from petrolake.session import materialize, spread

try:
    from pyspark import cloudpickle

    # Tree growing and scoring run in Python workers, which need not have
    # this package installed: ship this module's functions by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): 0 for m <= 1, 1 for m == 2, else 2(ln(m-1) + gamma) - 2(m-1)/m."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one isolation tree on the sample ``x`` (rows x features).

    Internal nodes send ``value < threshold`` left. Leaves have feature -1.
    """
    feature, threshold, left, right, size, depth = [], [], [], [], [], []

    def new_node(n_rows: int, d: int) -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(n_rows)
        depth.append(d)
        return len(feature) - 1

    root = new_node(len(x), 0)
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        node, idx, d = stack.pop()
        if d >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if len(splittable) == 0:
            continue
        q = int(rng.choice(splittable))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        li, ri = idx[go_left], idx[~go_left]
        ln, rn = new_node(len(li), d + 1), new_node(len(ri), d + 1)
        feature[node], threshold[node], left[node], right[node] = q, p, ln, rn
        stack.append((rn, ri, d + 1))
        stack.append((ln, li, d + 1))
    return {
        "feature": np.array(feature, dtype=np.int32),
        "threshold": np.array(threshold, dtype=float),
        "left": np.array(left, dtype=np.int32),
        "right": np.array(right, dtype=np.int32),
        "size": np.array(size, dtype=np.int32),
        "depth": np.array(depth, dtype=np.int32),
    }


def _fit_group(features: list[str], key: str, seed: int, max_depth: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key, kind="mergesort")
        tree_id = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree_id])
        x = pdf[features].to_numpy(dtype=float)
        t = grow_tree(x, rng, max_depth)
        n = len(t["feature"])
        return pd.DataFrame(
            {
                "tree": np.full(n, tree_id, dtype=np.int32),
                "node": np.arange(n, dtype=np.int32),
                **t,
            }
        )

    return fit


def pack_forest(nodes: pd.DataFrame) -> dict[str, np.ndarray]:
    """Pad per-tree node arrays into (trees x max_nodes) matrices."""
    n_trees = int(nodes["tree"].max()) + 1
    width = int(nodes["node"].max()) + 1
    packed = {}
    for name, fill, dtype in [
        ("feature", -1, np.int32),
        ("threshold", 0.0, float),
        ("left", -1, np.int32),
        ("right", -1, np.int32),
        ("size", 0, np.int32),
        ("depth", 0, np.int32),
    ]:
        m = np.full((n_trees, width), fill, dtype=dtype)
        m[nodes["tree"].to_numpy(), nodes["node"].to_numpy()] = nodes[name].to_numpy()
        packed[name] = m
    return packed


def path_lengths(x: np.ndarray, forest: dict[str, np.ndarray]) -> np.ndarray:
    """Mean path length h over all trees for each row of ``x``."""
    n, width = x.shape
    values, first = np.ascontiguousarray(x).ravel(), np.arange(n) * width
    total = np.zeros(n)
    leaf = forest["feature"] < 0
    feature = np.where(leaf, 0, forest["feature"]).astype(np.int64)
    # The right and the left child of every node in turn; a leaf leads to itself.
    own = np.arange(leaf.shape[1])
    child = np.stack([np.where(leaf, own, forest["right"]), np.where(leaf, own, forest["left"])], axis=2).astype(np.int64)
    length = forest["depth"] + average_path_length(forest["size"].astype(float))
    for t in range(len(leaf)):
        node = np.zeros(n, dtype=np.int64)
        for _ in range(forest["depth"][t].max()):
            less = values.take(first + feature[t].take(node)) < forest["threshold"][t].take(node)
            node = child[t].ravel().take(2 * node + less)
        total += length[t].take(node)
    return total / len(leaf)


def fit_forest(
    df: DataFrame,
    features: list[str],
    key: str = "record_id",
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    n_rows: int | None = None,
) -> tuple[dict[str, np.ndarray], int]:
    """Fit the forest; returns packed node arrays and the per-tree sample size.

    Without rows there are no trees, and nothing to score with them.
    """
    n = df.count() if n_rows is None else n_rows
    if n == 0:
        return {}, 1
    psi = min(sample_size, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    # Each tree takes the psi rows of the whole table with the smallest hash of
    # (seed, tree, key). A row is copied only for the trees whose hash falls
    # below a cut-off that admits about 4 psi rows per tree, so the number of
    # copies does not depend on the table; if a tree gets fewer than psi rows,
    # the cut-off is raised for all.
    def tree_hash(tree):
        return F.xxhash64(F.lit(seed), tree, F.col(key))

    def candidates(limit: float) -> DataFrame:
        numbers = F.array(*map(F.lit, range(trees)))
        rows = df.select(key, *features, F.explode(numbers).alias("tree")).withColumn("_h", tree_hash(F.col("tree")))
        return rows.filter(F.col("_h").cast("double") / F.lit(2.0**64) + F.lit(0.5) <= F.lit(limit))

    limit = min(1.0, 4.0 * psi / n)
    cand = materialize(candidates(limit), "iforest-candidates")
    while limit < 1.0 and cand.groupBy("tree").count().filter(F.col("count") >= psi).count() < trees:
        limit = min(1.0, limit * 4)
        cand = materialize(candidates(limit), "iforest-candidates")
    sample = (
        cand.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_h", key)))
        .filter(F.col("_r") <= psi)
        .select("tree", key, *features)
    )
    nodes = sample.groupBy("tree").applyInPandas(_fit_group(features, key, seed, max_depth), NODE_SCHEMA)
    # At most trees x (2 psi - 1) rows: bounded by the parameters, not the data.
    forest = pack_forest(nodes.toPandas())
    return forest, psi


def score_column(forest: dict[str, np.ndarray], psi: int, features: list, spark):
    """A vectorised UDF computing the anomaly score of each row.

    ``features`` are column names or expressions, in model order.
    """
    bc = spark.sparkContext.broadcast(forest)
    c_psi = float(average_path_length(np.array([psi], dtype=float))[0]) or 1.0

    @F.pandas_udf(T.DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        h = path_lengths(x, bc.value)
        return pd.Series(np.power(2.0, -h / c_psi))

    return score(*[F.col(c) if isinstance(c, str) else c for c in features])


def isolation_forest_flags(
    df: DataFrame,
    features: list[str],
    key: str = "record_id",
    contamination: float = 0.1,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """``key, iso_anomaly``: 1 for rows scoring strictly above the
    (1 - contamination) quantile of all scores."""
    spark = df.sparkSession
    forest, psi = fit_forest(df, features, key, trees, sample_size, seed)
    scores = materialize(
        spread(df).select(key, score_column(forest, psi, features, spark).alias("score")), "iforest-scores"
    )
    cut = exact_quantile(scores, "score", 1.0 - contamination)
    return scores.select(
        key, F.when(F.col("score") > F.lit(cut), 1).otherwise(0).cast("int").alias("iso_anomaly")
    )
