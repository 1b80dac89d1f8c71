"""Regression forest of deep trees, grown from counts of binned rows.

Every feature is cut into a few bins, and a split can only fall between two
of them. Rows with the same bins, a cell, therefore always end up in the same
leaf, and a tree needs no more of them than their number and the sum of their
labels. There are at most bins^features cells however large the table is
(about a million for four features), so the rows are summed up per tree and
cell where they lie, and each tree is then grown from its cells in one task,
to full depth. Scoring works the same way: the trees are applied to the
cells that occur, and every row looks up its cell.

Labels are summed as integers, so a fit gives the same trees whatever the
order of the rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.session import at_once, materialize, scratch_dir

try:
    from pyspark import cloudpickle

    # Trees grow and score in Python workers, which need not have this
    # package installed: ship this module's functions by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# A forest is fitted and saved in so many parts of equal size.
FOREST_PARTS = 5
# Rows, and sums of cells, that a task adds up at once.
ROWS_AT_ONCE = 100_000
SUMS_AT_ONCE = 2_000_000
# Rows, chosen by hash, whose values place the cuts between bins. All rows count in the splits.
CUT_ROWS = 100_000
# Chances that a row is drawn at most 0, 1, 2... times when n of n rows are drawn with replacement.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])

# Per node, in order of depth: the feature and the last bin that go left (-1: a leaf), the
# left child, with the right one behind it, and the mean label as an integer.
TREE = "tree int, feature array<tinyint>, bin array<smallint>, left array<int>, value array<bigint>"
SHAPE = "cuts array<array<double>>, unit double, trees int"


def cut_points(values: np.ndarray, bins: int) -> list[float]:
    """At most ``bins - 1`` cuts: between all values if they are few, else at equal shares of the rows."""
    values = values[np.isfinite(values)]
    distinct = np.unique(values)
    if len(distinct) <= bins:
        return ((distinct[1:] + distinct[:-1]) / 2).tolist()
    return np.unique(np.quantile(values, np.arange(1, bins) / bins, method="lower")).tolist()


def cell_numbers(values: Sequence[np.ndarray], cuts: list[list[float]]) -> np.ndarray:
    """The cells of rows given by feature; their digits to the base ``cells_base(cuts)`` are the bins."""
    # A missing value (NaN) is larger than every cut.
    bins = [np.searchsorted(np.array(points, dtype=float), x) for points, x in zip(cuts, values)]
    return reduce(lambda cell, b: cell * cells_base(cuts) + b, bins).astype(np.int64)


def filled(feature: str) -> Column:
    """The feature as a double, NULL below all other values."""
    return F.coalesce(F.col(feature).cast("double"), F.lit(-math.inf)).alias(feature)


def cells_base(cuts: list[list[float]]) -> int:
    return max(map(len, cuts)) + 1


def bins_of(cells: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    """The bins of every cell, one column per feature."""
    base = cells_base(cuts)
    return np.stack([cells // base**i % base for i in reversed(range(len(cuts)))], axis=1).astype(np.int16)


def stable_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts non-negative integers, equal ones as they stand, and the sorted integers.

    Sorting numbers that hold both key and place is several times faster than sorting places by key.
    """
    shift = max(1, len(keys)).bit_length()
    both = np.sort(keys.astype(np.int64) << shift | np.arange(len(keys)))
    return both & ((1 << shift) - 1), both >> shift


def add_up_cells(cells: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct cells in ascending order, and the sums of their values."""
    order, cells = stable_order(cells)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return [cells[starts], *(np.add.reduceat(v[order], starts) for v in values)]


def draw_rows(
    batches: Iterator[pa.RecordBatch], trees: list[int], limits: np.ndarray, cuts: list[list[float]]
) -> Iterator[pa.RecordBatch]:
    """Sums per tree and cell of the rows that each tree draws: as often as limits lie below the row's hash."""

    def sums(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        order, cells = stable_order(cell_numbers([column.to_numpy() for column in rows.columns[2:]], cuts))
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        labels = rows["label"].to_numpy()[order]
        hashes = pa.concat_arrays(rows["draws"].chunks).flatten().to_numpy().reshape(len(cells), len(trees))
        for tree, of_tree in zip(trees, hashes.T):
            times = np.searchsorted(limits, of_tree[order])
            n = np.add.reduceat(times, starts)
            drawn = n > 0
            total = np.add.reduceat(times * labels, starts)[drawn]
            columns = [np.full(len(total), tree, np.int32), cells[starts][drawn], n[drawn], total]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["tree", "cell", "n", "total"])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= ROWS_AT_ONCE:
            yield from sums(held)
            held, size = [], 0
    if held:
        yield from sums(held)


def joined_cells(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Cells, number of rows and sum of labels of one tree, from its sums in several places."""
    held, size, most = [], 0, SUMS_AT_ONCE
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        size += batch.num_rows
        if size >= most:
            held = [add_up_cells(*map(np.concatenate, zip(*held)))]
            size = len(held[0][0])
            most = SUMS_AT_ONCE + 2 * size
    return add_up_cells(*map(np.concatenate, zip(*held)))


def grow_tree(bins: np.ndarray, rows: np.ndarray, labels: np.ndarray, max_depth: int) -> dict[str, np.ndarray]:
    """Grow one tree on cells with their bins, number of rows and sum of labels, a whole level at a time.

    Every node is split where the squared error falls most, until no split lowers it.
    """
    levels = []
    node = np.zeros(len(rows), dtype=np.int64)  # within the level; cells are kept in order of their nodes
    first, base = 0, int(bins.max()) + 1
    for depth in range(max_depth + 1):
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        n, total = np.add.reduceat(rows, starts), np.add.reduceat(labels, starts)
        best, feature, last = np.zeros(len(n)), np.full(len(n), -1, np.int8), np.zeros(len(n), np.int16)
        for f in range(bins.shape[1] if depth < max_depth else 0):
            order, key = stable_order(node * base + bins[:, f])
            # A cut may follow the last cell of a bin, if the node has further bins.
            at = np.flatnonzero((key[1:] != key[:-1]) & (node[1:] == node[:-1]))
            if len(at) == 0:
                continue
            of = node[at]
            left_n = np.cumsum(rows[order])[at] - (np.cumsum(n) - n)[of]
            left_total = np.cumsum(labels[order])[at] - (np.cumsum(total) - total)[of]
            right_n, right_total = n[of] - left_n, total[of] - left_total
            gain = (left_total / left_n - right_total / right_n) ** 2 * left_n * (right_n / n[of])
            groups = np.flatnonzero(np.diff(of, prepend=-1))
            top = np.maximum.reduceat(gain, groups)
            winners = np.flatnonzero(gain == np.repeat(top, np.diff(groups, append=len(of))))
            winners = winners[np.diff(of[winners], prepend=-1) > 0]
            better = top > best[of[groups]]
            won = of[groups][better]
            best[won], feature[won] = top[better], f
            last[won] = bins[order[at[winners[better]]], f]
        split = feature >= 0
        left = np.where(split, first + len(n) + 2 * (np.cumsum(split) - 1), -1)
        levels.append((feature, last, left.astype(np.int32), np.rint(total / n).astype(np.int64)))
        first += len(n)
        going = np.flatnonzero(split[node])
        if len(going) == 0:
            break
        parent = node[going]
        child = left[parent] - first + (bins[going, feature[parent]] > last[parent])
        order, node = stable_order(child)
        going = going[order]
        bins, rows, labels = bins[going], rows[going], labels[going]
    return dict(zip(("feature", "bin", "left", "value"), map(np.concatenate, zip(*levels))))


def leaf_values(tree, bins: np.ndarray) -> np.ndarray:
    """The value of the leaf that each cell falls into."""
    feature, last, left = (np.asarray(x) for x in (tree.feature, tree.bin, tree.left))
    node = np.zeros(len(bins), dtype=np.int64)
    open_cells = np.arange(len(bins))
    while len(open_cells):
        open_cells = open_cells[feature[node[open_cells]] >= 0]
        at = node[open_cells]
        node[open_cells] = left[at] + (bins[open_cells, feature[at]] > last[at])
    return np.asarray(tree.value)[node]


@dataclass(frozen=True)
class Forest:
    """A saved forest: its trees in parts, and the cuts between the bins."""

    folder: str
    features: tuple[str, ...]

    @property
    def parts(self) -> list[str]:
        return [f"{self.folder}/part-{i}" for i in range(FOREST_PARTS)]

    def save(self, folder: str, spark: SparkSession) -> None:
        """Save a copy, replacing an earlier forest."""
        def copy(name: str, schema: str) -> None:
            spark.read.schema(schema).parquet(f"{self.folder}/{name}").write.mode("overwrite").parquet(f"{folder}/{name}")

        at_once(spark, partial(copy, "shape", SHAPE), *[partial(copy, f"part-{i}", TREE) for i in range(FOREST_PARTS)])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean over all trees. An incomplete forest is an error."""
        spark = rows.sparkSession
        shape = spark.read.schema(SHAPE).parquet(f"{self.folder}/shape").first()
        trees = spark.read.schema(TREE).parquet(*self.parts)
        if shape is None or trees.count() != shape["trees"]:
            raise ValueError(f"the forest in {self.folder} is incomplete")
        cuts = shape["cuts"]

        @F.pandas_udf("long")
        def cell(*values: pd.Series) -> pd.Series:
            return pd.Series(cell_numbers([x.to_numpy(dtype=float) for x in values], cuts))

        rows = rows.withColumn("_cell", cell(*map(filled, self.features)))
        # Bounded by the number of bins, not by the rows.
        cells = spark.sparkContext.broadcast(rows.select("_cell").distinct().toPandas()["_cell"].to_numpy(np.int64))

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            bins = bins_of(cells.value, cuts)
            total = np.zeros(len(bins), dtype=np.int64)
            for batch in batches:
                for tree in batch.itertuples():
                    total += leaf_values(tree, bins)
            yield pd.DataFrame({"_of": cells.value, "_total": total})

        scores = trees.mapInPandas(add_up, "_of long, _total long").groupBy("_of").agg(F.sum("_total").alias("_total"))
        mean = F.col("_total") / F.lit(shape["unit"] * shape["trees"])
        return rows.join(F.broadcast(scores), F.col("_cell") == F.col("_of")).withColumn("prediction", mean).drop("_cell", "_of", "_total")


def fit(
    train: DataFrame, features: list[str], label: str, keys: list[str], trees: int, seed: int, max_depth: int, max_bins: int
) -> Forest:
    """Fit a forest in which every tree draws its rows with replacement and may split on any feature.

    How often a tree draws a row depends on the seed, the tree and the row's ``keys``.
    """
    spark = train.sparkSession
    rows = train.select(F.xxhash64(F.lit(seed), *keys).alias("_row"), F.col(label).alias("_label"), *features)
    rows = materialize(rows, "forest-rows")
    size = rows.agg(F.count("_label").alias("n"), F.max(F.abs("_label")).alias("most")).first()
    if size["n"] == 0:
        raise ValueError("there are no labelled rows to fit a forest on")
    share = min(1.0, CUT_ROWS / size["n"])
    sample = rows.filter(F.col("_row") <= F.lit(_hash_at(share))).select(*features).toPandas()
    cuts = [cut_points(sample[f].to_numpy(dtype=float), max_bins) for f in features]
    # Labels become multiples of a power of ten, as fine as their sums allow in 64 bits.
    unit = 10.0 ** min(9, math.floor(math.log10(2.0**61 / (max(size["most"], 1.0) * size["n"]))))
    label_sum = F.round(F.col("_label") * unit).cast("long")
    limits = np.array([_hash_at(p) for p in DRAWS])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has the sums of one tree.
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        cells, n, total = joined_cells(batch.select(["cell", "n", "total"]) for batch in chain([first], batches))
        nodes = grow_tree(bins_of(cells, cuts), n, total, max_depth)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in nodes.values()]
        yield pa.RecordBatch.from_arrays([first["tree"][:1], *lists], names=["tree", *nodes])

    def grow_part(i: int) -> None:
        numbers = list(range(trees * i // FOREST_PARTS, trees * (i + 1) // FOREST_PARTS))
        hashes = F.array(*[F.xxhash64("_row", F.lit(t)) for t in numbers]).cast("array<long>")
        drawn = rows.select(label_sum.alias("label"), hashes.alias("draws"), *map(filled, features)).mapInArrow(
            lambda batches: draw_rows(batches, numbers, limits, cuts), "tree int, cell long, n long, total long"
        )
        by_tree = drawn.repartitionById(max(1, len(numbers)), "tree")
        by_tree.mapInArrow(grow, TREE).write.parquet(forest.parts[i])

    forest = Forest(scratch_dir(spark, "forest"), tuple(features))
    at_once(spark, *[partial(grow_part, i) for i in range(FOREST_PARTS)])
    lists = pa.array([cuts], pa.list_(pa.list_(pa.float64())))
    shape = spark.createDataFrame(pa.table({"cuts": lists, "unit": [unit], "trees": pa.array([trees], pa.int32())}), SHAPE)
    shape.coalesce(1).write.parquet(f"{forest.folder}/shape")
    return forest


def _hash_at(share: float) -> int:
    """The 64-bit hash below which this share of all hashes lies."""
    return min(2**63 - 1, int((share - 0.5) * 2.0**64))
