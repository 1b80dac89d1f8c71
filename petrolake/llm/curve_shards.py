"""Sharding along a Hilbert curve over document metadata.

Every document becomes a point in a small grid: one axis per metadata column
(language, source) and one for the size of its text. The Hilbert curve visits
neighbouring cells one after another, so cutting the documents, sorted by
their place on the curve, into runs of equal length gives shards that cover a
compact range on every axis. A reader that filters on any of the columns then
skips most files by their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cells per axis: 2**5 = 32, so a grid of three axes has at most 32,768 cells.
AXIS_BITS = 5
# A cell may hold a large share of all documents; ranks inside it are counted
# in this many independent slices.
SLICES = 256


def hilbert_index(point: Column, axes: int, bits: int) -> Column:
    """Position along the Hilbert curve of a grid point.

    ``point`` is an array of ``axes`` integers of ``bits`` bits each. The
    point is first rotated into the curve's frame bit by bit, then Gray-coded,
    and its bits are interleaved from the most significant down.
    """

    def turn(p: Column, step: Column) -> Column:
        axis = F.pmod(step, F.lit(axes)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1), (F.lit(bits - 1) - F.floor(step / axes)).cast("int"))
        low = bit - 1
        here, first = F.get(p, axis), F.get(p, F.lit(0))
        is_set = here.bitwiseAND(bit) != 0
        swap = first.bitwiseXOR(here).bitwiseAND(low)
        return F.transform(
            p,
            lambda x, i: F.when(i == 0, x.bitwiseXOR(F.when(is_set, low).otherwise(swap)))
            .when((i == axis) & ~is_set, x.bitwiseXOR(swap))
            .otherwise(x),
        )

    turned = F.aggregate(F.sequence(F.lit(0), F.lit(axes * (bits - 1) - 1)), point, turn)
    # Running XOR over the axes, kept as an array that grows by one.
    gray = F.aggregate(
        turned,
        F.array().cast("array<int>"),
        lambda done, x: F.concat(done, F.array(x.bitwiseXOR(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))),
    )
    flips = F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(1), F.lit(-1)),
        F.lit(0),
        lambda t, b: F.when(
            F.get(gray, F.lit(axes - 1)).bitwiseAND(F.call_function("shiftleft", F.lit(1), b)) != 0,
            t.bitwiseXOR(F.call_function("shiftleft", F.lit(1), b) - 1),
        ).otherwise(t),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(axes * bits - 1)),
        F.lit(0).cast("long"),
        lambda out, step: out * 2
        + F.call_function(
            "shiftright",
            F.get(gray, F.pmod(step, F.lit(axes)).cast("int")).bitwiseXOR(flips),
            (F.lit(bits - 1) - F.floor(step / axes)).cast("int"),
        ).bitwiseAND(F.lit(1)),
    )


def place_on_curve(
    docs: DataFrame,
    id_col: str,
    size_col: str,
    categories: tuple[str, str] = ("lang", "source"),
    shards: int = 16,
) -> DataFrame:
    """Assign every row a shard and a slot in it, by runs along the Hilbert curve.

    Returns ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1,
    ... without gaps in each shard). Row counts of shards differ by at most
    one. NULL metadata has its own place before all values, NULL sizes count
    as 0, repeated rows take neighbouring slots in any order, and an empty
    table gives an empty result. Columns of these names in ``docs`` are
    replaced.

    Only counts per metadata combination are gathered: one row per distinct
    (category, category, size class), which is ranked on the curve, and up to
    256 slices for each. The rows themselves are ranked inside their slice.
    """
    first, second = categories
    # Powers of two of the size: 32 classes cover any text a row can hold.
    size_class = F.least(F.floor(F.log2(F.coalesce(F.col(size_col), F.lit(0)) + 1)), F.lit(2**AXIS_BITS - 1)).cast("int")
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    # As one column, the caller's columns cannot clash with those added here.
    rows = docs.select(
        F.struct(*columns).alias("_row"),
        F.col(id_col).alias("_id"),
        F.col(first).alias("_first"),
        F.col(second).alias("_second"),
        size_class.alias("_class"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(SLICES)).cast("int").alias("_slice"),
    )
    keys = ["_first", "_second", "_class"]
    slices = rows.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    combos = slices.groupBy(*keys).agg(F.sum("_rows").alias("_combo_rows"))

    # Equal-depth axes for the categories: rows of smaller values, scaled to the grid.
    everything = Window.partitionBy()
    for name, axis in (("_first", "_a"), ("_second", "_b")):
        upto = Window.orderBy(F.col(name).asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        same = Window.partitionBy(name)
        combos = combos.withColumn("_below", F.sum("_combo_rows").over(upto) - F.sum("_combo_rows").over(same)).withColumn(
            axis, F.floor(F.col("_below") * 2**AXIS_BITS / F.sum("_combo_rows").over(everything)).cast("int")
        )
    combos = combos.withColumn("_curve", hilbert_index(F.array("_a", "_b", "_class"), 3, AXIS_BITS))
    along = Window.orderBy("_curve", *[F.col(k).asc_nulls_first() for k in keys])
    combos = combos.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        (F.sum("_combo_rows").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_combo_rows")).alias("_start"),
        F.sum("_combo_rows").over(everything).alias("_total"),
    )

    def on_keys(left: DataFrame) -> Column:
        match = F.lit(True)
        for i, k in enumerate(keys):
            match = match & left[k].eqNullSafe(F.col(f"_k{i}"))
        return match

    in_combo = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("_ahead", F.sum("_rows").over(in_combo) - F.col("_rows"))
    offsets = slices.join(combos, on_keys(slices)).select(
        "_k0", "_k1", "_k2", F.col("_slice").alias("_k3"), (F.col("_start") + F.col("_ahead")).alias("_offset"), "_total"
    )
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(F.col("_id").asc_nulls_first())
    ranked = rows.withColumn("_nth", F.row_number().over(in_slice) - 1)
    ranked = ranked.join(offsets, on_keys(ranked) & (F.col("_slice") == F.col("_k3")))
    rank = F.col("_offset") + F.col("_nth")
    return ranked.withColumn("_rank", rank).withColumn("shard", F.expr(f"cast(_rank * {shards} div _total as int)")).withColumn(
        "slot", F.expr(f"_rank - (shard * _total + {shards - 1}) div {shards}")
    ).select(*[F.col("_row")[c].alias(c) for c in columns], "shard", "slot")


def write_shards(docs: DataFrame, path: str) -> None:
    """Write placed rows to a new dataset, one folder per shard, in slot order."""
    (
        docs.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
