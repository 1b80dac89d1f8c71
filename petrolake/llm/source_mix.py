"""Mixing sources to target weights by repeating or thinning their documents.

Each source is given a share of the corpus. Its repetition rate is the words
it should contribute divided by the words it has; every document is emitted
floor(rate) times, plus once more with a probability equal to the fraction.
The draws come from a seeded hash of the document's id, so reruns agree. In a
small source a few very long documents could push a draw off the target, so
each source draws with the one of several fixed seeds that comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.session import materialize

# Seeds that every source can draw with.
SEEDS = 16

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text as LONG; 0 for NULL and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(
    sizes: DataFrame, source_col: str, size_col: str, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3
) -> DataFrame:
    """Target size and repetition rate of every source.

    Sources take ``weights`` in turn, in code point order with NULL last, and
    share the total size of the table by weight. A source's target stops at
    ``cap`` times its own size; what it cannot take is shared again among the
    others by weight, until no target is above its cap.

    Capped sources are those whose cap per unit of weight lies below the
    common level that fills the total, so one pass over the sources ordered
    by that ratio finds the level. Returns one row per source: the source,
    ``source_size``, ``source_rows``, ``target`` and ``rate`` (0 for a source without words).
    The ordered passes run on this small table, never on documents.
    """
    per_source = sizes.groupBy(source_col).agg(F.sum(size_col).cast("long").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(w) for w in weights]), F.pmod(turn, F.lit(len(weights))).cast("int"))
    everything = Window.partitionBy()
    fill_order = Window.orderBy("_fills_at", F.col(source_col).asc_nulls_last())
    before = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    per_source = (
        per_source.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * cap)
        .withColumn("_fills_at", F.col("_cap") / F.col("_weight"))
        .withColumn(
            "_level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0)))
            / F.sum("_weight").over(onward),
        )
        # The level is right from the first source on that it does not fill.
        .withColumn("_common", F.max(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))).over(everything))
    )
    target = F.least(F.col("_cap").cast("double"), F.col("_common") * F.col("_weight"))
    return per_source.select(
        source_col,
        "source_size",
        F.coalesce(target, F.col("_cap").cast("double")).alias("target"),
    ).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))


def _drawn(id_: Column, seed: Column, rate: Column) -> Column:
    """Whether a document gets the extra copy: true with the probability of the rate's fraction."""
    # 53 hash bits as a number in [0, 1).
    draw = F.shiftrightunsigned(F.xxhash64(id_, seed), 11) / F.lit(float(2**53))
    return draw < rate - F.floor(rate)


def mix_copies(
    docs: DataFrame,
    id_col: str,
    source_col: str,
    size_col: str,
    weights: tuple[int, ...] = (5, 2, 1),
    cap: int = 3,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``docs`` with ``source_size`` and ``target`` of its source and
    ``copies``; columns of these names are replaced. Rows with a NULL source
    form one source of their own. Repeated rows are drawn alike. An empty
    table gives an empty result.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(size_col).alias("size"))
    slim = materialize(slim, "source-sizes")
    # Written first, so that their measured size decides how they are joined.
    rates = materialize(source_rates(slim, "source", "size", weights, cap).withColumnRenamed("source", "of"), "source-rates")
    seeds = [F.lit(seed + i) for i in range(SEEDS)]
    extra = [F.sum(F.when(_drawn(F.col("id"), s, F.col("rate")), F.col("size")).otherwise(0)) for s in seeds]
    missing = F.first("target") - F.first(F.floor("rate") * F.col("source_size"))
    tried = slim.join(rates, F.col("source").eqNullSafe(F.col("of"))).groupBy("of")
    nearest = tried.agg(F.array_min(F.array(*[F.struct(F.abs(e - missing).alias("miss"), s.alias("seed")) for e, s in zip(extra, seeds)])).alias("best"))
    best = nearest.select(F.col("of").alias("same"), F.col("best.seed").alias("seed"))
    rates = materialize(rates.join(best, F.col("of").eqNullSafe(F.col("same"))).drop("same"), "source-seeds")
    # As one column, the caller's columns cannot clash with those joined here.
    columns = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    whole = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    copies = F.floor("rate") + _drawn(F.col("id"), F.col("seed"), F.col("rate")).cast("int")
    joined = whole.join(rates, F.col("source").eqNullSafe(F.col("of")))
    return joined.select(*[F.col("row")[c].alias(c) for c in columns], "source_size", "target", copies.cast("int").alias("copies"))


def emit_copies(docs: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat every row as often as ``copies_col`` says, and drop that column."""
    return docs.withColumn(copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))).drop(copies_col)
