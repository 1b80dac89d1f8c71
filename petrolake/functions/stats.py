"""Whole-table statistics attached to rows, and exact quantiles.

Many operators compare each row with a statistic of the whole table (a
median, quartiles, a maximum). They are computed as a one-row aggregate,
which Spark evaluates as partial aggregates per partition plus one small
merge, and attached as a scalar subquery: Spark runs the aggregate once
before the main stage and inlines its single value into the row
expressions, so no join is planned and nothing grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    All statistics travel in one struct-valued scalar subquery, so the
    aggregate runs once however many columns it has. ``one_row`` must hold
    at most one row (a global aggregate); with none, the columns are NULL.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_stats")).scalar()
    return df.withColumns({c: packed[c] for c in one_row.columns})


def measure_values(rows: DataFrame, measures: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """All values as rows of their own: (``by``, measure, value), without NULLs."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), x.cast("double").alias("value")) for m, x in measures.items()])
    return rows.select(*by, F.inline(pairs)).filter("value IS NOT NULL")


def value_counts(rows: DataFrame, measures: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """How often each value occurs: (``by``, measure, value, times), without NULLs.

    Equal values are counted where they lie before anything is shuffled, so
    what follows works on the distinct values, not on the rows.
    """
    return measure_values(rows, measures, by).groupBy(*by, "measure", "value").agg(F.count(F.lit(1)).alias("times"))


def quantiles(counts: DataFrame, measures: Sequence[str], ps: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles from ``value_counts``: one row, or one per group.

    Every measure becomes a column with the array of its quantiles at ``ps``
    (NULL without values). One task per group merges the distinct values,
    however many rows hold them.
    """
    at = F.array(*map(F.lit, ps))
    columns = [F.percentile(F.when(F.col("measure") == m, F.col("value")), at, F.col("times")).alias(m) for m in measures]
    return counts.groupBy(*by).agg(*columns)


def spread_quantiles(
    counts: DataFrame, measures: Sequence[str], p: float, buckets: int = 4096, most: int = 10_000
) -> dict[str, float | None]:
    """Exact interpolated quantile of every measure from ``value_counts`` without groups.

    ``quantiles`` merges all distinct values in one task. Here the range that
    holds a quantile is narrowed, for all measures at once, so no task and not
    the driver gets more than ``buckets`` or ``most`` rows per measure.
    ``counts`` is read a few times and should be materialised.
    """
    spans = counts.groupBy("measure").agg(*_span()).collect()
    at = {r["measure"]: p * (r["n"] - 1) for r in spans}
    ranks = [(m, rank) for m, x in at.items() for rank in (int(x), math.ceil(x))]
    values = _values_at(counts, spans, ranks, buckets, most)
    shares = {m: x - int(x) for m, x in at.items()}
    around = dict(zip(at, zip(values[::2], values[1::2])))
    return {m: (1 - shares[m]) * around[m][0] + shares[m] * around[m][1] if m in at else None for m in measures}


def _span() -> list[Column]:
    """Rows, range and number of distinct values."""
    return [F.sum("times").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("value").alias("held")]


def _values_at(counts: DataFrame, spans: list[Row], ranks: list[tuple[str, int]], buckets: int, most: int) -> list[float]:
    """The values at 0-based ranks of measures, all found in the same passes."""
    whole = {r["measure"]: r for r in spans}
    at = [(whole[m], rank) for m, rank in ranks]
    while wide := {(r["measure"], r["lo"]): r for r, _ in at if r["lo"] < r["hi"]}:
        bucket = F.coalesce(
            *[
                F.when(
                    (F.col("measure") == m) & F.col("value").between(lo, r["hi"]),
                    F.struct(
                        F.lit(lo).alias("span"),
                        (F.floor((F.col("value") - lo) / (r["hi"] - lo) * buckets) if r["held"] > most else F.col("value"))
                        .cast("double")
                        .alias("number"),
                    ),
                )
                for (m, lo), r in wide.items()
            ]
        )
        parts = counts.withColumn("_bucket", bucket).filter("_bucket IS NOT NULL").groupBy("measure", "_bucket").agg(*_span())
        parts_of = {key: [] for key in wide}
        for r in sorted(parts.collect(), key=lambda r: r["lo"]):
            parts_of[r["measure"], r["_bucket"]["span"]].append(r)
        for i, (span, rank) in enumerate(at):
            for r in parts_of.get((span["measure"], span["lo"]), []):
                if rank < r["n"]:
                    at[i] = (r, rank)
                    break
                rank -= r["n"]
    return [r["lo"] for r, _ in at]


def value_at_rank(
    df: DataFrame,
    column: str,
    rank: int,
    buckets: int = 4096,
    collect_limit: int = 10_000,
    with_next: bool = False,
):
    """Exact value at 0-based ``rank`` among the sorted non-NULL values of a column.

    Distributed selection by range refinement: each pass counts the rows of
    the current value range in ``buckets`` equal-width buckets (a grouped
    count, so at most ``buckets`` rows come back), then narrows the range to
    the bucket holding the rank. When the range holds at most
    ``collect_limit`` rows they are collected and sorted. Memory on the
    driver is bounded by those two limits whatever the table size; each pass
    scans the input, so callers pass a materialised frame.

    With ``with_next`` the value at ``rank + 1`` (or None past the end) is
    returned too, from the same passes: it lies in the same bucket or is the
    smallest value of the next non-empty one.
    """
    cur = df.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
    first = cur.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col("_v").cast("double")).alias("lo"),
        F.max(F.col("_v").cast("double")).alias("hi"),
    ).first()
    n, lo, hi = first["n"], first["lo"], first["hi"]
    if rank < 0 or rank >= n:
        raise ValueError(f"rank {rank} outside 0..{n - 1}")
    below = 0
    count = n
    following = None  # value at rank + 1 when it lies beyond the current range
    vd = F.col("_v").cast("double")

    def result(value, nxt):
        return (value, nxt) if with_next else value

    while True:
        if count <= collect_limit:
            values = sorted(r["_v"] for r in cur.collect())
            i = rank - below
            return result(values[i], values[i + 1] if i + 1 < len(values) else following)
        if lo == hi:
            value = cur.first()["_v"]
            return result(value, value if rank - below + 1 < count else following)
        width = (hi - lo) / buckets
        bucket = F.least(
            F.floor((vd - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(buckets - 1)
        )
        counts = sorted(
            (r["b"], r["c"], r["lo"], r["hi"])
            for r in cur.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min(vd).alias("lo"), F.max(vd).alias("hi"))
            .collect()
        )
        for i, (b, c, blo, bhi) in enumerate(counts):
            if below + c > rank:
                if below + c == rank + 1 and i + 1 < len(counts):
                    following = counts[i + 1][2]
                cur = cur.filter(bucket == F.lit(b))
                lo, hi, count = blo, bhi, c
                break
            below += c


def exact_quantile(df: DataFrame, column: str, p: float, n: int | None = None, **kw) -> float | None:
    """Exact interpolated quantile (position p * (n - 1)) without a central sort.

    Uses ``value_at_rank`` for the one or two ranks around the position, so
    it works for high-cardinality doubles where a per-value counter map
    would not fit in one task. ``n``, when given, is the number of non-NULL
    values, saving one count.
    """
    if n is None:
        n = df.filter(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    pos = p * (n - 1)
    lower = int(pos)
    frac = pos - lower
    if frac == 0 or lower + 1 >= n:
        return float(value_at_rank(df, column, lower, **kw))
    v0, v1 = value_at_rank(df, column, lower, with_next=True, **kw)
    return (lower + 1 - pos) * float(v0) + (pos - lower) * float(v1)


def exact_quantiles(df: DataFrame, columns: list[str], p: float, **kw) -> dict[str, float | None]:
    """``exact_quantile`` of several columns, counted in one pass."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    return {c: exact_quantile(df, c, p, n=counts[c], **kw) for c in columns}
