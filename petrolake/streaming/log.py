"""Rows that micro-batches add to a stream's state: a snapshot plus a log of later batches.

Every batch writes its rows to its own folder ``epoch=<id>``, so a replayed
batch replaces what it wrote before. A long-running job would read more and
more small folders; so every few batches the job folds all earlier ones into
one snapshot, ``<path>_snapshots/upto=<id>``. Readers take the newest complete
snapshot and the batches after it. A snapshot only holds batches that are
finished, so folding again after a restart gives the same rows. Folders that
a snapshot covers are no longer read and may be removed by the retention rules
of the store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.session import folder_numbers, path_exists

EPOCH = "epoch"
# Batches between two snapshots.
FOLD_EVERY = 32


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of one batch, replacing those of an earlier attempt at it."""
    # Static: an attempt may have written partitions that the batch no longer has.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(f"{path}/{EPOCH}={epoch_id}")


def _newest_snapshot(spark: SparkSession, path: str, before: int | None) -> int:
    """The last batch that a complete snapshot covers; -1 without one."""
    # Spark adds the file _SUCCESS once everything else is written.
    found = [
        n for n in folder_numbers(spark, f"{path}_snapshots", "upto")
        if (before is None or n < before) and path_exists(spark, f"{path}_snapshots/upto={n}/_SUCCESS")
    ]
    return max(found, default=-1)


def read_log(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batches (those before ``before``), with the batch in ``epoch``; a snapshot counts as its last batch.

    Without batches there are no rows. A folder that can't be read is an error.
    """
    full = T.StructType.fromDDL(f"{schema}, {EPOCH} long")
    snapshot = _newest_snapshot(spark, path, before)
    later = [n for n in folder_numbers(spark, path, EPOCH) if n > snapshot and (before is None or n < before)]
    rows = None
    if later:
        folders = [f"{path}/{EPOCH}={n}" for n in sorted(later)]
        rows = spark.read.schema(full).option("basePath", path).parquet(*folders).select(*full.names)
    if snapshot >= 0:
        folded = spark.read.schema(schema).parquet(f"{path}_snapshots/upto={snapshot}")
        folded = folded.withColumn(EPOCH, F.lit(snapshot).cast("long")).select(*full.names)
        rows = folded if rows is None else folded.unionByName(rows)
    return spark.createDataFrame([], full) if rows is None else rows


def fold_log(
    spark: SparkSession,
    path: str,
    schema: str,
    epoch_id: int,
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows.drop(EPOCH),
    partition_by: tuple[str, ...] = (),
    every: int = FOLD_EVERY,
) -> None:
    """Every ``every`` batches, fold those before ``epoch_id`` into one snapshot.

    Call it at the start of a batch: all earlier ones are finished then.
    ``fold`` reduces their rows, which come with ``epoch``.
    """
    upto = epoch_id - 1
    if epoch_id == 0 or epoch_id % every or _newest_snapshot(spark, path, epoch_id) == upto:
        return
    rows = fold(read_log(spark, path, schema, epoch_id))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(
        f"{path}_snapshots/upto={upto}"
    )
