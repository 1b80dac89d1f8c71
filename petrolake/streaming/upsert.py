"""A keyed upsert table on plain Parquet, written by micro-batches.

Each micro-batch adds its changed rows to the table's log, replacing them if
the batch is replayed after a failure. Reading resolves every key to its
newest version (by a caller-chosen order, then by batch): merge-on-read, with
the same result as updating rows in place. The log is folded while the job
runs, so reading costs about the table's size, not its history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrolake.streaming.log import EPOCH, FOLD_EVERY, fold_log, read_log, write_epoch


def _newest(versions: DataFrame, keys: list[str], order: list[str] | None) -> DataFrame:
    """The newest version of every key; one task only ever holds the versions of one key."""
    ranking = [F.desc(c) for c in (order or [])] + [F.desc(EPOCH)]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*ranking))
    return versions.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def batch_writer(
    path: str, schema: str, keys: list[str], order: list[str] | None = None, every: int = FOLD_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds batches to the table at ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        fold_log(batch.sparkSession, path, schema, epoch_id, lambda rows: _newest(rows, keys, order).drop(EPOCH), every=every)
        write_epoch(batch, path, epoch_id)

    return write


def read_latest(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: list[str],
    order: list[str] | None = None,
) -> DataFrame:
    """The newest version of every key: highest ``order`` columns, then the latest batch."""
    return _newest(read_log(spark, path, schema), keys, order).drop(EPOCH)


def compact(spark: SparkSession, path: str, schema: str, keys: list[str],
            order: list[str] | None, epoch_id: int, target: str) -> None:
    """Write the resolved table as a single batch into ``target``."""
    write_epoch(read_latest(spark, path, schema, keys, order), target, epoch_id)
