"""The Parquet lake: raw snapshots, date-partitioned datasets, published marts.

Layout under a lake root (any Hadoop-compatible file system):

* ``raw/<table>/``: an unchanged snapshot of a source table, replaced whole.
* ``processed/<dataset>/date=YYYY-MM-DD/``: date-partitioned datasets. A
  write replaces exactly the dates it contains (dynamic partition
  overwrite) and never writes a NULL date.
* ``marts/_versions/<version>/<mart>/`` and ``marts/_commits/``: marts are
  staged as a complete new version and become visible together when a
  one-row commit record for that version is written. Readers resolve the
  newest committed version, so they never see a mix of old and new marts.
* ``files/<mart>/``: plain Parquet copies of selected marts.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.session import at_once, materialize, path_exists


def write_snapshot(df: DataFrame, path: str) -> int:
    """Replace the snapshot at ``path`` with ``df``; returns rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def write_date_partitioned(df: DataFrame, path: str, date_col: str = "date") -> tuple[int, int]:
    """Write ``df`` split by calendar date, replacing only the dates it holds.

    Rows with a NULL date are not written. Returns (rows, partitions); an
    input without dated rows writes nothing and returns (0, 0).

    The ``rebalance`` hint lets adaptive execution shape the write: small
    dates are coalesced into few files and a date that holds a large share
    of the rows is split over several tasks instead of one.
    """
    dated = df.filter(F.col(date_col).isNotNull())
    per_date = dated.groupBy(date_col).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("dates"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")
    ).first()
    if per_date["dates"] == 0:
        return 0, 0
    (
        dated.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )
    return int(per_date["rows"]), int(per_date["dates"])


def read_date_partitioned(spark: SparkSession, path: str, columns: list[str], date_col: str = "date") -> DataFrame:
    """Read a date-partitioned dataset back in its published column order."""
    return spark.read.option("basePath", path).parquet(path).select(*columns).withColumn(
        date_col, F.col(date_col).cast("date")
    ).select(*columns)


def _comparable(field: T.StructField) -> Column:
    """A value in a form that is equal for doubles that agree in their first ten digits."""
    x = F.col(field.name)
    if not isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return x
    power = F.floor(F.log10(F.abs(F.nullif(x, F.lit(0.0)))))
    return F.struct(power, F.round(x / F.pow(F.lit(10.0), power), 9))


def checksums(df: DataFrame, date_col: str = "date") -> DataFrame:
    """(date, rows, checksum) per date; the checksum doesn't depend on the order of rows."""
    row = F.xxhash64(*[_comparable(f) for f in sorted(df.schema.fields, key=lambda f: f.name)])
    return df.filter(F.col(date_col).isNotNull()).groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("checksum")
    )


def write_changed_dates(df: DataFrame, path: str, date_col: str = "date") -> DataFrame:
    """Bring a date-partitioned dataset up to ``df``, writing only dates whose rows differ.

    Returns (date, rows, action), with the action 'added', 'rewritten' or
    'kept'. The stored rows themselves are compared, so dates that another job
    replaced are noticed too. Dates that ``df`` lacks stay as they are.
    """
    spark = df.sparkSession
    df = materialize(df, "export")
    new = checksums(df, date_col)
    if path_exists(spark, path):
        old = checksums(read_date_partitioned(spark, path, df.columns, date_col), date_col)
    else:
        old = new.limit(0)
    same = (F.col("new.checksum") == F.col("old.checksum")) & (F.col("new.rows") == F.col("old.rows"))
    action = F.when(F.col("old.rows").isNull(), "added").when(same, "kept").otherwise("rewritten")
    compared = new.alias("new").join(old.alias("old"), date_col, "left").select(date_col, "new.rows", action.alias("action"))
    # Written first: it describes the dataset before the write below.
    compared = materialize(compared, "changed-dates")
    changed = compared.filter("action != 'kept'").select(date_col)
    write_date_partitioned(df.join(changed, date_col, "left_semi").select(*df.columns), path, date_col)
    return compared


def _new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_marts(
    spark: SparkSession, marts: dict[str, DataFrame], root: str
) -> tuple[str, dict[str, int]]:
    """Stage every mart as one new version, then commit the version.

    Returns the version and the rows written per mart. If any mart fails,
    nothing is committed and readers keep seeing the previous version.
    """
    version = _new_version()
    staged = [partial(write_snapshot, df, f"{root}/_versions/{version}/{name}") for name, df in marts.items()]
    rows = dict(zip(marts, at_once(spark, *staged)))
    commit = spark.createDataFrame(
        [(version, name, n) for name, n in rows.items()],
        "version string, mart string, rows long",
    )
    commit.coalesce(1).write.mode("overwrite").parquet(f"{root}/_commits/version={version}")
    return version, rows


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed mart version, or None before the first commit."""
    if not path_exists(spark, f"{root}/_commits"):
        return None
    row = spark.read.schema("version string").parquet(f"{root}/_commits").agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a mart from the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed marts under {root}")
    return spark.read.parquet(f"{root}/_versions/{version}/{name}")
