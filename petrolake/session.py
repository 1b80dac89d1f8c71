"""Spark session settings and the shared scratch folder.

Jobs that cut lineage or stage output need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast conversion from measured sizes),
# a fixed session zone, and a broadcast threshold that is a real size check.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming aggregates keep per-key state; RocksDB keeps it on local disk
    # instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "petrolake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged output.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    one gets a new temporary folder, which is then set as its checkpoint
    directory; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    local_dir = tempfile.mkdtemp(prefix="petrolake-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def folder_numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers n of the folders ``key=n`` directly under ``path``; none if there is no such path."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in listed]
    return [int(n[len(key) + 1 :]) for n in names if n.startswith(f"{key}=")]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint root and read it back.

    This cuts the lineage (a lost executor does not trigger recomputation of
    the upstream plan) and, unlike an RDD checkpoint, keeps the data
    columnar, so later scans read only the columns they need.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps at the same time and return their results in order.

    Short jobs leave most cores idle while they are planned and while their last tasks run.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPool(len(steps)) as pool:
        return pool.map(lambda step: step(), steps, chunksize=1)


LAKE_ROOT_CONF = "petrolake.lake.root"


def lake_root(spark: SparkSession) -> str:
    """Root of the lake (raw, processed and mart zones, saved models).

    Taken from the session setting ``petrolake.lake.root``; without it, a
    ``lake`` folder under the shared checkpoint root.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    # Spark puts each session's checkpoints into a folder of its own below the
    # configured one; the lake stays beside them, where later sessions look too.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    root = f"{shared.rstrip('/')}/lake"
    spark.conf.set(LAKE_ROOT_CONF, root)
    return root


def flow_model_dir(spark: SparkSession) -> str:
    return f"{lake_root(spark)}/models/flow_rate"


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (Python scoring) at least one task per core.

    Large inputs already arrive in many scan partitions and are left alone;
    only an input read in fewer partitions than the session's parallelism
    (a small table stored as one file) is redistributed round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
