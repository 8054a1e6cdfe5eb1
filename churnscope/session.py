"""Spark session defaults and the shared folder for written tables.

Jobs that hand a table to later jobs, or cut a long lineage, write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). Each run gets a
fresh sub-folder, so nothing written earlier is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size (64 MB) instead of
    # keeping one per core: set spark.sql.shuffle.partitions high for the
    # largest shuffle and let small stages shrink to few, full partitions.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files it wrote once they are unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "churnscope",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so that spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def check_shared(master: str, folder: str) -> None:
    """Refuse a folder on a machine's own disk when the session runs on a cluster."""
    if not master.startswith("local") and (folder.startswith("file:") or "://" not in folder):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share; {folder!r} is on this machine only")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and hand-over tables.

    Read from ``spark.checkpoint.dir``. When the session has none, fall back to
    a folder under the session's warehouse directory, the place a cluster keeps
    managed tables, and register it as the checkpoint folder. On a cluster that
    fallback must not be a machine's own disk, which other machines can't read.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        check_shared(spark.sparkContext.master, warehouse)
        root = warehouse.rstrip("/") + "/_churnscope"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable on this session."""
    shared_root(spark)


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, unique folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/runs/{job_name}-{uuid.uuid4().hex}"


def materialized(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used for per-person tables that several later passes (global maxima,
    quantiles, rankings) read, and to cut long lineages. The plan below runs
    exactly once (an eager ``checkpoint()`` of an uncached plan would run it
    twice), later passes read compact columnar files, and a lost executor
    re-reads the table instead of recomputing the fact join.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
