"""Spark session settings and the shared work folder used for lineage cuts and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution with
# partition coalescing and skew-join splitting, and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for large clusters and tables of many terabytes: many shuffle partitions that
# adaptive execution coalesces to about 256 MB each, 256 MB scan splits, skewed join
# partitions split from 5x the median or 512 MB, runtime broadcasts only under 64 MB of
# measured size, and the RocksDB state store for streaming state that outgrows memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "kirana", shuffle_partitions: int | None = None,
                  extra: dict | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect; ``cluster`` adds the
    large-cluster sizing of ``CLUSTER_CONF``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: a machine-local folder would be lost with
    its executor. Only a local-mode session without the setting gets a fresh temporary
    folder, which is then also registered as the checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    d = tempfile.mkdtemp(prefix="kirana-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/kirana-runs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that later stages and
    retried tasks read stable rows instead of recomputing the plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_selection(df: DataFrame, name: str) -> DataFrame:
    """Write the rows selected from a large table to the shared folder and read them from there. Spark then
    knows their real size: if they are few, it sends them to all tasks when they are joined, where it would
    shuffle the other table for a selection that it takes to be large."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file, through the Hadoop file system of ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


__all__ = ["CLUSTER_CONF", "build_session", "shared_dir", "new_run_dir", "cut_lineage", "stored_selection", "path_exists", "list_dirs", "touch",
           "DEFAULT_CONF"]
