"""Spark session helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "panelspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is pinned to UTC because delivery timestamps are UTC.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def state_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` from the session. Only in local mode, where the
    machine's disk is the whole cluster, a fresh temporary folder is taken when the
    setting is missing; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="panelspark-")
            try:
                spark.conf.set("spark.checkpoint.dir", _LOCAL_ROOTS[app])
            except Exception:
                pass  # some deployments forbid changing core settings at run time
        return _LOCAL_ROOTS[app]
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared state root; whoever writes there first creates it."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system Spark resolves it to."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def local_copy(df):
    """The rows of a table of known small size (such as one row per sector), fetched once.

    Later steps neither recompute it nor keep anything cached."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def materialize(spark: SparkSession, df, name: str, path: str | None = None,
                partition_by: list[str] | None = None):
    """Write a DataFrame as Parquet (under the shared state folder unless ``path``
    is given) and return it read back, cutting its lineage: later jobs that reuse
    it do not recompute it, and a lost executor does not send them back to the
    raw inputs."""
    path = path or fresh_dir(spark, name) + "/table"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)
