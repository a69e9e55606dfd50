"""Session helpers: where a job may write its intermediate and output data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage output write below this folder, because it
    is visible to every executor and survives the loss of one.  Only in local
    mode, where no such folder is configured, a fresh temporary folder is
    created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; recordflow needs a shared folder for its output"
            )
        root = tempfile.mkdtemp(prefix="recordflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/recordflow/{name}-{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Base names directly under ``path`` (empty when it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def table(spark: SparkSession, base: str, name: str):
    """Load input table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df, name: str):
    """``df`` as written to a new folder for job ``name`` and read back.

    For rows that are read more than once and would not come out alike each
    time, such as lines numbered by the split that Spark read them in: splits
    change with the executors at hand.  Later passes read only the columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """``df.checkpoint()`` into the session's shared checkpoint folder (set up if needed).

    Reliable checkpoints cut lineage and survive the loss of the executors
    that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
