"""Session settings and shared storage locations.

Jobs never choose a machine-local temporary folder. Lineage cuts, stream
checkpoints and the tables of jobs that were given no output folder all go
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job on a large cluster wants: adaptive execution re-plans joins
# from runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of lineage cuts once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream loads keep every loaded key in state; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state."
        "RocksDBStateStoreProvider",
}


def build_session(app_name: str = "paylens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``conf`` entries win over the defaults; ``master`` is left to the cluster
    launcher unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

# Rows of the input for each shuffle partition, and what a task reads at most
# after adaptive execution joined small partitions. Rows of few columns take up
# to fifty times as much memory as in a compressed shuffle.
ROWS_PER_PARTITION = 500_000
PARTITION_SIZE = "16m"


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run jobs over ``rows`` input rows with tasks whose size does not grow.

    With a fixed number of shuffle partitions, each task sorts and groups a
    fixed share of the input. Here larger inputs get more partitions instead.
    The settings hold for the whole session until the block ends; a number of
    partitions that is larger already and a partition size that the session
    names itself are kept.
    """
    count, size = ("spark.sql.shuffle.partitions",
                   "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {key: spark.conf.get(key, None) for key in (count, size)}
    spark.conf.set(count, str(max(int(spark.conf.get(count)),
                                  -(-rows // ROWS_PER_PARTITION))))
    spark.conf.set(size, before[size] or PARTITION_SIZE)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (the stable root named by the cluster),
    falling back to the folder already set on the SparkContext. Raises when
    neither is set: a job must not fall back to a folder that only one
    machine can see.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    folder = folder or context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return folder.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no folder is given.

    It lies below ``checkpoint_root``, which every machine can see. Spark's
    warehouse folder is no choice here: when unset, Spark makes it a folder of
    one machine without saying so.
    """
    return f"{checkpoint_root(spark)}/tables"


def source_tag(folder: str) -> str:
    """A short, stable name for an input folder, to keep outputs apart."""
    folder = folder.rstrip("/") or "/"
    base = os.path.basename(folder) or "root"
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def job_output_dir(spark: SparkSession, job: str, source_folder: str,
                   out_dir: str | None = None) -> str:
    """Output folder of ``job`` for tables read from ``source_folder``."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{table_root(spark)}/paylens/{source_tag(source_folder)}/{job}"


def new_run_id() -> str:
    """Unique name for one run's scratch data under the checkpoint folder."""
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object
    store), asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = hadoop_path.getFileSystem(conf)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is; a single file as a
    glob that matches exactly that file (file streams list folders)."""
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
