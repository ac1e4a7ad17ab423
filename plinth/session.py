"""Session helpers: building a session and finding the shared work folder.

Jobs that write side outputs (quarantines, models, streaming checkpoints) put
them under the folder named by ``spark.checkpoint.dir``. On a cluster that must
be shared storage; it is only invented here when the session runs in local
mode and nobody configured one.
"""

from __future__ import annotations

import gc
import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "plinth",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and side outputs.

    Reads the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder, registered as
    its checkpoint directory so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plinth-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, *key: object) -> str:
    """A stable folder for one job and input, reused by reruns (resume)."""
    digest = hashlib.sha1(repr(key).encode("utf-8")).hexdigest()[:16]
    return os.path.join(work_dir(spark), "plinth", job, digest)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused."""
    return os.path.join(work_dir(spark), "plinth", job, "run-" + uuid.uuid4().hex[:12])


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back: computed once however often it is
    used, and safe from lost executors."""
    path = run_dir(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached blocks of frames and models that are no longer
    referenced. It finds them only when the driver's JVM collects garbage, which may take half an hour."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that backs it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def input_signature(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """``(total bytes, number of files, modification time)`` of what lies under a path,
    used to key saved intermediate results to the input they came from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    changed = fs.getFileStatus(hpath).getModificationTime()
    return int(summary.getLength()), int(summary.getFileCount()), int(changed)


# Write-once folders. Results that a job may write again (a rerun, a replayed
# micro-batch, a resumed pass) go to a new ``attempt=<time-ordered id>``
# subfolder that is marked complete only after the write succeeded. Readers
# take the latest complete attempt, so earlier output is superseded without
# ever being deleted.

COMPLETE = "_COMPLETE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the completion marker of a folder."""
    fs, _ = _fs_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, COMPLETE))
    fs.create(marker, True).close()


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest complete ``attempt=`` subfolder of ``folder``, if any."""
    done = [n for n in list_dir(spark, folder)
            if n.startswith("attempt=") and path_exists(spark, os.path.join(folder, n, COMPLETE))]
    return os.path.join(folder, max(done)) if done else None


def write_attempt(spark: SparkSession, folder: str, write) -> str:
    """Run ``write(path)`` into a new attempt folder and mark it complete."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(folder, f"attempt={stamp}")
    write(path)
    mark_complete(spark, path)
    return path


def write_once(spark: SparkSession, folder: str, write) -> str:
    """The latest complete attempt of ``folder``, writing one first if none exists."""
    return latest_attempt(spark, folder) or write_attempt(spark, folder, write)
