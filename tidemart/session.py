"""Session helpers: the settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import hashlib
import posixpath
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. ANSI mode stays on (overflow and bad casts fail).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",  # builds write every layer
    # The source files are compressed as well, and the first step of most jobs sorts or groups what a task has read.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Narrow shuffled rows take thirty times their compressed size once a task groups them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

# A shuffle starts with a partition for each so many bytes of source files; small ones are joined again.
BYTES_PER_PARTITION = 8 << 20


# Names the work folder of one session; unlike ``spark.checkpoint.dir`` it can be set at any time.
SHARED_DIR = "tidemart.shared.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def size_shuffles(spark: SparkSession, source_bytes: int) -> None:
    """Let shuffles start with more partitions than ``spark.sql.shuffle.partitions`` when the source is large.

    A fixed number would give each task a share that grows with the source, until
    it no longer fits in memory and is spilled.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", max(least, source_bytes // BYTES_PER_PARTITION))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``tidemart.shared.dir``, then ``spark.checkpoint.dir``, then
    the context's checkpoint dir. Only a session that runs on one machine may
    leave all three unset and gets a temporary folder; a cluster's machines
    would not see each other's.
    """
    path = spark.conf.get(SHARED_DIR, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="tidemart-")
        spark.conf.set(SHARED_DIR, path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(path, "rdd-checkpoints"))
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return posixpath.join(shared_dir(spark), "tidemart", job, uuid.uuid4().hex[:12])


def kept_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the shared folder that all runs of a job over one source use.

    Its name ends in a digest of the source's path, so no two sources share it.
    """
    name = re.sub(r"\W+", "-", source).strip("-")
    return posixpath.join(shared_dir(spark), "tidemart", job, f"{name[-80:]}-{hashlib.sha256(source.encode()).hexdigest()[:12]}")
