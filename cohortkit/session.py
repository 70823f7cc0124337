"""Spark session settings and the shared folder for durable intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every study job relies on: UTC for calendar days of timestamps,
# adaptive execution for runtime join choice, partition coalescing and skew splits.
# Dimensions (genes, file lists, registries) are broadcast up to a fixed size in bytes.
# The web UI is off; pass {"spark.ui.enabled": "true"} in ``conf`` to have it.
STUDY_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}

# Bytes of input per shuffle partition when sizing a run.
PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partitions for a run reading ``input_bytes``.

    One partition per ``partition_bytes`` of input keeps every shuffle block well
    inside an executor's memory; adaptive execution then merges partitions that
    turn out small and splits skewed ones.
    """
    return max(8, -(-input_bytes // partition_bytes))


def build_session(master: str | None = None, app_name: str = "cohortkit",
                  conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """A session with the study settings; ``input_bytes`` sizes the shuffle partitions."""
    builder = SparkSession.builder.appName(app_name)
    if input_bytes:
        builder = builder.config("spark.sql.shuffle.partitions",
                                 str(shuffle_partitions_for(input_bytes)))
    if master:
        builder = builder.master(master)
    for key, value in {**STUDY_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming state, cut lineage and exported studies live below it. It must be
    set by whoever runs the session; there is no machine-local fallback.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished, by the writer's success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    system = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    root = pattern.split("*")[0].rsplit("/", 1)[0]
    # Paths come back with the file system's name in front; they are given as they were asked for.
    found = [str(status.getPath().getParent()) for status in system.globStatus(marker) or []]
    return sorted(root + folder[folder.index(root.split(":", 1)[-1].lstrip("/")) + len(
        root.split(":", 1)[-1].lstrip("/")):] for folder in found)
