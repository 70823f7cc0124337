"""Shared pieces of the streaming jobs: table sources, an idempotent changelog sink, runs.

Streams keep their per-key state in Spark's state store and emit, per
micro-batch, the keys whose value changed (``update`` mode). The sink writes each
attempt of a micro-batch to a new ``_batch=<id>/_attempt=<uid>`` folder and never
replaces files. A batch replayed after a failure leaves a second attempt with the
same rows, and readers use one attempt per batch, so nothing is counted twice.
The current table is the row of the highest batch for each key.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.session import finished_folders

BATCH_COLUMN = "_batch"
ATTEMPT_COLUMN = "_attempt"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (one file or a folder of files) read as a stream of new files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def changelog_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch attempt to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{target}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    return write


def committed_log(spark: SparkSession, target: str) -> DataFrame:
    """Changelog rows, one finished attempt per batch (the least attempt id among those).

    An attempt counts once its folder holds the writer's success marker, so what a stopped
    attempt has left behind is never read.
    """
    finished: dict[str, str] = {}
    for folder in finished_folders(spark, f"{target}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*"):
        batch = folder.rsplit("/", 2)[1]
        finished[batch] = min(folder, finished.get(batch, folder))
    if not finished:
        return spark.read.parquet(target).limit(0)
    return spark.read.option("basePath", target).parquet(*finished.values())


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def newest_snapshot(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """Batch number and folder of the newest complete snapshot of a changelog, if any."""
    fs, folder = _fs(spark, f"{target}_snapshots")
    if not fs.exists(folder):
        return None
    done = {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            upto, _, uid = name[len("upto="):].partition(".")
            done.setdefault(int(upto), status.getPath().toString())
    if not done:
        return None
    newest = max(done)
    return newest, done[newest]


def latest_rows(spark: SparkSession, target: str, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """The current table of a changelog: per key, the row of its highest batch.

    With a snapshot up to batch N, only batches after N are read (the batch number
    is a partition column, so older folders are pruned, not scanned).
    """
    snap = newest_snapshot(spark, target)
    log = committed_log(spark, target).select(*columns, BATCH_COLUMN)
    if snap is not None:
        upto, folder = snap
        base = spark.read.parquet(folder).select(*columns).withColumn(BATCH_COLUMN, F.lit(upto))
        log = base.unionByName(log.where(F.col(BATCH_COLUMN) > upto))
    row = F.max_by(F.struct(*[c for c in columns if c not in keys]), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(row.alias("__row")).select(*keys, "__row.*").select(*columns)


def compact_changelog(spark: SparkSession, target: str, keys: Sequence[str],
                      columns: Sequence[str]) -> int:
    """Writes the current table as a snapshot up to the newest batch; returns that batch.

    Later reads start from the snapshot. Nothing is deleted; older batch folders are
    simply no longer read.
    """
    newest = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0]
    snap = newest_snapshot(spark, target)
    if newest is None or (snap is not None and snap[0] == newest):
        return newest
    current = latest_rows(spark, target, keys, columns)
    current.write.parquet(f"{target}_snapshots/upto={newest}.{uuid.uuid4().hex}")
    return newest


def compact_when_due(spark: SparkSession, target: str, keys: Sequence[str],
                     columns: Sequence[str], every: int) -> None:
    """Takes a snapshot once ``every`` batches have been written since the last one."""
    newest = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return
    snap = newest_snapshot(spark, target)
    since = newest + 1 if snap is None else newest - snap[0]
    if since >= every:
        compact_changelog(spark, target, keys, columns)


def run_until_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Waits for ``availableNow`` queries to process everything present, then returns."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def create_log(rows: DataFrame, target: str) -> None:
    """Gives a new changelog its columns, so that it can be read before its first batch."""
    spark = rows.sparkSession
    if not finished_folders(spark, f"{target}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*"):
        changelog_writer(target)(spark.createDataFrame([], rows.schema), -1)


def start_update_stream(updates: DataFrame, target: str, checkpoint: str,
                        name: str | None = None) -> StreamingQuery:
    """Starts a stateful stream that writes changed keys to a changelog at ``target``.

    Its state lies in RocksDB, on the executors' disks, so it may outgrow their memory. A
    stream that began with another state store keeps that one.
    """
    create_log(updates, target)
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(target))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    # A stream copies the session's settings when it starts.
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def start_append_stream(rows: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Starts a stateless stream that appends rows to a changelog at ``target``."""
    create_log(rows, target)
    return (rows.writeStream.outputMode("append")
            .foreachBatch(changelog_writer(target))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
