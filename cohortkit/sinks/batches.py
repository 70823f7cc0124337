"""Restartable appends: each input file's rows are written exactly once.

A run writes the rows of every file not yet appended as one batch folder, then
writes the batch's file list to a ledger. The ledger entry is the commit: rows
of a batch without a ledger entry (a run that stopped half way) are ignored on
read and their files are appended again by the next run. So stopping after any
file and restarting gives each file's rows exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.session import finished_folders
from cohortkit.sinks.text import write_delimited


def appended_files(spark: SparkSession, target: str) -> DataFrame:
    """Paths whose rows are committed in ``target``."""
    finished = finished_folders(spark, f"{target}/ledger/batch=*")
    if not finished:
        return spark.createDataFrame([], "path string")
    return spark.read.schema("path string").parquet(*finished).distinct()


def append_new_files(rows: DataFrame, target: str, files: DataFrame | None = None,
                     drop_columns: Sequence[str] = ()) -> int:
    """Appends the rows of files not appended yet; returns the number of files appended.

    ``rows`` carries a ``path`` column naming each row's file. ``files`` lists the
    files of this run (default: the paths present in ``rows``), so files without
    rows are recorded as done too.
    """
    spark = rows.sparkSession
    done = appended_files(spark, target)
    todo = (files if files is not None else rows).select("path").distinct().join(done, "path", "left_anti")
    todo = todo.cache()
    count = todo.count()
    if count:
        batch = uuid.uuid4().hex
        rows.join(todo, "path", "left_semi").drop(*drop_columns) \
            .write.parquet(f"{target}/data/batch={batch}")
        todo.write.parquet(f"{target}/ledger/batch={batch}")
    todo.unpersist()
    return count


def appended_rows(spark: SparkSession, target: str, schema: StructType | str = "path string") -> DataFrame:
    """The committed rows of ``target`` (batches whose ledger entry is complete).

    Before the first commit the result is empty and has the columns of ``schema``.
    """
    data = [folder.replace(f"{target}/ledger/", f"{target}/data/")
            for folder in finished_folders(spark, f"{target}/ledger/batch=*")]
    return spark.read.parquet(*data) if data else spark.createDataFrame([], schema)


def write_appended(spark: SparkSession, target: str, path: str, schema: StructType | str = "path string",
                   null: str = "") -> int:
    """All rows committed to ``target`` so far as one table of text under one header line.

    Rows come in the order of their files and lines, which are not written themselves. Runs
    that stopped half way leave no trace, however many batches there were. Returns the number
    of lines.
    """
    rows = appended_rows(spark, target, schema)
    columns = [c for c in rows.columns if c not in ("path", "line_no")]
    order = [c for c in ("path", "line_no") if c in rows.columns]
    return write_delimited(rows, path, columns, header=["\t".join(columns)], null=null, order=order)


def replace_partitions(rows: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Writes rows under one folder per value of ``keys``, replacing what those folders held.

    Folders of other values stay as they are, so a second run for one sample changes that
    sample only. New files take the old ones' place when the whole write has succeeded. A
    value without rows keeps its old ones. Large folders are written by several tasks.
    """
    (rows.hint("rebalance", *keys).write.partitionBy(*keys).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(folder))


def written_partitions(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The values of ``keys`` that ``replace_partitions`` has written to ``folder``."""
    schema = ", ".join(f"`{key}` string" for key in keys)
    first = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{keys[0]}=*")
    if not first.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(first):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*keys).distinct()


def write_per_sample(df: DataFrame, folder: str, sample_col: str = "sample_id",
                     sep: str = "\t") -> None:
    """One delimited copy of the rows of each sample, under ``<sample_col>=<id>`` folders."""
    (df.repartition(sample_col).write.partitionBy(sample_col)
     .option("sep", sep).option("header", "true").csv(folder))
