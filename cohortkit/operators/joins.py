"""Join helpers: rows of chosen files, and registry membership tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_file_rows(rows: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Joins a data table's rows to a chosen list of its files on ``path``.

    Spark broadcasts the file list (one row per file) while it is below the session's
    ``spark.sql.autoBroadcastJoinThreshold`` in bytes, so the rows are filtered where they
    are read; a longer list is joined by shuffle.
    """
    return rows.join(files, "path", how)


def keep_registered(df: DataFrame, registry: DataFrame, col: str,
                    registry_col: str = "sample_id") -> DataFrame:
    """Rows of ``df`` whose ``col`` equals some registry ID (null matches nothing)."""
    ids = (registry.select(F.col(registry_col).alias("__rid")).where(F.col("__rid").isNotNull())
           .distinct())
    return df.join(ids, F.col(col) == F.col("__rid"), "left_semi")


def unregistered(df: DataFrame, registry: DataFrame, col: str,
                 registry_col: str = "sample_id") -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no registry ID."""
    ids = (registry.select(F.col(registry_col).alias("__rid")).where(F.col("__rid").isNotNull())
           .distinct())
    return df.join(ids, F.col(col) == F.col("__rid"), "left_anti")
