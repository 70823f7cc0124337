"""Access to the raw study tables stored as Parquet under one folder.

Each raw input (lab exports, file inventory, file rows) is one Parquet data set
named after the table. Reads are lazy, so Catalyst prunes columns and pushes
filters into the scan of whatever a job actually uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The raw tables a study is assembled from.
STUDY_TABLES = (
    "gene_dictionary",
    "cancer_types",
    "patient_exports",
    "sample_exports",
    "timeline_events",
    "compendium_samples",
    "patient_crosswalk",
    "lab_files",
    "structural_calls",
    "gene_measurements",
    "transcript_quant",
    "maf_rows",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily reads one table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class StudyTables:
    """Named, lazily loaded raw tables of one study folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def gene_dictionary(self) -> DataFrame:
        return self.table("gene_dictionary")

    @cached_property
    def cancer_types(self) -> DataFrame:
        return self.table("cancer_types")

    @cached_property
    def patient_exports(self) -> DataFrame:
        return self.table("patient_exports")

    @cached_property
    def sample_exports(self) -> DataFrame:
        return self.table("sample_exports")

    @cached_property
    def timeline_events(self) -> DataFrame:
        return self.table("timeline_events")

    @cached_property
    def compendium_samples(self) -> DataFrame:
        return self.table("compendium_samples")

    @cached_property
    def patient_crosswalk(self) -> DataFrame:
        return self.table("patient_crosswalk")

    @cached_property
    def lab_files(self) -> DataFrame:
        return self.table("lab_files")

    @cached_property
    def structural_calls(self) -> DataFrame:
        return self.table("structural_calls")

    @cached_property
    def gene_measurements(self) -> DataFrame:
        return self.table("gene_measurements")

    @cached_property
    def transcript_quant(self) -> DataFrame:
        return self.table("transcript_quant")

    @cached_property
    def maf_rows(self) -> DataFrame:
        return self.table("maf_rows")
