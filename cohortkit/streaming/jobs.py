"""Restartable streaming jobs over arriving exports, events and MAF rows.

Each job is a stateful aggregation keyed by what the result is keyed by, so
state is spread across executors by key and late rows simply update their key.
Progress lives in a checkpoint folder: after a stop, restarting with the same
folders resumes from the last committed micro-batch, without loss or double
counting. ``run_*`` functions process everything present and return the
current result table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import clean_tokens, is_never_answer
from cohortkit.operators.joins import join_file_rows
from cohortkit.plans.clinical import MAX_SAMPLE_ID_LENGTH, SMOKING_TEST
from cohortkit.plans.mutations import SOMATIC_SUFFIX, VARIANT_KEY, maf_files, validate_maf_files
from cohortkit.streaming.common import (
    compact_when_due, latest_rows, run_until_caught_up, start_append_stream, start_update_stream,
    table_stream)

# Files read per micro-batch while a stream catches up with a backlog, so one
# batch never holds the whole backlog.
FILES_PER_TRIGGER = 1000

# A changelog gets a snapshot once this many batches were written after the last
# one, so reading the current table stays proportional to recent batches.
COMPACT_EVERY = 100

REGISTRY_STREAM_COLUMNS = ["sample_id", "patient_id", "sample_type", "tissue_site",
                           "somatic_status", "lab", "exported_at"]
MUTATION_STREAM_COLUMNS = ["hugo_symbol", "chromosome", "start_position", "end_position",
                           "variant_classification", "variant_type", "reference_allele",
                           "tumor_seq_allele2", "tumor_sample_barcode", "mutation_status",
                           "path", "line_no"]


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its output table and its progress."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/quarantine_checkpoint"


def registry_updates(exports: DataFrame) -> DataFrame:
    """Per sample, the latest export row; ties go to the greatest row, nulls lowest."""
    rows = clean_tokens(exports).where(
        F.col("sample_id").isNotNull() & (F.length("sample_id") < MAX_SAMPLE_ID_LENGTH))
    rank = F.struct("exported_at", "batch", "patient_id", "sample_type", "tissue_site",
                    "somatic_status", "lab")
    value = F.struct(*[c for c in REGISTRY_STREAM_COLUMNS if c != "sample_id"])
    return (rows.groupBy("sample_id").agg(F.max_by(value, rank).alias("__row"))
            .select("sample_id", "__row.*"))


def run_sample_registry(spark: SparkSession, exports_path: str, folders: StreamFolders,
                        files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    updates = registry_updates(table_stream(spark, exports_path, files_per_trigger))
    run_until_caught_up([start_update_stream(updates, folders.table, folders.checkpoint)])
    compact_when_due(spark, folders.table, ["sample_id"], REGISTRY_STREAM_COLUMNS, COMPACT_EVERY)
    return latest_rows(spark, folders.table, ["sample_id"], REGISTRY_STREAM_COLUMNS)


def smoking_updates(events: DataFrame) -> DataFrame:
    """Per patient, the set of distinct smoking answers and whether all are "never"."""
    rows = clean_tokens(events).where(
        (F.col("event_type") == "LAB_TEST") & (F.col("test") == SMOKING_TEST))
    return (rows.groupBy("patient_id")
            .agg(F.collect_set(F.struct("lab", "start_date", "result")).alias("__events"),
                 F.bool_and(is_never_answer("result")).alias("never_smoked"))
            .select("patient_id", F.size("__events").cast("bigint").alias("answers"),
                    "never_smoked"))


def run_smoking_status(spark: SparkSession, events_path: str, folders: StreamFolders,
                       files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    updates = smoking_updates(table_stream(spark, events_path, files_per_trigger))
    run_until_caught_up([start_update_stream(updates, folders.table, folders.checkpoint)])
    columns = ["patient_id", "answers", "never_smoked"]
    compact_when_due(spark, folders.table, ["patient_id"], columns, COMPACT_EVERY)
    return latest_rows(spark, folders.table, ["patient_id"], columns)


def load_day(ts: str):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def daily_load_updates(events: DataFrame) -> DataFrame:
    """Per lab, event type and UTC load day: rows and distinct patients."""
    return (events.groupBy("lab", "event_type", load_day("loaded_at").alias("load_day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.size(F.collect_set("patient_id")).cast("bigint").alias("patients")))


def run_daily_event_loads(spark: SparkSession, events_path: str, folders: StreamFolders,
                          files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    updates = daily_load_updates(table_stream(spark, events_path, files_per_trigger))
    run_until_caught_up([start_update_stream(updates, folders.table, folders.checkpoint)])
    keys = ["lab", "event_type", "load_day"]
    compact_when_due(spark, folders.table, keys, [*keys, "events", "patients"], COMPACT_EVERY)
    return latest_rows(spark, folders.table, keys, [*keys, "events", "patients"])


def somatic_file_checks(lab_files: DataFrame) -> DataFrame:
    """Somatic MAF files with a flag telling whether their header passes validation.

    A file without rows adds no rows, so only the header check matters for a stream.
    """
    files = maf_files(lab_files, SOMATIC_SUFFIX)
    checked = validate_maf_files(files, files.select("path"))
    return checked.select("path", (F.size("missing") == 0).alias("__valid"))


def mutation_updates(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Per variant and sample, the validated row with the least (path, line_no)."""
    valid = join_file_rows(rows, checks.where("__valid").select("path"))
    rest = [c for c in MUTATION_STREAM_COLUMNS if c not in VARIANT_KEY and c != "mutation_status"]
    picked = F.min_by(F.struct(*rest), F.struct("path", "line_no"))
    return (valid.groupBy(*VARIANT_KEY).agg(picked.alias("__row"))
            .select(*VARIANT_KEY, "__row.*")
            .withColumn("mutation_status", F.lit("Somatic")))


def run_mutation_ingest(spark: SparkSession, maf_path: str, lab_files: DataFrame,
                        folders: StreamFolders, files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Ingests MAF rows into the deduplicated somatic table; rows of failing files are quarantined."""
    checks = somatic_file_checks(lab_files)
    stream = table_stream(spark, maf_path, files_per_trigger)
    merged = start_update_stream(mutation_updates(stream, checks), folders.table, folders.checkpoint)
    bad = join_file_rows(stream, checks.where(~F.col("__valid")).select("path"))
    quarantined = start_append_stream(bad, folders.quarantine, folders.quarantine_checkpoint)
    run_until_caught_up([merged, quarantined])
    compact_when_due(spark, folders.table, VARIANT_KEY, MUTATION_STREAM_COLUMNS, COMPACT_EVERY)
    return latest_rows(spark, folders.table, VARIANT_KEY, MUTATION_STREAM_COLUMNS)


def quarantined_rows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """MAF rows set aside by the mutation stream because their file failed validation."""
    from cohortkit.streaming.common import ATTEMPT_COLUMN, BATCH_COLUMN, committed_log
    return committed_log(spark, folders.quarantine).drop(BATCH_COLUMN, ATTEMPT_COLUMN)


# DuckDB oracles of the final results over whole tables, stating what each stream converges to.
_TOK = "('N/A', '', 'unavailable')"


def _c(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOK} THEN NULL ELSE {col} END"


STREAMING_SAMPLE_REGISTRY_SQL = f"""
WITH rows AS (
  SELECT {_c('sample_id')} AS sample_id, {_c('patient_id')} AS patient_id,
         {_c('sample_type')} AS sample_type, {_c('tissue_site')} AS tissue_site,
         {_c('somatic_status')} AS somatic_status, {_c('lab')} AS lab, exported_at,
         {_c('batch')} AS batch
  FROM sample_exports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY exported_at DESC NULLS LAST,
    batch DESC NULLS LAST, patient_id DESC NULLS LAST, sample_type DESC NULLS LAST,
    tissue_site DESC NULLS LAST, somatic_status DESC NULLS LAST, lab DESC NULLS LAST) AS rn
  FROM rows WHERE sample_id IS NOT NULL AND length(sample_id) < 50)
SELECT sample_id, patient_id, sample_type, tissue_site, somatic_status, lab, exported_at
FROM ranked WHERE rn = 1
"""

STREAMING_SMOKING_STATUS_SQL = f"""
SELECT patient_id, count(DISTINCT ({_c('lab')}, start_date, {_c('result')})) AS answers,
       bool_and(coalesce({_c('result')} IN ('Never (less than 100 in lifetime)', 'Never Smoker',
                                           'Never Smoked'), false)) AS never_smoked
FROM timeline_events
WHERE event_type = 'LAB_TEST' AND test = 'Tobacco: Smoking History'
GROUP BY patient_id
"""

STREAMING_DAILY_EVENT_LOADS_SQL = """
SELECT lab, event_type, CAST(date_trunc('day', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_day,
       count(*) AS events, count(DISTINCT patient_id) AS patients
FROM timeline_events GROUP BY ALL
"""

STREAMING_MUTATION_INGEST_SQL = """
WITH valid_files AS (
  SELECT path FROM lab_files WHERE kind = 'maf' AND file_name LIKE '%.somatic.maf'
    AND len(list_filter(['Hugo_Symbol', 'Chromosome', 'Start_Position', 'End_Position',
                         'Reference_Allele', 'Tumor_Seq_Allele2', 'Variant_Classification',
                         'Variant_Type', 'Tumor_Sample_Barcode'],
                        lambda r: NOT list_contains(coalesce(header, []), r))) = 0),
ranked AS (
  SELECT m.*, row_number() OVER (
    PARTITION BY chromosome, start_position, tumor_sample_barcode, reference_allele,
                 tumor_seq_allele2 ORDER BY path, line_no) AS rn
  FROM maf_rows m WHERE path IN (SELECT path FROM valid_files))
SELECT hugo_symbol, chromosome, start_position, end_position, variant_classification, variant_type,
       reference_allele, tumor_seq_allele2, tumor_sample_barcode, 'Somatic' AS mutation_status,
       path, line_no
FROM ranked WHERE rn = 1
"""

