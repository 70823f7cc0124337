"""Cohort bookkeeping: registry reconciliation, missing IDs, case lists and data coverage.

These jobs compare the sample registry with the samples that data files,
manifests and matrices name. All of them are semi/anti joins and distinct
unions over sample IDs, never per-sample loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.ids import sample_from_filename
from cohortkit.functions.text import clean_tokens, trim_spaces
from cohortkit.operators.joins import unregistered
from cohortkit.operators.rows import ranked
from cohortkit.plans.clinical import REGISTRY_COLUMNS, matrix_header_samples

# Labs whose manifests register new normal and RNA samples.
PAIRED_LAB = "ORION"
CONTRAST_LAB = "VEGA"


def reconcile_registry(samples: DataFrame, paired: DataFrame, contrasts: DataFrame) -> DataFrame:
    """Registry rows plus normal and RNA samples registered under their tumor's patient.

    New samples come from germline rows of the paired manifest (their normal) and
    from the contrast manifest (normal and somatic RNA IDs). Their patient is the
    patient of every registry row of their tumor; with none the sample is still
    added with a null patient.
    """
    clean = clean_tokens(samples)
    registry = clean.withColumn("lab", trim_spaces("lab")).select(*REGISTRY_COLUMNS)
    germline_normals = (paired.where(F.col("vcftype") == "germline")
                        .select(F.col("normal").alias("sample_id"), "tumor",
                                F.lit(PAIRED_LAB).alias("lab")))
    contrast_samples = (contrasts.select(
        F.explode(F.array(F.col("normal_id"), F.col("somatic_tumor_rna"))).alias("sample_id"),
        F.col("tumor_id").alias("tumor"), F.lit(CONTRAST_LAB).alias("lab")))
    new = germline_normals.unionByName(contrast_samples).where(F.col("sample_id").isNotNull())
    owners = clean.select(F.col("sample_id").alias("__tumor"), F.col("patient_id"))
    placed = (new.join(owners, F.col("tumor") == F.col("__tumor"), "left")
              .select("patient_id", "sample_id", F.lit(None).cast("string").alias("sample_type"),
                      F.lit(None).cast("string").alias("tissue_site"),
                      F.lit(None).cast("string").alias("somatic_status"), "lab"))
    return registry.unionByName(placed).distinct()


def missing_registry_ids(samples: DataFrame, paired: DataFrame, contrasts: DataFrame,
                         lab_files: DataFrame) -> DataFrame:
    """Sample IDs named by manifests or matrix headers that the registry lacks."""
    candidates = (
        paired.select(F.lit("paired_manifest").alias("source"), F.col("tumor").alias("sample_id"))
        .unionByName(contrasts.select(F.lit("contrast_manifest").alias("source"),
                                      F.col("tumor_id").alias("sample_id")))
        .unionByName(matrix_header_samples(lab_files).select(
            F.lit("matrix").alias("source"), F.col("name").alias("sample_id"))))
    candidates = candidates.where(F.col("sample_id").isNotNull()).distinct()
    return unregistered(candidates, samples, "sample_id")


def case_lists(sequenced: DataFrame, cna_files: DataFrame, rna_files: DataFrame,
               fusions: DataFrame, paired: DataFrame, contrasts: DataFrame) -> DataFrame:
    """Members of each case list with their order of first appearance.

    Every source is reduced to (list_kind, sample_id, path, line_no); a sample's
    position is the rank of its first (path, line_no) within its list. File- and
    manifest-level sources use line 0 of the file.
    """
    def src(df: DataFrame, kind: str, sample: str, path: str, line=None) -> DataFrame:
        return df.select(F.lit(kind).alias("list_kind"), F.col(sample).alias("sample_id"),
                         F.col(path).alias("path"),
                         (F.col(line) if line else F.lit(0)).cast("bigint").alias("line_no"))

    def entry(kind: str, sample: str, path: str):
        return F.struct(F.lit(kind).alias("list_kind"), F.col(sample).alias("sample_id"),
                        F.col(path).alias("path"), F.lit(0).cast("bigint").alias("line_no"))

    def roles(df: DataFrame, somatic: tuple[str, str], germline: tuple[str, str]) -> DataFrame:
        # Both lists from one pass over a manifest: one row per (role, sample, file).
        return df.select(F.inline(F.array(entry("somatic", *somatic), entry("germline", *germline))))

    parts = [
        src(sequenced, "sequenced", "tumor_sample_barcode", "path", "line_no"),
        src(cna_files, "cna", "sample_id", "path"),
        src(rna_files, "rna_seq_mrna", "sample_id", "path"),
        src(fusions, "sv", "tumor_sample_barcode", "path", "line_no"),
        roles(paired, ("tumor", "filename"), ("normal", "filename")),
        roles(contrasts, ("tumor_id", "somatic"), ("normal_id", "germline")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    first = (rows.where(F.col("sample_id").isNotNull())
             .groupBy("list_kind", "sample_id")
             .agg(F.min(F.struct(F.col("path"), F.col("line_no"))).alias("__first")))
    return (ranked(first, "list_kind", ["__first", "sample_id"], "position")
            .select("list_kind", "sample_id", "position"))


def case_list_fields(members: DataFrame, merged: DataFrame, study_id: str = "study") -> DataFrame:
    """The fields of every case-list file: ``file_name, field, value, ids``.

    The copy-number list names its category. The sequenced list has a second line with the
    matched normals of the merged mutations. IDs are in byte order.
    """
    file_name = F.concat(F.lit("cases_"), F.col("list_kind"), F.lit(".txt"))
    # The normals are further members of the sequenced list, in a role of their own.
    normals = merged.select(F.lit("sequenced").alias("list_kind"), F.lit(None).cast("string").alias("sample_id"),
                            F.col("matched_norm_sample_barcode").alias("normal_id"))
    lists = (members.select("list_kind", "sample_id", F.lit(None).cast("string").alias("normal_id"))
             .unionAll(normals).groupBy("list_kind")
             .agg(F.array_sort(F.collect_set("sample_id")).alias("ids"),
                  F.array_sort(F.collect_set("normal_id")).alias("normals"))
             .where(F.size("ids") > 0))
    none, no_ids = F.lit(None).cast("string"), F.lit(None).cast("array<string>")

    def field(name: str, value, ids):
        return F.struct(F.lit(name).alias("field"), value.alias("value"), ids.alias("ids"))

    return lists.select(file_name.alias("file_name"), F.inline(F.array_compact(F.array(
        field("stable_id", F.concat(F.lit(f"{study_id}_"), F.col("list_kind")), no_ids),
        F.when(F.col("list_kind") == "cna",
               field("case_list_category", F.lit("all_cases_with_cna_data"), no_ids)),
        field("case_list_ids", none, F.col("ids")),
        F.when(F.col("list_kind") == "sequenced",
               field("germline_case_list_ids", none, F.col("normals")))))))


def sample_data_coverage(samples: DataFrame, maf_rows: DataFrame, lab_files: DataFrame) -> DataFrame:
    """For each registered sample, which data kinds exist for it."""
    ids = samples.select("sample_id").where(F.col("sample_id").isNotNull()).distinct()
    mutated = (maf_rows.select(F.col("tumor_sample_barcode").alias("sample_id")).distinct()
               .withColumn("has_mutations", F.lit(True)))
    by_kind = (lab_files.where(F.col("kind").isin("copy_number", "expression", "structural"))
               .select(sample_from_filename("file_name").alias("sample_id"), "kind")
               .groupBy("sample_id")
               .agg(F.bool_or(F.col("kind") == "copy_number").alias("has_cna"),
                    F.bool_or(F.col("kind") == "expression").alias("has_expression"),
                    F.bool_or(F.col("kind") == "structural").alias("has_fusion")))
    flags = ["has_mutations", "has_cna", "has_expression", "has_fusion"]
    out = ids.join(mutated, "sample_id", "left").join(by_kind, "sample_id", "left")
    out = out.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in flags})
    kinds = sum((F.col(f).cast("int") for f in flags[1:]), F.col(flags[0]).cast("int"))
    return out.select("sample_id", *flags, kinds.cast("int").alias("kinds"))


def unregistered_data_samples(lab_files: DataFrame, samples: DataFrame) -> DataFrame:
    """Per data kind, samples named by files that the registry lacks, with file counts."""
    files = (lab_files.where(F.col("kind").isin("structural", "expression", "copy_number", "maf"))
             .select("kind", sample_from_filename("file_name").alias("sample_id")))
    counts = files.groupBy("kind", "sample_id").agg(F.count(F.lit(1)).alias("files"))
    return unregistered(counts, samples, "sample_id")


# DuckDB oracles over the raw tables (with manifest SQL spliced in), stating what each job returns.
def reconcile_registry_sql(paired_sql: str, contrast_sql: str) -> str:
    tok = "('N/A', '', 'unavailable')"

    def c(col: str) -> str:
        return f"CASE WHEN {col} IN {tok} THEN NULL ELSE {col} END"

    return f"""
WITH clean AS (
  SELECT {c('patient_id')} AS patient_id, {c('sample_id')} AS sample_id,
         {c('sample_type')} AS sample_type, {c('tissue_site')} AS tissue_site,
         {c('somatic_status')} AS somatic_status, {c('lab')} AS lab
  FROM sample_exports),
paired AS ({paired_sql}),
contrasts AS ({contrast_sql}),
new AS (
  SELECT normal AS sample_id, tumor, 'ORION' AS lab FROM paired WHERE vcftype = 'germline'
  UNION ALL SELECT normal_id, tumor_id, 'VEGA' FROM contrasts
  UNION ALL SELECT somatic_tumor_rna, tumor_id, 'VEGA' FROM contrasts)
SELECT DISTINCT * FROM (
  SELECT patient_id, sample_id, sample_type, tissue_site, somatic_status,
         regexp_replace(lab, '^\\s+|\\s+$', '', 'g') AS lab FROM clean
  UNION ALL
  SELECT o.patient_id, n.sample_id, NULL, NULL, NULL, n.lab
  FROM new n LEFT JOIN clean o ON o.sample_id = n.tumor WHERE n.sample_id IS NOT NULL)
"""


def missing_ids_sql(paired_sql: str, contrast_sql: str) -> str:
    return f"""
WITH cands AS (
  SELECT 'paired_manifest' AS source, tumor AS sample_id FROM ({paired_sql})
  UNION ALL SELECT 'contrast_manifest', tumor_id FROM ({contrast_sql})
  UNION ALL SELECT 'matrix', unnest(header[2:]) FROM lab_files WHERE kind = 'matrix')
SELECT DISTINCT source, sample_id FROM cands
WHERE sample_id IS NOT NULL
  AND sample_id NOT IN (SELECT sample_id FROM sample_exports WHERE sample_id IS NOT NULL)
"""


def case_lists_sql(sequenced_sql: str, fusion_sql: str, paired_sql: str, contrast_sql: str,
                   cna_sql: str, rna_sql: str) -> str:
    return f"""
WITH rows AS (
  SELECT 'sequenced' AS list_kind, tumor_sample_barcode AS sample_id, path, line_no FROM ({sequenced_sql})
  UNION ALL SELECT 'cna', sample_id, path, 0 FROM ({cna_sql})
  UNION ALL SELECT 'rna_seq_mrna', sample_id, path, 0 FROM ({rna_sql})
  UNION ALL SELECT 'sv', tumor_sample_barcode, path, line_no FROM ({fusion_sql})
  UNION ALL SELECT 'somatic', tumor, filename, 0 FROM ({paired_sql})
  UNION ALL SELECT 'somatic', tumor_id, somatic, 0 FROM ({contrast_sql})
  UNION ALL SELECT 'germline', normal, filename, 0 FROM ({paired_sql})
  UNION ALL SELECT 'germline', normal_id, germline, 0 FROM ({contrast_sql})),
firsts AS (
  SELECT list_kind, sample_id, min((path, line_no)) AS f FROM rows WHERE sample_id IS NOT NULL
  GROUP BY list_kind, sample_id)
SELECT list_kind, sample_id,
       CAST(row_number() OVER (PARTITION BY list_kind ORDER BY f, sample_id) AS INTEGER) AS position
FROM firsts
"""


SAMPLE_DATA_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT sample_id FROM sample_exports WHERE sample_id IS NOT NULL),
flags AS (
  SELECT i.sample_id,
    EXISTS (SELECT 1 FROM maf_rows m WHERE m.tumor_sample_barcode = i.sample_id) AS has_mutations,
    EXISTS (SELECT 1 FROM lab_files f WHERE f.kind = 'copy_number'
            AND split_part(f.file_name, '.', 1) = i.sample_id) AS has_cna,
    EXISTS (SELECT 1 FROM lab_files f WHERE f.kind = 'expression'
            AND split_part(f.file_name, '.', 1) = i.sample_id) AS has_expression,
    EXISTS (SELECT 1 FROM lab_files f WHERE f.kind = 'structural'
            AND split_part(f.file_name, '.', 1) = i.sample_id) AS has_fusion
  FROM ids i)
SELECT *, CAST(has_mutations::INT + has_cna::INT + has_expression::INT + has_fusion::INT AS INTEGER)
  AS kinds
FROM flags
"""

UNREGISTERED_DATA_SAMPLES_SQL = """
SELECT kind, split_part(file_name, '.', 1) AS sample_id, count(*) AS files
FROM lab_files WHERE kind IN ('structural', 'expression', 'copy_number', 'maf')
  AND split_part(file_name, '.', 1) NOT IN (SELECT sample_id FROM sample_exports
                                            WHERE sample_id IS NOT NULL)
GROUP BY ALL
"""


def _compose_sql():
    from cohortkit.plans.fusions import REGISTERED_FUSION_CALLS_SQL
    from cohortkit.plans.manifests import CONTRAST_MANIFEST_SQL, VCF_PAIRED_MANIFEST_SQL
    from cohortkit.plans.matrices import accepted_files_sql
    from cohortkit.plans.mutations import MERGE_MUTATIONS_CHECKED_SOURCE_SQL

    reconcile = reconcile_registry_sql(VCF_PAIRED_MANIFEST_SQL, CONTRAST_MANIFEST_SQL)
    missing = missing_ids_sql(VCF_PAIRED_MANIFEST_SQL, CONTRAST_MANIFEST_SQL)
    lists = case_lists_sql(
        MERGE_MUTATIONS_CHECKED_SOURCE_SQL, REGISTERED_FUSION_CALLS_SQL, VCF_PAIRED_MANIFEST_SQL,
        CONTRAST_MANIFEST_SQL,
        "WITH " + accepted_files_sql("copy_number") + " SELECT sample_id, path FROM accepted",
        "WITH " + accepted_files_sql("expression") + " SELECT sample_id, path FROM accepted")
    return reconcile, missing, lists


RECONCILE_SAMPLE_REGISTRY_SQL, REGISTRY_MISSING_IDS_SQL, COHORT_CASE_LISTS_SQL = _compose_sql()
