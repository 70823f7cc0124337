"""VCF manifests: which variant files exist, whose samples they hold, what is left to convert.

Everything here reads the file inventory: the ``#CHROM`` header line names a
file's sample column and ``##SAMPLE`` meta lines name the normal, tumor and RNA
samples of a contrast. Pairing somatic files with their germline normal is a
self-join on the tumor ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.ids import sample_from_filename
from cohortkit.plans.matrices import contrast_files
from cohortkit.sources.lab_files import files_of_kind, vcf_chrom_sample, vcf_role_ids

MANIFEST_COLUMNS = ["filename", "sample_id", "normal", "tumor", "file_sample", "vcftype"]


def paired_vcf_manifest(lab_files: DataFrame, folder: str = "normalized") -> DataFrame:
    """Paired tumor/normal VCFs; each somatic file gets the normal of its germline files.

    Files need a ``#CHROM`` line. A somatic file with two germline files for its
    tumor yields two rows, with none a null normal.
    """
    vcfs = (files_of_kind(lab_files, "vcf")
            .where((F.col("folder") == folder) & F.col("file_name").endswith(".vcf")))
    rows = (vcf_chrom_sample(vcfs).where(F.col("chrom_sample").isNotNull())
            .select(F.col("path").alias("filename"),
                    sample_from_filename("file_name").alias("tumor"),
                    F.col("chrom_sample").alias("file_sample"),
                    F.when(F.col("file_name").endswith("somatic.vcf"), F.lit("somatic"))
                    .otherwise(F.lit("germline")).alias("vcftype")))
    germline = rows.where(F.col("vcftype") == "germline")
    normals = germline.select(F.col("tumor").alias("__tumor"), F.col("file_sample").alias("normal"))
    somatic = (rows.where(F.col("vcftype") == "somatic")
               .join(normals, F.col("tumor") == F.col("__tumor"), "left").drop("__tumor"))
    both = germline.withColumn("normal", F.col("file_sample")).unionByName(somatic)
    return both.select("filename", F.col("tumor").alias("sample_id"), "normal", "tumor",
                       "file_sample", "vcftype")


def tumor_only_manifest(lab_files: DataFrame, lab: str = "TARN") -> DataFrame:
    """Tumor-only VCFs of one lab with the tumor column name from each header."""
    vcfs = (files_of_kind(lab_files, "vcf")
            .where((F.col("lab") == lab) & F.col("file_name").endswith(".vcf")))
    return (vcf_chrom_sample(vcfs).where(F.col("chrom_sample").isNotNull())
            .select(F.col("path").alias("filename"), sample_from_filename("file_name").alias("sample_id"),
                    F.col("chrom_sample").alias("vcf_tumor"), F.lit("somatic").alias("vcftype")))


def report_contrasts(report_rows: DataFrame, column: str = "ContrastUUID") -> DataFrame:
    """Contrast IDs of a lab report read with ``embedded_header_rows``."""
    pos = F.array_position("header", F.lit(column)).cast("int")
    return (report_rows.select(F.when(pos > 0, F.try_element_at("fields", pos)).alias("contrast_id"))
            .where(F.col("contrast_id").isNotNull() & (F.col("contrast_id") != "")))


def contrast_manifest(crosswalk: DataFrame, lab_files: DataFrame) -> DataFrame:
    """Per contrast: its germline and somatic VCFs and the sample IDs of their headers.

    ``crosswalk`` is any table with a ``contrast_id`` column: the ID crosswalk, or
    the contrasts of a lab report (``report_contrasts``).
    """
    contrasts = crosswalk.select("contrast_id").distinct()
    ids = vcf_role_ids(lab_files.select("path", "meta_lines")).drop("meta_lines")
    germ = (contrast_files(lab_files, crosswalk, "germ.vcf.gz")
            .join(ids, "path", "left")
            .select("contrast_id", F.col("path").alias("germline"), "normal_id",
                    F.col("tumor_rna_id").alias("normal_tumor_rna")))
    som = (contrast_files(lab_files, crosswalk, "som.vcf.gz")
           .join(ids, "path", "left")
           .select("contrast_id", F.col("path").alias("somatic"), "tumor_id",
                   F.col("tumor_rna_id").alias("somatic_tumor_rna")))
    return (contrasts.join(germ, "contrast_id", "left").join(som, "contrast_id", "left")
            .select("contrast_id", "germline", "somatic", "normal_id", "tumor_id",
                    "normal_tumor_rna", "somatic_tumor_rna"))


def with_conversion_state(manifest: DataFrame, lab_files: DataFrame) -> DataFrame:
    """Adds ``done``: a MAF named ``<tumor>.<vcftype>.maf`` exists for the row."""
    outputs = (files_of_kind(lab_files, "maf").select(F.col("file_name").alias("__out"))
               .distinct().withColumn("done", F.lit(True)))
    target = F.concat_ws(".", "tumor", "vcftype", F.lit("maf"))
    return (manifest.join(outputs, target == F.col("__out"), "left")
            .withColumn("done", F.coalesce("done", F.lit(False))).drop("__out"))


def pending_conversions(manifest: DataFrame, lab_files: DataFrame) -> DataFrame:
    """Manifest rows whose converted MAF does not exist yet."""
    return with_conversion_state(manifest, lab_files).where(~F.col("done")).select(*MANIFEST_COLUMNS)


def conversion_summary(manifest: DataFrame, lab_files: DataFrame) -> DataFrame:
    """Per variant type: manifest inputs, converted outputs and pending inputs."""
    return (with_conversion_state(manifest, lab_files).groupBy("vcftype")
            .agg(F.count(F.lit(1)).alias("inputs"), F.count_if("done").alias("converted"))
            .withColumn("pending", F.col("inputs") - F.col("converted")))


_CHROM_LINE = "list_filter(meta_lines, lambda l: starts_with(l, '#CHROM\t'))[1]"

# DuckDB oracles over the raw tables, stating what each job returns.
VCF_PAIRED_MANIFEST_SQL = f"""
WITH rows AS (
  SELECT path AS filename, split_part(file_name, '.', 1) AS tumor,
         string_split({_CHROM_LINE}, chr(9))[-1] AS file_sample,
         CASE WHEN ends_with(file_name, 'somatic.vcf') THEN 'somatic' ELSE 'germline' END AS vcftype
  FROM lab_files
  WHERE kind = 'vcf' AND folder = 'normalized' AND ends_with(file_name, '.vcf')
    AND {_CHROM_LINE} IS NOT NULL)
SELECT filename, tumor AS sample_id, file_sample AS normal, tumor, file_sample, vcftype
FROM rows WHERE vcftype = 'germline'
UNION ALL
SELECT s.filename, s.tumor, g.file_sample, s.tumor, s.file_sample, s.vcftype
FROM rows s LEFT JOIN rows g ON g.vcftype = 'germline' AND g.tumor = s.tumor
WHERE s.vcftype = 'somatic'
"""

TUMOR_ONLY_MANIFEST_SQL = f"""
SELECT path AS filename, split_part(file_name, '.', 1) AS sample_id,
       string_split({_CHROM_LINE}, chr(9))[-1] AS vcf_tumor, 'somatic' AS vcftype
FROM lab_files
WHERE kind = 'vcf' AND lab = 'TARN' AND ends_with(file_name, '.vcf') AND {_CHROM_LINE} IS NOT NULL
"""


def _role_sql(role: str, strip: bool) -> str:
    line = f"list_filter(meta_lines, lambda l: starts_with(l, '##SAMPLE=<ID={role},'))[1]"
    chars = "'\"[''' " if strip else "'\"' "
    inner = f"translate(regexp_extract({line}, '<([^>]*)', 1), {chars.strip()}, '')"
    return (f"CASE WHEN regexp_matches({inner}, '(^|,)File=') "
            f"THEN split_part(regexp_extract({inner}, '(^|,)File=([^,]*)', 2), '.', 1) END")


CONTRAST_MANIFEST_SQL = f"""
WITH c AS (SELECT DISTINCT contrast_id FROM patient_crosswalk),
germ AS (
  SELECT c.contrast_id, max(f.path) AS path FROM c
  JOIN lab_files f ON ends_with(f.file_name, 'germ.vcf.gz') AND contains(f.file_name, c.contrast_id)
  GROUP BY c.contrast_id),
som AS (
  SELECT c.contrast_id, max(f.path) AS path FROM c
  JOIN lab_files f ON ends_with(f.file_name, 'som.vcf.gz') AND contains(f.file_name, c.contrast_id)
  GROUP BY c.contrast_id),
ids AS (
  SELECT path, {_role_sql('NORMAL', False)} AS normal_id, {_role_sql('TUMOR', False)} AS tumor_id,
         {_role_sql('TUMOR_RNA', True)} AS tumor_rna_id
  FROM lab_files)
SELECT c.contrast_id, g.path AS germline, s.path AS somatic, gi.normal_id, si.tumor_id,
       gi.tumor_rna_id AS normal_tumor_rna, si.tumor_rna_id AS somatic_tumor_rna
FROM c LEFT JOIN germ g USING (contrast_id) LEFT JOIN som s USING (contrast_id)
LEFT JOIN ids gi ON gi.path = g.path LEFT JOIN ids si ON si.path = s.path
"""

PENDING_CONVERSIONS_SQL = f"""
SELECT * FROM ({VCF_PAIRED_MANIFEST_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM lab_files f WHERE f.kind = 'maf'
                  AND f.file_name = m.tumor || '.' || m.vcftype || '.maf')
"""

CONVERSION_SUMMARY_SQL = f"""
SELECT vcftype, count(*) AS inputs, count(*) FILTER (WHERE done) AS converted,
       count(*) - count(*) FILTER (WHERE done) AS pending
FROM (SELECT m.vcftype, EXISTS (SELECT 1 FROM lab_files f WHERE f.kind = 'maf'
                                AND f.file_name = m.tumor || '.' || m.vcftype || '.maf') AS done
      FROM ({VCF_PAIRED_MANIFEST_SQL}) m)
GROUP BY vcftype
"""
