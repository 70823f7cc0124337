"""Fusion profile: which genes are fused in which registered samples.

Structural-call files are stacked per lab after a header check, RNA fusion calls
are kept, each call is mirrored into one row per partner gene, Entrez IDs are
attached and samples missing from the registry are dropped.

Plan shape: one scan of the calls, a join to the (small) accepted-file list,
a semi-join to registry IDs before the mirror so rows of unregistered samples
never reach the explode, a broadcast of the bounded gene dictionary, and one
final ``distinct`` shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import fusion_frame, fusion_label
from cohortkit.operators.genes import attach_entrez, gene_pairs
from cohortkit.operators.joins import join_file_rows, keep_registered, unregistered
from cohortkit.sources.lab_files import accepted_files

# Which call effect counts as an RNA fusion in each lab's structural files.
FUSION_EFFECTS = {"ORION": "rna_fusion", "VEGA": "fusion"}

# Fixed support fields of the fusion table.
FUSION_CONSTANTS = {"center": "unknown", "dna_support": "no", "rna_support": "yes",
                    "method": "unknown"}

def fusion_calls(calls: DataFrame, lab_files: DataFrame,
                 effects: Mapping[str, str] = FUSION_EFFECTS) -> DataFrame:
    """Fusion calls of header-accepted structural files, tagged with lab and sample."""
    files = accepted_files(lab_files, calls, "structural", per_lab=True)
    keep = F.lit(False)
    for lab, effect in effects.items():
        keep = keep | ((F.col("lab") == lab) & (F.col("effect") == effect))
    return join_file_rows(calls, files.select("path", "lab", "sample_id")).where(keep)


def mirror_fusions(calls: DataFrame) -> DataFrame:
    """One row per partner gene: (A, 'A B Fusion') and (B, 'B A Fusion')."""
    side_a = F.struct(F.col("gene1").alias("hugo_symbol"),
                      fusion_label("gene1", "gene2").alias("fusion"))
    side_b = F.struct(F.col("gene2").alias("hugo_symbol"),
                      fusion_label("gene2", "gene1").alias("fusion"))
    return calls.select("*", F.inline(F.array(side_a, side_b))).drop("gene1", "gene2")


def fusion_profile(calls: DataFrame, lab_files: DataFrame, dictionary: DataFrame,
                   registry: DataFrame) -> DataFrame:
    """The ten-column fusion table of registered samples, distinct rows."""
    kept = keep_registered(fusion_calls(calls, lab_files), registry, "sample_id")
    rows = mirror_fusions(kept.select("sample_id", "gene1", "gene2", "in_frame", "sequence_type"))
    rows = attach_entrez(rows, gene_pairs(dictionary))
    out = rows.select(
        "hugo_symbol", "entrez_gene_id",
        *[F.lit(FUSION_CONSTANTS["center"]).alias("center")],
        F.col("sample_id").alias("tumor_sample_barcode"), "fusion",
        F.lit(FUSION_CONSTANTS["dna_support"]).alias("dna_support"),
        F.lit(FUSION_CONSTANTS["rna_support"]).alias("rna_support"),
        F.lit(FUSION_CONSTANTS["method"]).alias("method"),
        fusion_frame("in_frame").alias("frame"),
        F.col("sequence_type").alias("fusion_status"))
    return out.distinct()


def registered_fusion_calls(calls: DataFrame, lab_files: DataFrame,
                            registry: DataFrame) -> DataFrame:
    """Kept fusion calls of registered samples with their source path and line."""
    kept = keep_registered(fusion_calls(calls, lab_files), registry, "sample_id")
    return kept.select(F.col("sample_id").alias("tumor_sample_barcode"), "path", "line_no")


def unregistered_fusion_samples(calls: DataFrame, lab_files: DataFrame,
                                registry: DataFrame) -> DataFrame:
    """Distinct samples with kept fusion calls but no registry row."""
    samples = fusion_calls(calls, lab_files).select(
        F.col("sample_id").alias("tumor_sample_barcode")).distinct()
    return unregistered(samples, registry, "tumor_sample_barcode")


def fusion_recurrence(profile: DataFrame) -> DataFrame:
    """Per fusion label: distinct samples, and distinct samples with an in-frame row.

    Grouped first per (label, sample), then per label, so neither distinct count
    copies rows.
    """
    per_sample = profile.groupBy("fusion", "tumor_sample_barcode").agg(
        F.bool_or(F.coalesce(F.col("frame") == "in-frame", F.lit(False))).alias("__in_frame"))
    barcode = F.col("tumor_sample_barcode").isNotNull()
    return per_sample.groupBy("fusion").agg(
        F.count_if(barcode).alias("samples"),
        F.count_if(barcode & F.col("__in_frame")).alias("in_frame_samples"))


# DuckDB oracle over the raw tables, stating what fusion_profile returns.
_FUSION_CALLS_SQL = """
files AS (
  SELECT path, file_name, lab, header FROM lab_files WHERE kind = 'structural'),
ref AS (
  SELECT lab, first(header ORDER BY path) AS ref_header FROM files
  WHERE path IN (SELECT path FROM structural_calls) GROUP BY lab),
accepted AS (
  SELECT f.path, f.lab, split_part(f.file_name, '.', 1) AS sample_id
  FROM files f JOIN ref r ON f.lab = r.lab WHERE f.header = r.ref_header),
calls AS (
  SELECT a.sample_id, c.path, c.line_no, c.gene1, c.gene2, c.in_frame, c.sequence_type
  FROM structural_calls c JOIN accepted a USING (path)
  WHERE (a.lab = 'ORION' AND c.effect = 'rna_fusion') OR (a.lab = 'VEGA' AND c.effect = 'fusion'))
"""

FUSION_PROFILE_SQL = "WITH " + _FUSION_CALLS_SQL + """,
mirrored AS (
  SELECT gene1 AS hugo_symbol, sample_id,
         coalesce(gene1, 'NA') || ' ' || coalesce(gene2, 'NA') || ' Fusion' AS fusion,
         in_frame, sequence_type FROM calls
  UNION ALL
  SELECT gene2, sample_id, coalesce(gene2, 'NA') || ' ' || coalesce(gene1, 'NA') || ' Fusion',
         in_frame, sequence_type FROM calls),
genes AS (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary)
SELECT DISTINCT m.hugo_symbol, g.entrezgene_id AS entrez_gene_id, 'unknown' AS center,
       m.sample_id AS tumor_sample_barcode, m.fusion, 'no' AS dna_support, 'yes' AS rna_support,
       'unknown' AS method,
       CASE WHEN m.in_frame = 'yes' THEN 'in-frame' WHEN m.in_frame IS NOT NULL THEN '' END AS frame,
       m.sequence_type AS fusion_status
FROM mirrored m LEFT JOIN genes g ON m.hugo_symbol = g.hgnc_symbol
WHERE m.sample_id IN (SELECT sample_id FROM sample_exports WHERE sample_id IS NOT NULL)
"""

UNREGISTERED_FUSION_SAMPLES_SQL = "WITH " + _FUSION_CALLS_SQL + """
SELECT DISTINCT sample_id AS tumor_sample_barcode FROM calls
WHERE sample_id NOT IN (SELECT sample_id FROM sample_exports WHERE sample_id IS NOT NULL)
"""

FUSION_RECURRENCE_SQL = """
SELECT fusion, count(DISTINCT tumor_sample_barcode) AS samples,
       count(DISTINCT CASE WHEN frame = 'in-frame' THEN tumor_sample_barcode END) AS in_frame_samples
FROM (""" + FUSION_PROFILE_SQL + """) p
GROUP BY fusion
"""

REGISTERED_FUSION_CALLS_SQL = "WITH " + _FUSION_CALLS_SQL + """
SELECT sample_id AS tumor_sample_barcode, path, line_no FROM calls
WHERE sample_id IN (SELECT sample_id FROM sample_exports WHERE sample_id IS NOT NULL)
"""
