"""Cohort summaries built on the merged tables: substitution spectra, alterations, pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import clean_tokens
from cohortkit.plans.mutations import NONSYNONYMOUS_CLASSES, is_nonsynonymous

# Complement of each base, used to put substitutions on the pyrimidine strand.
COMPLEMENT = {"A": "T", "C": "G", "G": "C", "T": "A"}


def substitution_spectrum(merged: DataFrame) -> DataFrame:
    """Per tumor sample, SNV counts in the six pyrimidine-centred classes (C>A ... T>G).

    A substitution whose reference is a purine is counted as its reverse
    complement, so ``G>T`` counts as ``C>A``. Rows that are not single-base
    substitutions of A, C, G or T are left out.
    """
    ref = F.upper(F.col("reference_allele"))
    alt = F.upper(F.col("tumor_seq_allele2"))
    bases = ref.isin(*COMPLEMENT) & alt.isin(*COMPLEMENT) & (ref != alt)
    flip = ref.isin("A", "G")
    comp_from, comp_to = "ACGT", "TGCA"
    label = F.when(flip, F.concat(F.translate(ref, comp_from, comp_to), F.lit(">"),
                                  F.translate(alt, comp_from, comp_to))) \
        .otherwise(F.concat(ref, F.lit(">"), alt))
    return (merged.where(bases).groupBy("tumor_sample_barcode", label.alias("substitution"))
            .agg(F.count(F.lit(1)).alias("mutations")))


def gene_alterations(merged: DataFrame, fusions: DataFrame) -> DataFrame:
    """Per (gene, sample): non-synonymous mutation classes and whether a fusion involves it.

    One row per gene and sample with at least one alteration; ``classes`` lists the
    distinct non-synonymous classes, sorted.
    """
    muts = (merged.where(is_nonsynonymous() & F.col("hugo_symbol").isNotNull())
            .select("hugo_symbol", F.col("tumor_sample_barcode").alias("sample_id"),
                    F.col("variant_classification").alias("cls"), F.lit(False).alias("fused")))
    fused = (fusions.where(F.col("hugo_symbol").isNotNull())
             .select("hugo_symbol", F.col("tumor_sample_barcode").alias("sample_id"),
                     F.lit(None).cast("string").alias("cls"), F.lit(True).alias("fused")))
    return (muts.unionByName(fused).where(F.col("sample_id").isNotNull())
            .groupBy("hugo_symbol", "sample_id")
            .agg(F.sort_array(F.collect_set("cls")).alias("classes"),
                 F.bool_or("fused").alias("fusion")))


def patient_records(exports: DataFrame, samples: DataFrame, events: DataFrame, altered: DataFrame,
                    fusions: DataFrame) -> DataFrame:
    """One nested record per patient of the exports and the registry, for a patient's page.

    ``altered`` has the mutated genes (``hugo_symbol, sample_id``) and ``fusions`` the fusion
    table. Lists are sorted, nulls first, and empty where there is nothing. ``deceased`` is
    null if no export knows. Returns ``patient_id, deceased, os_months, samples, treatments``.
    """
    exports, samples, events = (clean_tokens(df) for df in (exports, samples, events))
    survival = exports.where("patient_id is not null").groupBy("patient_id").agg(
        F.bool_or(F.col("os_status") == "DECEASED").alias("deceased"),
        F.max(F.when(~F.isnan("os_months"), F.col("os_months"))).alias("os_months"))

    def gathered(rows: DataFrame, key: str, *fields: str, name: str) -> DataFrame:
        entry = F.struct(*fields) if len(fields) > 1 else F.col(fields[0])
        return rows.groupBy(key).agg(F.sort_array(F.collect_set(entry)).alias(name))

    genes = gathered(altered, "sample_id", "hugo_symbol", name="mutated_genes")
    labels = gathered(fusions.withColumnRenamed("tumor_sample_barcode", "sample_id"), "sample_id", "fusion", name="fusions")
    none = F.array().cast("array<string>")
    registered = (samples.select("patient_id", "sample_id").where("patient_id is not null").distinct()
                  .join(genes, "sample_id", "left").join(labels, "sample_id", "left")
                  .withColumns({name: F.coalesce(name, none) for name in ("mutated_genes", "fusions")}))
    # Patients whose registry rows all lack a sample ID stay, with an empty list.
    entry = F.when(F.col("sample_id").isNotNull(), F.struct("sample_id", "mutated_genes", "fusions"))
    own = registered.groupBy("patient_id").agg(F.sort_array(F.collect_list(entry)).alias("samples"))
    treatments = gathered(events.where("event_type = 'TREATMENT'"), "patient_id", "start_date", "stop_date", "agent",
                          name="treatments")
    records = survival.join(own, "patient_id", "full").join(treatments, "patient_id", "left")
    return records.select("patient_id", "deceased", "os_months", *[
        F.coalesce(name, F.array().cast(records.schema[name].dataType)).alias(name) for name in ("samples", "treatments")])


def tumor_normal_pairs(paired: DataFrame, contrasts: DataFrame, merged: DataFrame) -> DataFrame:
    """Tumor/normal sample pairs with the sources that state them, sorted by name."""
    pairs = (paired.select(F.col("tumor").alias("tumor_id"), F.col("normal").alias("normal_id"),
                           F.lit("paired_manifest").alias("source"))
             .unionByName(contrasts.select("tumor_id", "normal_id",
                                           F.lit("contrast_manifest").alias("source")))
             .unionByName(merged.select(F.col("tumor_sample_barcode").alias("tumor_id"),
                                        F.col("matched_norm_sample_barcode").alias("normal_id"),
                                        F.lit("mutations").alias("source"))))
    return (pairs.where(F.col("tumor_id").isNotNull() & F.col("normal_id").isNotNull())
            .groupBy("tumor_id", "normal_id")
            .agg(F.sort_array(F.collect_set("source")).alias("sources")))


def _sql(merged_sql: str, fusion_sql: str, paired_sql: str, contrast_sql: str):
    nonsyn = ", ".join(f"'{c}'" for c in NONSYNONYMOUS_CLASSES)
    spectrum = f"""
WITH m AS ({merged_sql}),
s AS (SELECT tumor_sample_barcode, upper(reference_allele) AS r, upper(tumor_seq_allele2) AS a FROM m)
SELECT tumor_sample_barcode,
       CASE WHEN r IN ('A', 'G') THEN translate(r, 'ACGT', 'TGCA') || '>' || translate(a, 'ACGT', 'TGCA')
            ELSE r || '>' || a END AS substitution,
       count(*) AS mutations
FROM s WHERE r IN ('A', 'C', 'G', 'T') AND a IN ('A', 'C', 'G', 'T') AND r <> a
GROUP BY ALL
"""
    alterations = f"""
WITH m AS ({merged_sql}), f AS ({fusion_sql}),
u AS (
  SELECT hugo_symbol, tumor_sample_barcode AS sample_id, variant_classification AS cls, false AS fused
  FROM m WHERE variant_classification IN ({nonsyn}) AND hugo_symbol IS NOT NULL
  UNION ALL
  SELECT hugo_symbol, tumor_sample_barcode, NULL, true FROM f WHERE hugo_symbol IS NOT NULL)
SELECT hugo_symbol, sample_id,
       coalesce(list_sort(list(DISTINCT cls) FILTER (WHERE cls IS NOT NULL)), []) AS classes,
       bool_or(fused) AS fusion
FROM u WHERE sample_id IS NOT NULL GROUP BY hugo_symbol, sample_id
"""
    pairs = f"""
WITH p AS (
  SELECT tumor AS tumor_id, normal AS normal_id, 'paired_manifest' AS source FROM ({paired_sql})
  UNION ALL SELECT tumor_id, normal_id, 'contrast_manifest' FROM ({contrast_sql})
  UNION ALL SELECT tumor_sample_barcode, matched_norm_sample_barcode, 'mutations' FROM ({merged_sql}))
SELECT tumor_id, normal_id, list_sort(list(DISTINCT source)) AS sources
FROM p WHERE tumor_id IS NOT NULL AND normal_id IS NOT NULL GROUP BY tumor_id, normal_id
"""
    return spectrum, alterations, pairs


def _compose():
    from cohortkit.plans.fusions import FUSION_PROFILE_SQL
    from cohortkit.plans.manifests import CONTRAST_MANIFEST_SQL, VCF_PAIRED_MANIFEST_SQL
    from cohortkit.plans.mutations import MERGE_MUTATIONS_CHECKED_SQL
    return _sql(MERGE_MUTATIONS_CHECKED_SQL, FUSION_PROFILE_SQL, VCF_PAIRED_MANIFEST_SQL,
                CONTRAST_MANIFEST_SQL)


# DuckDB oracles over the raw tables, stating what each job returns.
SUBSTITUTION_SPECTRUM_SQL, GENE_ALTERATION_MATRIX_SQL, TUMOR_NORMAL_PAIRS_SQL = _compose()
