"""Each job against a DuckDB statement of what it returns, on the small and odd tables."""

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.operators import ranges
from cohortkit.plans import (
    clinical, cohort, fusions, identity, manifests, matrices, mutations, quality, similarity, studies, summaries)
from cohortkit.sources.tables import STUDY_TABLES
from support import assert_same_rows

CASES = [
    ("fusion_profile", jobs.fusion_profile, fusions.FUSION_PROFILE_SQL),
    ("unregistered_fusion_samples", jobs.unregistered_fusion_samples,
     fusions.UNREGISTERED_FUSION_SAMPLES_SQL),
    ("fusion_recurrence", jobs.fusion_recurrence, fusions.FUSION_RECURRENCE_SQL),
    ("expression_profile", jobs.expression_profile, matrices.EXPRESSION_PROFILE_SQL),
    ("copy_number_profile", jobs.copy_number_profile, matrices.COPY_NUMBER_PROFILE_SQL),
    ("copy_number_log2fc_profile", jobs.copy_number_log2fc_profile, matrices.COPY_NUMBER_LOG2FC_PROFILE_SQL),
    ("expression_gene_stats", jobs.expression_gene_stats, matrices.EXPRESSION_GENE_STATS_SQL),
    ("copy_number_gene_stats", jobs.copy_number_gene_stats, matrices.COPY_NUMBER_GENE_STATS_SQL),
    ("expression_zscores", jobs.expression_zscores, matrices.EXPRESSION_ZSCORES_SQL),
    ("annotated_expression_matrix", jobs.annotated_expression_matrix, matrices.ANNOTATED_EXPRESSION_MATRIX_SQL),
    ("registered_expression_matrix", jobs.registered_expression_matrix, matrices.REGISTERED_EXPRESSION_MATRIX_SQL),
    ("gene_map", jobs.gene_map, matrices.GENE_MAP_SQL),
    ("synonym_resolved_gene_map", jobs.synonym_resolved_gene_map, matrices.SYNONYM_RESOLVED_GENE_MAP_SQL),
    ("rsem_file_contrasts", jobs.rsem_file_contrasts, matrices.RSEM_FILE_CONTRASTS_SQL),
    ("rsem_gene_counts", jobs.rsem_gene_counts, matrices.RSEM_GENE_COUNTS_SQL),
    ("rsem_merged_expression", jobs.rsem_merged_expression, matrices.RSEM_MERGED_EXPRESSION_SQL),
    ("refresh_sample_registry", jobs.refresh_sample_registry, clinical.REFRESH_SAMPLE_REGISTRY_SQL),
    ("curate_patients", jobs.curate_patients, clinical.CURATE_PATIENTS_SQL),
    ("death_status_conflicts", jobs.death_status_conflicts, clinical.DEATH_STATUS_CONFLICTS_SQL),
    ("curate_lab_timeline", jobs.curate_lab_timeline, clinical.CURATE_LAB_TIMELINE_SQL),
    ("treatment_timeline", jobs.treatment_timeline, clinical.TREATMENT_TIMELINE_SQL),
    ("compendium_patients", jobs.compendium_patients, clinical.COMPENDIUM_PATIENTS_SQL),
    ("compendium_sample_table", jobs.compendium_sample_table, clinical.COMPENDIUM_SAMPLE_TABLE_SQL),
    ("crosswalk_patients", jobs.crosswalk_patients, clinical.CROSSWALK_PATIENTS_SQL),
    ("crosswalk_samples", jobs.crosswalk_samples, clinical.CROSSWALK_SAMPLES_SQL),
    ("merge_clinical_patients", jobs.merge_clinical_patients, clinical.MERGE_CLINICAL_PATIENTS_SQL),
    ("merge_clinical_samples", jobs.merge_clinical_samples, clinical.MERGE_CLINICAL_SAMPLES_SQL),
    ("merge_timelines", jobs.merge_timelines, clinical.MERGE_TIMELINES_SQL),
    ("cross_lab_patient_conflicts", jobs.cross_lab_patient_conflicts, clinical.CROSS_LAB_PATIENT_CONFLICTS_SQL),
    ("patient_sample_orphans", jobs.patient_sample_orphans, clinical.PATIENT_SAMPLE_ORPHANS_SQL),
    ("timeline_orphan_events", jobs.timeline_orphan_events, clinical.TIMELINE_ORPHAN_EVENTS_SQL),
    ("registry_id_audit", jobs.registry_id_audit, clinical.REGISTRY_ID_AUDIT_SQL),
    ("merge_somatic_mutations", jobs.merge_somatic_mutations, mutations.MERGE_SOMATIC_MUTATIONS_SQL),
    ("maf_validation_failures", jobs.maf_validation_failures, mutations.MAF_VALIDATION_FAILURES_SQL),
    ("merge_mutations_checked", jobs.merge_mutations_checked, mutations.MERGE_MUTATIONS_CHECKED_SQL),
    ("merge_germline_mutations", jobs.merge_germline_mutations, mutations.MERGE_GERMLINE_MUTATIONS_SQL),
    ("merge_nonsynonymous_mutations", jobs.merge_nonsynonymous_mutations, mutations.MERGE_NONSYNONYMOUS_MUTATIONS_SQL),
    ("merge_mutations_known_genes", jobs.merge_mutations_known_genes, mutations.MERGE_MUTATIONS_KNOWN_GENES_SQL),
    ("mutation_burden_per_sample", jobs.mutation_burden_per_sample, mutations.MUTATION_BURDEN_PER_SAMPLE_SQL),
    ("mutation_gene_frequency", jobs.mutation_gene_frequency, mutations.MUTATION_GENE_FREQUENCY_SQL),
    ("variant_class_summary", jobs.variant_class_summary, mutations.VARIANT_CLASS_SUMMARY_SQL),
    ("reannotate_mutations", jobs.reannotate_mutations, mutations.REANNOTATE_MUTATIONS_SQL),
    ("vcf_paired_manifest", jobs.vcf_paired_manifest, manifests.VCF_PAIRED_MANIFEST_SQL),
    ("tumor_only_manifest", jobs.tumor_only_manifest, manifests.TUMOR_ONLY_MANIFEST_SQL),
    ("contrast_manifest", jobs.contrast_manifest, manifests.CONTRAST_MANIFEST_SQL),
    ("pending_conversions", jobs.pending_conversions, manifests.PENDING_CONVERSIONS_SQL),
    ("conversion_summary", jobs.conversion_summary, manifests.CONVERSION_SUMMARY_SQL),
    ("reconcile_sample_registry", jobs.reconcile_sample_registry, cohort.RECONCILE_SAMPLE_REGISTRY_SQL),
    ("registry_missing_ids", jobs.registry_missing_ids, cohort.REGISTRY_MISSING_IDS_SQL),
    ("sample_data_coverage", jobs.sample_data_coverage, cohort.SAMPLE_DATA_COVERAGE_SQL),
    ("unregistered_data_samples", jobs.unregistered_data_samples, cohort.UNREGISTERED_DATA_SAMPLES_SQL),
    ("cohort_case_lists", jobs.cohort_case_lists, cohort.COHORT_CASE_LISTS_SQL),
    ("file_inventory", jobs.file_inventory, quality.FILE_INVENTORY_SQL),
    ("header_census", jobs.header_census, quality.HEADER_CENSUS_SQL),
    ("rejected_files", jobs.rejected_files, quality.REJECTED_FILES_SQL),
    ("patient_identity_clusters", jobs.patient_identity_clusters, identity.PATIENT_IDENTITY_CLUSTERS_SQL),
    ("duplicate_rows_report", jobs.duplicate_rows_report, quality.duplicate_rows_sql(list(STUDY_TABLES))),
    ("substitution_spectrum", jobs.substitution_spectrum, summaries.SUBSTITUTION_SPECTRUM_SQL),
    ("gene_alteration_matrix", jobs.gene_alteration_matrix, summaries.GENE_ALTERATION_MATRIX_SQL),
    ("treatment_lab_changes", jobs.treatment_lab_changes, clinical.TREATMENT_LAB_CHANGES_SQL),
    ("tumor_normal_pairs", jobs.tumor_normal_pairs, summaries.TUMOR_NORMAL_PAIRS_SQL),
    ("merge_study_folders", jobs.merge_study_folders, studies.MERGED_VALUES_SQL),
    ("variant_lift_round_trip", jobs.variant_lift_round_trip, ranges.ROUND_TRIP_ERRORS_SQL),
    ("similar_compendium_samples", jobs.similar_compendium_samples, similarity.SIMILAR_COMPENDIUM_SAMPLES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, dataset, name, job, sql):
    tables_dir = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_lineage_matches_sql(spark, request, dataset):
    tables_dir = request.getfixturevalue(dataset)
    found = jobs.maf_merge_lineage(spark, tables_dir)
    pairs = F.transform("replaced", lambda x: F.array(x["path"], x["line_no"].cast("string")))
    assert_same_rows(found.withColumn("replaced", pairs), tables_dir, mutations.MERGE_LINEAGE_SQL)
