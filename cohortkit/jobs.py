"""Study jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet tables
and returns a lazy ``DataFrame``; nothing is collected to the driver. The plans
they call take and return DataFrames, so the same logic runs on any source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import strip_chr
from cohortkit.operators.rows import upsert
from cohortkit.plans import (
    associations, clinical, cohort, fusions, germline, identity, manifests, matrices, mutations, quality, similarity,
    studies, text_files)
from cohortkit.sources.tables import STUDY_TABLES, StudyTables


def fusion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fusion table of registered samples, one row per partner gene."""
    t = StudyTables(spark, tables_dir)
    return fusions.fusion_profile(t.structural_calls, t.lab_files, t.gene_dictionary,
                                  t.sample_exports)


def unregistered_fusion_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with fusion calls but no registry row."""
    t = StudyTables(spark, tables_dir)
    return fusions.unregistered_fusion_samples(t.structural_calls, t.lab_files, t.sample_exports)


def fusion_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many registered samples carry each fusion label."""
    return fusions.fusion_recurrence(fusion_profile(spark, tables_dir))


def expression_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entrez-keyed expression cells from per-sample files, last value winning."""
    t = StudyTables(spark, tables_dir)
    return matrices.expression_profile(t.gene_measurements, t.lab_files, t.gene_dictionary)


def copy_number_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entrez-keyed copy-number cells, unmapped genes kept with a null ID."""
    t = StudyTables(spark, tables_dir)
    return matrices.copy_number_profile(t.gene_measurements, t.lab_files, t.gene_dictionary)


def copy_number_log2fc_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy-number cells of the LOG2FC value in each row's attribute map."""
    t = StudyTables(spark, tables_dir)
    return matrices.copy_number_profile(t.gene_measurements, t.lab_files, t.gene_dictionary,
                                        log2fc=True)


def expression_gene_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gene summary of the expression profile."""
    return matrices.gene_stats(expression_profile(spark, tables_dir), with_sd=True)


def copy_number_gene_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gene summary of the copy-number profile."""
    return matrices.gene_stats(copy_number_profile(spark, tables_dir), with_sd=False)


def expression_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gene z-scores of log expression."""
    return matrices.expression_zscores(expression_profile(spark, tables_dir))


def annotated_expression_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compendium matrix cells with Entrez IDs beside symbols."""
    t = StudyTables(spark, tables_dir)
    return matrices.annotated_matrix(t.gene_measurements, t.lab_files, t.gene_dictionary)


def registered_expression_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contrast matrix cells restricted to crosswalk contrasts, with Entrez IDs."""
    t = StudyTables(spark, tables_dir)
    return matrices.registered_matrix(t.gene_measurements, t.lab_files, t.gene_dictionary,
                                      t.patient_crosswalk)


def gene_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbol/Entrez pairs of the dictionary with their sort position."""
    return matrices.gene_map(StudyTables(spark, tables_dir).gene_dictionary)


def synonym_resolved_gene_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene names used in measurement files resolved through dictionary aliases."""
    t = StudyTables(spark, tables_dir)
    return matrices.synonym_resolved_gene_map(t.gene_measurements, t.gene_dictionary)


def rsem_file_contrasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RSEM file mapped to its tumor/normal contrast through its RNA ID."""
    t = StudyTables(spark, tables_dir)
    return matrices.rsem_file_contrasts(t.lab_files, t.patient_crosswalk)


def rsem_gene_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene-by-contrast expected counts summed over RSEM transcripts."""
    t = StudyTables(spark, tables_dir)
    return matrices.rsem_gene_counts(t.transcript_quant, t.lab_files, t.patient_crosswalk,
                                     t.gene_dictionary)


def rsem_merged_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RSEM gene counts merged into the contrast matrix as a full outer join on Entrez ID.

    The query fails when it runs if a sample is present in both matrices.
    """
    t = StudyTables(spark, tables_dir)
    return matrices.rsem_merged_expression(t.transcript_quant, t.lab_files, t.patient_crosswalk,
                                           t.gene_dictionary, t.gene_measurements)


def approx_expression_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each gene's expression values."""
    t = StudyTables(spark, tables_dir)
    return matrices.expression_quantiles(t.gene_measurements, t.lab_files)


def refresh_sample_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserted sample registry: cleaned new export rows replace old rows by sample ID."""
    t = StudyTables(spark, tables_dir)
    return clinical.refresh_registry(t.sample_exports)


def curate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient table with smoking status and cause of death taken from lab tests."""
    t = StudyTables(spark, tables_dir)
    return clinical.curate_patients(t.patient_exports, t.timeline_events)


def death_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deceased lab events whose patient is not recorded as deceased."""
    t = StudyTables(spark, tables_dir)
    return clinical.death_status_conflicts(t.patient_exports, t.timeline_events)


def curate_lab_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab-test timeline left after patient facts are moved to the patient table."""
    t = StudyTables(spark, tables_dir)
    return clinical.curate_lab_timeline(t.patient_exports, t.timeline_events)


def treatment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment timeline with the dose split from the dosage text."""
    t = StudyTables(spark, tables_dir)
    return clinical.treatment_timeline(t.timeline_events)


def compendium_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compendium patient table with derived, sanitized patient IDs."""
    t = StudyTables(spark, tables_dir)
    return clinical.compendium_patients(t.compendium_samples)


def compendium_sample_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compendium sample table with cancer type and site."""
    t = StudyTables(spark, tables_dir)
    return clinical.compendium_sample_table(t.compendium_samples, t.cancer_types)


def crosswalk_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk patients enriched with exported survival, gender and age."""
    t = StudyTables(spark, tables_dir)
    return clinical.crosswalk_patients(t.patient_crosswalk, t.patient_exports)


def crosswalk_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contrast matrix columns mapped to patients through the crosswalk."""
    t = StudyTables(spark, tables_dir)
    return clinical.crosswalk_samples(t.lab_files, t.patient_crosswalk)


def merge_clinical_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All labs' patient exports stacked."""
    t = StudyTables(spark, tables_dir)
    return clinical.merge_clinical_patients(t.patient_exports)


def merge_clinical_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All labs' sample exports stacked, complete rows only."""
    t = StudyTables(spark, tables_dir)
    return clinical.merge_clinical_samples(t.sample_exports)


def merge_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All labs' timeline events stacked."""
    t = StudyTables(spark, tables_dir)
    return clinical.merge_timelines(t.timeline_events)


def cross_lab_patient_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients whose exported attributes disagree between rows."""
    t = StudyTables(spark, tables_dir)
    return clinical.cross_lab_patient_conflicts(t.patient_exports)


def patient_sample_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples without an exported patient and patients without a sample."""
    t = StudyTables(spark, tables_dir)
    return clinical.patient_sample_orphans(t.patient_exports, t.sample_exports)


def timeline_orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline events whose patient has no exported row, per lab and type."""
    t = StudyTables(spark, tables_dir)
    return clinical.timeline_orphan_events(t.timeline_events, t.patient_exports)


def registry_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, over-long, repeated and conflicting sample IDs of the registry."""
    t = StudyTables(spark, tables_dir)
    return clinical.registry_id_audit(t.sample_exports)


def merge_somatic_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every somatic MAF row stacked with status and center stamped."""
    t = StudyTables(spark, tables_dir)
    return mutations.merge_somatic_mutations(t.lab_files, t.maf_rows)


def maf_validation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAF files failing validation: a required column missing or no rows."""
    t = StudyTables(spark, tables_dir)
    return mutations.maf_validation_failures(t.lab_files, t.maf_rows)


def merge_mutations_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated somatic merge, one row per variant and sample."""
    t = StudyTables(spark, tables_dir)
    return mutations.merge_mutations_checked(t.lab_files, t.maf_rows)


def merge_germline_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated germline merge relabelled to the matched normal."""
    t = StudyTables(spark, tables_dir)
    return mutations.merge_germline_mutations(t.lab_files, t.maf_rows)


def merge_nonsynonymous_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated somatic merge restricted to non-synonymous classes."""
    t = StudyTables(spark, tables_dir)
    return mutations.merge_nonsynonymous_mutations(t.lab_files, t.maf_rows)


def merge_mutations_known_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MAF row of a known gene under one column order."""
    t = StudyTables(spark, tables_dir)
    return mutations.known_gene_rows(t.lab_files, t.maf_rows)


def mutation_burden_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutation counts per tumor sample over the validated merge."""
    t = StudyTables(spark, tables_dir)
    return mutations.mutation_burden(mutations.merge_mutations_checked(
        t.lab_files, t.maf_rows, status=None, columns=["variant_classification", "variant_type"]))


def mutation_gene_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutated samples per gene over the validated merge."""
    t = StudyTables(spark, tables_dir)
    return mutations.mutation_gene_frequency(mutations.merge_mutations_checked(
        t.lab_files, t.maf_rows, status=None, columns=["hugo_symbol", "variant_classification"]))


def variant_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutation rows by lab, variant class and type."""
    t = StudyTables(spark, tables_dir)
    return mutations.variant_class_summary(mutations.merge_somatic_mutations(t.lab_files, t.maf_rows))


def reannotate_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene and class re-picked from each row's effect list."""
    t = StudyTables(spark, tables_dir)
    return mutations.reannotate(t.maf_rows)


def approx_mutated_samples_per_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct mutated samples per gene."""
    t = StudyTables(spark, tables_dir)
    return mutations.approx_mutated_samples(t.maf_rows)


def approx_top_mutated_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes holding at least one percent of all mutation rows."""
    t = StudyTables(spark, tables_dir)
    return mutations.top_mutated_genes(t.maf_rows)


def vcf_paired_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of paired tumor/normal VCFs."""
    t = StudyTables(spark, tables_dir)
    return manifests.paired_vcf_manifest(t.lab_files)


def tumor_only_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of tumor-only VCFs with the tumor column of each header."""
    t = StudyTables(spark, tables_dir)
    return manifests.tumor_only_manifest(t.lab_files)


def contrast_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contrast, its VCFs and the sample IDs of their headers."""
    t = StudyTables(spark, tables_dir)
    return manifests.contrast_manifest(t.patient_crosswalk, t.lab_files)


def pending_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired-manifest VCFs without a converted MAF yet."""
    t = StudyTables(spark, tables_dir)
    return manifests.pending_conversions(manifests.paired_vcf_manifest(t.lab_files), t.lab_files)


def conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VCF inputs and converted outputs per variant type."""
    t = StudyTables(spark, tables_dir)
    return manifests.conversion_summary(manifests.paired_vcf_manifest(t.lab_files), t.lab_files)


def reconcile_sample_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry with manifest normal and RNA samples registered under their tumor's patient."""
    t = StudyTables(spark, tables_dir)
    return cohort.reconcile_registry(t.sample_exports, manifests.paired_vcf_manifest(t.lab_files), manifests.contrast_manifest(t.patient_crosswalk, t.lab_files))


def registry_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs named by manifests or matrices that the registry lacks."""
    t = StudyTables(spark, tables_dir)
    return cohort.missing_registry_ids(t.sample_exports, manifests.paired_vcf_manifest(t.lab_files), manifests.contrast_manifest(t.patient_crosswalk, t.lab_files), t.lab_files)


def sample_data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which data kinds exist for each registered sample."""
    t = StudyTables(spark, tables_dir)
    return cohort.sample_data_coverage(t.sample_exports, t.maf_rows, t.lab_files)


def unregistered_data_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples named by data files that the registry lacks."""
    t = StudyTables(spark, tables_dir)
    return cohort.unregistered_data_samples(t.lab_files, t.sample_exports)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab files per lab and kind: counts, bytes, header-only files, time span."""
    t = StudyTables(spark, tables_dir)
    return quality.file_inventory(t.lab_files, {n: t.table(n) for n in ('structural_calls', 'gene_measurements', 'transcript_quant', 'maf_rows')})


def header_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of header names per kind of lab file."""
    t = StudyTables(spark, tables_dir)
    return quality.census(t.lab_files)


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab files skipped by header-checked stacking."""
    t = StudyTables(spark, tables_dir)
    return quality.rejected_files(t.lab_files, t.structural_calls, t.gene_measurements)


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    t = StudyTables(spark, tables_dir)
    return quality.duplicate_rows({n: t.table(n) for n in STUDY_TABLES})


def patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity clusters of patient, sample, barcode and contrast IDs."""
    t = StudyTables(spark, tables_dir)
    return identity.identity_clusters(t.patient_crosswalk, t.sample_exports)


def cohort_case_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which samples have each kind of data, with their order of first appearance."""
    t = StudyTables(spark, tables_dir)
    return cohort.case_lists(
        mutations.valid_maf_rows(t.lab_files, t.maf_rows, mutations.SOMATIC_SUFFIX),
        matrices.accepted_samples(t.gene_measurements, t.lab_files, "copy_number"),
        matrices.accepted_samples(t.gene_measurements, t.lab_files, "expression"),
        fusions.registered_fusion_calls(t.structural_calls, t.lab_files, t.sample_exports),
        manifests.paired_vcf_manifest(t.lab_files),
        manifests.contrast_manifest(t.patient_crosswalk, t.lab_files))


def load_clinical_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient, sample and timeline text files of all study folders as named values."""
    return text_files.clinical_values(StudyTables(spark, tables_dir).table("text_lines"))


def load_mapping_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compendium, crosswalk, cancer-type and gene text files as named values."""
    return text_files.mapping_values(StudyTables(spark, tables_dir).table("text_lines"))


def study_folder_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of exported study folders that would stop their loading."""
    return text_files.folder_problems(StudyTables(spark, tables_dir).table("text_lines"))


def maf_merge_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line each merged somatic mutation was taken from and the copies it replaced."""
    t = StudyTables(spark, tables_dir)
    return mutations.merge_lineage(t.lab_files, t.maf_rows, t.table("text_lines"))


def case_list_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of every case-list file, the matched normals' line included."""
    t = StudyTables(spark, tables_dir)
    return cohort.case_list_fields(cohort_case_lists(spark, tables_dir), mutations.merge_mutations_checked(
        t.lab_files, t.maf_rows, status=None, columns=["matched_norm_sample_barcode"]))


def treatment_lab_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab values before and after the start of each treatment."""
    return clinical.treatment_lab_changes(StudyTables(spark, tables_dir).timeline_events)


def convert_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAF rows of every listed VCF with genes, classes and places in the newer genome build."""
    from cohortkit.plans import variants
    t = StudyTables(spark, tables_dir)
    return variants.convert(t.table("vcf_records"),
                            variants.conversion_manifest(t.lab_files, t.patient_crosswalk),
                            t.table("variant_effects"), t.table("lift_blocks"))


def write_converted_variants(spark: SparkSession, tables_dir: str, folder: str,
                             samples: Sequence[str] | None = None) -> None:
    """Converts VCFs to MAF rows under one folder per tumor sample and kind of variants.

    Samples and kinds that ``folder`` has already are skipped. With ``samples`` exactly those
    tumors are converted, and replace their earlier rows; all others stay untouched.
    """
    from cohortkit.plans import variants
    from cohortkit.sinks.batches import replace_partitions, written_partitions
    t = StudyTables(spark, tables_dir)
    keys = ["tumor", "vcftype"]
    manifest = variants.conversion_manifest(t.lab_files, t.patient_crosswalk)
    if samples is not None:
        todo = manifest.where(F.col("tumor").isin(list(samples)))
    else:
        todo = manifest.join(written_partitions(spark, folder, keys), keys, "left_anti")
    rows = variants.convert(t.table("vcf_records"), todo, t.table("variant_effects"), t.table("lift_blocks"))
    replace_partitions(rows.withColumns({"tumor": F.col("tumor_sample_barcode"),
                                         "vcftype": F.lower("mutation_status")}), folder, keys)


def lift_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mutation row's position in the newer genome build, and whether it has one."""
    from cohortkit.operators.ranges import lift_positions
    t = StudyTables(spark, tables_dir)
    rows = t.maf_rows.select("path", "line_no", strip_chr("chromosome").alias("chromosome"),
                             "start_position", "end_position").distinct()
    return (lift_positions(rows, t.table("lift_blocks"))
            .withColumn("mapped", F.col("lifted_chromosome").isNotNull()))


def variant_lift_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant positions that do not return from the newer genome build, with the blocks at fault."""
    from cohortkit.operators.ranges import round_trip_errors
    t = StudyTables(spark, tables_dir)
    positions = t.maf_rows.where("ncbi_build = 'GRCh37'").select(
        strip_chr("chromosome").alias("chromosome"), F.col("start_position").cast("long").alias("position")).unionAll(
        t.table("vcf_records").select(strip_chr("chrom"), F.col("pos").cast("long")))
    return round_trip_errors(positions, t.table("lift_blocks"))


def _stream_folders(spark: SparkSession, name: str):
    from cohortkit.session import new_work_dir
    from cohortkit.streaming.jobs import StreamFolders
    return StreamFolders(new_work_dir(spark, name))


def streaming_sample_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest export row per sample, kept by a restartable stream over the exports."""
    from cohortkit.streaming import jobs as streams
    return streams.run_sample_registry(spark, f"{tables_dir}/sample_exports.parquet",
                                       _stream_folders(spark, "sample_registry"))


def streaming_smoking_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Never-smoker status per patient, kept by a restartable stream over lab events."""
    from cohortkit.streaming import jobs as streams
    return streams.run_smoking_status(spark, f"{tables_dir}/timeline_events.parquet",
                                      _stream_folders(spark, "smoking_status"))


def streaming_daily_event_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily loaded-event counts per lab and type, kept by a restartable stream."""
    from cohortkit.streaming import jobs as streams
    return streams.run_daily_event_loads(spark, f"{tables_dir}/timeline_events.parquet",
                                         _stream_folders(spark, "daily_event_loads"))


def streaming_mutation_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated somatic mutation table kept by a restartable stream over MAF rows."""
    from cohortkit.streaming import jobs as streams
    t = StudyTables(spark, tables_dir)
    return streams.run_mutation_ingest(spark, f"{tables_dir}/maf_rows.parquet", t.lab_files,
                                       _stream_folders(spark, "mutation_ingest"))


def export_study(spark: SparkSession, tables_dir: str, study_id: str = "cohort_study") -> DataFrame:
    """Writes the whole study folder (data files, descriptors, case lists) under the
    checkpoint root and returns its files with their line counts."""
    from cohortkit.session import new_work_dir
    from cohortkit.sinks.study import export_study as write_study
    t = StudyTables(spark, tables_dir)
    tables = {
        "patients": clinical.curate_patients(t.patient_exports, t.timeline_events),
        "samples": cohort.reconcile_registry(
            clinical.refresh_registry(t.sample_exports).withColumn("batch", F.lit("new")),
            manifests.paired_vcf_manifest(t.lab_files),
            manifests.contrast_manifest(t.patient_crosswalk, t.lab_files)),
        "lab_timeline": clinical.curate_lab_timeline(t.patient_exports, t.timeline_events),
        "treatment_timeline": clinical.treatment_timeline(t.timeline_events),
        "mutations": mutations.merge_mutations_checked(t.lab_files, t.maf_rows),
        "maf_failures": mutations.maf_validation_failures(t.lab_files, t.maf_rows),
        "fusions": fusions.fusion_profile(t.structural_calls, t.lab_files, t.gene_dictionary,
                                          t.sample_exports),
        "cna": matrices.copy_number_profile(t.gene_measurements, t.lab_files, t.gene_dictionary),
        "expression": matrices.expression_profile(t.gene_measurements, t.lab_files,
                                                  t.gene_dictionary),
        "case_lists": cohort_case_lists(spark, tables_dir),
        "normals": mutations.merge_mutations_checked(
            t.lab_files, t.maf_rows, status=None, columns=["matched_norm_sample_barcode"])
        .select(F.col("matched_norm_sample_barcode").alias("sample_id")),
    }
    return write_study(spark, new_work_dir(spark, "study"), study_id, tables)


def merge_study_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, samples, expression and copy number of all study folders as one study."""
    return studies.merged_values(StudyTables(spark, tables_dir).table("text_lines"))


def export_merged_studies(spark: SparkSession, tables_dir: str, study_id: str = "merged_study") -> DataFrame:
    """Writes all study folders as one under the checkpoint root; returns its files.

    Beside the data, timelines and case lists it holds ``study_conflicts.txt``, the values on
    which the studies disagree.
    """
    from cohortkit.session import new_work_dir
    from cohortkit.sinks.study import export_merged_studies as write_merged
    lines = StudyTables(spark, tables_dir).table("text_lines")
    return write_merged(spark, new_work_dir(spark, "merged_study"), study_id, studies.merged_values(lines),
                        studies.timeline_tables(lines), studies.united_case_lists(lines))


def expression_sample_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KMeans clusters of compendium samples by their expression profiles."""
    from cohortkit.plans import learning
    t = StudyTables(spark, tables_dir)
    cells = learning.compendium_cells(t.gene_measurements, t.lab_files)
    return learning.cluster_samples(learning.sample_features(cells))


def disease_from_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancer type predicted from expression, trained on part of the compendium, scored on all."""
    from cohortkit.plans import learning
    t = StudyTables(spark, tables_dir)
    cells = learning.compendium_cells(t.gene_measurements, t.lab_files)
    labels = learning.compendium_labels(t.compendium_samples, t.cancer_types)
    return learning.predict_cancer_type(learning.sample_features(cells), labels)


def append_known_gene_mutations(spark: SparkSession, tables_dir: str, target: str,
                                drop_all_effects: bool = False) -> int:
    """Appends every MAF file's known-gene rows to ``target`` exactly once per file.

    Columns follow the first appearance of the lower-cased header names across the
    MAF files (path order). A rerun appends only files not appended before;
    returns the number of files appended by this run.
    """
    from cohortkit.sinks.batches import append_new_files
    t = StudyTables(spark, tables_dir)
    order = [r.column_name for r in mutations.maf_column_order(t.lab_files)
             .orderBy("first_seen").collect()]
    columns = [c for c in order if c in mutations.MAF_COLUMNS]
    columns += [c for c in mutations.MAF_COLUMNS if c not in columns]
    rows = mutations.known_gene_rows(t.lab_files, t.maf_rows, keep_source=True)
    return append_new_files(rows.select("path", "line_no", *columns), target,
                            files=mutations.maf_files(t.lab_files).select("path"),
                            drop_columns=["all_effects"] if drop_all_effects else [])


def substitution_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tumor sample, SNV counts in the six pyrimidine-centred substitution classes."""
    from cohortkit.plans import summaries
    t = StudyTables(spark, tables_dir)
    return summaries.substitution_spectrum(mutations.merge_mutations_checked(
        t.lab_files, t.maf_rows, status=None, columns=[]))


def gene_alteration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gene and sample, non-synonymous mutation classes and fusion involvement."""
    from cohortkit.plans import summaries
    t = StudyTables(spark, tables_dir)
    return summaries.gene_alterations(
        mutations.merge_mutations_checked(t.lab_files, t.maf_rows, status=None,
                                          columns=["hugo_symbol", "variant_classification"]),
        fusions.fusion_profile(t.structural_calls, t.lab_files, t.gene_dictionary, t.sample_exports))


def tumor_normal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor/normal pairs stated by the VCF manifests and the merged mutations, with sources."""
    from cohortkit.plans import summaries
    t = StudyTables(spark, tables_dir)
    return summaries.tumor_normal_pairs(
        manifests.paired_vcf_manifest(t.lab_files),
        manifests.contrast_manifest(t.patient_crosswalk, t.lab_files),
        mutations.merge_mutations_checked(t.lab_files, t.maf_rows, status=None,
                                          columns=["matched_norm_sample_barcode"]))


def export_compendium_study(spark: SparkSession, tables_dir: str,
                            study_id: str = "compendium") -> DataFrame:
    """Writes the compendium study folder under the checkpoint root; returns its files."""
    from cohortkit.session import new_work_dir
    from cohortkit.sinks.study import export_compendium
    t = StudyTables(spark, tables_dir)
    return export_compendium(
        spark, new_work_dir(spark, "compendium"), study_id,
        clinical.compendium_patients(t.compendium_samples),
        clinical.compendium_sample_table(t.compendium_samples, t.cancer_types),
        matrices.annotated_matrix(t.gene_measurements, t.lab_files, t.gene_dictionary))


def export_crosswalk_study(spark: SparkSession, tables_dir: str,
                           study_id: str = "contrast_study") -> DataFrame:
    """Writes the contrast-keyed study folder under the checkpoint root; returns its files."""
    from cohortkit.session import new_work_dir
    from cohortkit.sinks.study import export_crosswalk_study as write_study
    t = StudyTables(spark, tables_dir)
    return write_study(
        spark, new_work_dir(spark, "contrast_study"), study_id,
        clinical.crosswalk_patients(t.patient_crosswalk, t.patient_exports),
        clinical.crosswalk_samples(t.lab_files, t.patient_crosswalk),
        matrices.registered_matrix(t.gene_measurements, t.lab_files, t.gene_dictionary,
                                   t.patient_crosswalk))


def export_merged_clinical(spark: SparkSession, tables_dir: str,
                           study_id: str = "cohort_study") -> DataFrame:
    """Writes the labs' stacked clinical and timeline files under the checkpoint root."""
    from cohortkit.session import new_work_dir
    from cohortkit.sinks.study import export_merged_clinical as write_merged
    t = StudyTables(spark, tables_dir)
    return write_merged(spark, new_work_dir(spark, "merged_clinical"), study_id,
                        clinical.merge_clinical_patients(t.patient_exports),
                        clinical.merge_clinical_samples(t.sample_exports),
                        clinical.merge_timelines(t.timeline_events))


def export_working_files(spark: SparkSession, tables_dir: str,
                         study_id: str = "cohort_study") -> DataFrame:
    """Writes manifests, variant tables, registries and per-sample RSEM copies under the
    checkpoint root; returns the files with their line counts."""
    from cohortkit.session import new_work_dir
    from cohortkit.sinks.study import export_working_files as write_files
    t = StudyTables(spark, tables_dir)
    paired = manifests.paired_vcf_manifest(t.lab_files)
    contrasts = manifests.contrast_manifest(t.patient_crosswalk, t.lab_files)
    contrast_of_file = matrices.rsem_file_contrasts(t.lab_files, t.patient_crosswalk).where(
        F.col("contrast_id").isNotNull()).select("path", F.col("contrast_id").alias("sample_id"))
    tables = {
        "paired_manifest": paired,
        "contrast_manifest": contrasts,
        "somatic_rows": mutations.merge_somatic_mutations(t.lab_files, t.maf_rows),
        "nonsynonymous": mutations.merge_nonsynonymous_mutations(t.lab_files, t.maf_rows),
        "germline": mutations.merge_germline_mutations(t.lab_files, t.maf_rows),
        "nonsynonymous_samples": mutations.merge_nonsynonymous_mutations(
            t.lab_files, t.maf_rows, columns=["variant_classification", "matched_norm_sample_barcode"]),
        "germline_samples": mutations.merge_germline_mutations(
            t.lab_files, t.maf_rows, columns=["matched_norm_sample_barcode"]),
        "maf_failures": mutations.maf_validation_failures(t.lab_files, t.maf_rows),
        "rejected_files": quality.rejected_files(t.lab_files, t.structural_calls,
                                                 t.gene_measurements).where("kind = 'structural'"),
        "refreshed_registry": clinical.refresh_registry(t.sample_exports),
        "reconciled_registry": cohort.reconcile_registry(t.sample_exports, paired, contrasts),
        # One short row per RSEM file goes to every task, so the files' own rows are shuffled once only.
        "rsem_rows": t.transcript_quant.join(F.broadcast(contrast_of_file), "path").drop("path"),
    }
    return write_files(spark, new_work_dir(spark, "working_files"), study_id, tables)


def gene_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-rank test of survival with and without a mutation in each gene."""
    t = StudyTables(spark, tables_dir)
    merged = mutations.merge_mutations_checked(t.lab_files, t.maf_rows, status=None,
                                               columns=["hugo_symbol", "variant_classification"])
    return associations.gene_survival(merged, t.sample_exports, t.patient_exports)


def mutation_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which frequently mutated genes are mutated together or exclude each other."""
    t = StudyTables(spark, tables_dir)
    return associations.mutation_cooccurrence(mutations.merge_mutations_checked(
        t.lab_files, t.maf_rows, status=None, columns=["hugo_symbol", "variant_classification"]))


def copy_number_expression_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of each gene's expression with its copy number."""
    t = StudyTables(spark, tables_dir)
    return associations.rank_correlation(*(matrices.per_sample_cells(t.gene_measurements, t.lab_files, kind)
                                           for kind in ("copy_number", "expression")))


def similar_compendium_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten compendium samples whose expression is most similar to each lab tumor's."""
    t = StudyTables(spark, tables_dir)
    return similarity.similar_compendium_samples(
        *(matrices.matrix_cells(t.gene_measurements, t.lab_files, lab) for lab in ("VEGA", "COMPENDIUM")),
        t.compendium_samples)


def _germline_files(t: StudyTables) -> DataFrame:
    return germline.germline_files(manifests.paired_vcf_manifest(t.lab_files),
                                   manifests.contrast_manifest(t.patient_crosswalk, t.lab_files))


def germline_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Germline files whose variants contradict the normals that the manifests name."""
    t = StudyTables(spark, tables_dir)
    return germline.identity_conflicts(t.table("vcf_records"), _germline_files(t))


def germline_variant_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the cohort's normals carry each germline variant."""
    t = StudyTables(spark, tables_dir)
    return germline.variant_frequencies(t.table("vcf_records"), _germline_files(t))


def replace_resequenced_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged mutations with all rows of resequenced samples replaced by their delivery."""
    t = StudyTables(spark, tables_dir)
    delivered, _ = mutations.delivered_mutations(t.table("text_lines"))
    merged = mutations.merge_mutations_checked(t.lab_files, t.maf_rows, parts=mutations.SAMPLE_PARTS)
    return upsert(delivered, merged, "tumor_sample_barcode", parts=mutations.SAMPLE_PARTS)


def store_mutations(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Writes the merged mutations to ``folder``, the rows of each tumor sample in one folder."""
    from cohortkit.sinks.batches import replace_partitions
    rows = merge_mutations_checked(spark, tables_dir)
    replace_partitions(rows.withColumn("sample", F.col("tumor_sample_barcode")), folder, ["sample"])


def apply_deliveries(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Replaces the delivered samples in stored mutations; returns the invalid deliveries.

    Only the folders of delivered samples are written, so applying deliveries again changes
    nothing. A valid delivery has at least one row for each sample that it replaces.
    """
    from cohortkit.sinks.batches import replace_partitions
    delivered, invalid = mutations.delivered_mutations(StudyTables(spark, tables_dir).table("text_lines"))
    replace_partitions(delivered.withColumn("sample", F.col("tumor_sample_barcode")), folder, ["sample"])
    return invalid


def patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record per patient: survival, samples with genes and fusions, treatments."""
    from cohortkit.plans import summaries
    t = StudyTables(spark, tables_dir)
    merged = mutations.merge_mutations_checked(t.lab_files, t.maf_rows, status=None,
                                               columns=["hugo_symbol", "variant_classification"])
    return summaries.patient_records(
        t.patient_exports, t.sample_exports, t.timeline_events, associations.altered_genes(merged),
        fusions.fusion_profile(t.structural_calls, t.lab_files, t.gene_dictionary, t.sample_exports))


def write_patient_records(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Writes one JSON document per patient, a line each."""
    patient_records(spark, tables_dir).write.option("ignoreNullFields", "false").json(folder)
