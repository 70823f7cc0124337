"""Written study files read back: headers, null tokens, ordering and wide matrices."""

import glob
import os

import pytest

from cohortkit import jobs
from cohortkit.sinks import study
from cohortkit.sinks.text import write_delimited


def _read_parts(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part) as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_clinical_file_has_five_header_rows(spark, scratch):
    df = spark.createDataFrame([("P1", 3.5, None), ("P0", None, "x")], "patient_id string, age double, note string")
    out = os.path.join(scratch, "data_clinical_patient.txt")
    study.write_clinical(df, out, order=["patient_id"])
    lines = _read_parts(out)
    assert lines[0] == "#Patient Id\tAge\tNote"
    assert lines[2] == "#STRING\tNUMBER\tSTRING"
    assert lines[4] == "PATIENT_ID\tAGE\tNOTE"
    assert lines[5:] == ["P0\tNA\tx", "P1\t3.5\tNA"]


def test_field_with_separator_fails_the_write(spark, scratch):
    df = spark.createDataFrame([("a\tb",)], "x string")
    with pytest.raises(Exception):
        write_delimited(df, os.path.join(scratch, "bad.txt"))


def test_wide_matrix_round_trip(spark, scratch):
    cells = spark.createDataFrame(
        [("G1", 1, "S2", 2.0), ("G1", 1, "S1", None), ("G2", None, "S1", 0.25), ("G3", 1, "S2", 7.0)],
        "hugo_symbol string, entrez_gene_id long, sample_id string, value double")
    out = os.path.join(scratch, "data_cna.txt")
    study.write_matrix(cells, out, ["entrez_gene_id"], ["Entrez_Gene_Id"],
                       row_key=["hugo_symbol", "entrez_gene_id"])
    lines = _read_parts(out)
    assert lines[0] == "Entrez_Gene_Id\tS1\tS2"
    assert sorted(lines[1:]) == sorted(["1\tNA\t2", "NA\t0.25\tNA", "1\tNA\t7"])


def test_case_lists(spark, scratch):
    members = spark.createDataFrame([("cna", "S2", 1), ("cna", "S1", 2), ("sv", "S9", 1)],
                                    "list_kind string, sample_id string, position int")
    study.write_case_lists(members, "st", scratch)
    lines = _read_parts(os.path.join(scratch, "case_lists", "cases_cna.txt"))
    assert lines == ["cancer_study_identifier: st", "stable_id: st_cna",
                     "case_list_name: Samples with copy-number data",
                     "case_list_description: Samples with copy-number data.",
                     "case_list_category: all_cases_with_cna_data", "case_list_ids: S2\tS1"]


def test_sequenced_case_list_has_a_second_line_with_the_normals(spark, scratch):
    members = spark.createDataFrame([("sequenced", "S2", 1), ("sequenced", "S1", 2)],
                                    "list_kind string, sample_id string, position int")
    normals = spark.createDataFrame([("N2",), ("N1",), (None,), ("N2",)], "sample_id string")
    assert study.write_case_lists(members, "st", scratch, normals) == {"case_lists/cases_sequenced.txt": 6}
    lines = _read_parts(os.path.join(scratch, "case_lists", "cases_sequenced.txt"))
    assert lines[4:] == ["case_list_ids: S2\tS1", "germline_case_list_ids: N1\tN2"]


def test_repeated_matrix_columns_keep_all_values(spark, scratch):
    cells = spark.createDataFrame(
        [("G1", "S2", 2.0), ("G1", "S2", 1.0), ("G1", "S4", 5.0), ("G2", "S2", 7.0), ("G2", "S1", None),
         ("G3", "S3", 0.5), ("G3", None, 9.0)], "gene string, sample_id string, value double")
    assert study.write_matrix(cells, os.path.join(scratch, "wide.txt"), ["gene"], ["Gene"]) == 4
    assert _read_parts(os.path.join(scratch, "wide.txt")) == [
        "Gene\tS1\tS2\tS2\tS3\tS4", "G1\tNA\t1\t2\tNA\t5", "G2\tNA\t7\tNA\tNA\tNA", "G3\tNA\tNA\tNA\t0.5\tNA"]


def test_export_study_writes_every_profile(spark, sf001):
    files = {r.file: r.rows for r in jobs.export_study(spark, sf001).collect()}
    for name in ("meta_study.txt", "data_clinical_patient.txt", "meta_clinical_patient.txt",
                 "data_mutations.txt", "meta_mutations.txt", "data_fusions.txt", "data_cna.txt",
                 "data_expression.txt", "case_lists/cases_sequenced.txt", "case_lists/cases_sv.txt"):
        assert name in files, (name, sorted(files))
    mutations = jobs.merge_mutations_checked(spark, sf001).count()
    assert files["data_mutations.txt"] == mutations + 1


def test_compendium_and_crosswalk_exports(spark, sf001):
    comp = {r.file: r.rows for r in jobs.export_compendium_study(spark, sf001).collect()}
    samples = jobs.annotated_expression_matrix(spark, sf001).select("sample_id").distinct().count()
    for name in ("data_clinical_patient.txt", "data_clinical_sample.txt", "data_expression.txt",
                 "meta_expression.txt", "case_lists/cases_rna_seq_mrna.txt"):
        assert name in comp, name
    assert comp["data_clinical_patient.txt"] == 5 + jobs.compendium_patients(spark, sf001).count()
    assert samples > 0
    cross = {r.file: r.rows for r in jobs.export_crosswalk_study(spark, sf001).collect()}
    assert cross["data_clinical_sample.txt"] == 5 + jobs.crosswalk_samples(spark, sf001).count()
    assert "case_lists/cases_rna_seq_mrna.txt" in cross


def test_merged_clinical_export(spark, sf001):
    files = {r.file: r.rows for r in jobs.export_merged_clinical(spark, sf001).collect()}
    kinds = [r.event_type for r in spark.read.parquet(f"{sf001}/timeline_events.parquet")
             .select("event_type").distinct().collect()]
    for kind in kinds:
        assert f"data_timeline_{kind.lower()}.txt" in files
        assert f"meta_timeline_{kind.lower()}.txt" in files
    assert files["data_clinical_patient.txt"] == 5 + jobs.merge_clinical_patients(spark, sf001).count()


def test_working_files_export(spark, sf001):
    files = {r.file: r.rows for r in jobs.export_working_files(spark, sf001).collect()}
    assert files["manifests/paired_manifest.csv"] == 1 + jobs.vcf_paired_manifest(spark, sf001).count()
    assert files["manifests/contrast_manifest.csv"] == 1 + jobs.contrast_manifest(spark, sf001).count()
    assert files["data_mutations_all_somatic.txt"] == 1 + jobs.merge_somatic_mutations(spark, sf001).count()
    assert files["data_mutations_nonsynonymous.txt"] == \
        1 + jobs.merge_nonsynonymous_mutations(spark, sf001).count()
    assert "case_lists/cases_nonsynonymous_tumor.txt" in files
    assert "case_lists/cases_germline.txt" in files
    assert files["registry/data_clinical_sample_refreshed.txt"] == \
        5 + jobs.refresh_sample_registry(spark, sf001).count()
    per_sample = [f for f in files if f.startswith("rsem_per_sample/")]
    assert per_sample


def test_large_table_keeps_header_first_and_rows_in_order(spark, scratch):
    from pyspark.sql import functions as F
    df = spark.range(20000).select(F.col("id").alias("n"), (F.col("id") % 7).cast("string").alias("k"))
    out = os.path.join(scratch, "big.txt")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        study.write_table(df.repartition(9), out, order=["n"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    lines = _read_parts(out)
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    assert lines[0] == "n\tk"
    assert [int(line.split("\t")[0]) for line in lines[1:]] == list(range(20000))


def test_rows_without_an_order_are_written_as_they_come(spark, tmp_path):
    from cohortkit.sinks.text import write_delimited
    rows = spark.createDataFrame([("b", 10, 1.5), ("a", 9, None), ("c", 11, 2.0)], "name string, n long, x double").coalesce(1)
    expected = {"all": (None, ["a\t9\tNA", "b\t10\t1.5", "c\t11\t2"]), "n": (["n"], ["a\t9\tNA", "b\t10\t1.5", "c\t11\t2"]),
                "none": ([], ["b\t10\t1.5", "a\t9\tNA", "c\t11\t2"])}
    for name, (order, lines) in expected.items():
        folder = tmp_path / name
        assert write_delimited(rows, str(folder), header=["name\tn\tx"], null="NA", order=order) == 4
        written = [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]
        assert written == ["name\tn\tx", *lines]
