"""Column functions and clinical rules on small made-up rows, odd values included."""

import os

from pyspark.sql import functions as F

from cohortkit.functions import ids, text
from cohortkit.operators.rows import cast_columns
from cohortkit.plans import clinical
from cohortkit.sources import files


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case(spark):
    got = _one(spark, text.title_case, ["non-hodgkin lymphoma (nos)", "ABC1def", "", None, "o'neil x"])
    assert got == ["Non-Hodgkin Lymphoma (Nos)", "Abc1Def", "", None, "O'Neil X"]


def test_dose(spark):
    got = _one(spark, text.dose, ["5 mg, daily", "10 mg, twice daily, with food", "5 mg", "", None])
    assert got == ["5 mg", "10 mg", None, None, None]


def test_map_number(spark):
    got = _one(spark, lambda c: text.map_number(c, "LOG2FC"), [
        "{'LOG2FC': -1.5, 'CALL': 'seg'}", "{'LOG2FC': '0.25'}", '{"LOG2FC": 2}',
        "{'LOG2FC': None}", "{'CALL': 'seg'}", "None", "'1.5'", None])
    assert got == [-1.5, 0.25, 2.0, None, None, None, None, None]


def test_fusion_label_and_frame(spark):
    df = spark.createDataFrame([("GA", "GB", "yes"), ("GA", None, "no"), ("GA", "GA", None)],
                               "g1 string, g2 string, f string")
    got = [(r.a, r.b) for r in df.select(text.fusion_label("g1", "g2").alias("a"),
                                         text.fusion_frame("f").alias("b")).collect()]
    assert got == [("GA GB Fusion", "in-frame"), ("GA NA Fusion", ""), ("GA GA Fusion", None)]


def test_null_tokens(spark):
    got = _one(spark, text.null_if_token, ["N/A", "", "unavailable", "NA", "x", None])
    assert got == [None, None, None, "NA", "x", None]


def test_sample_and_rna_ids(spark):
    assert _one(spark, ids.sample_from_filename, ["S1.structural.csv", "noext", ".hidden"]) == \
        ["S1", "noext", ""]
    assert _one(spark, ids.rna_id_from_filename, ["a_b_c_d_e_RN01.rsem.txt", "a_b_c.rsem.txt"]) == \
        ["RN01", None]
    assert _one(spark, ids.strip_numeric_x, ["X126608b4", "Xavier", "X", "12ab"]) == \
        ["126608b4", "Xavier", "X", "12ab"]


def test_derive_patient_id(spark):
    df = spark.createDataFrame([
        ("DO 1/b", None, "S1"),
        (None, "TH06", "THR0000000_S02"),
        (None, "TH06", "NOUNDERSCORE"),
        (None, "Target", "TARGET-50-SJ0000003-01A-01R"),
        (None, "tcga", "TCGA-WB-0000005-01A-11R"),
        (None, "ICGC", "X1"),
        ("icgc__(A)_RNA_tumor_ICGC", "x", "S"),
    ], "donor string, site string, sample string")
    got = [r[0] for r in df.select(ids.derive_patient_id("donor", "site", "sample")).collect()]
    assert got == ["DO_1_b", "THR0000000", "", "TARGET-50-SJ0000", "TCGA-WB-0000", None, "A"]


def test_vcf_sample_file_id(spark):
    lines = ['##SAMPLE=<ID=TUMOR,File="T1.final.bam">',
             "##SAMPLE=<ID=TUMOR_RNA,File=\"['RN9.bam']\">",
             "##SAMPLE=<ID=NORMAL,Other=x>", None]
    assert _one(spark, ids.vcf_sample_file_id, lines[:1] + lines[2:]) == ["T1", None, None]
    assert _one(spark, lambda c: ids.vcf_sample_file_id(c, strip_list_chars=True), lines[1:2]) == ["RN9"]


def test_never_smoker_needs_every_answer_never(spark):
    # Made-up lab events: one never-only, one mixed, one with a null answer.
    events = spark.createDataFrame([
        ("P1", "L", "LAB_TEST", 1, None, "Tobacco: Smoking History", "Never Smoker"),
        ("P1", "L", "LAB_TEST", 2, None, "Tobacco: Smoking History", "Never Smoked"),
        ("P2", "L", "LAB_TEST", 1, None, "Tobacco: Smoking History", "Never Smoker"),
        ("P2", "L", "LAB_TEST", 2, None, "Tobacco: Smoking History", "Current Smoker"),
        ("P3", "L", "LAB_TEST", 1, None, "Tobacco: Smoking History", None),
    ], "patient_id string, lab string, event_type string, start_date int, stop_date int, "
       "test string, result string")
    never = [r.patient_id for r in clinical.never_smokers(clinical.lab_events(events)).collect()]
    assert never == ["P1"]


def test_one_conflicting_deceased_event_keeps_them_all(spark):
    exports = spark.createDataFrame([("P1", "L", "DECEASED"), ("P2", "L", "LIVING")],
                                    "patient_id string, lab string, os_status string")
    events = spark.createDataFrame([
        ("P1", "L", "LAB_TEST", 5, None, "Deceased", "yes"),
        ("P2", "L", "LAB_TEST", 6, None, "Deceased", "yes"),
        ("P2", "L", "LAB_TEST", 7, None, None, "x"),
    ], "patient_id string, lab string, event_type string, start_date int, stop_date int, "
       "test string, result string")
    kept = clinical.curate_lab_timeline(exports, events).collect()
    assert sorted((r.patient_id, r.test or "") for r in kept) == [("P1", "Deceased"), ("P2", ""),
                                                                  ("P2", "Deceased")]
    agreeing = exports.where("patient_id = 'P1'")
    kept = clinical.curate_lab_timeline(agreeing, events.where("patient_id = 'P1'")).collect()
    assert kept == []


def test_cast_columns_gives_null_for_bad_values(spark):
    df = spark.createDataFrame([("1", "2.5"), ("x", "NA")], "a string, b string")
    got = [tuple(r) for r in cast_columns(df, {"a": "bigint", "b": "double"}).collect()]
    assert got == [(1, 2.5), (None, None)]


def test_embedded_header(spark, scratch):
    # A made-up pipe-separated report whose header sits below some preamble lines.
    path = os.path.join(scratch, "report.txt")
    with open(path, "w") as fh:
        fh.write("Report v1\nGenerated by lab\n\nPatient|ContrastUUID|Tumor\nP1|c-1|T1\nP2|c-2|T2\n")
    rows = files.embedded_header_rows(files.read_lines(spark, path), "ContrastUUID")
    got = sorted((list(r.header), list(r.fields)) for r in rows.collect())
    assert got == [(["Patient", "ContrastUUID", "Tumor"], ["P1", "c-1", "T1"]),
                   (["Patient", "ContrastUUID", "Tumor"], ["P2", "c-2", "T2"])]


def test_contrast_manifest_from_a_report(spark, sf001, scratch):
    from cohortkit.plans import manifests
    crosswalk = spark.read.parquet(f"{sf001}/patient_crosswalk.parquet")
    ids = sorted(r.contrast_id for r in crosswalk.select("contrast_id").distinct().collect())
    # A made-up report: preamble lines, then a pipe header naming the contrast column.
    path = os.path.join(scratch, "report.txt")
    with open(path, "w") as fh:
        fh.write("Lab report\n\n")
        fh.write("Patient|ContrastUUID|Note\n")
        fh.write("".join(f"P{i}|{c}|x\n" for i, c in enumerate(ids)))
        fh.write("P9||empty\n")
    rows = files.embedded_header_rows(files.read_lines(spark, path), "ContrastUUID")
    lab = spark.read.parquet(f"{sf001}/lab_files.parquet")
    from_report = manifests.contrast_manifest(manifests.report_contrasts(rows), lab)
    from_crosswalk = manifests.contrast_manifest(crosswalk, lab)
    assert sorted(map(tuple, from_report.collect()), key=str) == \
        sorted(map(tuple, from_crosswalk.collect()), key=str)


def test_merge_fails_for_a_sample_in_both_matrices(spark):
    import pytest
    from cohortkit.plans import matrices
    schema = ("entrez_gene_id long, row_key struct<path:string,line_no:long>, "
              "sample_id string, value double")
    old = spark.createDataFrame([(1, ("p", 2), "S1", 1.0), (1, ("p", 3), "S1", 2.0)], schema)
    new = spark.createDataFrame([(1, ("g", None), "C1", 5.0), (2, ("h", None), "C1", 6.0)], schema)
    merged = matrices.merge_matrices(old, new, fail_on_shared=True)
    # ID 1 has two old rows and one new row: each old cell once, the new cell twice.
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, "C1", 5.0), (1, "C1", 5.0), (1, "S1", 1.0), (1, "S1", 2.0), (2, "C1", 6.0)]
    with pytest.raises(Exception):
        matrices.merge_matrices(old, old, fail_on_shared=True).collect()
