"""Clinical file scan, sidecar names, strict unions, restartable appends, per-sample output."""

import glob
import os

from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.functions.ids import base_name, parent_folder, without_gz
from cohortkit.operators.rows import slice_rows, union_positional, union_strict
from cohortkit.sinks import batches, study
from cohortkit.sources import files


def test_clinical_file_round_trip(spark, scratch):
    df = spark.createDataFrame([("P1", 12.5, "LIVING"), ("P2", None, "DECEASED")],
                               "patient_id string, os_months double, os_status string")
    out = os.path.join(scratch, "data_clinical_patient.txt")
    study.write_clinical(df, out, order=["patient_id"])
    rows, attributes = files.scan_clinical(spark, out, {"OS_MONTHS": "double"})
    got = sorted((r.patient_id, r.os_months, r.os_status) for r in rows.collect())
    assert got == [("P1", 12.5, "LIVING"), ("P2", None, "DECEASED")]
    spec = {r.column: (r.display_name, r.datatype) for r in attributes.collect()}
    assert spec["OS_MONTHS"] == ("Os Months", "NUMBER")
    assert spec["PATIENT_ID"] == ("Patient Id", "STRING")


def test_sidecar_names_pad_short_rows(spark, scratch):
    with open(os.path.join(scratch, "names.txt"), "w") as fh:
        fh.write("id\nsite\nage\n")
    with open(os.path.join(scratch, "data.tsv"), "w") as fh:
        fh.write("P1\tbrain\t4\nP2\tlung\n")
    names = files.names_from_file(spark, os.path.join(scratch, "names.txt"))
    rows = files.rows_with_names(files.read_lines(spark, os.path.join(scratch, "data.tsv")), names)
    assert sorted(tuple(r)[2:] for r in rows.collect()) == [("P1", "brain", "4"), ("P2", "lung", None)]


def test_union_strict_skips_other_headers(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y")], "k int, v string")
    c = spark.createDataFrame([("z", 3)], "v string, k int")
    rows, rejected = union_strict([a, b, c])
    assert rejected == [2]
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "x"), (2, "y")]
    assert sorted(tuple(r) for r in union_positional(a, c.select("k", "v")).collect()) == [(1, "x"), (3, "z")]


def test_slice_rows(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    assert [r.n for r in slice_rows(df, ["n"], offset=2, limit=3).collect()] == [2, 3, 4]


def test_path_parts(spark):
    df = spark.createDataFrame([("/a/normalized/x.vcf.gz",), ("y.txt",)], "p string")
    got = [(r.b, r.f, r.g) for r in df.select(base_name("p").alias("b"), parent_folder("p").alias("f"),
                                               without_gz(base_name("p")).alias("g")).collect()]
    assert got == [("x.vcf.gz", "normalized", "x.vcf"), ("y.txt", None, "y.txt")]


def test_append_is_exactly_once_across_restarts(spark, scratch):
    rows = spark.createDataFrame(
        [("f1", 2, "A"), ("f1", 3, "B"), ("f2", 2, "C"), ("f3", 2, "D")],
        "path string, line_no long, hugo_symbol string")
    files_df = spark.createDataFrame([("f1",), ("f2",), ("f3",), ("f4",)], "path string")
    target = os.path.join(scratch, "appended")
    assert batches.append_new_files(rows.where("path = 'f1'"), target,
                                    files_df.where("path = 'f1'")) == 1
    # A stopped run: data written, ledger entry missing. Its rows must not count.
    rows.where("path = 'f2'").write.parquet(os.path.join(target, "data", "batch=stopped"))
    assert batches.append_new_files(rows, target, files_df) == 3
    assert batches.append_new_files(rows, target, files_df) == 0
    got = sorted(tuple(r) for r in batches.appended_rows(spark, target).select(
        "path", "line_no", "hugo_symbol").collect())
    assert got == sorted(tuple(r) for r in rows.collect())


def test_write_per_sample(spark, scratch):
    df = spark.createDataFrame([("S1", "T1", 1.0), ("S2", "T2", 2.0), ("S1", "T3", 3.0)],
                               "sample_id string, transcript string, tpm double")
    batches.write_per_sample(df, os.path.join(scratch, "per_sample"))
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch, "per_sample", "sample_id=*"))) \
        == ["sample_id=S1", "sample_id=S2"]


def test_known_gene_append_job(spark, sf001, scratch):
    from cohortkit import jobs
    target = os.path.join(scratch, "known")
    n_files = spark.read.parquet(f"{sf001}/lab_files.parquet").where("kind = 'maf'").count()
    assert jobs.append_known_gene_mutations(spark, sf001, target) == n_files
    assert jobs.append_known_gene_mutations(spark, sf001, target) == 0
    got = batches.appended_rows(spark, target).drop("path", "line_no")
    expected = jobs.merge_mutations_known_genes(spark, sf001)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_union_fill_by_name(spark):
    from cohortkit.operators.rows import union_fill
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2, 5.0)], "v string, k int, extra double")
    got = sorted(tuple(r) for r in union_fill([a, b]).select("k", "v", "extra").collect())
    assert got == [(1, "x", None), (2, "y", 5.0)]


def test_command_line_runner(spark, sf001, scratch):
    from cohortkit import jobs
    from cohortkit.__main__ import job_names, main
    assert "fusion_profile" in job_names() and "append_known_gene_mutations" not in job_names()
    out = os.path.join(scratch, "fusions")
    assert main(["fusion_profile", sf001, out]) == 0
    assert spark.read.parquet(out).count() == jobs.fusion_profile(spark, sf001).count()


def test_appended_batches_become_one_text_table(spark, scratch):
    target, schema = os.path.join(scratch, "appended"), "path string, line_no long, hugo_symbol string, t_depth long"
    assert batches.appended_rows(spark, target, schema).columns == ["path", "line_no", "hugo_symbol", "t_depth"]
    assert batches.write_appended(spark, target, os.path.join(scratch, "none.maf"), schema) == 1
    rows = spark.createDataFrame([("f2", 2, "C", 5), ("f1", 3, "B", None), ("f1", 2, "A", 7)], schema)
    batches.append_new_files(rows.where("path = 'f1'"), target)
    rows.write.parquet(os.path.join(target, "data", "batch=stopped"))
    batches.append_new_files(rows, target)
    assert batches.write_appended(spark, target, os.path.join(scratch, "all.maf")) == 4
    lines = [line for part in sorted(glob.glob(os.path.join(scratch, "all.maf", "part-*")))
             for line in open(part).read().splitlines()]
    assert lines == ["hugo_symbol\tt_depth", "A\t7", "B\t", "C\t5"]


def test_one_sample_is_replaced_and_the_others_stay(spark, scratch):
    out = os.path.join(scratch, "converted")
    assert batches.written_partitions(spark, out, ["sample"]).count() == 0
    batches.replace_partitions(spark.createDataFrame([("007", 1), ("007", 2), ("B", 3)], "sample string, n int"), out, ["sample"])
    before = glob.glob(os.path.join(out, "sample=B", "*"))
    batches.replace_partitions(spark.createDataFrame([("007", 9)], "sample string, n int"), out, ["sample"])
    assert glob.glob(os.path.join(out, "sample=B", "*")) == before
    found = spark.read.schema("sample string, n int").parquet(out).collect()
    assert sorted((r["sample"], r.n) for r in found) == [("007", 9), ("B", 3)]
    assert {r["sample"] for r in batches.written_partitions(spark, out, ["sample"]).collect()} == {"007", "B"}


def test_conversion_skips_finished_samples_and_replaces_named_ones(spark, sf001, scratch):
    out = os.path.join(scratch, "converted")
    jobs.write_converted_variants(spark, sf001, out)
    files = set(glob.glob(os.path.join(out, "*", "*", "part-*")))
    sample = sorted(files)[0].split("/tumor=")[1].split("/")[0]
    jobs.write_converted_variants(spark, sf001, out, [sample])
    changed = files ^ set(glob.glob(os.path.join(out, "*", "*", "part-*")))
    assert changed and all(f"/tumor={sample}/" in file for file in changed)
    assert spark.read.parquet(out).count() == jobs.convert_variants(spark, sf001).count()


def test_files_with_odd_names_and_written_nulls(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    for name in ("S 2.somatic.maf", "a+b%20c.maf"):
        with open(os.path.join(scratch, "in", name), "w") as file:
            file.write("Hugo_Symbol\nTP53\n")
    found = files.inventory(spark, os.path.join(scratch, "in")).collect()
    assert {(r.file_name, tuple(r.header)) for r in found} == {
        ("S 2.somatic.maf", ("Hugo_Symbol",)), ("a+b%20c.maf", ("Hugo_Symbol",))}
    out = os.path.join(scratch, "data_clinical_patient.txt")
    study.write_clinical(spark.createDataFrame([("P1", None)], "patient_id string, note string"), out)
    assert [r.note for r in files.scan_clinical(spark, out)[0].collect()] == [None]
