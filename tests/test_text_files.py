"""Readers and checks of study folders, on lines made up for the test."""

from cohortkit.plans import cohort, mutations, text_files


def lines_of(spark, files):
    rows = [(path, n, line) for path, text in files.items() for n, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_clinical_and_timeline_values(spark):
    values = text_files.clinical_values(lines_of(spark, {
        "/studies/s/data_clinical_patient.txt": "#a\tb\n#a\tb\n#STRING\tNUMBER\n#1\t1\nPATIENT_ID\tAGE\n007\tNA\n8\n9\t1\tmore",
        "/studies/s/data_timeline_lab_test.txt": "a\tb\tc\td\te\tf\tg\n1\t2\t3\t4\t5\t6\t7\t8",
        "/studies/s/data_extra_header_timeline_lab_test.txt": "unit"}))
    found = {(r.path[11:28], r.line_no, r.position): (r.attribute, r.datatype, r.value) for r in values.collect()}
    assert len(found) == 14
    assert [found["data_clinical_pat", n, p] for n in (6, 7, 8) for p in (1, 2)] == [
        ("PATIENT_ID", "STRING", "007"), ("AGE", "NUMBER", None), ("PATIENT_ID", "STRING", "8"),
        ("AGE", "NUMBER", None), ("PATIENT_ID", "STRING", "9"), ("AGE", "NUMBER", "1")]
    assert found["data_timeline_lab", 2, 8] == ("UNIT", None, "8")
    table = text_files.as_table(values, "data_clinical_patient.txt", {"PATIENT_ID": "patient_id", "AGE": "age"})
    assert {tuple(r) for r in table.collect()} == {("007", None), ("8", None), ("9", "1")}


def test_mapping_values(spark):
    values = text_files.mapping_values(lines_of(spark, {
        "/inputs/d/cancer_type.csv": 'SUB,TYPE\n"a, ""b""",N/A\n,x',
        "/inputs/d/crosswalk.tsv": "1|N/A|u", "/inputs/d/crosswalk_names.txt": "one,text\ntwo",
        "/inputs/d/gene_snapshot.tsv": "s\ti\nNA\t"})).collect()
    assert sorted((r.path[10:], r.line_no, r.attribute, r.value) for r in values if r.value) == [
        ("cancer_type.csv", 2, "SUB", 'a, "b"'), ("cancer_type.csv", 2, "TYPE", "N/A"),
        ("cancer_type.csv", 3, "TYPE", "x"), ("crosswalk.tsv", 1, "one", "1"), ("gene_snapshot.tsv", 2, "s", "NA")]
    assert len(values) == 8


def test_folder_problems(spark):
    sample_head = "#\n#\n#\n#\nPATIENT_ID\tSAMPLE_ID\n"
    found = text_files.folder_problems(lines_of(spark, {
        "/studies/s/data_clinical_sample.txt": sample_head + "p\tA\np\tB\np\tB",
        "/studies/s/meta_x.txt": "genetic_alteration_type: MRNA_EXPRESSION\ndata_filename:  data_x.txt ",
        "/studies/s/data_x.txt": "Hugo_Symbol\tA\tC\ng\t1\t2", "/studies/s/meta_y.txt": "data_filename: gone.txt",
        "/studies/s/case_lists/cases_x.txt": "case_list_ids: A\tD\t"})).collect()
    assert {(r.check, r.file[11:], r.item) for r in found} == {
        ("repeated_sample", "data_clinical_sample.txt", "B"), ("unregistered_column", "data_x.txt", "C"),
        ("missing_file", "meta_y.txt", "gone.txt"), ("unknown_case", "case_lists/cases_x.txt", "D")}


def test_case_list_fields(spark):
    members = spark.createDataFrame([("cna", "B"), ("cna", "A"), ("sequenced", "A")], "list_kind string, sample_id string")
    merged = spark.createDataFrame([("N2",), ("N1",), (None,)], "matched_norm_sample_barcode string")
    found = {(r.file_name, r.field): r.value or r.ids for r in cohort.case_list_fields(members, merged).collect()}
    assert found == {
        ("cases_cna.txt", "stable_id"): "study_cna", ("cases_cna.txt", "case_list_category"): "all_cases_with_cna_data",
        ("cases_cna.txt", "case_list_ids"): ["A", "B"], ("cases_sequenced.txt", "stable_id"): "study_sequenced",
        ("cases_sequenced.txt", "case_list_ids"): ["A"], ("cases_sequenced.txt", "germline_case_list_ids"): ["N1", "N2"]}
    # The normals stay on the executors: no value of the plan is computed ahead of it.
    plan = cohort.case_list_fields(members, merged)._jdf.queryExecution().optimizedPlan().toString()
    assert "subquery" not in plan.lower()
    found = cohort.case_list_fields(members, merged.limit(0)).where("field = 'germline_case_list_ids'").collect()
    assert [r.ids for r in found] == [[]]


def test_loading_all_lines_twice_doubles_the_rows(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    twice = lines.unionAll(lines)
    for values in (text_files.clinical_values, text_files.mapping_values, mutations.rerun_rows):
        assert values(twice).count() == 2 * values(lines).count() > 0
    heads = lines.unionAll(lines.where("line_no <= 5 and path like '%data_clinical_sample.txt'"))
    assert text_files.folder_problems(heads).count() == text_files.folder_problems(lines).count()
