"""Merged study folders, lift round trips and similar samples, on rows made up for the test."""

import math

import numpy as np
from pyspark.sql import functions as F

from cohortkit.operators.ranges import round_trip_errors
from cohortkit.plans import similarity, studies
from cohortkit.sinks.study import export_merged_studies

CLINICAL_HEAD = "#\n#\n#\n#\n"


def lines_of(spark, files):
    rows = [(path, n, line) for path, text in files.items() for n, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def two_studies(spark):
    return lines_of(spark, {
        "/studies/a/data_clinical_patient.txt": CLINICAL_HEAD + "PATIENT_ID\tAGE\tSEX\nP1\t40\tF\nP2\tNA\tM\n\t9\tM",
        "/studies/b/data_clinical_patient.txt": CLINICAL_HEAD + "AGE\tPATIENT_ID\n41\tP1\nNA\tP1\nunavailable\tP2",
        "/studies/a/data_expression.txt": "Hugo_Symbol\tEntrez_Gene_Id\tS1\tS2\nG\t7\t1.5\t",
        "/studies/b/data_expression.txt": "Entrez_Gene_Id\tS1\n7\t1.5\n8\t2",
        "/studies/a/data_timeline_lab_test.txt": "PATIENT_ID\tSTART_DATE\nP1\t3",
        "/studies/b/data_timeline_lab_test.txt": "PATIENT_ID\tSTART_DATE\tTEST\nP1\t4\tx",
        "/studies/a/case_lists/cases_expression.txt": "stable_id: a\ncase_list_ids:  S2\tS1",
        "/studies/b/case_lists/cases_expression.txt": "stable_id: b\ncase_list_ids: S1\tS3"})


def test_merged_values(spark):
    lines = two_studies(spark)
    for given in (lines, lines.unionAll(lines)):
        found = {tuple(r)[:3]: tuple(r)[3:] for r in studies.merged_values(given).collect()}
        assert found == {
            ("patient", "P1", "AGE"): ("41", 2, 2), ("patient", "P1", "SEX"): ("F", 1, 1),
            ("patient", "P2", "AGE"): (None, 0, 2), ("patient", "P2", "SEX"): ("M", 1, 1),
            ("expression", "7", "S1"): ("1.5", 1, 2), ("expression", "7", "S2"): (None, 0, 1),
            ("expression", "8", "S1"): ("2", 1, 1)}


def test_merged_study_is_written(spark, tmp_path):
    lines = two_studies(spark)
    written = export_merged_studies(spark, str(tmp_path / "study"), "m", studies.merged_values(lines),
                                    studies.timeline_tables(lines), studies.united_case_lists(lines))

    def text(name):
        rows = spark.read.text(f"{tmp_path}/study/{name}").select("value", F.input_file_name().alias("part")).collect()
        return [r.value for r in sorted(rows, key=lambda r: r.part)]

    assert text("data_clinical_patient.txt")[4] == "PATIENT_ID\tAGE\tSEX"
    assert sorted(text("data_clinical_patient.txt")[5:]) == ["P1\t41\tF", "P2\tNA\tM"]
    assert text("data_expression.txt")[0] == "Entrez_Gene_Id\tS1\tS2"
    assert sorted(text("data_expression.txt")[1:]) == ["7\t1.5\tNA", "8\t2\tNA"]
    assert sorted(text("data_timeline_lab_test.txt")) == ["P1\t3\tNA", "P1\t4\tx", "PATIENT_ID\tSTART_DATE\tTEST"]
    assert text("case_lists/cases_expression.txt")[-1] == "case_list_ids: S1\tS2\tS3"
    assert text("study_conflicts.txt")[1:] == ["patient\tP1\tAGE\t41\t2\t2"]
    assert "genetic_alteration_type: MRNA_EXPRESSION" in text("meta_expression.txt")
    assert {r.file: r.rows for r in written.collect()}["data_clinical_patient.txt"] == 7


def test_round_trip_finds_blocks_that_disagree(spark):
    blocks = spark.createDataFrame(
        [("1", 100, 200, "1", 1000, "+"),
         ("1", 300, 350, "1", 1050, "-"),  # its targets lie within those of the first block
         ("2", 0, 50, "2", 0, "-")],
        "chromosome string, block_start long, block_end long, target_chromosome string, target_start long, strand string")
    positions = spark.createDataFrame(
        [("1", 100), ("1", 150), ("1", 349), ("1", 200), ("2", 7), ("2", 7), (None, 7), ("1", None)],
        "chromosome string, position long")
    for bin_size in (10, 1_000_000):
        assert sorted(map(tuple, round_trip_errors(positions, blocks.union(blocks), bin_size).collect())) == [
            ("1", 150, 100, "1", 1050, "1", 300, 349), ("1", 349, 300, "1", 1050, "1", 100, 150)]


def _rank_correlation(a, b):
    """Plain rank correlation of two dicts over their common keys."""
    keys = sorted(a.keys() & b.keys())

    def ranks(values):
        return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]

    x, y = ranks([a[k] for k in keys]), ranks([b[k] for k in keys])
    mean = (len(keys) + 1) / 2
    spread = math.sqrt(sum((v - mean) ** 2 for v in x) * sum((v - mean) ** 2 for v in y))
    return round(sum((v - mean) * (w - mean) for v, w in zip(x, y)) / spread, 6) if len(keys) >= 5 and spread else None


def test_most_similar_equals_brute_force(spark):
    random = np.random.default_rng(3)
    samples = {f"{side}{n}": {f"g{g}": float(random.integers(0, 6)) for g in range(12) if random.random() < 0.7}
               for side in "qc" for n in range(9)}
    samples["c9"] = {f"g{g}": 1.0 for g in range(12)}  # nothing varies
    samples["c10"] = samples["c1"]  # a tie

    def vectors(side):
        rows = [(name, g, v) for name, own in samples.items() if name[0] == side for g, v in own.items()]
        rows += [(f"{side}0", None, 1.0), (None, "g1", 1.0), (f"{side}0", "g50", float("nan"))]
        return similarity.expression_vectors(spark.createDataFrame(
            rows, "sample_column string, gene_name string, value double"))

    expected = set()
    for q in (name for name in samples if name[0] == "q"):
        near = [(-r, c) for c in samples if c[0] == "c" and (r := _rank_correlation(samples[q], samples[c])) is not None]
        expected |= {(q, k, c, -r) for k, (r, c) in enumerate(sorted(near)[:3], 1)}
    for block_samples in (2, 64):
        found = similarity.most_similar(vectors("q"), vectors("c"), 3, 5, block_samples)
        assert set(map(tuple, found.collect())) == expected


def test_levels_are_places_among_the_values_of_a_sample(spark):
    inf = float("inf")
    values = {"a": [2.5], "b": [-0.0], "c": [0.0], "d": [1.0, 4.0], "e": [inf, -inf], "f": [inf], "g": [None, float("nan")]}
    rows = [(sample, gene, v if v is None else v * scale)
            for sample, scale in (("X1", 1.0), ("s", 2.0)) for gene, own in values.items() for v in own]
    frame = spark.createDataFrame(rows, "sample_column string, gene_name string, value double")
    found = similarity.expression_vectors(frame)
    assert dict(found.dtypes)["levels"] == "array<int>"
    # The mean of e is no number; b and c are equal, and so are a and d.
    names = {r.h: r.g for r in frame.select(F.xxhash64("gene_name").alias("h"), F.col("gene_name").alias("g")).collect()}
    places = {"a": 2, "b": 1, "c": 1, "d": 2, "e": None, "f": 3}
    assert {r.sample_id: {names[h]: k for h, k in zip(r.genes, r.levels)} for r in found.collect()} == {"1": places, "s": places}


def test_a_gene_without_a_mean_is_not_compared(spark):
    inf = float("inf")
    rows = [(side, f"g{g}", float(v)) for side, own in (("q", range(6)), ("c", [0, 1, 2, 3, 5, 4])) for g, v in enumerate(own)]
    rows += [("q", "odd", inf), ("q", "odd", -inf), ("c", "odd", 9.0)]
    vectors = similarity.expression_vectors(
        spark.createDataFrame(rows, "sample_column string, gene_name string, value double"))
    sides = [vectors.where(F.col("sample_id") == side) for side in "qc"]
    assert [tuple(r) for r in similarity.most_similar(*sides, least_genes=6).collect()] == [("q", 1, "c", 0.942857)]
    assert similarity.most_similar(*sides, least_genes=7).count() == 0


def test_samples_with_the_same_genes_are_ranked_once(monkeypatch):
    calls, ranks = [], similarity.centred_ranks
    monkeypatch.setattr(similarity, "centred_ranks", lambda *given: calls.append(1) or ranks(*given))
    random = np.random.default_rng(4)
    some, others = random.integers(0, 9, (20, 60)).astype(float), random.integers(0, 9, (30, 60)).astype(float)
    found = similarity.rank_similarities(some, others, 50)
    assert len(calls) == 20 + 30
    one, other = ({g: v for g, v in enumerate(side[7])} for side in (some, others))
    assert round(found[7, 7], 6) == _rank_correlation(one, other)
