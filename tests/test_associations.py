"""Gene statistics and germline comparisons against definitions written out in SQL or by hand."""

import glob
import os
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.operators.rows import upsert
from cohortkit.plans import associations, germline, mutations, summaries
from support import assert_same_rows, bag

CASES = [(jobs.gene_survival, associations.GENE_SURVIVAL_SQL),
         (jobs.mutation_cooccurrence, associations.MUTATION_COOCCURRENCE_SQL),
         (jobs.germline_identity_conflicts, germline.GERMLINE_IDENTITY_CONFLICTS_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_equal_their_definitions(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_survival_by_hand(spark):
    # Patients made up for the test: deaths at 1, 2 (two at once) and 4; the last is alone at risk.
    times = {"a": (1.0, "DECEASED"), "b": (2.0, "DECEASED"), "c": (2.0, "DECEASED"), "d": (3.0, "LIVING"),
             "e": (4.0, "DECEASED")}
    exports = spark.createDataFrame([(p, *x) for p, x in times.items()], "patient_id string, os_months double, os_status string")
    samples = spark.createDataFrame([(f"{p}1", p) for p in times] + [("a2", "a")], "sample_id string, patient_id string")
    rows = [("G", "a1"), ("G", "a2"), ("G", "d1"), *(("ALL", f"{p}1") for p in times)]
    merged = spark.createDataFrame([(*r, "Missense_Mutation") for r in rows],
                                   "hugo_symbol string, tumor_sample_barcode string, variant_classification string")
    found = {r.hugo_symbol: r for r in associations.gene_survival(merged, samples, exports).collect()}
    # At risk 5, 4, 1 patients, of them altered in G 2, 1, 0.
    expected = 1 * 2 / 5 + 2 * 1 / 4
    variance = 1 * (2 / 5) * (3 / 5) * 4 / 4 + 2 * (1 / 4) * (3 / 4) * 2 / 3
    assert (found["G"].altered, found["G"].deaths) == (2, 1)
    assert found["G"].expected == pytest.approx(expected)
    assert found["G"].chi_square == pytest.approx((1 - expected) ** 2 / variance, abs=1e-6)
    assert (found["ALL"].deaths, found["ALL"].chi_square) == (4, None)


def test_pair_counts_add_up_over_many_blocks(spark):
    rows = spark.range(9000).select(F.explode(F.array(*[
        F.when(F.col("id") % k == 0, F.lit(f"G{k}")).otherwise("Unknown") for k in (2, 3, 5, 11)])).alias("hugo_symbol"),
        F.col("id").cast("string").alias("tumor_sample_barcode"), F.lit("Silent").alias("variant_classification"))
    merged = rows.withColumn("variant_classification", F.lit("Missense_Mutation"))
    found = {(r.gene_a, r.gene_b): (r.both, r.only_a, r.only_b, r.neither)
             for r in associations.mutation_cooccurrence(merged).collect()}
    assert found == {("G2", "G3"): (1500, 3000, 1500, 3000), ("G2", "G5"): (900, 3600, 900, 3600),
                     ("G3", "G5"): (600, 2400, 1200, 4800)}
    assert associations.mutation_cooccurrence(rows).count() == 0


def test_rank_correlation_ignores_scale_and_shares_tied_ranks(spark):
    values = {"G": [(1, 10), (2, 20), (2, 30), (4, 25)], "FLAT": [(1, 5), (2, 5)], "ONE": [(1, 1)],
              "GAP": [(1, 3), (None, 4), (float("nan"), 2), (3, 1)]}
    rows = [(gene, f"S{k}", None if x is None else float(x), float(y))
            for gene, pairs in values.items() for k, (x, y) in enumerate(pairs)]
    frame = spark.createDataFrame(rows, "gene_name string, sample_id string, x double, y double")
    left, right = (frame.select("gene_name", "sample_id", F.col(c).alias("value")) for c in "xy")
    found = {r.gene_name: (r.samples, r.spearman) for r in associations.rank_correlation(left, right).collect()}
    # Ranks of G: 1, 2.5, 2.5, 4 against 1, 2, 4, 3.
    assert found == {"G": (4, 0.632456), "FLAT": (2, None), "ONE": (1, None), "GAP": (2, -1.0)}
    logs = right.withColumn("value", F.log("value"))
    assert {r.gene_name: (r.samples, r.spearman) for r in associations.rank_correlation(left, logs).collect()} == found


def test_conflicts_of_normals_without_common_variants(spark):
    # Files made up for the test: b is a renamed copy of a, d claims to be c's normal.
    def lines(path, numbers):
        return [(path, "chr1" if path == "b" else "1", k, "A", "C") for k in numbers]

    records = spark.createDataFrame(
        [*lines("a", range(10)), *lines("b", range(9)), *lines("b", range(9)), *lines("c", range(50, 60)),
         *lines("d", range(70, 75)), *lines("x", range(10))], "path string, chrom string, pos long, ref string, alt string")
    files = spark.createDataFrame([("a", "N1"), ("b", "N2"), ("c", "N3"), ("d", "N3"), ("e", "N3")], "path string, normal string")
    assert sorted(tuple(r) for r in germline.identity_conflicts(records, files).collect()) == [
        ("a", "b", "N1", "N2", "same_person", 9, 0.9), ("c", "d", "N3", "N3", "different_person", 0, 0.0)]


def test_carriers_of_germline_variants(spark):
    rows = [("f", "chr1", 10, "ca", "c,CAT,<DEL>", "GT:DP", ["0/1:3", "2|0:4"]), ("f", "1", 9, "G", "T", "DP", ["7"]),
            ("g", "1", 10, "CA", "C", "DP:GT", ["3:1/1", "."]), ("h", "1", 30, "A", "G", "GT", ["./."])]
    records = spark.createDataFrame(
        rows, "path string, chrom string, pos long, ref string, alt string, format string, samples array<string>")
    files = spark.createDataFrame([("f", "N1"), ("g", "N2"), ("h", "N3"), ("none", "N4")], "path string, normal string")
    assert sorted(tuple(r) for r in germline.variant_frequencies(records, files).collect()) == [
        ("1", 11, "-", "T", 1, 1 / 3), ("1", 11, "A", "-", 2, 2 / 3)]


def maf_line(sample, start, depth="9"):
    """A line of a made-up delivery with the required columns and a depth."""
    return "\t".join(["TP53", "1", str(start), str(start), "A", "G", "Silent", "SNP", sample, depth])


def test_deliveries_replace_whole_samples(spark):
    head = "\t".join([*(c.upper() for c in mutations.REQUIRED_MAF_COLUMNS[:5]), "Tumor_Seq_Allele2",
                      *mutations.REQUIRED_MAF_COLUMNS[6:], "t_depth"])
    deliveries = {"/a.somatic.maf": [head, maf_line("S1", 1), maf_line("S2", 2)],
                  "/b.somatic.maf": [head, maf_line("S1", 5, "x"), maf_line("S1", 5, "8"), maf_line("S1", "?")],
                  "/c.somatic.maf": ["Hugo_Symbol", "TP53"], "/d.somatic.maf": [head], "/e.txt": ["x", "y"]}
    lines = spark.createDataFrame([(p, n, line) for p, own in deliveries.items() for n, line in enumerate(own, 1)],
                                  "path string, line_no long, line string")
    for loads in (lines, lines.unionAll(lines)):
        rows, invalid = mutations.delivered_mutations(loads)
        assert sorted(((r.tumor_sample_barcode, r.start_position, r.t_depth, r.center) for r in rows.collect()), key=str) == [
            ("S1", 5, None, None), ("S1", None, 9, None), ("S2", 2, 9, None)]
        assert sorted((r.path, len(r.missing), r.empty) for r in invalid.collect()) == [
            ("/c.somatic.maf", 8, False), ("/d.somatic.maf", 0, True)]


def test_stored_mutations_change_only_where_delivered(spark, sf001, scratch):
    out = os.path.join(scratch, "mutations")
    jobs.store_mutations(spark, sf001, out)
    before = set(glob.glob(os.path.join(out, "*", "part-*")))
    for _ in range(2):
        jobs.apply_deliveries(spark, sf001, out).collect()
        table = jobs.merge_mutations_checked(spark, sf001)
        stored = spark.read.schema(table.schema).parquet(out).select(table.columns)
        assert bag(stored.collect()) == bag(jobs.replace_resequenced_mutations(spark, sf001).collect())
    assert before & set(glob.glob(os.path.join(out, "*", "part-*")))


def test_merged_mutations_are_shuffled_once_to_replace_samples(spark):
    # Mutations made up for the test: one sample has most rows, some have no position or come twice.
    files = spark.createDataFrame([("/a.somatic.maf", "a.somatic.maf", "maf", mutations.REQUIRED_MAF_COLUMNS)],
                                  "path string, file_name string, kind string, header array<string>")
    rows = spark.range(400).selectExpr(
        "'/a.somatic.maf' AS path", "id AS line_no", "nullif(id % 150, 0) AS start_position", "'A' AS reference_allele",
        "CASE WHEN id < 300 THEN 'S1' WHEN id < 390 THEN 'S2' END AS tumor_sample_barcode",
        *[f"CAST(null AS {'bigint' if c in mutations.WHOLE_NUMBERS else 'string'}) AS {c}" for c in mutations.MAF_COLUMNS
          if c not in {"start_position", "reference_allele", "tumor_sample_barcode"}])
    merged = mutations.merge_mutations_checked(files, rows)
    dealt = mutations.merge_mutations_checked(files, rows, parts=8)
    assert bag(dealt.drop("part").collect()) == bag(merged.collect())
    assert dealt.where("tumor_sample_barcode = 'S1'").select("part").distinct().count() == 8

    new = merged.where("tumor_sample_barcode = 'S2' AND start_position = 5")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        replaced = upsert(new, dealt, "tumor_sample_barcode", parts=8)
        plan = replaced._jdf.queryExecution().executedPlan().toString()
        assert bag(replaced.collect()) == bag(upsert(new, merged, "tumor_sample_barcode").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    old_side = plan[plan.index("LeftAnti"):].split("hashpartitioning(tumor_sample_barcode")
    assert len(old_side) == 2 and "Exchange hashpartitioning" not in old_side[0]


def test_patient_records(spark):
    # Patients made up for the test.
    exports = spark.createDataFrame([("p", "LIVING", 3.0), ("p", "N/A", float("nan")), ("q", "", None), ("N/A", "LIVING", 1.0)],
                                    "patient_id string, os_status string, os_months double")
    samples = spark.createDataFrame([("p", "S2"), ("p", "S1"), ("p", "S1"), ("r", None)], "patient_id string, sample_id string")
    events = spark.createDataFrame([("p", "TREATMENT", 5, None, "b"), ("p", "TREATMENT", 5, None, "b"), ("p", "LAB_TEST", 1, 1, "x"),
                                    ("p", "TREATMENT", 2, 9, "unavailable")],
                                   "patient_id string, event_type string, start_date int, stop_date int, agent string")
    genes = spark.createDataFrame([("TP53", "S1"), ("ALK", "S1")], "hugo_symbol string, sample_id string")
    fusions = spark.createDataFrame([("S2", "A-B")], "tumor_sample_barcode string, fusion string")
    found = {r.patient_id: r for r in summaries.patient_records(exports, samples, events, genes, fusions).collect()}
    assert {k: (r.deceased, r.os_months) for k, r in found.items()} == {"p": (False, 3.0), "q": (None, None), "r": (None, None)}
    assert [tuple(s) for s in found["p"].samples] == [("S1", ["ALK", "TP53"], []), ("S2", [], ["A-B"])]
    assert [tuple(t) for t in found["p"].treatments] == [(2, 9, None), (5, None, "b")]
    assert found["q"].samples == found["r"].samples == found["r"].treatments == []


def test_conflicts_of_many_files_with_common_variants(spark):
    # Files made up for the test: strangers share common variants, and some files repeat another's with changes.
    random = Random(5)
    own = {f"f{n:03}": set(random.sample(range(600), random.randint(3, 150))) for n in range(150)}
    for n, name in enumerate(sorted(own)[:60]):
        kept = {v for v in own[name] if random.random() < 0.86}
        own[f"g{n:03}"] = kept | set(random.sample(range(600), len(own[name]) // 12)) or {1}
    own["h"] = own["f007"]
    normals = {name: f"N{n // 2}" for n, name in enumerate(sorted(own))}
    records = spark.createDataFrame([(p, "1", v, "A", "C") for p, held in own.items() for v in held],
                                    "path string, chrom string, pos long, ref string, alt string")
    files = spark.createDataFrame(list(normals.items()), "path string, normal string")
    for percent in (60, 80, 100):
        expected = {(a, b) for a, b in combinations(sorted(own), 2)
                    if (normals[a] == normals[b]) != (100 * len(own[a] & own[b]) >= percent * len(own[a] | own[b]))}
        found = [(r.path_a, r.path_b) for r in germline.identity_conflicts(records, files, percent).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_strangers_with_common_variants_are_seldom_compared(spark):
    random = Random(6)
    sets = spark.createDataFrame([(n, random.sample(range(3000), 270)) for n in range(300)], "set long, numbers array<long>")
    sets = sets.select("set", F.transform("numbers", lambda n: F.xxhash64(n)).alias("variants"))
    keys = germline.likeness_keys(sets, 80).checkpoint()
    met = keys.alias("a").join(keys.alias("b"), "key").where("a.set < b.set").select("a.set", "b.set").distinct()
    assert met.count() < 300 * 299 / 2 / 50
