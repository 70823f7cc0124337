"""VCF record conversion on records made up for the test."""

from cohortkit.plans import variants

RECORDS = "path string, line_no long, chrom string, pos long, ref string, alt string, format string, samples array<string>"
EFFECTS = ("chromosome string, start_position long, reference_allele string, alternate_allele string, "
           "transcript string, hugo_symbol string, variant_class string, severity int, canonical boolean")


def converted(spark, cases, effects=(), **options):
    records = spark.createDataFrame(
        [("f", k, "chr1", 100, ref, alt, "GT:AD", ["0/0:9,0", f"{gt}:6,4,2"])
         for k, (ref, alt, gt) in enumerate(cases)], RECORDS)
    manifest = spark.createDataFrame([("f", "T1", "N1", "somatic")],
                                     "path string, tumor string, normal string, vcftype string")
    return variants.convert(records.union(records.limit(1)), manifest,
                            spark.createDataFrame(list(effects), EFFECTS), **options)


def test_alleles_lose_shared_bases(spark):
    cases = {("A", "g", "0/1"): [(100, 100, "A", "G", "SNP", None)],
             ("AC", "GC", "0/1"): [(100, 100, "A", "G", "SNP", None)],
             ("AC", "TG", "./."): [(100, 101, "AC", "TG", "DNP", None)],
             ("GTT", "G", "0|1"): [(101, 102, "TT", "-", "DEL", None)],
             ("CTT", "CTTT", "1/1"): [(102, 103, "-", "T", "INS", None)],
             ("GT", "AA,GAA", "1/2"): [(100, 101, "GT", "AA", "DNP", None), (101, 101, "T", "AA", "INS", None)],
             ("A", "C,G", "0/2"): [(100, 100, "A", "C", None, "not called"), (100, 100, "A", "G", "SNP", None)]}
    cases |= {("A", odd, "0/1"): [(100, 100, "A", odd, None, "no sequence")] for odd in (".", "*", "<DEL>")}
    rows = converted(spark, cases).collect()
    found = {k: sorted(((r.start_position, r.end_position, r.reference_allele, r.tumor_seq_allele2,
                         r.variant_type, r.problem) for r in rows if r.line_no == k), key=str)
             for k in range(len(cases))}
    assert found == {k: sorted(rows, key=str) for k, rows in enumerate(cases.values())}
    assert {(r.t_depth, r.t_alt_count) for r in rows} == {(12, 4), (12, 2)}


def test_best_effect_and_finished_files(spark):
    effects = [("1", 100, "A", "G", "X2", "G2", "Silent", 0, False), ("1", 100, "A", "G", "X1", "G1", "Intron", 3, True),
               ("1", 100, "A", "T", "X9", "G9", "Intron", 2, False), ("1", 100, "A", "T", "X8", "G8", "Splice_Site", 1, False)]
    cases = [("A", "G,T", "1/2"), ("A", "C", "0/1")]

    def genes(**options):
        return {r.tumor_seq_allele2: r.hugo_symbol for r in converted(spark, cases, effects, **options).collect()}

    assert genes() == {"G": "G1", "T": "G8", "C": None}
    assert genes(preferred=["X2", "X9"]) == {"G": "G2", "T": "G9", "C": None}
    done = spark.createDataFrame([("T1.somatic.maf",)], "file_name string")
    assert genes(done_files=done) == {}
