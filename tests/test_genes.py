"""Gene dictionary operators on a made-up dictionary with its odd cases."""

from cohortkit.operators.genes import attach_entrez, gene_pairs, resolve_aliases, sorted_gene_map


def _dictionary(spark):
    # Made-up dictionary: GA has two IDs, GB a null ID, GC shares GA's first ID,
    # alias AMB names two symbols, alias GC names a symbol that also exists.
    return spark.createDataFrame([
        ("GA", 1, None), ("GA", 2, "AMB"), ("GA", 2, "AMB"), ("GB", None, "AMB"),
        ("GC", 1, None), ("GD", 4, "GC"),
    ], "hgnc_symbol string, entrezgene_id long, external_synonym string")


def test_sorted_gene_map_keeps_every_pair(spark):
    got = [tuple(r) for r in sorted_gene_map(_dictionary(spark)).collect()]
    assert sorted(got, key=lambda r: r[2]) == [
        ("GA", 1, 1), ("GA", 2, 2), ("GB", None, 3), ("GC", 1, 4), ("GD", 4, 5)]


def test_attach_entrez_fans_out_and_keeps_or_drops_unmapped(spark):
    cells = spark.createDataFrame([("GA", "S1"), ("GB", "S1"), ("LOC9", "S1")],
                                  "hugo_symbol string, sample_id string")
    pairs = gene_pairs(_dictionary(spark))
    kept = sorted((r.hugo_symbol, r.entrez_gene_id or 0) for r in attach_entrez(cells, pairs).collect())
    assert kept == [("GA", 1), ("GA", 2), ("GB", 0), ("LOC9", 0)]
    dropped = sorted((r.hugo_symbol, r.entrez_gene_id)
                     for r in attach_entrez(cells, pairs, keep_unmapped=False).collect())
    assert dropped == [("GA", 1), ("GA", 2)]


def test_resolve_aliases(spark):
    names = spark.createDataFrame([("AMB",), ("GC",), ("NOPE",), (None,)], "gene_name string")
    got = sorted((r.gene_name, r.resolved_symbol or "", r.entrez_gene_id or 0)
                 for r in resolve_aliases(names, _dictionary(spark)).collect())
    # GC is a current symbol, so it is not resolved even though it is also an alias.
    assert got == [("AMB", "GA", 1), ("AMB", "GA", 2), ("AMB", "GB", 0), ("NOPE", "", 0)]


def test_files_containing_matches_brute_force(spark):
    from cohortkit.plans.matrices import files_containing
    names = ["BC1_abc123_som.vcf.gz", "abcabc_germ.vcf.gz", "x.vcf", "ab", ""]
    ids = ["abc", "abc123", "c1", "zz", "", "b"]
    files = spark.createDataFrame([(f"/p/{n}", n) for n in names], "path string, file_name string")
    contrasts = spark.createDataFrame([(i,) for i in ids], "contrast_id string")
    got = {(r.file_name, r.contrast_id) for r in files_containing(files, contrasts, "contrast_id").collect()}
    expected = {(n, i) for n in names for i in ids if i in n}
    assert got == expected
