"""Approximate jobs against exact brute-force answers computed in DuckDB."""

import math

import duckdb

from cohortkit import jobs


def _exact(tables_dir, sql):
    con = duckdb.connect()
    for t in ("maf_rows", "gene_measurements", "lab_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def test_mutated_samples_estimate_within_bounds(spark, sf001):
    got = {r.hugo_symbol: r.samples_estimate
           for r in jobs.approx_mutated_samples_per_gene(spark, sf001).collect()}
    exact = dict(_exact(sf001, """
        SELECT hugo_symbol, count(DISTINCT tumor_sample_barcode) FROM maf_rows
        WHERE hugo_symbol IS NOT NULL GROUP BY 1"""))
    assert set(got) == set(exact)
    for gene, n in exact.items():
        assert abs(got[gene] - n) <= 0.06 * n, (gene, got[gene], n)


def test_top_mutated_genes_heavy_hitters(spark, sf001):
    got = {r.hugo_symbol: r.rows_estimate for r in jobs.approx_top_mutated_genes(spark, sf001).collect()}
    counts = dict(_exact(sf001, "SELECT hugo_symbol, count(*) FROM maf_rows WHERE hugo_symbol IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    must = {g for g, c in counts.items() if c >= 0.01 * total}
    may = {g for g, c in counts.items() if c >= 0.009 * total}
    assert must <= set(got) <= may
    for gene, est in got.items():
        assert abs(est - counts[gene]) <= 0.001 * total


def test_expression_quantiles_rank_error(spark, sf001):
    got = {r.gene_name: r for r in jobs.approx_expression_quantiles(spark, sf001).collect()}
    rows = _exact(sf001, """
        SELECT m.gene_name, list(m.value ORDER BY m.value) FROM gene_measurements m
        JOIN lab_files f ON f.path = m.path AND f.kind = 'expression'
        WHERE m.gene_name IS NOT NULL AND m.value IS NOT NULL GROUP BY 1""")
    assert set(got) == {g for g, _ in rows}
    for gene, values in rows:
        n = len(values)
        r = got[gene]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (gene, est)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (gene, q, est)
