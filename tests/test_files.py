"""File readers: lab files rebuilt from the tables are read back into the same tables."""

import gzip
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from cohortkit.functions.text import NULL_TOKENS
from cohortkit.sources import files


def _text(v):
    if v is None:
        return ""
    return str(v)


def _rebuild(tables_dir, root):
    """Writes the MAF and VCF files that the tables describe, one file per path."""
    con = duckdb.connect()
    lab = con.sql(f"SELECT path, kind, header, meta_lines FROM '{tables_dir}/lab_files.parquet' "
                  "WHERE kind IN ('maf', 'vcf')").fetchall()
    maf = con.sql(f"SELECT DISTINCT * FROM '{tables_dir}/maf_rows.parquet'")
    cols = maf.columns
    rows = {}
    for r in maf.fetchall():
        rows.setdefault(r[0], []).append(dict(zip(cols, r)))
    for path, kind, header, meta in lab:
        target = root + path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if kind == "vcf":
            opener = gzip.open if path.endswith(".gz") else open
            with opener(target, "wt") as fh:
                fh.write("".join(line + "\n" for line in meta))
                fh.write("1\t100\t.\tA\tG\t50\tPASS\t.\tGT\t0/1\n")
            continue
        body = sorted(rows.get(path, []), key=lambda d: d["line_no"])
        with open(target, "w") as fh:
            fh.write("".join(line + "\n" for line in meta))
            fh.write("\t".join(header) + "\n")
            for d in body:
                fh.write("\t".join(_text(d.get(h.lower())) for h in header) + "\n")


def test_maf_round_trip_and_inventory(spark, sf001, scratch):
    _rebuild(sf001, scratch)
    prefix = "file:" + scratch
    got = files.scan_maf(spark, scratch + "/data").withColumn(
        "path", F.regexp_replace("path", "^" + prefix, ""))
    expected = spark.read.parquet(f"{sf001}/maf_rows.parquet").distinct()
    kept = spark.read.parquet(f"{sf001}/lab_files.parquet").where("kind = 'maf'").select("path")
    expected = expected.join(kept, "path")
    for c, t in expected.dtypes:
        if t == "string":
            expected = expected.withColumn(c, F.when(~F.col(c).isin(list(NULL_TOKENS)), F.col(c)))
    got_rows = Counter(tuple(r) for r in got.select(*expected.columns).collect())
    exp_rows = Counter(tuple(r) for r in expected.collect())
    assert got_rows == exp_rows

    inv = files.inventory(spark, scratch + "/data").withColumn(
        "path", F.regexp_replace("path", "^" + prefix, ""))
    lab = spark.read.parquet(f"{sf001}/lab_files.parquet").where("kind IN ('maf', 'vcf')")
    mine = {r.path: (r.header if r.header else None, list(r.meta_lines)) for r in inv.collect()}
    for r in lab.collect():
        header, meta = mine[r.path]
        assert meta == list(r.meta_lines), r.path
        if r.kind == "maf":
            assert header == list(r.header), r.path


def test_line_numbers_follow_the_file(spark, scratch):
    path = os.path.join(scratch, "long.txt")
    with open(path, "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 50001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = files.read_lines(spark, path)
        bad = lines.where(F.col("line") != F.concat(F.lit("line "), F.col("line_no").cast("string")))
        assert lines.count() == 50000
        assert bad.count() == 0
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rows_follow_their_own_header(spark, scratch):
    # Made-up files: the same columns in a different order, and one column missing.
    with open(os.path.join(scratch, "a.tsv"), "w") as fh:
        fh.write("#comment\ngene\tvalue\tsample\nG1\t1.5\tS1\n")
    with open(os.path.join(scratch, "b.tsv"), "w") as fh:
        fh.write("sample\tgene\nS2\tG2\n")
    lines = files.read_lines(spark, scratch)
    rows = files.delimited_rows(lines, files.file_heads(lines),
                                {"gene": "string", "sample": "string", "value": "double"})
    got = sorted((r.gene, r.sample, r.value, r.line_no) for r in rows.collect())
    assert got == [("G1", "S1", 1.5, 2), ("G2", "S2", None, 2)]


def test_wide_matrix_cells(spark, scratch):
    with open(os.path.join(scratch, "m.tsv"), "w") as fh:
        fh.write("\tS1\tS2\nG1\t1\tNA\nG2\t\t3.5\n")
    lines = files.read_lines(spark, os.path.join(scratch, "m.tsv"))
    cells = files.wide_matrix_cells(lines, files.file_heads(lines))
    got = sorted((r.gene_name, r.sample_column, r.value) for r in cells.collect())
    assert got == [("G1", "S1", 1.0), ("G1", "S2", None), ("G2", "S1", None), ("G2", "S2", 3.5)]


def test_line_numbers_in_gzipped_files(spark, scratch):
    import gzip
    # A made-up gzipped VCF: meta lines, the column line, then records.
    path = os.path.join(scratch, "x_som.vcf.gz")
    body = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"]
    body += [f"1\t{100 + i}\t.\tA\tG\t.\tPASS\t.\tGT\t0/1" for i in range(3000)]
    with gzip.open(path, "wt") as fh:
        fh.write("\n".join(body) + "\n")
    lines = files.read_lines(spark, path)
    got = {r.line_no: r.line for r in lines.collect()}
    assert len(got) == len(body)
    assert all(got[i + 1] == line for i, line in enumerate(body))
    heads = files.file_heads(lines).collect()
    assert list(heads[0].meta_lines) == body[:2]
