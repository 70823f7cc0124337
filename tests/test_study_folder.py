"""A lab folder rebuilt from the tables is read back into the same tables."""

import csv
import gzip
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from cohortkit.functions.text import NULL_TOKENS
from cohortkit.sources.study_folder import tables_from_folder

# Table column holding each header name's values, per kind of file.
HEADER_TO_COLUMN = {
    "structural": {"in.frame": "in_frame", "in frame": "in_frame", "in-frame": "in_frame"},
    "expression": {"expression": "value"},
    "copy_number": {"gene": "gene_name", "copy_number": "value"},
    "rsem": {"Strand": "strand", "TPM": "tpm", "FPKM": "fpkm", "IsoPct": "iso_pct"},
    "maf": {},
}
ROWS_OF_KIND = {"structural": "structural_calls", "expression": "gene_measurements",
                "copy_number": "gene_measurements", "rsem": "transcript_quant", "maf": "maf_rows"}
SEP = {"structural": ",", "expression": ",", "copy_number": ",", "rsem": "\t", "maf": "\t"}


def _text(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _rebuild(tables_dir, root):
    """Writes every structural, expression, copy-number, RSEM, MAF and VCF file of the tables."""
    con = duckdb.connect()
    lab = con.sql(f"SELECT path, kind, header, meta_lines FROM '{tables_dir}/lab_files.parquet' "
                  "WHERE kind IN ('structural', 'expression', 'copy_number', 'rsem', 'maf', 'vcf')").fetchall()
    rows = {}
    for table in set(ROWS_OF_KIND.values()):
        rel = con.sql(f"SELECT DISTINCT * FROM '{tables_dir}/{table}.parquet'")
        cols = rel.columns
        for r in rel.fetchall():
            rows.setdefault(r[0], []).append(dict(zip(cols, r)))
    for path, kind, header, meta in lab:
        target = root + path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if kind == "vcf":
            opener = gzip.open if path.endswith(".gz") else open
            with opener(target, "wt") as fh:
                fh.write("".join(line + "\n" for line in meta))
            continue
        names = HEADER_TO_COLUMN[kind]
        with open(target, "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in meta))
            out = csv.writer(fh, delimiter=SEP[kind], lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
            out.writerow(header)
            for d in sorted(rows.get(path, []), key=lambda d: d["line_no"]):
                out.writerow([_text(d.get(names.get(h, h.lower()))) for h in header])


def _bag(df, prefix):
    df = df.withColumn("path", F.regexp_replace("path", "^" + prefix, ""))
    for c, t in df.dtypes:
        if t == "string":
            df = df.withColumn(c, F.when(~F.col(c).isin(list(NULL_TOKENS)), F.col(c)))
    return Counter(tuple(r) for r in df.collect())


def test_folder_round_trip(spark, sf001, scratch):
    _rebuild(sf001, scratch)
    root = scratch + "/data"
    got = tables_from_folder(spark, root)
    prefix = "file:" + scratch
    kinds = list(ROWS_OF_KIND)
    for table in ("structural_calls", "transcript_quant", "maf_rows", "gene_measurements"):
        expected = spark.read.parquet(f"{sf001}/{table}.parquet").distinct()
        files = spark.read.parquet(f"{sf001}/lab_files.parquet").where(F.col("kind").isin(kinds))
        expected = expected.join(files.select("path"), "path", "left_semi")
        mine = got[table].select(*expected.columns)
        assert _bag(mine, prefix) == _bag(expected, ""), table
    lab = spark.read.parquet(f"{sf001}/lab_files.parquet").where(F.col("kind").isin(kinds + ["vcf"]))
    inv = {r.path: r for r in got["lab_files"].withColumn(
        "path", F.regexp_replace("path", "^" + prefix, "")).collect()}
    for r in lab.collect():
        mine = inv[r.path]
        assert (mine.kind, mine.lab, list(mine.meta_lines)) == (r.kind, r.lab, list(r.meta_lines)), r.path
        if r.kind != "vcf":
            assert list(mine.header) == list(r.header), r.path
