"""Builds the raw study tables from a folder of lab files.

The folder holds each lab's files under ``<root>/<lab>/...``. A file's kind comes
from its name (``FILE_KINDS``). All files are read in one text scan; each kind's
data lines are then split with its separator and named by each file's own
header, so files with reordered or drifting headers stack correctly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.joins import join_file_rows
from cohortkit.sources.files import (
    MAF_FILE_COLUMNS, _split_pattern, delimited_rows, file_heads, list_files, read_lines,
    wide_matrix_cells)


@dataclass(frozen=True)
class FileKind:
    """How files of one kind are recognised (regular expression on the name) and split."""

    kind: str
    name_pattern: str
    sep: str
    quoted: bool = False


# File kinds of a lab folder, tried in this order.
FILE_KINDS = (
    FileKind("structural", r"\.(structural\.csv|fnv)$", ",", quoted=True),
    FileKind("expression", r"\.rgel$", ",", quoted=True),
    FileKind("copy_number", r"\.copynumber\.csv$", ",", quoted=True),
    FileKind("maf", r"\.maf$", "\t"),
    FileKind("vcf", r"\.vcf(\.gz)?$", "\t"),
    FileKind("rsem", r"\.rsem\.txt$", "\t"),
    FileKind("matrix", r"matrix[^/]*\.(tsv|txt)$", "\t"),
)

# Header spellings of the in-frame column: a dot may stand for a space or hyphen.
IN_FRAME_NAMES = ("in.frame", "in frame", "in-frame")

RSEM_COLUMNS = {
    "transcript": ("transcript", "string"), "chromosome": ("chromosome", "string"),
    "Strand": ("strand", "string"), "transcript_start": ("transcript_start", "bigint"),
    "transcript_end": ("transcript_end", "bigint"), "exon_number": ("exon_number", "bigint"),
    "exon_start_positions": ("exon_start_positions", "string"),
    "exon_end_positions": ("exon_end_positions", "string"), "gene_id": ("gene_id", "string"),
    "protein_coding": ("protein_coding", "string"), "length": ("length", "double"),
    "effective_length": ("effective_length", "double"),
    "expected_count": ("expected_count", "double"), "TPM": ("tpm", "double"),
    "FPKM": ("fpkm", "double"), "IsoPct": ("iso_pct", "double"),
}


def classify(files: DataFrame, root: str, kinds: Sequence[FileKind] = FILE_KINDS) -> DataFrame:
    """Adds ``kind`` (first matching name rule) and ``lab`` (the folder below ``root``)."""
    kind = F.lit(None).cast("string")
    for k in reversed(kinds):
        kind = F.when(F.col("file_name").rlike(k.name_pattern), F.lit(k.kind)).otherwise(kind)
    rel = F.regexp_replace(F.col("path"), "^(file:)?" + root.rstrip("/") + "/", "")
    return files.withColumns({"kind": kind, "lab": F.element_at(F.split(rel, "/"), 1)})


def _rows(lines: DataFrame, heads: DataFrame, kind: FileKind,
          columns: dict[str, tuple[str, str]], aliases=None) -> DataFrame:
    mine = heads.where(F.col("kind") == kind.kind).withColumn(
        "header", F.split("header_text", _split_pattern(kind.sep), -1))
    width = None
    if kind.quoted:
        width = mine.agg(F.max(F.size("header"))).first()[0] or 1
    spec = {name: dtype for name, (_, dtype) in columns.items()}
    rows = delimited_rows(join_file_rows(lines, mine.select("path")), mine, spec, kind.sep,
                          aliases=aliases, quoted_width=width)
    return rows.select("path", "line_no", *[F.col(f"`{name.lower()}`").alias(out)
                                            for name, (out, _) in columns.items()])


def tables_from_folder(spark: SparkSession, root: str,
                       kinds: Sequence[FileKind] = FILE_KINDS) -> dict[str, DataFrame]:
    """The raw study tables of a lab folder: lab_files and the rows of each kind."""
    by_kind = {k.kind: k for k in kinds}
    files = classify(list_files(spark, root), root, kinds)
    lines = read_lines(spark, root)
    heads = file_heads(lines).join(files.select("path", "kind"), "path")
    first_lines = (join_file_rows(lines, heads.select("path", "header_line"))
                   .where(F.col("line_no") == F.col("header_line"))
                   .select("path", F.col("line").alias("header_text")))
    heads = heads.join(first_lines, "path", "left")

    header = F.when(F.col("kind") == "vcf", F.lit(None).cast("array<string>")).otherwise(
        F.split("header_text", F.when(F.col("kind").isin(
            [k.kind for k in kinds if k.sep == ","]), F.lit(",")).otherwise(F.lit("\t")), -1))
    lab_files = files.join(heads.select("path", "meta_lines", "header_text"), "path", "left").select(
        "path", "file_name", "folder", "lab", "kind", "size_bytes", "modified_at",
        header.alias("header"), F.coalesce("meta_lines", F.array().cast("array<string>")).alias("meta_lines"))

    structural = _rows(lines, heads, by_kind["structural"], {
        "effect": ("effect", "string"), "gene1": ("gene1", "string"), "gene2": ("gene2", "string"),
        "chromosome1": ("chromosome1", "string"), "chromosome2": ("chromosome2", "string"),
        "in.frame": ("in_frame", "string"), "sequence_type": ("sequence_type", "string")},
        aliases={"in.frame": IN_FRAME_NAMES[1:]})
    expression = _rows(lines, heads, by_kind["expression"], {
        "gene_name": ("gene_name", "string"), "expression": ("value", "double")})
    copy_number = _rows(lines, heads, by_kind["copy_number"], {
        "gene": ("gene_name", "string"), "chromosome": ("chromosome", "string"),
        "copy_number": ("value", "double"), "attributes": ("attributes", "string")})
    matrix_heads = heads.where(F.col("kind") == "matrix").withColumn(
        "header", F.split("header_text", "\t", -1))
    matrix = wide_matrix_cells(join_file_rows(lines, matrix_heads.select("path")), matrix_heads)
    measurements = (expression.unionByName(copy_number, allowMissingColumns=True)
                    .unionByName(matrix, allowMissingColumns=True)
                    .select("path", "line_no", "gene_name", "chromosome", "value", "attributes",
                            "sample_column"))
    quant = _rows(lines, heads, by_kind["rsem"], RSEM_COLUMNS)
    maf = _rows(lines, heads, by_kind["maf"],
                {name: (name.lower(), dtype) for name, dtype in MAF_FILE_COLUMNS.items()})
    return {"lab_files": lab_files, "structural_calls": structural, "gene_measurements": measurements,
            "transcript_quant": quant, "maf_rows": maf}


def write_tables(tables: dict[str, DataFrame], tables_dir: str) -> None:
    """Writes each table as ``<tables_dir>/<name>.parquet`` so the study jobs can read it."""
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
