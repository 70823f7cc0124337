"""The lab file inventory: header checks, header census and VCF header facts.

``lab_files`` holds one row per file with its written header and leading ``#``
lines. Working on that inventory replaces listing folders and opening each file:
every check here is a join or grouped aggregate over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.ids import sample_from_filename, vcf_column_sample, vcf_sample_file_id


def files_of_kind(lab_files: DataFrame, kind: str) -> DataFrame:
    return lab_files.where(F.col("kind") == kind)


def header_checked(files: DataFrame, rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Marks each file as accepted or rejected by header-checked stacking.

    In each group the reference header is the header of the first file, in path
    order, that has at least one row in ``rows`` (a data table with a ``path``
    column). A file is accepted when its header list equals the reference and
    rejected otherwise; in a group with no reference, files are neither.
    Adds ``ref_header``, ``accepted`` and ``rejected``.
    """
    with_rows = files.join(rows.select("path").distinct(), "path", "left_semi")
    ref = with_rows.groupBy(*group_cols).agg(F.min_by("header", "path").alias("ref_header"))
    if group_cols:
        marked = files.join(ref, list(group_cols), "left")
    else:
        # One group: the reference is a single value, attached as a scalar subquery.
        marked = files.withColumn("ref_header", ref.select("ref_header").scalar())
    same = F.col("header").eqNullSafe(F.col("ref_header"))
    has_ref = F.col("ref_header").isNotNull()
    return marked.withColumns({"accepted": has_ref & same, "rejected": has_ref & ~same})


def accepted_files(lab_files: DataFrame, rows: DataFrame, kind: str,
                   per_lab: bool = False) -> DataFrame:
    """Files of ``kind`` whose header matches the reference header, with their sample."""
    checked = header_checked(files_of_kind(lab_files, kind), rows, ["lab"] if per_lab else [])
    return (checked.where("accepted")
            .select("path", "file_name", "lab", sample_from_filename("file_name").alias("sample_id")))


def header_census(lab_files: DataFrame) -> DataFrame:
    """Per kind, the union of header names in order of first appearance.

    Files are taken in path order and names in written order; ``position`` is the
    1-based rank of a name's first appearance, ``files`` the number of files whose
    header contains it.
    """
    names = (lab_files.where(F.col("header").isNotNull())
             .select("kind", "path", F.posexplode("header").alias("pos", "column_name")))
    per_name = names.groupBy("kind", "column_name").agg(
        F.min(F.struct("path", "pos")).alias("first_seen"),
        F.countDistinct("path").alias("files"))
    w = Window.partitionBy("kind").orderBy("first_seen")
    return per_name.select(
        "kind", F.row_number().over(w).cast("int").alias("position"), "column_name",
        F.col("files").cast("bigint").alias("files"))


def vcf_chrom_sample(lab_files: DataFrame) -> DataFrame:
    """For each file, the last field of its first ``#CHROM`` meta line (null if none)."""
    lines = F.filter("meta_lines", lambda l: l.startswith("#CHROM\t"))
    return lab_files.withColumn(
        "chrom_sample", vcf_column_sample(F.try_element_at(lines, F.lit(1))))


def vcf_role_ids(lab_files: DataFrame) -> DataFrame:
    """Adds ``normal_id``, ``tumor_id`` and ``tumor_rna_id`` from ``##SAMPLE`` meta lines.

    Each comes from the first line starting ``##SAMPLE=<ID=<ROLE>,``; null when the
    line is missing.
    """
    def role_line(role: str):
        prefix = f"##SAMPLE=<ID={role},"
        return F.try_element_at(F.filter("meta_lines", lambda l: l.startswith(prefix)), F.lit(1))

    return lab_files.withColumns({
        "normal_id": vcf_sample_file_id(role_line("NORMAL")),
        "tumor_id": vcf_sample_file_id(role_line("TUMOR")),
        "tumor_rna_id": vcf_sample_file_id(role_line("TUMOR_RNA"), strip_list_chars=True),
    })
