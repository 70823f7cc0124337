"""Column-level identifier rules: samples from file names, patient IDs, VCF header IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements applied in this order to derived compendium patient IDs:
# regular expression, replacement.
PATIENT_ID_RULES = (
    (r"[ /]", "_"),
    (r"^icgc__", ""),
    (r"[()]", ""),
    (r"_withJunctionsOnGenome_dupsFlagged", ""),
    (r"_RNA-seq_PAIRED_ICGC", ""),
    (r"_RNA-Seq_paired-end_ICGC", ""),
    (r"RNA-Seq_paired-end_MB-", ""),
    (r"_RNA_tumor_ICGC", ""),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sample_from_filename(file_name: Column | str) -> Column:
    """Text before the first dot; the whole name when there is none."""
    return F.substring_index(_col(file_name), ".", 1)


def rna_id_from_filename(file_name: Column | str) -> Column:
    """Sixth underscore-separated token of a file name, up to its first dot; null if absent."""
    parts = F.split(_col(file_name), "_")
    return F.substring_index(F.try_element_at(parts, F.lit(6)), ".", 1)


def strip_numeric_x(c: Column | str) -> Column:
    """Removes the ``X`` that table readers put before a name starting with a digit."""
    return F.regexp_replace(_col(c), r"^X(?=[0-9])", "")


def contrast_prefix(contrast_id: Column | str) -> Column:
    """First eight characters of a contrast ID, which name matrix columns."""
    return F.substring(_col(contrast_id), 1, 8)


def sanitize_patient_id(c: Column | str) -> Column:
    out = _col(c)
    for pattern, replacement in PATIENT_ID_RULES:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def derive_patient_id(donor: Column | str, site: Column | str, sample: Column | str) -> Column:
    """Compendium patient ID: the donor ID, else a rule on the sample ID by site, sanitized.

    Sites starting ``TH`` use the sample ID before its last underscore, ``target``
    (any case) its first 16 characters, ``tcga`` its first 12; other sites give null.
    """
    site_c, sample_c = _col(site), _col(sample)
    by_site = (
        F.when(site_c.startswith("TH"), F.regexp_extract(sample_c, r"^(.*)_[^_]*$", 1))
        .when(F.lower(site_c) == "target", F.substring(sample_c, 1, 16))
        .when(F.lower(site_c) == "tcga", F.substring(sample_c, 1, 12))
    )
    return sanitize_patient_id(F.coalesce(_col(donor), by_site))


def vcf_column_sample(line: Column | str) -> Column:
    """The last tab-separated field of a ``#CHROM`` header line."""
    return F.substring_index(_col(line), "\t", -1)


def vcf_sample_file_id(line: Column | str, strip_list_chars: bool = False) -> Column:
    """Sample ID from a ``##SAMPLE=<ID=...,File=...>`` meta line.

    Takes the ``File`` field between the angle brackets with double quotes removed
    (and ``[`` and single quotes for RNA lines), up to its first dot.
    """
    inner = F.regexp_extract(_col(line), r"<([^>]*)", 1)
    inner = F.regexp_replace(inner, "[\"\\[']" if strip_list_chars else '"', "")
    value = F.regexp_extract(inner, r"(?:^|,)File=([^,]*)", 1)
    found = inner.rlike(r"(^|,)File=")
    return F.when(found, F.substring_index(value, ".", 1))


def base_name(path: Column | str) -> Column:
    """Last path component."""
    return F.element_at(F.split(_col(path), "/"), -1)


def parent_folder(path: Column | str) -> Column:
    """Name of the folder directly holding the file; null for a bare name."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def without_gz(name: Column | str) -> Column:
    """A file name without a trailing ``.gz``."""
    return F.regexp_replace(_col(name), r"\.gz$", "")
