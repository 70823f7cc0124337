"""Study folders and raw deliveries read from their text lines, and checks of such folders.

Every function takes lines as (path, line_no, line), with lines counted from 1. Headers are
looked up per file, so files with different columns are read in one pass over the lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.ids import base_name

CLINICAL_NULLS = ("NA", "N/A", "unavailable", "")

# Delivered mapping files: separator (a regular expression) and texts that mean null.
# A comma counts only outside double quotes.
MAPPING_FILES = {
    "compendium.tsv": ("\t", ("N/A", "unavailable", "")),
    "crosswalk.tsv": (r"\|", ("N/A", "")),
    "cancer_type.csv": (',(?=(?:[^"]*"[^"]*")*[^"]*$)', ("",)),
    "gene_snapshot.tsv": ("\t", ("",)),
}

# Timeline files name this many columns themselves; a file beside them may name the others.
OWN_TIMELINE_COLUMNS = 7

PROFILES_BY_SAMPLE = ("MRNA_EXPRESSION", "COPY_NUMBER_ALTERATION")
GENE_COLUMNS = ("Hugo_Symbol", "Entrez_Gene_Id")


def _tabs(line: str = "line") -> Column:
    return F.split(F.col(line), "\t", -1)


def first_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Line one of each file as ``head``; a file loaded twice has one first line all the same."""
    return lines.where("line_no = 1").groupBy("path", *keys).agg(F.min("line").alias("head"))


def _named_values(lines: DataFrame, heads: DataFrame, fields: Column, *extra: str) -> DataFrame:
    """One row per data line and name; ``heads`` has path, names, first (data line) and more."""
    rows = lines.join(heads, "path").where(F.col("line_no") >= F.col("first"))
    return (rows.select("path", "line_no", fields.alias("fields"), *extra,
                        F.posexplode("names").alias("place", "attribute"))
            .withColumn("value", F.get("fields", F.col("place"))))


def clinical_values(lines: DataFrame) -> DataFrame:
    """Patient, sample and timeline files of all study folders as named attribute values.

    Clinical files have five header lines: the third holds the datatypes, the fifth the names.
    Timeline files have one; a ``data_extra_header_*`` file may name the columns after the
    seventh. Null texts become null, all other text stays as it is.
    """
    lines = lines.where(F.col("path").rlike(
        r"^/studies/[^/]+/data_(clinical_(patient|sample)|(extra_header_)?timeline_[^/]*)\.txt$"))
    clinical = base_name("path").startswith("data_clinical_")
    extra = base_name("path").startswith("data_extra_header_")
    five = (lines.where(clinical & F.col("line_no").isin(3, 5)).groupBy("path").agg(
        F.max(F.when(F.col("line_no") == 5, _tabs())).alias("names"),
        F.max(F.when(F.col("line_no") == 3, F.split(F.regexp_replace("line", "^#", ""), "\t", -1)))
        .alias("types")).withColumn("first", F.lit(6)))
    one = first_lines(lines.where(~clinical))
    others = one.where(extra).select(
        F.regexp_replace("path", "/data_extra_header_", "/data_").alias("path"), _tabs("head").alias("others"))
    names = F.when(F.col("others").isNull(), _tabs("head")).otherwise(
        F.concat(F.slice(_tabs("head"), 1, OWN_TIMELINE_COLUMNS), "others"))
    timeline = (one.where(~extra).join(others, "path", "left")
                .select("path", F.transform(names, F.upper).alias("names"),
                        F.lit(None).cast("array<string>").alias("types"), F.lit(2).alias("first")))
    values = _named_values(lines, five.unionByName(timeline), _tabs(), "types")
    return values.select(
        "path", "line_no", (F.col("place") + 1).alias("position"), "attribute",
        F.get("types", F.col("place")).alias("datatype"),
        F.when(~F.col("value").isin(*CLINICAL_NULLS), F.col("value")).alias("value"))


def mapping_values(lines: DataFrame) -> DataFrame:
    """Compendium, crosswalk, cancer-type and gene files of all deliveries as named values.

    The crosswalk's names stand in ``crosswalk_names.txt`` beside it, one per line up to the
    first comma; the other files name their columns in the first line.
    """
    name = base_name("path")
    lines = lines.where(F.col("path").rlike(r"^/inputs/[^/]+/[^/]+$")).withColumn("name", name)

    def fields(line: str = "line") -> Column:
        found = F.lit(None).cast("array<string>")
        for file, (separator, _) in MAPPING_FILES.items():
            cut = F.split(line, separator, -1)
            if file.endswith(".csv"):
                cut = F.transform(cut, lambda x: F.when(
                    x.rlike('(?s)^".*"$'), F.replace(x.substr(F.lit(2), F.length(x) - 2),
                                               F.lit('""'), F.lit('"'))).otherwise(x))
            found = F.when(F.col("name") == file, cut).otherwise(found)
        return found

    own = (first_lines(lines.where(F.col("name").isin([f for f in MAPPING_FILES if f != "crosswalk.tsv"])), "name")
           .select("path", fields("head").alias("names"), F.lit(2).alias("first")))
    listed = F.array_sort(F.collect_set(F.struct("line_no", F.substring_index("line", ",", 1).alias("name"))))
    beside = (lines.where(F.col("name") == "crosswalk_names.txt")
              .groupBy(F.regexp_replace("path", "_names.txt$", ".tsv").alias("path"))
              .agg(listed.alias("listed"))
              .select("path", F.col("listed.name").alias("names"), F.lit(1).alias("first")))
    is_null = F.lit(False)
    for file, (_, nulls) in MAPPING_FILES.items():
        is_null = is_null | ((F.col("name") == file) & F.col("value").isin(*nulls))
    return (_named_values(lines, own.unionByName(beside), fields(), "name")
            .select("path", "line_no", (F.col("place") + 1).alias("position"), "attribute",
                    F.when(~is_null, F.col("value")).alias("value")))


def as_table(values: DataFrame, file_name: str, columns: Mapping[str, str]) -> DataFrame:
    """The values of one kind of file as a table, one row per data line.

    ``columns`` maps attribute names to column names; add types with ``cast_columns``.
    """
    return (values.where(base_name("path") == file_name).groupBy("path", "line_no")
            .agg(*[F.max(F.when(F.col("attribute") == attribute, F.col("value"))).alias(column)
                   for attribute, column in columns.items()])
            .drop("path", "line_no"))


def folder_problems(lines: DataFrame) -> DataFrame:
    """What would fail when study folders are loaded: ``study, check, file, item``.

    ``missing_file``: a descriptor names no file of its study. ``unknown_case``: a case list
    has an ID without a sample row. ``unregistered_column``: so has a matrix header.
    ``repeated_sample``: a sample has several rows.
    """
    study = F.regexp_extract("path", r"^/studies/([^/]+)/", 1)
    name = F.regexp_extract("path", r"^/studies/[^/]+/(.*)$", 1)
    lines = lines.where(F.col("path").startswith("/studies/")).select(
        study.alias("study"), name.alias("name"), F.col("path").alias("file"), "line_no", "line")

    sample_file = lines.where(F.col("name") == "data_clinical_sample.txt")
    place = sample_file.where(F.col("line_no") == 5).select(
        "study", F.array_position(_tabs(), F.lit("SAMPLE_ID")).cast("int").alias("place")).distinct()
    rows = (sample_file.where(F.col("line_no") > 5).join(place.where("place > 0"), "study")
            .select("study", "file", F.get(_tabs(), F.col("place") - 1).alias("item"))
            .where("item <> ''").groupBy("study", "file", "item").count())
    samples = rows.select("study", "item")

    entry = lines.where(F.col("name").rlike(r"^(meta_[^/]*\.txt|case_lists/[^/]*)$")).select(
        "study", "file", "name", F.trim(F.substring_index("line", ":", 1)).alias("key"),
        F.regexp_replace(F.regexp_extract("line", r"^[^:]*:(.*)$", 1), r"^\s+|\s+$", "").alias("value"))
    meta = entry.where(F.col("name").startswith("meta_"))
    named = meta.where("key = 'data_filename'").select("study", "file", F.col("value").alias("item"))
    missing = named.join(lines.select("study", F.col("name").alias("item")).distinct(),
                         ["study", "item"], "left_anti")
    cases = (entry.where(~F.col("name").startswith("meta_") & (F.col("key") == "case_list_ids"))
             .select("study", "file", F.explode(F.split("value", "\t")).alias("item")))
    matrices = (meta.where((F.col("key") == "genetic_alteration_type") & F.col("value").isin(*PROFILES_BY_SAMPLE))
                .select("study", F.col("file").alias("meta"))
                .join(named.withColumnRenamed("file", "meta"), ["study", "meta"])
                .select("study", F.col("item").alias("name")).distinct())
    columns = (lines.where(F.col("line_no") == 1).join(matrices, ["study", "name"])
               .select("study", "file", F.explode(_tabs()).alias("item"))
               .where(~F.col("item").isin(*GENE_COLUMNS)))

    def found(problem: str, items: DataFrame) -> DataFrame:
        return items.where("item <> ''").select("study", F.lit(problem).alias("check"), "file", "item")

    return (found("missing_file", missing)
            .unionAll(found("unknown_case", cases.join(samples, ["study", "item"], "left_anti")))
            .unionAll(found("unregistered_column", columns.join(samples, ["study", "item"], "left_anti")))
            .unionAll(found("repeated_sample", rows.where("count > 1"))).distinct())
