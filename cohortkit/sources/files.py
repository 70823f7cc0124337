"""Reading raw lab files into the study tables.

Lab folders hold delimited text (tab, comma or pipe), MAF files with ``#``
comments, wide matrices, RSEM outputs and gzipped VCFs. These readers turn such
folders into the tables the jobs use: a file inventory with each file's header
and leading ``#`` lines, and row tables that keep each row's ``path`` and
``line_no``.

- Line numbers come from the scan itself. Within one input split the text
  reader's rows keep their order, so a line's number is its split's offset in
  the file plus its rank in the split. Only the small per-split table is
  windowed, and it is broadcast back; the lines are never sorted or shuffled.
- Per-file facts (offsets, headers) are joined to the lines by broadcast after a
  size check, so a folder of many large files is read in one pass per step.
- Files whose headers differ are stacked in one scan. Each data line is split
  and its fields are looked up by name in its own file's header, which is a
  union by name at row level: reordered, renamed or missing columns cannot
  shift values into the wrong column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.text import NULL_TOKENS
from cohortkit.operators.joins import join_file_rows


def list_files(spark: SparkSession, root: str, name_glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Files under ``root``: path, file_name, folder, size_bytes, modified_at.

    File contents are not read. The binary-file source skips empty files and
    names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    files = reader.load(root).select("path", F.col("length").alias("size_bytes"),
                                     F.col("modificationTime").alias("modified_at"))
    parts = F.split(F.col("path"), "/")
    return files.select(
        "path", F.element_at(parts, -1).alias("file_name"),
        F.element_at(parts, -2).alias("folder"), "size_bytes", "modified_at")


def _plain_path(uri: Column) -> Column:
    """A file's path as listings write it: blanks and the like are escaped in its URI."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the given files (or folders) as (path, line_no, line), line_no from 1."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    scan = spark.read.option("recursiveFileLookup", "true").text(paths)
    raw = (scan
           .select(_plain_path(F.col("_metadata.file_path")).alias("path"),
                   F.col("_metadata.file_block_start").alias("__block"),
                   F.monotonically_increasing_id().alias("__id"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("path", "__block").agg(F.min("__id").alias("__first"),
                                               F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (raw.join(offsets, ["path", "__block"])
            .select("path", (F.col("__offset") + F.col("__id") - F.col("__first") + 1)
                    .alias("line_no"), "line"))


def file_heads(lines: DataFrame, sep: str = "\t", comment: str = "#") -> DataFrame:
    """Per file: ``meta_lines`` (leading comment lines, in order), ``header`` (the first
    other line split by ``sep``) and ``header_line`` (its line number; null if none)."""
    is_comment = F.col("line").startswith(comment)
    first_data = lines.where(~is_comment).groupBy("path").agg(
        F.min_by("line", "line_no").alias("__header"), F.min("line_no").alias("header_line"))
    meta = (lines.where(is_comment).join(first_data, "path", "left")
            .where(F.col("header_line").isNull() | (F.col("line_no") < F.col("header_line")))
            .groupBy("path").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("__m"))
            .select("path", F.transform("__m", lambda s: s["line"]).alias("meta_lines")))
    heads = first_data.join(meta, "path", "full")
    return heads.select(
        "path", F.coalesce("meta_lines", F.array().cast("array<string>")).alias("meta_lines"),
        F.split(F.col("__header"), _split_pattern(sep), -1).alias("header"), "header_line")


def _split_pattern(sep: str) -> str:
    return "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep


def inventory(spark: SparkSession, root: str, sep: str = "\t",
              name_glob: str | None = None) -> DataFrame:
    """The lab file inventory: listing plus each file's header and meta lines.

    Headers of every file are found in one scan of all files, grouped by file.
    """
    files = list_files(spark, root, name_glob)
    heads = file_heads(read_lines(spark, root), sep)
    return files.join(heads.drop("header_line"), "path", "left")


def split_fields(line: Column, sep: str, width: int | None = None) -> Column:
    """Fields of a delimited line.

    Without ``width`` the line is split on ``sep`` as is. With ``width`` the line
    is parsed as CSV (double quotes protect separators inside a field) into at
    most ``width`` fields.
    """
    if width is None:
        return F.split(line, _split_pattern(sep), -1)
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"sep": sep, "quote": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def delimited_rows(lines: DataFrame, heads: DataFrame, columns: Mapping[str, str],
                   sep: str = "\t", comment: str = "#",
                   null_tokens: Sequence[str] = NULL_TOKENS,
                   aliases: Mapping[str, Sequence[str]] | None = None,
                   quoted_width: int | None = None) -> DataFrame:
    """Data lines as typed columns, each field found by name in its own file's header.

    ``columns`` maps header names to Spark types (for example ``{"Start_Position":
    "bigint"}``); output columns are the lower-cased names. A name missing from a
    file's header gives null in that file's rows. Null tokens become null and
    values that do not parse as the type become null. ``line_no`` counts from the
    header line (line 1), so the first data line is 2 whatever comments precede it.
    """
    aliases = aliases or {}
    data = (join_file_rows(lines, heads.select("path", "header", "header_line"))
            .where((F.col("line_no") > F.col("header_line")) & ~F.col("line").startswith(comment))
            .withColumn("__fields", split_fields(F.col("line"), sep, quoted_width)))

    def field(name: str, dtype: str) -> Column:
        names = [name, *aliases.get(name, ())]
        pos = F.greatest(*[F.array_position(F.col("header"), F.lit(n)) for n in names]) \
            if len(names) > 1 else F.array_position(F.col("header"), F.lit(name))
        pos = pos.cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
        clean = F.when(~raw.isin(list(null_tokens)), raw)
        return (clean if dtype == "string" else clean.try_cast(dtype)).alias(name.lower())

    line_no = (F.col("line_no") - F.col("header_line") + 1).alias("line_no")
    return data.select("path", line_no, *[field(n, t) for n, t in columns.items()])


# Column types of MAF files, by header name.
MAF_FILE_COLUMNS = {
    "Hugo_Symbol": "string", "Entrez_Gene_Id": "bigint", "Center": "string",
    "NCBI_Build": "string", "Chromosome": "string", "Start_Position": "bigint",
    "End_Position": "bigint", "Strand": "string", "Variant_Classification": "string",
    "Variant_Type": "string", "Reference_Allele": "string", "Tumor_Seq_Allele1": "string",
    "Tumor_Seq_Allele2": "string", "Tumor_Sample_Barcode": "string",
    "Matched_Norm_Sample_Barcode": "string", "Mutation_Status": "string", "t_depth": "bigint",
    "t_alt_count": "bigint", "all_effects": "string",
}


def scan_maf(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """MAF files as ``maf_rows``: path, line_no and the lower-cased MAF columns."""
    lines = read_lines(spark, paths)
    return delimited_rows(lines, file_heads(lines), MAF_FILE_COLUMNS)


def embedded_header_rows(lines: DataFrame, marker: str, sep: str = "|") -> DataFrame:
    """Rows of files whose header is the first line containing ``marker``.

    Lines before that header are skipped; returns (path, line_no, header, fields).
    """
    header = (lines.where(F.col("line").contains(marker)).groupBy("path")
              .agg(F.min_by("line", "line_no").alias("__h"), F.min("line_no").alias("header_line")))
    pattern = _split_pattern(sep)
    return (join_file_rows(lines, header).where(F.col("line_no") > F.col("header_line"))
            .select("path", "line_no", F.split("__h", pattern, -1).alias("header"),
                    F.split("line", pattern, -1).alias("fields")))


def wide_matrix_cells(lines: DataFrame, heads: DataFrame, sep: str = "\t") -> DataFrame:
    """Cells of wide matrix files: (path, line_no, gene_name, sample_column, value).

    Column one is the gene whatever its header says; every other column is a sample.
    Rows become cells with ``posexplode``, so a file with tens of thousands of
    columns never needs a pivot.
    """
    data = (join_file_rows(lines, heads.select("path", "header", "header_line"))
            .where(F.col("line_no") > F.col("header_line"))
            .withColumn("__f", F.split("line", _split_pattern(sep), -1)))
    cells = data.select("path", (F.col("line_no") - F.col("header_line") + 1).alias("line_no"),
                        "header", F.element_at("__f", 1).alias("gene_name"),
                        F.posexplode(F.slice("__f", 2, 1 << 30)).alias("__i", "__v"))
    return cells.select("path", "line_no", "gene_name",
                        F.try_element_at("header", F.col("__i") + 2).alias("sample_column"),
                        F.when(~F.col("__v").isin(list(NULL_TOKENS) + ["NA"]), F.col("__v"))
                        .try_cast("double").alias("value"))


def scan_clinical(spark: SparkSession, paths: str | Sequence[str],
                  types: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Clinical files with the five-row attribute header: (rows, attributes).

    Row five names the columns; the four ``#`` rows above it give display name,
    description, datatype and priority per column, returned as ``attributes``
    (path, position, column, display_name, description, datatype, priority).
    ``rows`` has every named column as text unless ``types`` says otherwise; ``NA``, which the
    writer puts for null, is null again.
    """
    lines = read_lines(spark, paths)
    heads = file_heads(lines)
    names = heads.select("path", F.posexplode("header").alias("position", "column"))
    meta = heads.select("path", F.transform("meta_lines", lambda l: F.split(F.regexp_replace(l, "^#", ""), "\t"))
                        .alias("__rows"))
    attributes = names.join(meta, "path", "left").select(
        "path", "position", "column",
        *[F.try_element_at(F.try_element_at("__rows", F.lit(i + 1)), F.col("position") + 1).alias(n)
          for i, n in enumerate(["display_name", "description", "datatype", "priority"])])
    columns = [r.column for r in names.select("column").distinct().collect()]
    spec = {c: (types or {}).get(c, "string") for c in sorted(columns)}
    return delimited_rows(lines, heads, spec, null_tokens=(*NULL_TOKENS, "NA")), attributes


def rows_with_names(lines: DataFrame, names: Sequence[str], sep: str = "\t",
                    skip_lines: int = 0) -> DataFrame:
    """Lines of headerless files, fields named by position from a separate name list.

    Short rows are null-padded; fields beyond the names are dropped. The first
    ``skip_lines`` lines of each file are skipped.
    """
    f = F.split(F.col("line"), _split_pattern(sep), -1)
    return (lines.where(F.col("line_no") > skip_lines)
            .select("path", "line_no", *[F.try_element_at(f, F.lit(i + 1)).alias(n)
                                         for i, n in enumerate(names)]))


def names_from_file(spark: SparkSession, path: str) -> list[str]:
    """Column names listed one per line in a small sidecar file."""
    return [r.line for r in read_lines(spark, path).orderBy("line_no").collect() if r.line != ""]
