"""Mutation tables: stacking MAF files into one cohort table, validation and summaries.

MAF rows arrive with their source ``path`` and ``line_no``, already aligned by
column name, so stacking files with drifting headers is a join of the rows to
the list of chosen files. Validation is a check on each file's header plus an
anti-join for files without rows. Deduplication per variant and sample keeps the
first row in source order as a grouped ``min_by``: it combines map-side, and the
key includes the position, so the hypermutated sample that holds a large share
of all rows is spread over many groups rather than landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import join_file_rows
from cohortkit.operators.rows import first_per_key
from cohortkit.plans.text_files import first_lines
from cohortkit.sources.lab_files import files_of_kind

MAF_COLUMNS = [
    "hugo_symbol", "entrez_gene_id", "center", "ncbi_build", "chromosome", "start_position",
    "end_position", "strand", "variant_classification", "variant_type", "reference_allele",
    "tumor_seq_allele1", "tumor_seq_allele2", "tumor_sample_barcode",
    "matched_norm_sample_barcode", "mutation_status", "t_depth", "t_alt_count", "all_effects",
]

# Header names a MAF file must carry to be merged, in the order they are reported.
REQUIRED_MAF_COLUMNS = [
    "Hugo_Symbol", "Chromosome", "Start_Position", "End_Position", "Reference_Allele",
    "Tumor_Seq_Allele2", "Variant_Classification", "Variant_Type", "Tumor_Sample_Barcode",
]

# One row is kept per variant and sample.
VARIANT_KEY = ["chromosome", "start_position", "tumor_sample_barcode", "reference_allele",
               "tumor_seq_allele2"]

# Variant classes that change the protein.
NONSYNONYMOUS_CLASSES = [
    "Frame_Shift_Del", "Frame_Shift_Ins", "In_Frame_Del", "In_Frame_Ins", "Missense_Mutation",
    "Nonsense_Mutation", "Nonstop_Mutation", "Splice_Site", "Translation_Start_Site",
]

# Parts into which a sample's variants are dealt out where whole samples are replaced.
SAMPLE_PARTS = 128

WHOLE_NUMBERS = {"entrez_gene_id", "start_position", "end_position", "t_depth", "t_alt_count"}

SOMATIC_SUFFIX = ".somatic.maf"
GERMLINE_SUFFIX = ".germline.maf"


def maf_files(lab_files: DataFrame, suffix: str | None = None) -> DataFrame:
    files = files_of_kind(lab_files, "maf")
    if suffix is not None:
        files = files.where(F.col("file_name").endswith(suffix))
    return files


def missing_columns(required: Sequence[str] = REQUIRED_MAF_COLUMNS) -> Column:
    """The required names that a file's ``header`` lacks, in order."""
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda name: ~F.array_contains(header, name))


def validate_maf_files(files: DataFrame, rows: DataFrame,
                       required: Sequence[str] = REQUIRED_MAF_COLUMNS) -> DataFrame:
    """Adds ``missing`` (required names absent from the header, in order) and ``empty``."""
    with_rows = rows.select("path").distinct().withColumn("__has_rows", F.lit(True))
    return (files.join(with_rows, "path", "left")
            .withColumns({"missing": missing_columns(required), "empty": F.col("__has_rows").isNull()})
            .drop("__has_rows"))


def maf_validation_failures(lab_files: DataFrame, rows: DataFrame) -> DataFrame:
    """MAF files that lack a required column or have no data rows."""
    checked = validate_maf_files(maf_files(lab_files), rows)
    return (checked.where((F.size("missing") > 0) | F.col("empty"))
            .select("path", "missing", "empty"))


def valid_maf_rows(lab_files: DataFrame, rows: DataFrame, suffix: str) -> DataFrame:
    """Rows of MAF files ending ``suffix`` that pass validation.

    Only the headers are checked: files without rows add none to the join.
    """
    good = maf_files(lab_files, suffix).where(F.size(missing_columns()) == 0).select("path")
    return join_file_rows(rows, good)


def dedupe_variants(rows: DataFrame, columns: Sequence[str] = MAF_COLUMNS, keep_source: bool = False,
                    parts: int | None = None) -> DataFrame:
    """One row per variant and sample (nulls equal): the first by path, then line_no.

    With ``keep_source`` the row's ``path`` and ``line_no`` are returned too.

    With ``parts``, rows are dealt out by sample and by ``part``, a number from 0 to below it that
    follows from the position and is returned too. Joins by both need no further shuffle, and a
    hypermutated sample is still spread over many tasks.

    Only the key, the source and the wanted ``columns`` are read, sorted and shuffled: the
    choice of a row packs all its columns into one value, which Spark can't prune by itself.
    """
    source = ["path", "line_no"]
    wanted = [c for c in rows.columns if c in {*VARIANT_KEY, *columns, *(source if keep_source else [])}]
    if parts:
        part = F.pmod(F.xxhash64("start_position"), F.lit(parts)).cast("int")
        dealt = rows.withColumn("part", part).repartition("tumor_sample_barcode", "part")
        return first_per_key(dealt, [*VARIANT_KEY, "part"], source, [*wanted, "part"])
    return first_per_key(rows, VARIANT_KEY, source, wanted)


def merge_mutations_checked(lab_files: DataFrame, rows: DataFrame,
                            status: str | None = "Somatic", keep_source: bool = False,
                            columns: Sequence[str] = MAF_COLUMNS, parts: int | None = None) -> DataFrame:
    """Validated, deduplicated somatic merge; ``status`` overwrites mutation_status.

    With ``keep_source`` the kept row's ``path`` and ``line_no`` are returned too. Summaries
    name the ``columns`` that they use beside the variant's key. ``parts`` as in ``dedupe_variants``.
    """
    merged = dedupe_variants(valid_maf_rows(lab_files, rows, SOMATIC_SUFFIX), columns, keep_source, parts)
    if status is not None:
        merged = merged.withColumn("mutation_status", F.lit(status))
    kept = [c for c in MAF_COLUMNS if c in {*VARIANT_KEY, *columns}]
    return merged.select(*kept, *(["path", "line_no"] if keep_source else []), *(["part"] if parts else []))


def rerun_rows(lines: DataFrame) -> DataFrame:
    """Rows of somatic MAF files delivered as text: source, and the columns of the variant key.

    Line one names a file's columns in any case. Missing and empty fields are null, and so is
    a position that is no whole number.
    """
    lines = lines.where(F.col("path").endswith(SOMATIC_SUFFIX))
    heads = first_lines(lines).select("path", F.split(F.lower("head"), "\t", -1).alias("names"))
    fields = F.split("line", "\t", -1)

    def field(name: str):
        place = F.array_position("names", F.lit(name)).cast("int")
        return F.nullif(F.when(place > 0, F.get(fields, place - 1)), F.lit(""))

    rows = join_file_rows(lines.where("line_no > 1"), heads).select(
        "path", "line_no", *[field(name).alias(name) for name in VARIANT_KEY])
    start = F.col("start_position")
    return rows.withColumn("start_position", F.when(start.rlike(r"^[+-]?\d+$"), start.try_cast("bigint")))


def delivered_mutations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of resequenced deliveries, one per variant and sample, and the invalid deliveries.

    A delivery is a somatic MAF file in ``lines``; line one names its columns in any case.
    It is invalid if it lacks a required column or has no rows (``path, missing, empty``). Of
    several valid deliveries with the same sample, the one with the greatest path counts, and
    in it the first line of each variant. Missing and empty fields are null, and so are whole
    numbers that are none.
    """
    lines = lines.where(F.col("path").endswith(SOMATIC_SUFFIX))
    heads = first_lines(lines).select("path", F.split(F.lower("head"), "\t", -1).alias("names"))
    names = F.coalesce("names", F.array().cast("array<string>"))
    missing = F.filter(F.array(*map(F.lit, REQUIRED_MAF_COLUMNS)), lambda name: ~F.array_contains(names, F.lower(name)))
    filled = lines.where("line_no > 1").select("path", F.lit(False).alias("empty")).distinct()
    checked = (lines.select("path").distinct().join(heads, "path", "left").join(filled, "path", "left")
               .select("path", "names", missing.alias("missing"), F.coalesce("empty", F.lit(True)).alias("empty")))
    valid = (F.size("missing") == 0) & ~F.col("empty")

    fields = F.split("line", "\t", -1)

    def field(name: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int")
        value = F.nullif(F.when(place > 0, F.get(fields, place - 1)), F.lit(""))
        whole = F.when(value.rlike(r"^[+-]?\d+$"), value.try_cast("bigint"))
        return (whole if name in WHOLE_NUMBERS else value).alias(name)

    rows = join_file_rows(lines.where("line_no > 1"), checked.where(valid).select("path", "names")).select(
        "path", "line_no", *map(field, MAF_COLUMNS)).where("tumor_sample_barcode is not null")
    newest = rows.groupBy("tumor_sample_barcode").agg(F.max("path").alias("path"))
    kept = dedupe_variants(rows.join(newest, ["tumor_sample_barcode", "path"], "left_semi"))
    return (kept.withColumn("mutation_status", F.lit("Somatic")).select(*MAF_COLUMNS),
            checked.where(~valid).select("path", "missing", "empty"))


def merge_lineage(lab_files: DataFrame, rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Where each merged variant was taken from, and the copies that it replaced.

    Covers the validated somatic files and the rerun files in ``lines``. The first line by
    path and number is kept. ``loads`` counts input rows, lines loaded twice each time. Rows
    are first counted per line, so repeated loads shrink before they are gathered.
    """
    key = [*VARIANT_KEY, "path", "line_no"]
    first = valid_maf_rows(lab_files, rows, SOMATIC_SUFFIX).select(*key)
    per_line = first.unionByName(rerun_rows(lines)).groupBy(*key).count()
    sources = F.array_sort(F.collect_list(F.struct("path", "line_no")))
    return (per_line.groupBy(*VARIANT_KEY).agg(sources.alias("sources"), F.sum("count").alias("loads"))
            .select(*VARIANT_KEY, F.col("sources")[0]["path"].alias("kept_path"),
                    F.col("sources")[0]["line_no"].alias("kept_line_no"),
                    F.slice("sources", F.lit(2), F.size("sources")).alias("replaced"), "loads"))


def merge_nonsynonymous_mutations(lab_files: DataFrame, rows: DataFrame,
                                  classes: Sequence[str] = NONSYNONYMOUS_CLASSES,
                                  columns: Sequence[str] = MAF_COLUMNS) -> DataFrame:
    """Validated somatic merge restricted to the given variant classes.

    ``columns`` as in ``merge_mutations_checked``, with ``variant_classification`` among them.
    """
    wanted = F.col("variant_classification").isin(list(classes))
    # Other rows may be a variant's first, but only their key and source matter, so they carry no more.
    rest = [c for c in MAF_COLUMNS if c not in {*VARIANT_KEY, "variant_classification"}]
    slim = rows.withColumns({c: F.when(wanted, F.col(c)) for c in rest})
    return merge_mutations_checked(lab_files, slim, status=None, columns=columns).where(wanted)


def merge_germline_mutations(lab_files: DataFrame, rows: DataFrame,
                             columns: Sequence[str] = MAF_COLUMNS) -> DataFrame:
    """Validated germline merge relabelled to the matched normal sample.

    ``columns`` as in ``merge_mutations_checked``, with ``matched_norm_sample_barcode`` among them.
    """
    merged = dedupe_variants(valid_maf_rows(lab_files, rows, GERMLINE_SUFFIX), columns)
    return merged.withColumns({
        "mutation_status": F.lit("Germline"),
        "tumor_sample_barcode": F.col("matched_norm_sample_barcode"),
    }).select(*[c for c in MAF_COLUMNS if c in {*VARIANT_KEY, *columns}])


def merge_somatic_mutations(lab_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every somatic MAF row stacked, status set to Somatic and center to the file's lab."""
    files = maf_files(lab_files, SOMATIC_SUFFIX).select("path", F.col("lab").alias("__lab"))
    return (join_file_rows(rows, files)
            .withColumns({"mutation_status": F.lit("Somatic"), "center": F.col("__lab")})
            .select(*MAF_COLUMNS))


def known_gene_rows(lab_files: DataFrame, rows: DataFrame, keep_source: bool = False) -> DataFrame:
    """Rows of every MAF file whose gene is known (not null, not ``Unknown``)."""
    files = maf_files(lab_files).select("path")
    kept = join_file_rows(rows, files).where(
        F.col("hugo_symbol").isNotNull() & (F.col("hugo_symbol") != "Unknown"))
    extra = ["path", "line_no"] if keep_source else []
    return kept.select(*MAF_COLUMNS, *extra)


def maf_column_order(lab_files: DataFrame) -> DataFrame:
    """Lower-cased header names of all MAF files in order of first appearance."""
    names = (maf_files(lab_files).where(F.col("header").isNotNull())
             .select("path", F.posexplode("header").alias("pos", "name"))
             .select(F.lower("name").alias("column_name"), "path", "pos"))
    return names.groupBy("column_name").agg(F.min(F.struct("path", "pos")).alias("first_seen"))


def is_nonsynonymous(c: str = "variant_classification"):
    return F.coalesce(F.col(c).isin(NONSYNONYMOUS_CLASSES), F.lit(False))


def mutation_burden(merged: DataFrame) -> DataFrame:
    """Per tumor sample: mutations, non-synonymous ones, SNVs and indels."""
    vt = F.col("variant_type")
    return merged.groupBy("tumor_sample_barcode").agg(
        F.count(F.lit(1)).alias("mutations"),
        F.count_if(is_nonsynonymous()).alias("nonsynonymous"),
        F.count_if(vt == "SNP").alias("snvs"),
        F.count_if(vt.isin("INS", "DEL")).alias("indels"))


def mutation_gene_frequency(merged: DataFrame) -> DataFrame:
    """Per known gene: rows, mutated samples, non-synonymous samples and cohort fraction.

    Two grouped stages instead of two distinct counts: rows are first reduced to
    one row per (gene, sample) with its row count and a non-synonymous flag, then
    summed per gene. Both stages combine map-side, so no row is copied per distinct
    aggregate and a gene mutated in most samples is still reduced in every task.
    """
    cohort = merged.select(F.countDistinct("tumor_sample_barcode")).scalar()
    genes = merged.where(F.col("hugo_symbol").isNotNull() & (F.col("hugo_symbol") != "Unknown"))
    per_sample = genes.groupBy("hugo_symbol", "tumor_sample_barcode").agg(
        F.count(F.lit(1)).alias("__rows"), F.bool_or(is_nonsynonymous()).alias("__nonsyn"))
    barcode = F.col("tumor_sample_barcode").isNotNull()
    return (per_sample.groupBy("hugo_symbol").agg(
        F.sum("__rows").alias("mutations"),
        F.count_if(barcode).alias("mutated_samples"),
        F.count_if(barcode & F.col("__nonsyn")).alias("nonsynonymous_samples"))
        .withColumn("fraction", F.col("mutated_samples") / cohort))


def variant_class_summary(somatic: DataFrame) -> DataFrame:
    """Rows and distinct samples per (center, variant class, variant type)."""
    return somatic.groupBy("center", "variant_classification", "variant_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("tumor_sample_barcode").alias("samples"))


def reannotate(rows: DataFrame) -> DataFrame:
    """Re-picks gene and class from each row's effect list, favouring the canonical transcript.

    One row per (path, line_no). Entries are ``;``-separated and their fields
    ``,``-separated: gene, class, protein change, transcript, canonical flag, cDNA
    change. The chosen entry is the first whose flag is ``YES``, else the first
    entry; empty fields give null. Rows without effects keep their gene and class.
    Only the chosen entry is split: a regular expression finds it in the list.
    """
    effects = F.col("all_effects")
    canonical = F.regexp_extract(effects, r"(?:^|;)((?:[^;,]*,){4}YES(?:,[^;]*)?)(?=;|$)", 1)
    has_effects = effects.isNotNull() & (effects != "")
    # The regular expression runs once per row in its own projection; the fields
    # below read its result instead of repeating it in every branch.
    found = rows.select("path", "line_no", "hugo_symbol", "variant_classification",
                        has_effects.alias("__has"), canonical.alias("__canonical"),
                        F.substring_index(effects, ";", 1).alias("__first"))
    chosen = F.split(F.when(F.col("__canonical") != "", F.col("__canonical"))
                     .otherwise(F.col("__first")), ",")
    has_effects = F.col("__has")

    def field(i: int):
        return F.nullif(F.try_element_at(chosen, F.lit(i)), F.lit(""))

    picked = found.select(
        "path", "line_no",
        F.when(has_effects, field(1)).otherwise(F.col("hugo_symbol")).alias("hugo_symbol"),
        F.when(has_effects, field(2)).otherwise(F.col("variant_classification"))
        .alias("variant_classification"),
        F.when(has_effects, field(4)).alias("transcript"))
    # Rows with the same (path, line_no) are copies, so their picks agree: parse
    # first, then a distinct over the narrow result (a hash aggregate on its
    # columns) leaves one row per (path, line_no) without shuffling effect lists.
    return picked.distinct()


def approx_mutated_samples(rows: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per gene, a HyperLogLog estimate of its distinct mutated samples.

    The sketch is built per task and merged, so a gene mutated in a huge number of samples
    never needs its sample set in one place. A gene with few samples has a small sketch; no
    sketch has more than ``2 ** sketch_bits`` registers (standard error 0.7 % at 14 bits).
    """
    return (rows.where(F.col("hugo_symbol").isNotNull())
            .groupBy("hugo_symbol")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tumor_sample_barcode", sketch_bits))
                 .alias("samples_estimate")))


def top_mutated_genes(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Genes holding at least ``share`` of all rows with a gene, with their row counts.

    The per-gene counts are partial aggregates combined before the shuffle; their
    size is bounded by the number of genes, and the total is a scalar subquery.
    """
    genes = rows.where(F.col("hugo_symbol").isNotNull())
    total = genes.select(F.count(F.lit(1))).scalar()
    return (genes.groupBy("hugo_symbol").agg(F.count(F.lit(1)).alias("rows_estimate"))
            .where(F.col("rows_estimate") >= total * share))


_COLS = ", ".join(MAF_COLUMNS)
_REQUIRED = ", ".join(f"'{c}'" for c in REQUIRED_MAF_COLUMNS)
_NONSYN = ", ".join(f"'{c}'" for c in NONSYNONYMOUS_CLASSES)


def checked_merge_sql(suffix: str) -> str:
    """Common table expressions of the validated merge; ``deduped`` has its rows."""
    return f"""
checked AS (
  SELECT f.path,
         list_filter([{_REQUIRED}], lambda r: NOT list_contains(coalesce(f.header, []), r)) AS missing,
         f.path NOT IN (SELECT path FROM maf_rows) AS empty
  FROM lab_files f WHERE f.kind = 'maf' AND f.file_name LIKE '%{suffix}'),
valid AS (
  SELECT m.* FROM maf_rows m JOIN checked c USING (path) WHERE len(c.missing) = 0 AND NOT c.empty),
deduped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY chromosome, start_position, tumor_sample_barcode, reference_allele,
                   tumor_seq_allele2 ORDER BY path, line_no) AS rn
    FROM valid) WHERE rn = 1)"""


# DuckDB oracles over the raw tables, stating what each job returns.
MAF_VALIDATION_FAILURES_SQL = f"""
SELECT f.path,
       list_filter([{_REQUIRED}], lambda r: NOT list_contains(coalesce(f.header, []), r)) AS missing,
       f.path NOT IN (SELECT path FROM maf_rows) AS empty
FROM lab_files f WHERE f.kind = 'maf'
  AND (len(list_filter([{_REQUIRED}], lambda r: NOT list_contains(coalesce(f.header, []), r))) > 0
       OR f.path NOT IN (SELECT path FROM maf_rows))
"""

MERGE_MUTATIONS_CHECKED_SQL = "WITH " + checked_merge_sql(SOMATIC_SUFFIX) + f"""
SELECT {_COLS.replace('mutation_status', "'Somatic' AS mutation_status")} FROM deduped
"""

MERGE_NONSYNONYMOUS_MUTATIONS_SQL = "WITH " + checked_merge_sql(SOMATIC_SUFFIX) + f"""
SELECT {_COLS} FROM deduped WHERE variant_classification IN ({_NONSYN})
"""

MERGE_GERMLINE_MUTATIONS_SQL = "WITH " + checked_merge_sql(GERMLINE_SUFFIX) + f"""
SELECT {_COLS.replace('mutation_status', "'Germline' AS mutation_status")
        .replace('tumor_sample_barcode,', 'matched_norm_sample_barcode AS tumor_sample_barcode,', 1)}
FROM deduped
"""

MERGE_SOMATIC_MUTATIONS_SQL = f"""
SELECT {_COLS.replace('mutation_status', "'Somatic' AS mutation_status")
        .replace('center', 'f.lab AS center', 1)}
FROM maf_rows m JOIN lab_files f ON f.path = m.path
WHERE f.kind = 'maf' AND f.file_name LIKE '%{SOMATIC_SUFFIX}'
"""

MERGE_MUTATIONS_KNOWN_GENES_SQL = f"""
SELECT {_COLS} FROM maf_rows m
WHERE m.path IN (SELECT path FROM lab_files WHERE kind = 'maf')
  AND m.hugo_symbol IS NOT NULL AND m.hugo_symbol <> 'Unknown'
"""

MUTATION_BURDEN_PER_SAMPLE_SQL = f"""
SELECT tumor_sample_barcode, count(*) AS mutations,
       count(*) FILTER (WHERE variant_classification IN ({_NONSYN})) AS nonsynonymous,
       count(*) FILTER (WHERE variant_type = 'SNP') AS snvs,
       count(*) FILTER (WHERE variant_type IN ('INS', 'DEL')) AS indels
FROM ({MERGE_MUTATIONS_CHECKED_SQL}) m GROUP BY tumor_sample_barcode
"""

MUTATION_GENE_FREQUENCY_SQL = f"""
WITH m AS ({MERGE_MUTATIONS_CHECKED_SQL}),
cohort AS (SELECT count(DISTINCT tumor_sample_barcode) AS n FROM m)
SELECT hugo_symbol, count(*) AS mutations,
       count(DISTINCT tumor_sample_barcode) AS mutated_samples,
       count(DISTINCT CASE WHEN variant_classification IN ({_NONSYN}) THEN tumor_sample_barcode END)
         AS nonsynonymous_samples,
       count(DISTINCT tumor_sample_barcode) / (SELECT n FROM cohort) AS fraction
FROM m WHERE hugo_symbol IS NOT NULL AND hugo_symbol <> 'Unknown'
GROUP BY hugo_symbol
"""

VARIANT_CLASS_SUMMARY_SQL = f"""
SELECT center, variant_classification, variant_type, count(*) AS rows,
       count(DISTINCT tumor_sample_barcode) AS samples
FROM ({MERGE_SOMATIC_MUTATIONS_SQL}) s
GROUP BY center, variant_classification, variant_type
"""

REANNOTATE_MUTATIONS_SQL = """
WITH one AS (SELECT DISTINCT ON (path, line_no) * FROM maf_rows),
parsed AS (
  SELECT path, line_no, hugo_symbol, variant_classification, all_effects,
         list_transform(string_split(all_effects, ';'), lambda e: string_split(e, ',')) AS entries
  FROM one),
chosen AS (
  SELECT *, coalesce(list_filter(entries, lambda f: f[5] = 'YES')[1], entries[1]) AS c FROM parsed)
SELECT path, line_no,
       CASE WHEN all_effects IS NULL OR all_effects = '' THEN hugo_symbol ELSE nullif(c[1], '') END
         AS hugo_symbol,
       CASE WHEN all_effects IS NULL OR all_effects = '' THEN variant_classification
            ELSE nullif(c[2], '') END AS variant_classification,
       CASE WHEN all_effects IS NULL OR all_effects = '' THEN NULL ELSE nullif(c[4], '') END
         AS transcript
FROM chosen
"""

MERGE_MUTATIONS_CHECKED_SOURCE_SQL = "WITH " + checked_merge_sql(SOMATIC_SUFFIX) + """
SELECT tumor_sample_barcode, path, line_no FROM deduped
"""

MERGE_LINEAGE_SQL = "WITH " + checked_merge_sql(SOMATIC_SUFFIX) + f""",
heads AS (SELECT path, string_split(lower(line), chr(9)) AS names FROM text_lines
          WHERE line_no = 1 AND ends_with(path, '{SOMATIC_SUFFIX}')),
fields AS (SELECT path, line_no, names, string_split(line, chr(9)) AS f
           FROM text_lines JOIN heads USING (path) WHERE line_no > 1),
reruns AS (
  SELECT {", ".join(f"nullif(f[list_position(names, '{c}')], '') AS {c}" for c in VARIANT_KEY)}, path, line_no
  FROM fields),
lines AS (
  SELECT {", ".join(VARIANT_KEY)}, path, line_no FROM valid
  UNION ALL SELECT chromosome, CASE WHEN regexp_full_match(start_position, '[+-]?[0-9]+')
                                    THEN CAST(start_position AS BIGINT) END,
                   tumor_sample_barcode, reference_allele, tumor_seq_allele2, path, line_no FROM reruns),
gathered AS (
  SELECT {", ".join(VARIANT_KEY)}, list_sort(list(DISTINCT {{'path': path, 'line_no': line_no}})) AS s,
         count(*) AS loads
  FROM lines GROUP BY ALL)
SELECT {", ".join(VARIANT_KEY)}, s[1].path AS kept_path, s[1].line_no AS kept_line_no,
       list_transform(s[2:], lambda x: [x.path, CAST(x.line_no AS VARCHAR)]) AS replaced, loads
FROM gathered
"""
