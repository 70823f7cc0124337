"""Gene-by-sample matrices: expression, copy number, compendium and RSEM counts.

Matrices stay long, one row per (gene, sample) cell, until they are written.
Per-sample files are stacked after a header check. The "last row wins" rule for
repeated genes is a grouped ``max_by`` over the (path, line_no) source order; it
combines map-side, so a hot gene or sample is reduced in every task. Per-gene
z-scores use a window over each gene's cells, at most one per sample. The gene
dictionary is bounded by the genome and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.ids import contrast_prefix, rna_id_from_filename, strip_numeric_x
from cohortkit.functions.text import map_number
from cohortkit.operators.genes import attach_entrez, gene_pairs, resolve_aliases, sorted_gene_map
from cohortkit.operators.joins import join_file_rows
from cohortkit.operators.rows import last_value
from cohortkit.sources.lab_files import accepted_files, files_of_kind, vcf_role_ids

def per_sample_cells(measurements: DataFrame, lab_files: DataFrame, kind: str,
                     value: str | None = None) -> DataFrame:
    """Cells of header-accepted per-sample files of ``kind``: last line per gene and sample.

    ``value`` overrides the measured value column (for example a value parsed
    from the row's attributes). Rows without a gene name are ignored.
    """
    files = accepted_files(lab_files, measurements, kind).select("path", "sample_id")
    cells = join_file_rows(measurements, files).where(F.col("gene_name").isNotNull())
    if value is not None:
        cells = cells.withColumn("value", F.expr(value) if isinstance(value, str) else value)
    return last_value(cells, ["gene_name", "sample_id"], "value", ["path", "line_no"])


def accepted_samples(measurements: DataFrame, lab_files: DataFrame, kind: str) -> DataFrame:
    """Samples of every accepted file of ``kind``, header-only files included."""
    return accepted_files(lab_files, measurements, kind).select("sample_id", "path")


def expression_profile(measurements: DataFrame, lab_files: DataFrame,
                       dictionary: DataFrame) -> DataFrame:
    """Entrez-keyed expression cells; unmapped genes and null IDs are dropped."""
    cells = per_sample_cells(measurements, lab_files, "expression")
    keyed = attach_entrez(cells, gene_pairs(dictionary), "gene_name", keep_unmapped=False)
    return keyed.select(F.col("gene_name").alias("hugo_symbol"), "entrez_gene_id",
                        "sample_id", "value")


def copy_number_profile(measurements: DataFrame, lab_files: DataFrame, dictionary: DataFrame,
                        log2fc: bool = False) -> DataFrame:
    """Entrez-keyed copy-number cells; unmapped genes stay with a null ID.

    With ``log2fc`` the value is the ``LOG2FC`` entry of each row's attribute map
    instead of the copy-number column.
    """
    value = map_number("attributes", "LOG2FC") if log2fc else None
    cells = per_sample_cells(measurements, lab_files, "copy_number", value)
    keyed = attach_entrez(cells, gene_pairs(dictionary), "gene_name", keep_unmapped=True)
    return keyed.select(F.col("gene_name").alias("hugo_symbol"), "entrez_gene_id",
                        "sample_id", "value")


def gene_stats(profile: DataFrame, with_sd: bool) -> DataFrame:
    """Per (symbol, ID): cells, cells with a value, and mean/sd/min/max of the values."""
    aggs = [F.count(F.lit(1)).alias("samples"), F.count("value").alias("measured"),
            F.avg("value").alias("mean")]
    if with_sd:
        aggs.append(F.stddev_samp("value").alias("sd"))
    aggs += [F.min("value").alias("min"), F.max("value").alias("max")]
    return profile.groupBy("hugo_symbol", "entrez_gene_id").agg(*aggs)


def expression_zscores(profile: DataFrame) -> DataFrame:
    """Per-gene z-scores of ``log2(value + 1)`` over all samples of the profile.

    Null when the value is null, when ``value + 1`` is not positive, or when the
    sample standard deviation is zero or undefined. The statistics are windows over
    each gene's cells: the profile is computed once and shuffled once by gene, and
    a window partition holds one gene's cells, at most one per sample.
    """
    keys = ["hugo_symbol", "entrez_gene_id"]
    gene = Window.partitionBy(*keys)
    x = F.when(F.col("value") + 1 > 0, F.log2(F.col("value") + 1))
    logged = profile.select(*keys, "sample_id", x.alias("x"))
    stats = logged.select(*keys, "sample_id", "x", F.avg("x").over(gene).alias("mu"),
                          F.stddev_samp("x").over(gene).alias("sd"))
    z = F.when(F.col("sd") != 0, (F.col("x") - F.col("mu")) / F.col("sd"))
    return stats.select(*keys, "sample_id", z.alias("zscore"))


def matrix_cells(measurements: DataFrame, lab_files: DataFrame, lab: str) -> DataFrame:
    """Cells of the wide matrix files of one lab, with their file's path."""
    files = files_of_kind(lab_files, "matrix").where(F.col("lab") == lab).select("path")
    return join_file_rows(measurements, files)


def annotated_matrix(measurements: DataFrame, lab_files: DataFrame, dictionary: DataFrame,
                     lab: str = "COMPENDIUM") -> DataFrame:
    """Matrix cells with Entrez IDs beside symbols; unmatched symbols keep a null ID."""
    cells = matrix_cells(measurements, lab_files, lab)
    keyed = attach_entrez(cells, gene_pairs(dictionary), "gene_name", keep_unmapped=True)
    return keyed.select(F.col("gene_name").alias("hugo_symbol"), "entrez_gene_id", "line_no",
                        F.col("sample_column").alias("sample_id"), "value")


def registered_matrix(measurements: DataFrame, lab_files: DataFrame, dictionary: DataFrame,
                      crosswalk: DataFrame, lab: str = "VEGA") -> DataFrame:
    """Contrast-keyed matrix cells restricted to columns known in the crosswalk."""
    cells = matrix_cells(measurements, lab_files, lab).withColumn(
        "sample_id", strip_numeric_x("sample_column"))
    known = crosswalk.select(contrast_prefix("contrast_id").alias("__prefix")).distinct()
    cells = cells.join(known, F.col("sample_id") == F.col("__prefix"), "left_semi")
    keyed = attach_entrez(cells, gene_pairs(dictionary), "gene_name", keep_unmapped=True)
    return keyed.select(F.col("gene_name").alias("hugo_symbol"), "entrez_gene_id", "line_no",
                        "sample_id", "value")


def gene_map(dictionary: DataFrame) -> DataFrame:
    return sorted_gene_map(dictionary)


def synonym_resolved_gene_map(measurements: DataFrame, dictionary: DataFrame) -> DataFrame:
    return resolve_aliases(measurements, dictionary)


def files_containing(files: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Pairs (file, id) where the file name contains the id, as an equi-join.

    Every substring of each file name with the length of some ID is generated
    (the set of ID lengths is tiny) and joined to the IDs by equality. That is
    exact for "contains" and avoids a nested-loop join of files with IDs.
    """
    lengths = ids.select(F.collect_set(F.length(id_col))).scalar()
    name_len = F.length("file_name")
    cands = (files.withColumn("__len", F.explode(lengths))
             .where(name_len >= F.col("__len"))
             .withColumn("__pos", F.explode(F.sequence(F.lit(1), name_len - F.col("__len") + 1)))
             .withColumn(id_col, F.substring(F.col("file_name"), F.col("__pos"), F.col("__len")))
             .drop("__len", "__pos"))
    return cands.join(ids.select(id_col).distinct(), id_col).distinct()


def contrast_files(lab_files: DataFrame, crosswalk: DataFrame, suffix: str) -> DataFrame:
    """Per contrast ID, the greatest path among files ending ``suffix`` that contain it."""
    vcfs = lab_files.where(F.col("file_name").endswith(suffix)).select("path", "file_name")
    pairs = files_containing(vcfs, crosswalk.select("contrast_id"), "contrast_id")
    return pairs.groupBy("contrast_id").agg(F.max("path").alias("path"))


def rsem_file_contrasts(lab_files: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each RSEM file with the contrast whose somatic VCF names its RNA ID as TUMOR_RNA."""
    rsem = files_of_kind(lab_files, "rsem").select(
        "path", rna_id_from_filename("file_name").alias("rna_id"))
    somatic = contrast_files(lab_files, crosswalk, "som.vcf.gz")
    rna = vcf_role_ids(lab_files.select("path", "meta_lines")).select("path", "tumor_rna_id")
    contrast_rna = somatic.join(rna, "path").select("contrast_id", "tumor_rna_id")
    return (rsem.join(contrast_rna, F.col("rna_id") == F.col("tumor_rna_id"), "left")
            .select("path", "rna_id", "contrast_id"))


def rsem_gene_counts(quant: DataFrame, lab_files: DataFrame, crosswalk: DataFrame,
                     dictionary: DataFrame) -> DataFrame:
    """Gene-by-contrast expected counts summed over transcripts, keyed by Entrez ID."""
    files = rsem_file_contrasts(lab_files, crosswalk).where(F.col("contrast_id").isNotNull())
    rows = join_file_rows(quant.select("path", "gene_id", "expected_count"),
                          files.select("path", "contrast_id"))
    sums = rows.groupBy("gene_id", "contrast_id").agg(F.sum("expected_count").alias("expected_count"))
    keyed = attach_entrez(sums, gene_pairs(dictionary), "gene_id", keep_unmapped=False)
    return keyed.select("gene_id", "entrez_gene_id", F.col("contrast_id").alias("sample_id"),
                        "expected_count")


def contrast_matrix_cells(measurements: DataFrame, lab_files: DataFrame,
                          dictionary: DataFrame, lab: str = "VEGA") -> DataFrame:
    """Existing contrast matrix cells with mapped Entrez IDs (unmapped dropped)."""
    cells = matrix_cells(measurements, lab_files, lab).withColumn(
        "sample_id", strip_numeric_x("sample_column"))
    return attach_entrez(cells, gene_pairs(dictionary), "gene_name", keep_unmapped=False)


def merge_matrices(old_cells: DataFrame, new_cells: DataFrame,
                   fail_on_shared: bool = False) -> DataFrame:
    """Full outer join of two long matrices on Entrez ID, expressed on cells.

    ``old_cells`` and ``new_cells`` carry ``entrez_gene_id``, ``row_key`` (what
    identifies a matrix row), ``sample_id`` and ``value``. An ID with m old and n
    new rows yields m * n combined rows; each old cell therefore appears n times
    and each new cell m times (once when its ID is on one side only). Both inputs
    are read once: their cells are stacked with a side flag, and a window per ID
    (holding that gene's cells) counts each side's rows, so no row pairs are
    formed. With ``fail_on_shared`` a sample present in both inputs fails the
    query; only the two lists of distinct names are compared for that.
    """
    cols = ["entrez_gene_id", "row_key", "sample_id", "value"]
    both = (old_cells.select(*cols).withColumn("__side", F.lit(0))
            .unionByName(new_cells.select(*cols).withColumn("__side", F.lit(1))))
    if fail_on_shared:
        names = [cells.select("sample_id").distinct() for cells in (old_cells, new_cells)]
        shared = names[0].join(names[1], "sample_id", "left_semi").select(F.count("*")).scalar()
        failure = F.when(shared > 0, F.raise_error(F.lit("a sample is present in both matrices")))
        both = both.withColumn("value", F.coalesce(failure.cast("double"), F.col("value")))
    gene = Window.partitionBy("entrez_gene_id")
    side = F.col("__side")
    old_rows = F.size(F.collect_set(F.when(side == 0, F.col("row_key"))).over(gene))
    new_rows = F.size(F.collect_set(F.when(side == 1, F.col("row_key"))).over(gene))
    other = F.when(side == 0, new_rows).otherwise(old_rows)
    times = F.when(F.col("entrez_gene_id").isNull(), F.lit(1)).otherwise(F.greatest(other, F.lit(1)))
    return (both.withColumn("__times", times)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select("entrez_gene_id", "sample_id", "value"))


def rsem_merged_expression(quant: DataFrame, lab_files: DataFrame, crosswalk: DataFrame,
                           dictionary: DataFrame, measurements: DataFrame) -> DataFrame:
    """RSEM gene counts merged into the existing contrast matrix by Entrez ID.

    A sample present in both matrices fails the query.
    """
    old = contrast_matrix_cells(measurements, lab_files, dictionary).select(
        "entrez_gene_id", F.struct("path", "line_no").alias("row_key"), "sample_id", "value")
    new = rsem_gene_counts(quant, lab_files, crosswalk, dictionary).select(
        "entrez_gene_id", F.struct(F.col("gene_id").alias("path"),
                                   F.lit(None).cast("bigint").alias("line_no")).alias("row_key"),
        "sample_id", F.col("expected_count").alias("value"))
    return merge_matrices(old, new, fail_on_shared=True)


def expression_quantiles(measurements: DataFrame, lab_files: DataFrame,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each gene's expression values.

    Every line of every expression file counts. ``percentile_approx`` returns
    values present in the input with rank error at most ``n / accuracy``, in one
    mergeable sketch per gene, so no gene's values are ever sorted together.
    """
    files = files_of_kind(lab_files, "expression").select("path")
    values = (join_file_rows(measurements, files)
              .where(F.col("gene_name").isNotNull() & F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (values.groupBy("gene_name").agg(F.count("value").alias("n"), q.alias("q"))
            .select("gene_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def accepted_files_sql(kind: str, rows_table: str = "gene_measurements") -> str:
    return f"""
files AS (SELECT path, file_name, header FROM lab_files WHERE kind = '{kind}'),
ref AS (SELECT first(header ORDER BY path) AS ref_header FROM files
        WHERE path IN (SELECT path FROM {rows_table})),
accepted AS (SELECT f.path, split_part(f.file_name, '.', 1) AS sample_id
             FROM files f, ref WHERE f.header = ref.ref_header)"""


def _profile_sql(kind: str, value: str, keep_unmapped: bool) -> str:
    genes_where = "" if keep_unmapped else "WHERE entrezgene_id IS NOT NULL"
    join = "LEFT JOIN" if keep_unmapped else "JOIN"
    return "WITH " + accepted_files_sql(kind) + f""",
cells AS (
  SELECT m.gene_name, a.sample_id, {value} AS value,
         row_number() OVER (PARTITION BY m.gene_name, a.sample_id
                            ORDER BY m.path DESC, m.line_no DESC) AS rn
  FROM gene_measurements m JOIN accepted a USING (path) WHERE m.gene_name IS NOT NULL),
genes AS (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary {genes_where})
SELECT c.gene_name AS hugo_symbol, g.entrezgene_id AS entrez_gene_id, c.sample_id, c.value
FROM cells c {join} genes g ON c.gene_name = g.hgnc_symbol WHERE c.rn = 1
"""


# DuckDB oracles over the raw tables, stating what each job returns.
EXPRESSION_PROFILE_SQL = _profile_sql("expression", "m.value", keep_unmapped=False)

COPY_NUMBER_PROFILE_SQL = _profile_sql("copy_number", "m.value", keep_unmapped=True)

COPY_NUMBER_LOG2FC_PROFILE_SQL = _profile_sql(
    "copy_number",
    "TRY_CAST(nullif(regexp_extract(m.attributes, '[\"'']LOG2FC[\"'']\\s*:\\s*[\"'']?([^,}\"'']*)', 1), '') AS DOUBLE)",
    keep_unmapped=True)

EXPRESSION_GENE_STATS_SQL = f"""
SELECT hugo_symbol, entrez_gene_id, count(*) AS samples, count(value) AS measured,
       avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min, max(value) AS max
FROM ({EXPRESSION_PROFILE_SQL}) p GROUP BY hugo_symbol, entrez_gene_id
"""

COPY_NUMBER_GENE_STATS_SQL = f"""
SELECT hugo_symbol, entrez_gene_id, count(*) AS samples, count(value) AS measured,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM ({COPY_NUMBER_PROFILE_SQL}) p GROUP BY hugo_symbol, entrez_gene_id
"""

EXPRESSION_ZSCORES_SQL = f"""
WITH p AS ({EXPRESSION_PROFILE_SQL}),
x AS (SELECT *, CASE WHEN value + 1 > 0 THEN log2(value + 1) END AS x FROM p),
s AS (SELECT *, avg(x) OVER (PARTITION BY hugo_symbol, entrez_gene_id) AS mu,
             stddev_samp(x) OVER (PARTITION BY hugo_symbol, entrez_gene_id) AS sd FROM x)
SELECT hugo_symbol, entrez_gene_id, sample_id,
       CASE WHEN sd <> 0 THEN (x - mu) / sd END AS zscore FROM s
"""

ANNOTATED_EXPRESSION_MATRIX_SQL = """
WITH genes AS (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary)
SELECT m.gene_name AS hugo_symbol, g.entrezgene_id AS entrez_gene_id, m.line_no,
       m.sample_column AS sample_id, m.value
FROM gene_measurements m
JOIN lab_files f ON f.path = m.path AND f.kind = 'matrix' AND f.lab = 'COMPENDIUM'
LEFT JOIN genes g ON m.gene_name = g.hgnc_symbol
"""

REGISTERED_EXPRESSION_MATRIX_SQL = """
WITH genes AS (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary),
cells AS (
  SELECT m.gene_name, m.line_no, m.value,
         CASE WHEN regexp_matches(m.sample_column, '^X[0-9]') THEN substr(m.sample_column, 2)
              ELSE m.sample_column END AS sample_id
  FROM gene_measurements m
  JOIN lab_files f ON f.path = m.path AND f.kind = 'matrix' AND f.lab = 'VEGA')
SELECT c.gene_name AS hugo_symbol, g.entrezgene_id AS entrez_gene_id, c.line_no, c.sample_id, c.value
FROM cells c LEFT JOIN genes g ON c.gene_name = g.hgnc_symbol
WHERE c.sample_id IN (SELECT substr(contrast_id, 1, 8) FROM patient_crosswalk)
"""

GENE_MAP_SQL = """
SELECT hgnc_symbol AS hugo_symbol, entrezgene_id AS entrez_gene_id,
       row_number() OVER (ORDER BY hgnc_symbol, entrezgene_id NULLS LAST) AS position
FROM (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary)
"""

SYNONYM_RESOLVED_GENE_MAP_SQL = """
WITH names AS (
  SELECT DISTINCT gene_name FROM gene_measurements
  WHERE gene_name IS NOT NULL AND gene_name NOT IN (SELECT hgnc_symbol FROM gene_dictionary)),
aliases AS (SELECT DISTINCT external_synonym, hgnc_symbol FROM gene_dictionary
            WHERE external_synonym IS NOT NULL),
ids AS (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary WHERE entrezgene_id IS NOT NULL)
SELECT n.gene_name, a.hgnc_symbol AS resolved_symbol, i.entrezgene_id AS entrez_gene_id
FROM names n LEFT JOIN aliases a ON a.external_synonym = n.gene_name
LEFT JOIN ids i ON i.hgnc_symbol = a.hgnc_symbol
"""

_CONTRAST_RNA_SQL = """
somatic AS (
  SELECT c.contrast_id, max(f.path) AS path
  FROM (SELECT DISTINCT contrast_id FROM patient_crosswalk) c
  JOIN lab_files f ON f.file_name LIKE '%som.vcf.gz' AND contains(f.file_name, c.contrast_id)
  GROUP BY c.contrast_id),
rna_line AS (
  SELECT path, list_filter(meta_lines, lambda l: starts_with(l, '##SAMPLE=<ID=TUMOR_RNA,'))[1] AS line
  FROM lab_files),
rna AS (
  SELECT path, CASE WHEN regexp_matches(inner_text, '(^|,)File=')
                    THEN split_part(regexp_extract(inner_text, '(^|,)File=([^,]*)', 2), '.', 1) END AS tumor_rna_id
  FROM (SELECT path, translate(regexp_extract(line, '<([^>]*)', 1), '"[''', '') AS inner_text
        FROM rna_line)),
contrast_rna AS (SELECT s.contrast_id, r.tumor_rna_id FROM somatic s JOIN rna r USING (path)),
rsem AS (
  SELECT path, CASE WHEN len(string_split(file_name, '_')) >= 6
                    THEN split_part(string_split(file_name, '_')[6], '.', 1) END AS rna_id
  FROM lab_files WHERE kind = 'rsem'),
file_contrasts AS (
  SELECT r.path, r.rna_id, c.contrast_id FROM rsem r LEFT JOIN contrast_rna c ON r.rna_id = c.tumor_rna_id)
"""

RSEM_FILE_CONTRASTS_SQL = "WITH " + _CONTRAST_RNA_SQL + "SELECT * FROM file_contrasts"

RSEM_GENE_COUNTS_SQL = "WITH " + _CONTRAST_RNA_SQL + """,
sums AS (
  SELECT q.gene_id, f.contrast_id, sum(q.expected_count) AS expected_count
  FROM transcript_quant q JOIN file_contrasts f USING (path)
  WHERE f.contrast_id IS NOT NULL GROUP BY q.gene_id, f.contrast_id),
genes AS (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary WHERE entrezgene_id IS NOT NULL)
SELECT s.gene_id, g.entrezgene_id AS entrez_gene_id, s.contrast_id AS sample_id, s.expected_count
FROM sums s JOIN genes g ON s.gene_id = g.hgnc_symbol
"""

RSEM_MERGED_EXPRESSION_SQL = """
WITH new_cells AS (""" + RSEM_GENE_COUNTS_SQL + """),
genes AS (SELECT DISTINCT hgnc_symbol, entrezgene_id FROM gene_dictionary WHERE entrezgene_id IS NOT NULL),
old_cells AS (
  SELECT g.entrezgene_id AS entrez_gene_id, m.path, m.line_no, m.value,
         CASE WHEN regexp_matches(m.sample_column, '^X[0-9]') THEN substr(m.sample_column, 2)
              ELSE m.sample_column END AS sample_id
  FROM gene_measurements m
  JOIN lab_files f ON f.path = m.path AND f.kind = 'matrix' AND f.lab = 'VEGA'
  JOIN genes g ON m.gene_name = g.hgnc_symbol),
old_rows AS (SELECT DISTINCT entrez_gene_id, path, line_no FROM old_cells),
new_rows AS (SELECT DISTINCT entrez_gene_id, gene_id FROM new_cells),
combined AS (
  SELECT coalesce(o.entrez_gene_id, n.entrez_gene_id) AS entrez_gene_id,
         o.path, o.line_no, n.gene_id
  FROM old_rows o FULL OUTER JOIN new_rows n ON o.entrez_gene_id = n.entrez_gene_id)
SELECT c.entrez_gene_id, oc.sample_id, oc.value
FROM combined c JOIN old_cells oc
  ON oc.entrez_gene_id = c.entrez_gene_id AND oc.path = c.path AND oc.line_no = c.line_no
UNION ALL
SELECT c.entrez_gene_id, nc.sample_id, nc.expected_count
FROM combined c JOIN new_cells nc ON nc.entrez_gene_id = c.entrez_gene_id AND nc.gene_id = c.gene_id
"""
