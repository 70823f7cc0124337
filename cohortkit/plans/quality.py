"""Data-quality reports over the raw inputs: duplicates, file inventory, headers, rejects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType

from cohortkit.sources.lab_files import header_census, header_checked, files_of_kind

# The data table holding the rows of each kind of lab file.
ROWS_TABLE_OF_KIND = {
    "structural": "structural_calls",
    "expression": "gene_measurements",
    "copy_number": "gene_measurements",
    "matrix": "gene_measurements",
    "rsem": "transcript_quant",
    "maf": "maf_rows",
}


def row_digest(texts: Sequence[Column], values: Sequence[Column]) -> Column:
    """SHA-256 of a row's ``texts`` and of ``values`` that are written without commas, nulls marked.

    The values and the lengths of the texts stand in front, so no two rows read alike. No two
    inputs with the same SHA-256 are known.
    """
    front = [F.coalesce(c.cast("string"), F.lit("-")) for c in [*values, *map(F.octet_length, texts)]]
    return F.unhex(F.sha2(F.concat_ws("", F.concat_ws(",", *front), F.lit(";"), *texts), 256))


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows over all columns (nulls equal) and repeats.

    Each table is grouped once; the group counts give both numbers in one pass. Texts and
    numbers are shuffled as one digest of 32 bytes, however wide a row is, and other columns as
    they are. Rows seldom repeat, so they are dealt out by their digest before they are grouped:
    a task then holds its share of the rows, not all that it reads.
    """
    parts = []
    for name, df in tables.items():
        texts = [f.name for f in df.schema.fields if f.dataType == StringType()]
        whole = [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]
        levels = [f.name for f in df.schema.fields if f.dataType == DoubleType()]
        rest = [c for c in df.columns if c not in {*texts, *whole, *levels}]
        # Equal numbers may be written differently, as 0.0 and -0.0; adding 0.0 makes them one.
        digest = row_digest([F.col(c) for c in texts],
                            [*map(F.col, whole), *[F.col(c) + F.lit(0.0) for c in levels]])
        rows = df if len(rest) == len(df.columns) else df.select(
            digest.alias("__digest"), *rest).repartition("__digest")
        groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def file_inventory(lab_files: DataFrame, data: Mapping[str, DataFrame]) -> DataFrame:
    """Per (lab, kind): files, bytes, header-only files and the modification time span.

    ``data`` maps data-table names to tables with a ``path`` column.
    """
    present = None
    for table, df in data.items():
        part = df.select("path").distinct().withColumn("__table", F.lit(table))
        present = part if present is None else present.unionByName(part)
    kind_table = F.create_map(*[x for k, t in ROWS_TABLE_OF_KIND.items() for x in (F.lit(k), F.lit(t))])
    files = lab_files.withColumn("__table", F.try_element_at(kind_table, F.col("kind")))
    marked = files.join(present.withColumn("__has_rows", F.lit(True)), ["path", "__table"], "left")
    empty = F.col("__table").isNotNull() & F.col("__has_rows").isNull()
    return marked.groupBy("lab", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.count_if(empty).alias("empty_files"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"))


def rejected_files(lab_files: DataFrame, calls: DataFrame, measurements: DataFrame) -> DataFrame:
    """Files whose header differs from their group's reference header."""
    structural = header_checked(files_of_kind(lab_files, "structural"), calls, ["lab"])
    expression = header_checked(files_of_kind(lab_files, "expression"), measurements)
    copy_number = header_checked(files_of_kind(lab_files, "copy_number"), measurements)
    cols = ["path", "kind", "lab", "header"]
    return (structural.where("rejected").select(*cols)
            .unionByName(expression.where("rejected").select(*cols))
            .unionByName(copy_number.where("rejected").select(*cols)))


def census(lab_files: DataFrame) -> DataFrame:
    return header_census(lab_files)


# DuckDB oracles over the raw tables, stating what each job returns.
def duplicate_rows_sql(tables: list[str]) -> str:
    parts = [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
             f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows" for t in tables]
    return ("SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM ("
            + " UNION ALL ".join(parts) + ")")


FILE_INVENTORY_SQL = """
WITH present AS (
  SELECT DISTINCT path, 'structural_calls' AS t FROM structural_calls
  UNION ALL SELECT DISTINCT path, 'gene_measurements' FROM gene_measurements
  UNION ALL SELECT DISTINCT path, 'transcript_quant' FROM transcript_quant
  UNION ALL SELECT DISTINCT path, 'maf_rows' FROM maf_rows),
files AS (
  SELECT *, CASE kind WHEN 'structural' THEN 'structural_calls' WHEN 'expression' THEN 'gene_measurements'
                      WHEN 'copy_number' THEN 'gene_measurements' WHEN 'matrix' THEN 'gene_measurements'
                      WHEN 'rsem' THEN 'transcript_quant' WHEN 'maf' THEN 'maf_rows' END AS t
  FROM lab_files)
SELECT lab, kind, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE t IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM present p WHERE p.path = f.path AND p.t = f.t)) AS empty_files,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM files f GROUP BY lab, kind
"""

HEADER_CENSUS_SQL = """
WITH names AS (
  SELECT kind, path, unnest(header) AS column_name, generate_subscripts(header, 1) AS pos
  FROM lab_files WHERE header IS NOT NULL),
firsts AS (
  SELECT kind, column_name, min((path, pos)) AS f, count(DISTINCT path) AS files
  FROM names GROUP BY kind, column_name)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY f) AS INTEGER) AS position,
       column_name, files
FROM firsts
"""

REJECTED_FILES_SQL = """
WITH groups AS (
  SELECT path, kind, lab, header, CASE WHEN kind = 'structural' THEN lab END AS grp,
         CASE WHEN kind = 'structural' THEN path IN (SELECT path FROM structural_calls)
              ELSE path IN (SELECT path FROM gene_measurements) END AS has_rows
  FROM lab_files WHERE kind IN ('structural', 'expression', 'copy_number')),
ref AS (
  SELECT kind, grp, first(header ORDER BY path) AS ref_header FROM groups WHERE has_rows
  GROUP BY kind, grp)
SELECT g.path, g.kind, g.lab, g.header
FROM groups g JOIN ref r ON r.kind = g.kind AND r.grp IS NOT DISTINCT FROM g.grp
WHERE g.header IS DISTINCT FROM r.ref_header
"""


def _duplicate_rows_report_sql() -> str:
    from cohortkit.sources.tables import STUDY_TABLES
    return duplicate_rows_sql(list(STUDY_TABLES))


DUPLICATE_ROWS_REPORT_SQL = _duplicate_rows_report_sql()
