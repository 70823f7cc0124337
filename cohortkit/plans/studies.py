"""Several exported study folders merged into one study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.ids import base_name
from cohortkit.plans.text_files import CLINICAL_NULLS, _named_values, _tabs, as_table, clinical_values

# Kind of rows, ID column and header line of each merged file.
STUDY_FILES = {
    "data_clinical_patient.txt": ("patient", "PATIENT_ID", 5),
    "data_clinical_sample.txt": ("sample", "SAMPLE_ID", 5),
    "data_expression.txt": ("expression", "Entrez_Gene_Id", 1),
    "data_copynumber.txt": ("copy_number", "Entrez_Gene_Id", 1),
}


def merged_values(lines: DataFrame) -> DataFrame:
    """All studies' patients, samples, expression and copy number, one row per ID and attribute.

    Takes lines as (path, line_no, line). In matrices each sample is an attribute of its genes.
    The last value that is not null stays, by path, line and column. ``versions`` counts the
    different values, so a number above 1 marks a disagreement; ``studies`` counts the studies
    that have the ID and attribute, with or without a value. Lines without an ID are left out,
    and repeated lines change nothing. Returns ``kind, id, attribute, value, versions, studies``.
    """
    lines = lines.where(F.col("path").rlike(r"^/studies/[^/]+/data_[^/]*$")
                        & base_name("path").isin(*STUDY_FILES))
    files = lines.sparkSession.createDataFrame(
        [(name, *about) for name, about in STUDY_FILES.items()], "file string, kind string, id_name string, head int")
    heads = (lines.where("line_no in (1, 5)").join(F.broadcast(files), base_name("path") == F.col("file"))
             .where("line_no = head").groupBy("path", "kind", "id_name", "head")
             .agg(F.min("line").alias("line"))
             .select("path", "kind", "id_name", _tabs().alias("names"), (F.col("head") + 1).alias("first"))
             .withColumn("id_place", F.array_position("names", F.col("id_name")).cast("int") - 1))
    values = _named_values(lines, heads, _tabs(), "kind", "id_name", "id_place")

    def known(value: str) -> Column:
        return F.when(~F.col(value).isin(*CLINICAL_NULLS), F.col(value))

    cells = (values.where((F.col("attribute") != F.col("id_name")) & ~F.col("attribute").isin("Hugo_Symbol", ""))
             .withColumn("id", F.get("fields", F.col("id_place")))
             .select("kind", known("id").alias("id"), "attribute", known("value").alias("value"),
                     F.split_part("path", F.lit("/"), F.lit(3)).alias("study"),
                     F.struct("path", "line_no", "place").alias("at"))
             .where("id is not null"))
    return cells.groupBy("kind", "id", "attribute").agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("at"))).alias("value"),
        F.count_distinct("value").alias("versions"), F.count_distinct("study").alias("studies"))


def timeline_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """All studies' timeline events stacked, one table per file name, with every column that a study has."""
    values = (clinical_values(lines).withColumn("file", base_name("path"))
              .where(F.col("file").startswith("data_timeline_")))
    # One row per column of each kind of file.
    columns = (values.groupBy("file", "attribute").agg(F.min("position").alias("position"))
               .orderBy("file", "position", "attribute").collect())
    return {file: as_table(values, file, {c.attribute: c.attribute for c in columns if c.file == file})
            for file in dict.fromkeys(c.file for c in columns)}


def united_case_lists(lines: DataFrame) -> DataFrame:
    """The members of all studies' case lists, each once per list: ``list_kind, sample_id, position``."""
    return (lines.where(F.col("path").rlike(r"^/studies/[^/]+/case_lists/cases_[^/]+\.txt$")
                        & F.col("line").startswith("case_list_ids:"))
            .select(F.regexp_extract("path", r"cases_([^/]+)\.txt$", 1).alias("list_kind"),
                    F.explode(F.split(F.regexp_replace("line", "^case_list_ids:", ""), "\t")).alias("sample_id"))
            .select("list_kind", F.trim("sample_id").alias("sample_id"), F.lit(0).alias("position"))
            .where("sample_id <> ''").distinct())


MERGED_VALUES_SQL = r"""
WITH files(file, kind, id_name, head) AS (VALUES
  ('data_clinical_patient.txt', 'patient', 'PATIENT_ID', 5),
  ('data_clinical_sample.txt', 'sample', 'SAMPLE_ID', 5),
  ('data_expression.txt', 'expression', 'Entrez_Gene_Id', 1),
  ('data_copynumber.txt', 'copy_number', 'Entrez_Gene_Id', 1)),
study_lines AS (
  SELECT DISTINCT path, split_part(path, '/', 3) AS study, line_no, string_split(line, chr(9)) AS fields,
    kind, id_name, head
  FROM text_lines JOIN files ON path = '/studies/' || split_part(path, '/', 3) || '/' || file),
names AS (
  SELECT path, fields AS names, unnest(range(1, len(fields) + 1)) AS place FROM study_lines WHERE line_no = head),
cells AS (
  SELECT kind, study, path, line_no, place, names[place] AS attribute,
    fields[list_position(names, id_name)] AS id,
    CASE WHEN fields[place] NOT IN ('NA', 'N/A', 'unavailable', '') THEN fields[place] END AS value
  FROM study_lines JOIN names USING (path)
  WHERE line_no > head AND names[place] NOT IN (id_name, 'Hugo_Symbol', ''))
SELECT kind, id, attribute, arg_max(value, (path, line_no, place)) FILTER (value IS NOT NULL) AS value,
  count(DISTINCT value) AS versions, count(DISTINCT study) AS studies
FROM cells WHERE id NOT IN ('NA', 'N/A', 'unavailable', '')
GROUP BY ALL
"""
