"""Identity clusters: which patient, sample, barcode and contrast IDs belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.graph import connected_components

CROSSWALK_KINDS = ["portal_patient_id", "lab_patient_uuid", "clinic_patient_uuid",
                   "clinic_subject_id", "lab_barcode", "contrast_id"]


def _node(kind: str, col: str):
    c = F.col(col)
    return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(kind + ":"), c))


def identity_clusters(crosswalk: DataFrame, samples: DataFrame) -> DataFrame:
    """Every identifier with the least ``kind:value`` text of its cluster and the cluster size.

    Identifiers in one crosswalk or registry row are linked; a registry patient ID
    counts as the same kind as a crosswalk portal patient ID.
    """
    groups = crosswalk.select(F.array(*[_node(k, k) for k in CROSSWALK_KINDS]).alias("nodes")).unionByName(
        samples.select(F.array(_node("portal_patient_id", "patient_id"),
                               _node("sample_id", "sample_id")).alias("nodes")))
    labels = connected_components(groups)
    sizes = labels.groupBy(F.col("label").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, F.col("label") == F.col("cluster"))
            .select(F.substring_index("node", ":", 1).alias("kind"),
                    F.expr("substr(node, instr(node, ':') + 1)").alias("value"),
                    "cluster", "size"))


# DuckDB oracle: reachability by recursive closure, stating what the job returns.
def _sql_node(kind: str, col: str) -> str:
    return f"CASE WHEN {col} IS NOT NULL AND {col} <> '' THEN '{kind}:' || {col} END"


_GROUPS = " UNION ALL ".join(
    [f"SELECT row_number() OVER () AS g, [{', '.join(_sql_node(k, k) for k in CROSSWALK_KINDS)}] AS nodes "
     "FROM patient_crosswalk"]
    + ["SELECT 1000000000 + row_number() OVER (), "
       f"[{_sql_node('portal_patient_id', 'patient_id')}, {_sql_node('sample_id', 'sample_id')}] "
       "FROM sample_exports"])

PATIENT_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE groups AS ({_GROUPS}),
members AS (SELECT g, unnest(nodes) AS node FROM groups),
nodes AS (SELECT DISTINCT node FROM members WHERE node IS NOT NULL),
edges AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM members a JOIN members b USING (g)
          WHERE a.node IS NOT NULL AND b.node IS NOT NULL),
reach(node, r) AS (
  SELECT node, node FROM nodes
  UNION SELECT reach.node, e.dst FROM reach JOIN edges e ON e.src = reach.r),
labels AS (SELECT node, min(r) AS cluster FROM reach GROUP BY node),
sizes AS (SELECT cluster, count(*) AS size FROM labels GROUP BY cluster)
SELECT split_part(node, ':', 1) AS kind, substr(node, strpos(node, ':') + 1) AS value,
       l.cluster, s.size
FROM labels l JOIN sizes s USING (cluster)
"""
