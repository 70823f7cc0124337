"""Clustering and cancer-type prediction on made-up profiles with known groups."""

import random

from pyspark.sql import functions as F

from cohortkit import jobs


def _made_up_cells(spark, groups=3, per_group=24, genes=30, seed=3):
    """Invented expression cells: each group raises its own block of genes."""
    rnd = random.Random(seed)
    rows, truth = [], {}
    for g in range(groups):
        for s in range(per_group):
            sample = f"S{g}_{s:02d}"
            truth[sample] = f"type{g}"
            for j in range(genes):
                level = 200.0 if j % groups == g else 5.0
                rows.append((sample, f"G{j}", level * rnd.uniform(0.7, 1.3)))
    return spark.createDataFrame(rows, "sample_id string, gene_name string, value double"), truth


def test_jobs_run_on_tables(spark, sf001):
    clusters = jobs.expression_sample_clusters(spark, sf001)
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    predictions = jobs.disease_from_expression(spark, sf001)
    matrix_samples = jobs.annotated_expression_matrix(spark, sf001).select("sample_id").distinct().count()
    assert predictions.count() == matrix_samples
