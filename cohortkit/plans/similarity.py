"""Samples with similar expression across two matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.ids import strip_numeric_x

# Samples of each side that one task compares at a time.
BLOCK_SAMPLES = 640

# Pairs of samples with fewer genes in common are not compared.
LEAST_GENES = 50

DISEASE_NULLS = ("N/A", "unavailable", "")


def expression_vectors(cells: DataFrame) -> DataFrame:
    """Each sample's genes with known expression: ``sample_id, genes, levels``, genes as 64-bit hashes.

    A level is the place of the gene's value among the sample's different values, from 1: only
    the order counts, and small numbers are cheaper to copy. Several values of a gene in one
    sample count as their mean; nulls and NaN are ignored.
    """
    place = F.dense_rank().over(Window.partitionBy("sample_id").orderBy("value"))
    return (cells.where(F.col("value").isNotNull() & ~F.isnan("value") & F.col("gene_name").isNotNull()
                        & F.col("sample_column").isNotNull())
            .groupBy(strip_numeric_x("sample_column").alias("sample_id"), F.xxhash64("gene_name").alias("gene"))
            .agg(F.avg("value").alias("value"))
            .select("sample_id", "gene", F.when(~F.isnan("value"), place).alias("level"))
            .groupBy("sample_id").agg(F.sort_array(F.collect_list(F.struct("gene", "level"))).alias("known"))
            .select("sample_id", F.col("known.gene").alias("genes"), F.col("known.level").alias("levels")))


def centred_ranks(levels: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Twice the rank of each level among the shared genes of each row, less its mean.

    ``levels`` has one value per gene, ``shared`` a row of marks per other sample. Equal levels
    get the mean of their ranks; genes that are not shared get 0. All numbers are whole.
    """
    order = np.argsort(levels, kind="stable")
    ordered = levels[order]
    start = np.searchsorted(ordered, ordered, "left")
    end = np.searchsorted(ordered, ordered, "right")
    below = np.zeros((len(shared), len(levels) + 1), np.int32)
    np.cumsum(shared[:, order], axis=1, dtype=np.int32, out=below[:, 1:])
    ranks = np.empty(shared.shape)
    ranks[:, order] = below[:, start] + below[:, end] - below[:, -1:]
    return ranks * shared


def rank_similarities(some: np.ndarray, others: np.ndarray, least_genes: int) -> np.ndarray:
    """Rank correlation of each row of ``some`` with each of ``others`` over the genes that both have.

    NaN marks an absent gene, and in the result a pair that cannot be compared. Levels are ranked
    once for all samples with the same genes, and those samples are compared by one product.
    """
    found = np.full((len(some), len(others)), np.nan)
    known = ~np.isnan(others)
    own_genes, owner = np.unique(~np.isnan(some), axis=0, return_inverse=True)
    for k, genes in enumerate(own_genes):
        marks = known & genes
        ranks = np.empty(others.shape)
        for row, own, to in zip(others, marks, ranks):
            to[:] = centred_ranks(row, own[None])[0]
        spread = np.sqrt(np.einsum("ij,ij->i", ranks, ranks))
        kinds, kind = np.unique(marks, axis=0, return_inverse=True)
        members = np.flatnonzero(owner.ravel() == k)
        # Ranks of so many samples at a time that they stay below 64 MB.
        step = max(1, 2 ** 23 // kinds.size) if kinds.size else len(members)
        for start in range(0, len(members), step):
            rows = members[start:start + step]
            own = np.empty((len(rows), *kinds.shape))
            for row, to in zip(rows, own):
                to[:] = centred_ranks(some[row], kinds)
            for j in np.flatnonzero(kinds.sum(1) >= least_genes):
                columns = np.flatnonzero(kind.ravel() == j)
                product = np.sqrt((own[:, j] * own[:, j]).sum(1))[:, None] * spread[columns]
                found[np.ix_(rows, columns)] = np.where(
                    product > 0, own[:, j] @ ranks[columns].T / np.where(product > 0, product, 1), np.nan)
    return found


def most_similar(queries: DataFrame, candidates: DataFrame, top: int = 10,
                 least_genes: int = LEAST_GENES, block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """For each query sample the ``top`` candidates with the most similar expression.

    Takes two tables of ``expression_vectors``. Both sides are dealt into blocks of about
    ``block_samples``, and each pair of blocks is compared in one task, which passes on only
    each query's best, so memory depends on the block size alone. Similarities are rounded to
    six decimals; equal ones come in the order of the candidates' names. Returns
    ``sample_id, rank, other_id, similarity``.
    """
    def blocks(vectors: DataFrame):
        return vectors.select(F.greatest(F.lit(1), F.ceil(F.count("*") / block_samples)).cast("int")).scalar()

    def dealt(vectors: DataFrame, own: str, other: str, others: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), blocks(others) - 1))
        return vectors.select("*", F.pmod(F.xxhash64("sample_id"), blocks(vectors)).cast("int").alias(own),
                              every.alias(other))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            lists, genes = [*left["genes"], *right["genes"]], np.empty(0, np.int64)
            for k in range(0, len(lists), 64):  # samples mostly have the same genes, so few are in memory twice
                genes = np.unique(np.concatenate([genes, *lists[k:k + 64]]))

            def table(frame: pd.DataFrame) -> np.ndarray:
                levels = np.full((len(frame), len(genes)), np.nan, np.float32)  # exact for places up to 2 ** 24
                for row, own, values in zip(levels, frame["genes"], frame["levels"]):
                    row[np.searchsorted(genes, own)] = values
                return levels

            right = right.iloc[np.argsort([name.encode() for name in right["sample_id"]])]
            names, others = right["sample_id"].to_numpy(), table(right)
            for sample, near in zip(left["sample_id"], np.round(rank_similarities(table(left), others, least_genes), 6)):
                best = np.argsort(-near, kind="stable")[:top]
                found += [(sample, names[k], near[k]) for k in best if near[k] == near[k]]
        return pd.DataFrame(found, columns=["sample_id", "other_id", "similarity"])

    pairs = dealt(queries, "i", "j", candidates).groupBy("i", "j").cogroup(
        dealt(candidates, "j", "i", queries).groupBy("i", "j")).applyInPandas(
        compare, "sample_id string, other_id string, similarity double")
    order = Window.partitionBy("sample_id").orderBy(F.desc("similarity"), "other_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("sample_id", "rank", "other_id", "similarity"))


def similar_compendium_samples(tumors: DataFrame, compendium: DataFrame, samples: DataFrame) -> DataFrame:
    """Each tumor's ten most similar compendium samples and their diseases.

    ``tumors`` and ``compendium`` are matrix cells, ``samples`` names the diseases. Returns
    ``sample_id, rank, compendium_sample, similarity, disease``.
    """
    disease = F.when(~F.col("disease").isin(*DISEASE_NULLS), F.col("disease"))
    diseases = samples.groupBy(F.col("th_sampleid").alias("compendium_sample")).agg(F.min(disease).alias("disease"))
    found = most_similar(expression_vectors(tumors), expression_vectors(compendium))
    return found.withColumnRenamed("other_id", "compendium_sample").join(
        diseases, "compendium_sample", "left").select(
        "sample_id", "rank", "compendium_sample", "similarity", "disease")


SIMILAR_COMPENDIUM_SAMPLES_SQL = """
WITH cells AS (
  SELECT lab, regexp_replace(sample_column, '^X([0-9])', '\\1') AS sample_id, gene_name, avg(value) AS value
  FROM gene_measurements JOIN lab_files USING (path)
  WHERE kind = 'matrix' AND value IS NOT NULL AND NOT isnan(value)
    AND gene_name IS NOT NULL AND sample_column IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT t.sample_id, c.sample_id AS other, t.value AS x, c.value AS y
  FROM cells t JOIN cells c USING (gene_name) WHERE t.lab = 'VEGA' AND c.lab = 'COMPENDIUM'),
ranks AS (
  SELECT sample_id, other,
    rank() OVER (PARTITION BY sample_id, other ORDER BY x) + count(*) OVER (PARTITION BY sample_id, other, x) / 2 AS x,
    rank() OVER (PARTITION BY sample_id, other ORDER BY y) + count(*) OVER (PARTITION BY sample_id, other, y) / 2 AS y
  FROM pairs),
scored AS (
  SELECT sample_id, other, round(corr(x, y), 6) AS similarity FROM ranks
  GROUP BY ALL HAVING count(*) >= 50 AND min(x) < max(x) AND min(y) < max(y)),
best AS (
  SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY similarity DESC, other) AS rank,
    other AS compendium_sample, similarity
  FROM scored QUALIFY rank <= 10),
diseases AS (
  SELECT th_sampleid AS compendium_sample,
    min(CASE WHEN disease NOT IN ('N/A', 'unavailable', '') THEN disease END) AS disease
  FROM compendium_samples GROUP BY 1)
SELECT best.*, disease FROM best LEFT JOIN diseases USING (compendium_sample)
"""
