"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.jaccard import one_of_each
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.quality import judge_documents
from cohortkit.llm.toxicity import fit_model, is_held_out, score_documents
from cohortkit.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = judge_documents(docs, labels, F.struct(*docs.columns).alias("document"))
    return judged.where("kept").select("document.*")


def keep_civil(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~is_held_out())
    scored = score_documents(docs, fit_model(docs, labels), F.struct(*docs.columns).alias("document"))
    return scored.where("score < 0.5").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group with four fifths of their five-word runs in common."""
    return one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("quality rules", keep_good), ("toxicity", keep_civil),
          ("near duplicates", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents``; each reads what the one before has written.

    Documents with a null, empty or very short text fail the quality rules. Of equal rows one
    stays; rows that repeat only a ``doc_id`` count as documents of their own. Without labels
    nothing is learned, so no text is rejected as toxic. Empty tables give an empty result.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        written = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
