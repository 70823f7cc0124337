"""Gene dictionary operators: symbol/Entrez pairs, ID attachment, alias resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def gene_pairs(dictionary: DataFrame) -> DataFrame:
    """Distinct ``(hugo_symbol, entrez_gene_id)`` pairs of a dictionary snapshot.

    A symbol with two IDs keeps both; no ID is chosen per symbol.
    """
    return (dictionary
            .select(F.col("hgnc_symbol").alias("hugo_symbol"),
                    F.col("entrezgene_id").alias("entrez_gene_id"))
            .distinct())


def attach_entrez(df: DataFrame, pairs: DataFrame, symbol_col: str = "hugo_symbol",
                  keep_unmapped: bool = True) -> DataFrame:
    """Adds ``entrez_gene_id`` by exact symbol match.

    Several IDs give several rows. With ``keep_unmapped`` unmatched symbols stay
    with a null ID; otherwise they, and pairs with a null ID, are dropped.
    """
    right = pairs.select(F.col("hugo_symbol").alias("__sym"), "entrez_gene_id")
    if not keep_unmapped:
        right = right.where(F.col("entrez_gene_id").isNotNull())
    joined = df.join(right, F.col(symbol_col) == F.col("__sym"),
                     "left" if keep_unmapped else "inner")
    return joined.drop("__sym")


def sorted_gene_map(dictionary: DataFrame) -> DataFrame:
    """Distinct symbol/ID pairs with their 1-based rank by symbol (byte order) then ID.

    The ranking window has no partition key, so this is meant for a dictionary,
    whose size is bounded by the genome, not by the amount of study data.
    """
    w = Window.orderBy(F.col("hugo_symbol").asc(), F.col("entrez_gene_id").asc_nulls_last())
    return gene_pairs(dictionary).withColumn("position", F.row_number().over(w).cast("bigint"))


def resolve_aliases(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Resolves gene names that are not current symbols through dictionary aliases.

    ``names`` has a ``gene_name`` column. Names equal to some symbol are dropped;
    each remaining name gets every distinct symbol listing it as an alias (null when
    none) and each distinct non-null Entrez ID of that symbol (null when none).
    """
    symbols = dictionary.select(F.col("hgnc_symbol").alias("gene_name")).distinct()
    unknown = (names.select("gene_name").where(F.col("gene_name").isNotNull()).distinct()
               .join(symbols, "gene_name", "left_anti"))
    aliases = (dictionary
               .where(F.col("external_synonym").isNotNull())
               .select(F.col("external_synonym").alias("gene_name"),
                       F.col("hgnc_symbol").alias("resolved_symbol"))
               .distinct())
    ids = (dictionary.where(F.col("entrezgene_id").isNotNull())
           .select(F.col("hgnc_symbol").alias("resolved_symbol"),
                   F.col("entrezgene_id").alias("entrez_gene_id"))
           .distinct())
    resolved = unknown.join(aliases, "gene_name", "left")
    return (resolved.join(ids, "resolved_symbol", "left")
            .select("gene_name", "resolved_symbol", "entrez_gene_id"))
