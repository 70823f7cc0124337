"""Groups of near-identical documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.arrays import (
    flat_text, gather, mix, per_batch, shipped, slices, windows, word_hashes, words)
from cohortkit.operators.graph import edge_components
from cohortkit.session import new_work_dir

# Slots of the table that tells how frequent a shingle is, and the share of shingles met once
# that is counted for it. Both change the work, never the result.
LEVEL_SLOTS = 1 << 24
COUNTED_SHARE = 16

# Groups that share a prefix shingle are paired up to this number, and chained beyond it.
PAIRED_GROUPS = 48

# Shingle hashes that one task counts at a time, and that it compares at a time.
COUNTED_HASHES = 4_000_000
COMPARED_HASHES = 2_000_000


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words as sorted hashes, A to Z read as a to z.

    A text with fewer words has one run of all of them; without words it has none.
    """
    data, offsets = flat_text(column)
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends, lower=True)
    runs = windows(hashes, width)
    found = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        own = np.sort(runs[a:b - width + 1] if b - a >= width else windows(hashes[a:b], b - a)[:1])
        found.append(own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own)
    return found


def shingle_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent shingles are: the logarithm of their number of texts, by slot.

    A shingle's slot is its hash modulo the table's length, and a slot has the level of its
    most frequent shingle. The table has the same size for every corpus. A task counts the
    shingles of its texts. It passes on all that it has met twice and, so that those spread
    thinly over many tasks are found too, one of ``COUNTED_SHARE`` of the others, which
    stands for as many texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in (part for whole in batches for part in slices(whole, "text")):
            held += shingle_sets(batch.column(0), width)
            if sum(map(len, held)) > COUNTED_HASHES:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found, texts = np.unique(np.concatenate(held), return_counts=True)
        chosen = mix(found ^ mix(found.sum(keepdims=True))) % np.uint64(COUNTED_SHARE) == 0
        texts[chosen & (texts == 1)] = COUNTED_SHARE
        return pa.record_batch([pa.array(found[texts > 1].view(np.int64)),
                                pa.array(texts[texts > 1])], ["shingle", "texts"])

    # A sum of one share is most often a single text, which says nothing.
    levels = (docs.select(F.col("text").cast("string"))
              .mapInArrow(count, "shingle long, texts long")
              .groupBy("shingle").agg(F.sum("texts").alias("texts"))
              .where((F.col("texts") >= 4) & (F.col("texts") != COUNTED_SHARE))
              .groupBy(F.col("shingle").bitwiseAND(F.lit(LEVEL_SLOTS - 1)).cast("int").alias("slot"))
              .agg(F.max(F.log2("texts").cast("int")).alias("level"))
              .select((F.col("slot") * 64 + F.col("level")).alias("entry")).toPandas())
    entries = levels["entry"].to_numpy(np.int32)
    table = np.zeros(LEVEL_SLOTS, np.uint8)
    table[entries // 64] = entries % 64
    return table


def named_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text, text_key``: with its text's hash a row is known even if its id repeats."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def signed_documents(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Each document's text hash, number of shingles, the hash of its set, and its prefix.

    With all shingles in one global order, rare ones first, two sets of the wanted
    similarity share one of their first shingles; ``prefix`` holds as many as that takes.
    """
    shared = shipped(docs, levels)

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        level = shared.value
        keys, prefixes = [], []
        sets = shingle_sets(batch.column(1), width)
        for own in sets:
            keys.append(np.bitwise_xor.reduce(own * np.uint64(0xD6E8FEB86659FD93)) ^ own.sum()
                        if len(own) else np.uint64(0))
            kept = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
            often = level[(own % np.uint64(len(level))).astype(np.int64)]
            prefixes.append(own[np.argsort(often, kind="stable")[:kept]])
        offsets = np.append(0, np.cumsum([len(p) for p in prefixes]))
        flat = np.concatenate([*prefixes, np.zeros(0, np.uint64)]).view(np.int64)
        return pa.record_batch(
            [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(np.array(keys, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
            ["doc_id", "text_key", "size", "set_key", "prefix"])

    return (named_texts(docs)
            .mapInArrow(per_batch(sign, "text"),
                        "doc_id long, text_key long, size long, set_key long, prefix array<long>")
            .withColumn("group", F.xxhash64("size", "prefix")))


def possible_links(signed: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between groups that connect all groups with similar members.

    Where few groups share a prefix shingle, they are paired. Two prefixes hold all of the
    rarer shingles of one of their sets, so the number of shingles they share bounds the
    sets' overlap, and most chance pairs drop out. Where many groups share a shingle they are
    chained in order of size instead, which connects all that may be similar.
    """
    groups = signed.where("size > 0").dropDuplicates(["group"])
    lists = Window.partitionBy("shingle")
    earlier = F.collect_list(F.struct("size", "group")).over(
        lists.orderBy("size", "group").rowsBetween(1 - PAIRED_GROUPS, -1))
    many = F.col("sharing") > PAIRED_GROUPS
    shared = (groups.select(F.explode("prefix").alias("shingle"), "size", "group")
              .withColumns({"sharing": F.count("*").over(lists), "earlier": earlier})
              .where("sharing > 1")
              .select("size", F.col("group").alias("a"), many.alias("chained"),
                      F.explode(F.when(many, F.slice("earlier", -1, 1)).otherwise(F.col("earlier")))
                      .alias("other"))
              .where(100 * F.col("other.size") >= percent * F.col("size")))
    overlap = F.ceil(percent * (F.col("size") + F.col("smaller")) / (100 + percent) - 1e-9)
    unseen = F.ceil(percent * F.col("size") / 100) - 1
    return (shared.groupBy("a", F.col("other.group").alias("b"))
            .agg(F.count("*").alias("shingles"), F.max("chained").alias("chained"),
                 F.max("size").alias("size"), F.max("other.size").alias("smaller"))
            .where(F.col("chained") | (F.col("shingles") + unseen >= overlap)).select("a", "b"))


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of which a chain of similar pairs exists.

    Shingles are ordered by their number of sets, and lists tell which sets have a shingle
    among their first ones. From each set the search goes on to the similar sets in its lists
    that it has not reached yet, so every similar pair is either compared or known to be
    connected. Unlike sets meet in few lists, and copies leave the lists once reached.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    _, names, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(times), np.int64)
    place[np.argsort(times, kind="stable")] = np.arange(len(times))
    flat = np.sort(np.repeat(np.arange(len(sets)) << 32, sizes) | place[names]) & 0xFFFFFFFF
    least = -(-percent * sizes // 100)
    kept = sizes - least + 1

    heads, members = flat[gather(starts, kept)], np.repeat(np.arange(len(sets)), kept)
    order = np.argsort(heads, kind="stable")
    heads, members = heads[order], members[order]
    listed = np.bincount(heads, minlength=len(times))
    begin = np.cumsum(listed) - listed
    open_, marked, links, passed = np.ones(len(sets), bool), np.zeros(len(times), bool), [], 0
    for first in np.unique(members[listed[heads] > 1]).tolist():
        queue = [first] if open_[first] else []
        open_[first] = False
        while queue:
            one = queue.pop()
            own = flat[starts[one]:starts[one] + sizes[one]]
            found = members[gather(begin[own[:kept[one]]], listed[own[:kept[one]]])]
            others = found[open_[found]]
            passed += len(found) - len(others)
            if passed > len(flat):
                # Sets that were reached have taken up as much work as making new lists does.
                left = open_[members]
                heads, members, passed = heads[left], members[left], 0
                listed = np.bincount(heads, minlength=len(times))
                begin = np.cumsum(listed) - listed
            if not len(others):
                continue
            others, shared = np.unique(others, return_counts=True)
            # Beyond the first shingles, two sets share fewer than the larger one's ``least``.
            wanted = -(-percent * (sizes[others] + sizes[one]) // (100 + percent))
            others = others[shared + np.maximum(least[others], least[one]) - 1 >= wanted]
            if not len(others):
                continue
            marked[own] = True
            lengths = sizes[others]
            both = np.add.reduceat(marked[flat[gather(starts[others], lengths)]],
                                   np.cumsum(lengths) - lengths, dtype=np.int64)
            marked[own] = False
            near = others[100 * both >= percent * (lengths + sizes[one] - both)].tolist()
            open_[near] = False
            links += [(one, other) for other in near]
            queue += near
    return links


def _with_first(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, size`` of every row and the ``first`` row of its component (``similar_documents``).

    ``first`` names a row by ``doc_id`` and ``text_key``. It has the least ``doc_id``; a row
    without one comes first only where no other has one.
    """
    spark = docs.sparkSession
    table = new_work_dir(spark, "shingle-prefixes")
    signed_documents(docs, width, percent, shingle_levels(docs, width)).write.parquet(table)
    signed = spark.read.parquet(table)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    sets = (signed.where("size > 0").groupBy("set_key", "size", "group")
            .agg(F.min(row).alias("row")))

    chains = edge_components(possible_links(signed, percent))
    candidates = (sets.join(chains, sets["group"] == chains["node"], "left")
                  .select("set_key", "row", "size",
                          F.coalesce("label", "group").alias("chain")))
    blocks = (candidates.groupBy("chain")
              .agg(F.count("*").alias("sets"),
                   F.ceil(F.sum("size") / COMPARED_HASHES).cast("int").alias("blocks"))
              .where("sets > 1"))
    compared = (candidates.join(blocks, "chain")
                .withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
                .select("row", "set_key", "chain", F.explode(F.transform(
                    F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j")))
                ).alias("block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, hashes = {}, None, 0
        for batch in (part for whole in batches for part in slices(whole, "text")):
            keys = zip(*(batch.column(n).to_pylist() for n in ("chain", "i", "j", "set_key")))
            for (*found, set_key), own in zip(keys, shingle_sets(batch.column("text"), width)):
                if found != block and hashes > COMPARED_HASHES // 2:
                    yield from links(held)
                    held, hashes = {}, 0
                block, held[set_key], hashes = found, own, hashes + len(own)
        yield from links(held)

    def links(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(held) > 1 and (found := linked_sets(list(held.values()), percent)):
            names = np.array(list(held), np.int64)[np.array(found)]
            yield pa.record_batch([pa.array(names[:, 0]), pa.array(names[:, 1])], ["a", "b"])

    texts = named_texts(docs)
    verified = (texts.join(compared, texts["doc_id"].eqNullSafe(compared["row.doc_id"])
                           & (texts["text_key"] == compared["row.text_key"]))
                .select("chain", "block.i", "block.j", "set_key", "text")
                .repartition("chain", "i", "j").sortWithinPartitions("chain", "i", "j")
                .mapInArrow(compare, "a long, b long"))
    labels = edge_components(verified)
    members = sets.join(labels, sets["set_key"] == labels["node"], "left").select(
        "set_key", "row", F.coalesce("label", "set_key").alias("component"))
    least = members.groupBy("component").agg(F.min("row").alias("first"))
    named = members.join(least, "component").select("set_key", "first")
    return (signed.select("doc_id", "size", row.alias("own"),
                          F.when(F.col("size") > 0, F.col("set_key")).alias("set_key"))
            .join(named, "set_key", "left")
            .select("doc_id", "size", F.coalesce("first", "own").alias("first")))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Puts documents into components linked by similar sets of word shingles.

    Two documents link if their shared shingles are at least ``percent`` of all their
    shingles. Documents with the same number of shingles and the same prefix form one group
    (``signed_documents``). Groups that share prefix shingles are connected as far as their
    members may be similar (``possible_links``), without pairing the members of large lists.
    The members of each connected component are then compared by their whole sets, in blocks
    of bounded size. Returns ``doc_id, size, component_id`` for every row; the component is
    the least ``doc_id`` in it. Texts without words link with nothing; rows without a
    ``doc_id`` take part and keep a null component if no other row of it has one. Rows that
    repeat a ``doc_id`` with another text are documents of their own.
    """
    return _with_first(docs, width, percent).select(
        "doc_id", "size", F.col("first.doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 85 of 100 runs of four words."""
    found = similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), 4, 85)
    return found.withColumnRenamed("size", "n_shingles")


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keeps one document of each component of ``similar_documents``, with all its columns.

    That is the one with the least ``doc_id``. Of rows that repeat both id and text, one stays;
    rows that repeat only the id, or have none, are told apart by their text.
    """
    first = _with_first(docs, width, percent).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_text")).distinct()
    return (docs.join(first, docs["doc_id"].cast("long").eqNullSafe(first["kept_id"])
                      & (F.xxhash64(docs["text"].cast("string")) == first["kept_text"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
