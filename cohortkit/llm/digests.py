"""Short fingerprints of texts whose likeness tells how much two texts have in common."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.arrays import flat_text, slices
from cohortkit.session import new_work_dir

# Buckets that byte triplets are counted in; a fingerprint keeps two bits for each.
BUCKETS = 512

# Length classes per doubling of a text's length, and how much one class counts.
LENGTH_STEPS = 4

# Mean difference of two buckets' quartiles (0 to 3) when texts have nothing in common.
UNRELATED = 1.25

RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def digest(texts: list[str]) -> np.ndarray:
    """One row per text: each bucket's quartile (0 to 3), then the length class.

    Every three consecutive bytes count in the bucket of their hash. A bucket's quartile says
    how many of the three quartile borders of the text's own bucket counts it exceeds, so
    it does not depend on the text's length.
    """
    data, offsets = flat_text(pa.array(texts, pa.string()))
    wide = data.astype(np.uint32)
    triplets = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)
    buckets = (triplets >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), sizes)[:max(0, len(data) - 2)]
    whole = np.arange(len(owner)) + 2 < offsets[1:][owner]
    counts = np.bincount((owner * BUCKETS + buckets)[whole], minlength=len(texts) * BUCKETS)
    counts = counts.reshape(len(texts), BUCKETS)
    borders = np.sort(counts, axis=1)[:, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = np.zeros((len(texts), BUCKETS + 1), np.uint8)
    for border in borders.T:
        codes[:, :-1] += counts > border[:, None]
    codes[:, -1] = np.minimum(255, np.log2(sizes + 1) * LENGTH_STEPS)
    return codes


def as_text(codes: np.ndarray) -> list[str]:
    """Fingerprints in hex: the length class, then the quartiles."""
    quads = codes[:, :-1].reshape(len(codes), -1, 4)
    packed = (quads << np.array([6, 4, 2, 0], np.uint8)).sum(axis=2, dtype=np.uint8)
    return [row.tobytes().hex() for row in np.hstack([codes[:, -1:], packed])]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How much each pair of digests has in common, from 0 to 1; equal digests give 1.

    The difference is the sum over buckets of how far the quartiles lie apart, plus that of
    the length classes, and is bounded by what unrelated texts have.
    """
    apart = np.abs(left.astype(np.int32) - right).sum(axis=1)
    return 1 - np.minimum(1.0, apart / (UNRELATED * BUCKETS))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compared(ids: list[int | None], texts: list[str]) -> list[tuple]:
    """Rows of ``RESULT`` for all texts but the last, each compared with the one after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    own, other = digest(texts), digest(changed)
    return list(zip(ids, map(len, texts[:-1]),
                    (hashlib.sha256(x.encode()).hexdigest() for x in changed),
                    as_text(own[:-1]), as_text(other), likeness(own[:-1], other).tolist(),
                    likeness(own[:-1], own[1:]).tolist()))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints every document and an edited copy, and compares it with the next one.

    Documents follow each other by ``doc_id`` (null first), equal ids by text; after the last
    comes the first. The edited copy ends with the start of the next document (``edited``).
    Texts are dealt out once, by ranges of ``doc_id``; a task compares neighbours as they
    pass. Only the first and last document of each task are then matched across tasks. A
    null text is empty; equal texts have equal fingerprints.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    fields = [x.strip().split()[0] for x in RESULT.split(",")]
    schema = f"{RESULT}, task int, is_last boolean, text string"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, last = TaskContext.get().partitionId(), None
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            if last is None:
                yield edge(task, False, ids[0], texts[0])
            else:
                ids, texts = [last[0], *ids], [last[1], *texts]
            if len(texts) > 1:
                columns = [pa.array(x) for x in zip(*compared(ids, texts))]
                columns[0] = columns[0].cast(pa.int64())
                empty = [pa.nulls(len(texts) - 1, kind)
                         for kind in (pa.int32(), pa.bool_(), pa.string())]
                yield pa.record_batch([*columns, *empty], [*fields, "task", "is_last", "text"])
            last = ids[-1], texts[-1]
        if last is not None:
            yield edge(task, True, *last)

    def edge(task: int, is_last: bool, doc_id: int | None, text: str) -> pa.RecordBatch:
        blank = [pa.nulls(1, kind) for kind in (pa.int64(), *[pa.string()] * 3,
                                                *[pa.float64()] * 2)]
        return pa.record_batch(
            [pa.array([doc_id], pa.int64()), *blank, pa.array([task], pa.int32()),
             pa.array([is_last]), pa.array([text])], [*fields, "task", "is_last", "text"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, following in zip(*(column.to_pylist() for column in batch.columns)):
                columns = [pa.array([x]) for x in compared([doc_id], [text, following])[0]]
                columns[0] = columns[0].cast(pa.int64())
                yield pa.record_batch(columns, fields)

    table = new_work_dir(spark, "fingerprints")
    ordered.mapInArrow(compare, schema).write.parquet(table)
    written = spark.read.schema(schema).parquet(table)
    # Two rows per task of the step before, so this window stays small for any input.
    across = Window.partitionBy(F.lit(0)).orderBy("task", "is_last")
    first = F.first("text").over(across)
    ends = (written.where("task is not null")
            .select("doc_id", "text", F.coalesce(F.lead("text").over(across), first).alias("next"),
                    "is_last").where("is_last").drop("is_last"))
    return (written.where("task is null").select(*fields)
            .unionByName(ends.mapInArrow(finish, RESULT)))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and the next one."""
    return fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))
