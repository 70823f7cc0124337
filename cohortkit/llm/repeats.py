"""Removal of passages that stand earlier in the corpus, whatever surrounds them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import flat_text, gather, mix, slices, word_hashes, words
from cohortkit.session import new_work_dir

# A run of this many consecutive words counts as a passage.
WINDOW_WORDS = 20

# Bytes of text per part of the corpus. A part's windows are held together in one task.
PART_BYTES = 8 << 20

# Parts whose windows one task counts together: one part holds about a window for each of six
# bytes, and a range of hashes takes as many windows as two parts have.
PARTS_PER_RANGE = 2

_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``width`` consecutive values, modulo 2**64.

    A run's hash is the polynomial of its values in an odd base. Running sums of the values
    times rising powers give all runs at once: the sum over a run is its hash times the power
    at its start, which the inverse base takes off again.
    """
    if len(values) < width:
        return np.zeros(0, np.uint64)
    powers, inverses = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(values), factor, np.uint64)))
                        for factor in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverses[:len(values) - width + 1])


def _windows(column: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """All texts' words (first byte, byte after the last, words before each text), and the
    windows that lie within a text: the hash and the first word of each."""
    data, offsets = flat_text(column)
    starts, ends, first = words(data, offsets)
    hashes = rolling_hashes(word_hashes(data, starts, ends), width)
    last = np.repeat(first[1:], np.diff(first))[:len(hashes)]
    places = np.flatnonzero(np.arange(width, len(hashes) + width) <= last)
    return data, starts, ends, first, hashes[places], places


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes with all first bytes together, then all second ones and so on.

    The upper bytes of sorted numbers hardly change, so the shuffle's compression takes them out.
    """
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def _earlier(windows: DataFrame) -> DataFrame:
    """For each part, the hashes of its windows that an earlier part has as well.

    ``windows`` has ``range, part, hashes``, where equal hashes share a range.
    """
    def count(table: pa.Table) -> pa.Table:
        parts = table.column("part").to_numpy()
        lists = table.column("hashes").to_pylist()
        order = np.argsort(parts, kind="stable")
        hashes = np.concatenate([_unpacked(lists[k]) for k in order])
        part = np.repeat(parts[order], [len(lists[k]) // 8 for k in order])
        order = np.argsort(hashes, kind="stable")
        hashes, part = hashes[order], part[order]
        fresh = np.append(True, hashes[1:] != hashes[:-1])
        copies = np.diff(np.append(np.flatnonzero(fresh), len(hashes)))
        owner = np.repeat(part[fresh], copies)
        later = part > owner
        part, hashes = part[later], hashes[later]
        order = np.argsort(part, kind="stable")
        names, cuts = np.unique(part[order], return_index=True)
        found = [_packed(x) for x in np.split(hashes[order], cuts[1:])] if len(names) else []
        return pa.table({"part": pa.array(names, pa.int64()), "hashes": pa.array(found, pa.binary())})

    return windows.groupBy("range").applyInArrow(count, "part long, hashes binary")


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Removes every word in a run of ``width`` words that also starts earlier in the corpus.

    Words are separated by ASCII white space and compared as they are. Documents follow each
    other by ``doc_id`` (null first), rows with equal ids by text; a second row with the same
    id and text is a copy like any other. What counts is the input, not what is left of it.

    The corpus is written in that order, in compressed parts of some megabytes. Each part sends the
    rolling hashes of all its windows, each once, to tasks by ranges of the hash. There the
    windows are counted over all parts, and those that an earlier part has go back. Within a
    part the first of several equal windows is known by its place. A passage that a third of
    all documents share thus comes once per part, and no task holds all its copies. Hashes
    have 64 bits: a window is taken for another with a chance of the number of windows in
    2**64.

    Returns ``doc_id, n_words, kept`` (the words left, joined by single spaces) and
    ``removed``, the longest intervals of removed words as ``first`` and ``last`` word from 0.
    A null or empty text has no words. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    count = 1 + size // PART_BYTES
    ranges = 1 + count // PARTS_PER_RANGE
    table = new_work_dir(docs.sparkSession, "ordered-texts")
    (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
     .repartitionByRange(count, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
     .mapInArrow(_parts, "part long, texts binary").write.parquet(table))
    parts = docs.sparkSession.read.parquet(table)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in zip(batch.column("part").to_pylist(), batch.column("texts")):
                hashes = np.unique(_windows(_opened(texts).column("text"), width)[4])
                # Ranges are even shares of the upper half of the hash, so they come in order.
                numbers = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                names, cuts = np.unique(numbers, return_index=True)
                found = [_packed(x) for x in np.split(hashes, cuts[1:])] if len(names) else []
                yield pa.record_batch(
                    [pa.array(names.astype(np.int64)), pa.array([part] * len(names), pa.int64()),
                     pa.array(found, pa.binary())], ["range", "part", "hashes"])

    def clean(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        held = _opened(texts.column("texts")[0])
        known = np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, repeats.column("hashes").to_pylist())])
        kept, removed, n_words = _cleaned(held.column("text"), known, width)
        return pa.table([held.column("doc_id"), n_words, kept, removed],
                        ["doc_id", "n_words", "kept", "removed"])

    windows = parts.mapInArrow(send, "range long, part long, hashes binary")
    return (parts.groupBy("part").cogroup(_earlier(windows).groupBy("part"))
            .applyInArrow(clean, "doc_id long, n_words long, kept string, "
                          "removed array<struct<first: long, last: long>>"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered documents in compressed parts of about ``PART_BYTES`` of text, numbered in order."""
    held, size, part = [], 0, TaskContext.get().partitionId() << 32

    def closed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        whole = pa.Table.from_batches(held).combine_chunks()
        with pa.ipc.new_stream(sink, whole.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(whole)
        return pa.record_batch([pa.array([part], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                               ["part", "texts"])

    for batch in (piece for whole in batches for piece in slices(whole, "text")):
        held.append(batch)
        size += int(flat_text(batch.column("text"))[1][-1])
        if size >= PART_BYTES:
            yield closed()
            held, size, part = [], 0, part + 1
    if held:
        yield closed()


def _opened(texts: pa.Scalar) -> pa.RecordBatch:
    """The documents of one part."""
    return pa.ipc.open_stream(texts.as_buffer()).read_next_batch()


def _cleaned(column: pa.Array, known: np.ndarray, width: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """What is left of each text, the intervals removed and the number of words before.

    ``known`` holds the hashes of windows that stand before the first of these texts.
    """
    data, starts, ends, first, hashes, places = _windows(column, width)
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    again |= np.isin(hashes, known)
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[places[again]] += 1
    np.subtract.at(edges, places[again] + width, 1)
    gone = np.cumsum(edges[:-1]) > 0

    owner = np.repeat(np.arange(len(column)), np.diff(first))
    fresh = np.append(True, owner[1:] != owner[:-1])[:len(gone)]
    begins = np.flatnonzero(gone & (fresh | ~np.append(False, gone[:-1])[:len(gone)]))
    stops = np.flatnonzero(gone & np.append(fresh[1:] | ~gone[1:], True)[:len(gone)])
    bounds = np.searchsorted(begins, first)
    pairs = pa.StructArray.from_arrays(
        [pa.array(begins - first[owner[begins]]), pa.array(stops - first[owner[begins]])], ["first", "last"])
    removed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)

    # Each kept word with one byte after it, which becomes the space; a text's last one goes.
    stay = np.flatnonzero(~gone)
    lengths = ends[stay] - starts[stay] + 1
    letters = np.append(data, np.uint8(32))[gather(starts[stay], lengths)]
    after = np.cumsum(lengths)
    letters[after - 1] = 32
    counts = np.bincount(owner[stay], minlength=len(column))
    final = np.cumsum(counts)[counts > 0] - 1
    letters = np.delete(letters, after[final] - 1)
    sizes = np.bincount(owner[stay], lengths, minlength=len(column)).astype(np.int64) - (counts > 0)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    kept = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(letters))
    return kept.cast(pa.string()), removed, pa.array(np.diff(first))


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document are repeated passages, and a hash of what is left."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, gap: n + gap["last"] - gap["first"] + 1)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
