"""Byte-level BPE encoding of whole texts to token ids, and decoding back to bytes."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import gather, map_texts, read_file, shipped
from cohortkit.llm.token_counts import PIECE, SYMBOL_BITS, merge_in_place, merge_of
from cohortkit.llm.words import WordIds

# Pieces longer than this (runs without a break) are merged through a heap: a padded row
# would take as many rounds as it has merges, each over its whole length.
LONGEST_ROW = 128

_NONE = np.int32(2**31 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """The vocabulary's merges behind a hashed lookup: two neighbouring ids to the joined id.

    Ids are ranks, so the pair to merge first is the one with the least joined id.
    """

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = sorted(ranks, key=ranks.get)
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << SYMBOL_BITS | right] = rank
        keys = np.fromiter(self.pairs, np.int64, len(self.pairs))
        joined = np.fromiter(self.pairs.values(), np.int32, len(self.pairs))
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.joined = np.full(len(self.keys), _NONE, np.int32)
        slots, self.probes = self._slots(keys), 0
        while len(keys):  # each round places the keys whose slot is free, and moves the rest on
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.joined[slots[placed]] = joined[placed]
            keys, joined = keys[~placed], joined[~placed]
            slots = (slots[~placed] + 1) % len(self.keys)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _FACTOR) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined id of each pair, or the largest number where the pair does not merge."""
        keys = left.astype(np.int64) << SYMBOL_BITS | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.joined[slots], _NONE)
        open_ = np.flatnonzero((found == _NONE) & (self.keys[slots] >= 0) & (left >= 0)
                               & (right >= 0))
        for _ in range(1, self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.joined[slots[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return np.where((left >= 0) & (right >= 0), found, _NONE)


def merge_rows(rows: np.ndarray, table: MergeTable) -> np.ndarray:
    """Merges every row of a matrix of symbols (padded with -1 at the end) as far as it goes.

    In each round every row merges its leftmost pair of least rank and closes the gap; rows
    without a pair left are put aside, so later rounds work on fewer rows.
    """
    done = rows.copy()
    live = np.arange(len(rows))
    ranks = table(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
    while len(live) and ranks.shape[1]:
        at = np.arange(len(live))
        best = ranks.argmin(axis=1)
        merged = ranks[at, best]
        ended = merged == _NONE
        if ended.any():
            done[live[ended], :] = -1
            done[live[ended], :rows.shape[1]] = rows[ended]
            live, rows, ranks = live[~ended], rows[~ended], ranks[~ended]
            best, merged = best[~ended], merged[~ended]
            at = np.arange(len(live))
            if not len(live):
                break
        rows[at, best] = merged
        columns = np.arange(rows.shape[1] - 1)
        rows = np.take_along_axis(rows, columns + (columns > best[:, None]), axis=1)
        if rows.shape[1] < 2:
            done[live, :] = -1
            done[live, :1] = rows
            break
        columns = columns[:-1]
        ranks = np.take_along_axis(ranks, columns + (columns >= best[:, None]), axis=1)
        for place in (best - 1, best):  # only the merged symbol's own two pairs are new
            inside = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
            spot = place[inside]
            ranks[inside, spot] = table(rows[inside, spot], rows[inside, spot + 1])
    return done


class Encoder:
    """Encodes lists of strings; pieces of similar length share a padded matrix."""

    def __init__(self, rank_lines: bytes):
        self.table = MergeTable(rank_lines)
        self.heap_pairs = {key: merge_of(rank, rank) for key, rank in self.table.pairs.items()}

    def __call__(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings end to end, and the number of ids of each."""
        found = [PIECE.findall(x) for x in strings]
        number: dict[str, int] = {}
        order = np.fromiter((number.setdefault(p, len(number)) for x in found for p in x),
                            np.int64)
        ids, starts, lengths = self.pieces([p.encode() for p in number])
        per_string = np.fromiter(map(len, found), np.int64, len(found))
        totals = np.concatenate([[0], np.cumsum(lengths[order])])
        ends = np.cumsum(per_string)
        return ids[gather(starts[order], lengths[order])], totals[ends] - totals[ends - per_string]

    def pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, with each piece's start and number of ids."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = self.table.first[np.frombuffer(b"".join(pieces), np.uint8)]
        begins = np.cumsum(sizes) - sizes
        starts, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        parts, total = [], 0
        buckets = np.where(sizes <= 16, sizes, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        for width in np.unique(buckets).tolist():
            rows = np.flatnonzero(buckets == width)
            if width > LONGEST_ROW:
                merged = [self._long(data[begins[r]:begins[r] + sizes[r]]) for r in rows]
                counts = np.fromiter(map(len, merged), np.int64, len(merged))
                flat = np.concatenate(merged)
            else:
                places = begins[rows][:, None] + np.arange(width)
                inside = np.arange(width) < sizes[rows][:, None]
                matrix = np.where(inside, data[np.minimum(places, len(data) - 1)], -1)
                matrix = merge_rows(matrix.astype(np.int32), self.table)
                counts, flat = (matrix >= 0).sum(axis=1), matrix[matrix >= 0]
            starts[rows], lengths[rows] = total + np.cumsum(counts) - counts, counts
            parts.append(flat)
            total += len(flat)
        return np.concatenate([np.zeros(0, np.int32), *parts]), starts, lengths

    def _long(self, symbols: np.ndarray) -> np.ndarray:
        merged = symbols.tolist()
        merge_in_place(merged, self.heap_pairs)
        return np.array([s for s in merged if s >= 0], np.int32)


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> WordIds:
    return WordIds(Encoder(rank_lines))


@lru_cache(maxsize=1)
def _token_bytes(rank_lines: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = MergeTable(rank_lines).tokens
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of every document by the ranks of a byte-level BPE vocabulary.

    Text is split into pieces first and no merge crosses a piece. There are no special
    tokens. A null or empty text has no ids. Returns ``doc_id, ids``, one row per document
    row.
    """
    rank_lines = shipped(docs, read_file(ranks_file))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = _encoder(rank_lines.value)([x or "" for x in batch.column(1).to_pylist()])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
        return pa.record_batch([batch.column(0), lists], ["doc_id", "ids"])

    return map_texts(docs, encode, "ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds to ``doc_id, ids`` the bytes that the ids stand for, as ``decoded``."""
    rank_lines = shipped(encoded, read_file(ranks_file))

    def decode(batches):
        data, starts, lengths = _token_bytes(rank_lines.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = part.column(1)
                counts = lists.value_lengths().fill_null(0).to_numpy()
                ids = lists.flatten().to_numpy()
                sizes = np.concatenate([[0], np.cumsum(lengths[ids])])
                offsets = sizes[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                text = np.ascontiguousarray(data[gather(starts[ids], lengths[ids])])
                decoded = pa.Array.from_buffers(
                    pa.binary(), part.num_rows,
                    [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(text.tobytes())])
                yield pa.record_batch([part.column(0), lists, decoded],
                                      ["doc_id", "ids", "decoded"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(decode, "doc_id long, ids array<int>, decoded binary"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), ranks)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
