"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import map_texts, read_file, shipped

MAX_TOKENS = 2048
SEPARATOR_ID = 0

# Pieces that one task packs together. Each group of this size leaves at most about one
# sequence that is not full, so larger groups would gain next to nothing.
PIECES_PER_GROUP = 50_000

PIECES = "piece int, start long, length long, ids_crc32 long"


# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"""
                 r"""|\s+(?!\S)|\s+""")
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, ranks_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Each document's token ids and a closing separator, cut where they exceed ``max_tokens``.

    ``ranks_file`` holds a byte-pair vocabulary as ranks; the string ``<|endoftext|>`` in a
    text is its one special token. Only documents of more than ``max_tokens`` are cut, into full pieces after a first one that takes
    the remainder. A null text is an empty one: its piece holds the separator alone. Returns
    ``doc_id, piece, start, length, ids_crc32``, the checksum being that of the piece's ids
    as little-endian unsigned 32-bit numbers.
    """
    rank_lines = shipped(docs, read_file(ranks_file))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, rows = _encoding(rank_lines.value), []
        for row, text in enumerate(batch.column(1).to_pylist()):
            own = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"),
                            SEPARATOR_ID).astype("<u4")
            first = (len(own) - 1) % max_tokens + 1
            starts = [0, *range(first, len(own), max_tokens)]
            rows += [(row, k, a, b - a, zlib.crc32(own[a:b]))
                     for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(own)]))]
        row, piece, start, length, checksum = zip(*rows)
        return pa.record_batch(
            [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
             pa.array(start, pa.int64()), pa.array(length, pa.int64()),
             pa.array(checksum, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs, cut, PIECES)


class Bins:
    """Sequences that are being filled: for each, its pieces and how much of it is taken."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pieces: list[list[int]] = []
        self.filled: list[int] = []

    def in_order(self, lengths: np.ndarray) -> None:
        """Puts pieces into one sequence after the other, each new one begun when a piece doesn't fit."""
        for piece, length in enumerate(lengths.tolist()):
            if not self.pieces or self.filled[-1] + length > self.capacity:
                self.pieces.append([])
                self.filled.append(0)
            self.pieces[-1].append(piece)
            self.filled[-1] += length

    def exact_fit(self, lengths: np.ndarray) -> None:
        """Fills one sequence after the other, longest piece first, to the last token if possible.

        Once one or two of the remaining pieces fill a sequence exactly, they close it; until
        then it takes the longest piece that fits. Of all such pairs of lengths the one with
        most pieces left is used, so that no length runs out early.
        """
        by_length: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        for piece in np.argsort(-lengths, kind="stable").tolist()[::-1]:
            by_length[lengths[piece]].append(piece)
        number = np.array([len(pieces) for pieces in by_length])
        left = sum(1 << n for n, pieces in enumerate(by_length) if pieces)  # lengths that remain
        while left:
            self.pieces.append([])
            room = self.capacity
            while fitting := left & ((2 << room) - 1):
                length = fitting.bit_length() - 1
                if self.pieces[-1] and length < room:
                    pairs = np.minimum(number[:room + 1], number[room::-1])
                    if room % 2 == 0:
                        pairs[room // 2] //= 2
                    most = int(np.argmax(pairs))
                    length = max(most, room - most) if pairs[most] else length
                self.pieces[-1].append(by_length[length].pop())
                room -= length
                number[length] -= 1
                if not number[length]:
                    left ^= 1 << length
            self.filled.append(self.capacity - room)

    def improve(self, lengths: np.ndarray) -> None:
        """Moves and exchanges pieces between underfull sequences until no step is left.

        A move puts a piece into a fuller sequence. An exchange gives a fuller sequence one
        longer piece for one or for two shorter ones. Every step raises the sum of squared
        fills, so the emptiest sequences drain and the search ends. It stops early once the
        number of sequences equals the least possible one.
        """
        least = -(-int(lengths.sum()) // self.capacity)
        changed = True
        while changed and sum(f > 0 for f in self.filled) > least:
            changed = False
            givers = sorted((b for b, f in enumerate(self.filled) if 0 < f < self.capacity),
                            key=lambda b: self.filled[b])
            takers = Takers(self, lengths)
            for giver in givers:
                takers.add(giver)
            for giver in givers:
                takers.closed.add(giver)
                waiting = sorted(self.pieces[giver], key=lambda p: -lengths[p])
                while waiting and self.filled[giver] < self.capacity:
                    piece = waiting.pop(0)
                    back = takers.exchange(piece, giver)
                    if back is not None:
                        changed = True
                        waiting = sorted(waiting + back, key=lambda p: -lengths[p])


class Takers:
    """Underfull sequences by what they can give back for a longer piece.

    For each number of tokens that a sequence can give back with none, one or two of its
    pieces, a heap holds the sequences by their room. Each step changes a sequence's room, so
    an entry with another room is outdated.
    """

    def __init__(self, bins: Bins, lengths: np.ndarray):
        self.bins, self.lengths = bins, lengths.tolist()
        self.closed: set[int] = set()
        self.heaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # The longest piece that some sequence can take when it gives back so many tokens.
        self.longest = np.zeros(bins.capacity + 1, np.int64)

    def add(self, taker: int) -> None:
        room = self.bins.capacity - self.bins.filled[taker]
        if not room:
            return
        own = Counter(self.lengths[p] for p in self.bins.pieces[taker])
        twice = {2 * length for length, number in own.items() if number > 1}
        for given in {0, *own, *twice, *map(sum, combinations(own, 2))}:
            heapq.heappush(self.heaps[given], (-room, taker))
            if self.longest[given] < given + room:
                self.longest[given] = given + room

    def exchange(self, piece: int, giver: int) -> list[int] | None:
        """Gives ``piece`` to the sequence that gives back least, and returns what that is."""
        length = self.lengths[piece]
        while True:
            given = int(np.argmax(self.longest[:length] >= length))
            if self.longest[given] < length:
                return None
            heap, filled = self.heaps[given], self.bins.filled
            while heap and (heap[0][1] in self.closed
                            or -heap[0][0] != self.bins.capacity - filled[heap[0][1]]):
                heapq.heappop(heap)
            self.longest[given] = given - heap[0][0] if heap else 0
            if self.longest[given] >= length:
                break
        taker = heap[0][1]
        back = self._pieces_of(taker, given)
        self.bins.pieces[giver] = [p for p in self.bins.pieces[giver] if p != piece] + back
        self.bins.pieces[taker] = [p for p in self.bins.pieces[taker] if p not in back] + [piece]
        filled[giver] -= length - given
        filled[taker] += length - given
        self.add(taker)
        return back

    def _pieces_of(self, taker: int, given: int) -> list[int]:
        """None, one or two pieces of a sequence with ``given`` tokens in all."""
        seen: dict[int, int] = {}
        for piece in self.bins.pieces[taker] if given else []:
            length = self.lengths[piece]
            if length == given:
                return [piece]
            seen.setdefault(length, piece)
        for piece in self.bins.pieces[taker] if given else []:
            other = seen.get(given - self.lengths[piece], piece)
            if other != piece:
                return [piece, other]
        return []


def packed(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the number of its sequence (from 0) and its place in there.

    The search starts from pieces in their given order. If that does not end at the least
    possible number of sequences, it starts again from exact fits, and the better end stays.
    """
    found, least = [], -(-int(lengths.sum()) // capacity)
    for fill in (Bins.in_order, Bins.exact_fit):
        bins = Bins(capacity)
        fill(bins, lengths)
        bins.improve(lengths)
        found.append((sum(f > 0 for f in bins.filled), bins))
        if found[-1][0] <= least:
            break
    bins = min(found, key=lambda one: one[0])[1]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, pieces in enumerate(x for x in bins.pieces if x):
        sequence[pieces] = number
        offset[pieces] = np.cumsum(lengths[pieces]) - lengths[pieces]
    return sequence, offset


def pack_documents(docs: DataFrame, ranks_file: str, max_tokens: int = MAX_TOKENS,
                   pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Packs all documents into few sequences of at most ``max_tokens`` tokens.

    Documents are tokenized where they are read; only lengths and checksums are shuffled,
    into groups of about ``pieces_per_group``. In each group sequences are filled in order, and
    then emptied by moves and exchanges between them until none is left (``packed``). Adds
    ``sequence_id`` and ``offset`` to the columns of ``token_pieces``. Repeated rows are packed
    as often as they occur; an empty table gives no sequence.
    """
    pieces = token_pieces(docs, ranks_file, max_tokens)
    groups = max(1, round(docs.count() / pieces_per_group))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece", "length", "ids_crc32"], ignore_index=True)
        sequence, frame["offset"] = packed(frame["length"].to_numpy(), max_tokens)
        frame["sequence_id"] = sequence * groups + int(frame.pop("pack_group").iloc[0])
        return frame[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    spread = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("pack_group", F.pmod(spread, F.lit(groups)))
            .groupBy("pack_group").applyInPandas(pack, f"doc_id long, {PIECES}, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
