"""Counts of byte-pair tokens without producing the tokens."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import flat_text, map_texts, read_file, shipped
from cohortkit.llm.words import spaced_parts

TOKEN_LIMIT = 512

# Pieces within which the vocabulary merges bytes.
PIECE = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Words of letters that a few signs may follow: two pieces at most, cut without ``PIECE``.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\\[-`{-~]*)").fullmatch

# Bits for a symbol's number in a pair's key, and for a place in a piece beside a pair's merge.
SYMBOL_BITS = 20
PLACE_BITS = 32
_SYMBOL = (1 << SYMBOL_BITS) - 1
_PLACE = (1 << PLACE_BITS) - 1


def merge_of(rank: int, merged: int) -> int:
    """What ``merge_in_place`` looks up for a pair: its rank and the symbol it becomes."""
    return (rank << SYMBOL_BITS | merged) << PLACE_BITS


def merge_in_place(symbols: list[int], pairs: dict[int, int]) -> int:
    """Merges neighbours by rank until no pair is left; returns the number of merges.

    ``pairs`` maps ``left << SYMBOL_BITS | right`` to ``merge_of(rank, merged)``. The symbols
    form a linked list and a heap holds the rank and place of each pair, so a piece of n bytes
    takes n log n steps. A merged-away symbol becomes -1.
    """
    count = len(symbols)
    find = pairs.get
    # The last entry stands for both ends of the list: no pair has its symbol.
    symbols.append(_SYMBOL)
    after = list(range(1, count + 2))
    before = list(range(-1, count))
    valid = [0] * (count + 1)  # the heap entry that holds for the pair at each place
    heap = []
    left = symbols[0] << SYMBOL_BITS
    for place in range(count):
        right = symbols[place + 1]
        found = find(left | right)
        if found is not None:
            valid[place] = found = found | place
            heap.append(found)
        left = right << SYMBOL_BITS
    heapify(heap)
    merges = 0
    while heap:
        entry = heappop(heap)
        place = entry & _PLACE
        if valid[place] != entry:
            continue  # a neighbour has changed since this pair was noted
        merges += 1
        gone = after[place]
        after[place] = right = after[gone]
        before[right] = place
        symbols[gone], valid[gone] = -1, 0
        symbols[place] = merged = entry >> PLACE_BITS & _SYMBOL
        found = find(merged << SYMBOL_BITS | symbols[right])
        if found is None:
            valid[place] = 0
        else:
            valid[place] = found = found | place
            heappush(heap, found)
        left = before[place]
        found = find(symbols[left] << SYMBOL_BITS | merged)
        if found is None:
            valid[left] = 0
        else:
            valid[left] = found = found | left
            heappush(heap, found)
    symbols.pop()
    return merges


class TokenCounts(dict):
    """Token counts of words that follow a space, worked out when first asked for."""

    def __init__(self, definition: bytes, most: int = 1_500_000):
        super().__init__()
        model = json.loads(definition)
        vocabulary = model["model"]["vocab"]
        # Printable bytes stand for themselves in the vocabulary; the others come after 255.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in plain]
        shown = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self.first = [vocabulary[shown[b]] for b in range(256)]
        self.pairs = {
            vocabulary[left] << SYMBOL_BITS | vocabulary[right]: merge_of(rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(model["model"]["merges"])}
        special = [token["content"] for token in model["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces: dict[str, int] = {}
        self.most = most

    def __missing__(self, word: str) -> int:
        plain = _PLAIN(word)
        if plain is None:
            count = self.of_part(" " + word)
        elif plain[2]:
            count = self[plain[1]] + self.of_piece(plain[2])
        else:
            count = self.merged(" " + word)
        self[word] = count
        return count

    def merged(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges that apply."""
        symbols = [self.first[b] for b in piece.encode()]
        return len(symbols) - merge_in_place(symbols, self.pairs)

    def of_part(self, part: str) -> int:
        return sum(map(self.of_piece, PIECE.findall(part)))

    def of_piece(self, piece: str) -> int:
        count = self.pieces.get(piece)
        if count is None:
            count = self.pieces[piece] = self.merged(piece)
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; each special token's string in it counts as one."""
        if len(self) + len(self.pieces) > self.most:
            self.clear()
            self.pieces.clear()
        texts = self.special.split(text) if self.special else [text]
        count = len(texts) - 1
        for part in texts:
            first, *rest = spaced_parts(part)
            count += self.of_part(first) + sum(map(self.__getitem__, rest))
        return count


@lru_cache(maxsize=1)
def _counts(definition: bytes) -> TokenCounts:
    return TokenCounts(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The size of each document in UTF-8 bytes and in tokens of a byte-level BPE vocabulary.

    ``tokenizer_file`` is the vocabulary's JSON definition. The count of a piece is its bytes
    minus the merges that apply; each worker remembers the counts of words it has met, up to
    a fixed number. Strings of special tokens count as one token each. A null text is empty
    and has none. Returns ``doc_id, n_bytes, n_tokens``, one row per document row.
    """
    definition = shipped(docs, read_file(tokenizer_file))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = _counts(definition.value)
        tokens = [counts.of_text(x) if x else 0 for x in batch.column(1).to_pylist()]
        sizes = np.diff(flat_text(batch.column(1))[1])
        return pa.record_batch([batch.column(0), pa.array(sizes), pa.array(tokens, pa.int64())],
                               ["doc_id", "n_bytes", "n_tokens"])

    return map_texts(docs, count, "n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a context of 512 tokens."""
    counted = count_tokens(spark.read.parquet(f"{tables}/documents.parquet"),
                           os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
