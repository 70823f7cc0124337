"""Text columns as flat numpy arrays, and the word and byte hashing that several jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The six ASCII characters that separate words.
SPACES = b" \t\n\x0b\x0c\r"

# Text bytes that one step of array work takes at a time; a longer text is taken alone.
BLOCK_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def read_file(path: str) -> bytes:
    """A small file (a vocabulary) as the session's driver sees it."""
    with open(path, "rb") as file:
        return file.read()


def shipped(frame: DataFrame, value: object) -> Broadcast:
    """``value`` sent once to every executor; callers only pass values of a fixed bound."""
    return frame.sparkSession.sparkContext.broadcast(value)


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs ``work`` over slices that hold at most ``BLOCK_BYTES`` of ``column`` each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)
    return run


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], added: str,
              carried: Column | None = None) -> DataFrame:
    """Runs ``work`` over batches of one carried column, by default ``doc_id``, and ``text``.

    ``work`` returns the carried column as it came, followed by the columns in ``added``. A
    struct of all columns can be carried, whatever their names.
    """
    carried = F.col("doc_id").cast("long").alias("doc_id") if carried is None else carried
    source = docs.select(carried, F.col("text").cast("string").alias("text"))
    schema = StructType([source.schema[0], *StructType.fromDDL(added).fields])
    return source.mapInArrow(per_batch(work, "text"), schema)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` by the bytes of a text column; every row comes once."""
    _, offsets = flat_text(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        end = max(start + 1, min(end, batch.num_rows))
        yield batch.slice(start, end - start)
        start = end


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's start (one more at the end).

    A null text counts as an empty one.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many runs of a flat array, laid end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all 64 bits; equal values stay equal, others stay apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""
    global _powers
    if len(_powers[0]) < length:
        size = max(length, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        tables = []
        for factor in (_ODD, inverse):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ``breaks`` (by default ASCII white space): each one's first byte, the
    byte after its last, and the number of words before each text (one more at the end)."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands.

    ``lower`` reads A to Z as a to z. Every byte stands for a random 64-bit value, and a word
    for the polynomial of its values, so all words come from one running sum.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data] if lower else data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, by the run's first word."""
    if not 0 < width <= len(hashes):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for step in range(width):
        factor = np.uint64((int(_ODD) * (2 * step + 1)) & _MASK)
        total += mix(hashes[step:len(hashes) - width + 1 + step] * factor)
    return mix(total)
