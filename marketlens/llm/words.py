"""Words and word sequences of many texts at once, as 64-bit hashes.

Texts are handled as UTF-8 bytes in numpy arrays, about a megabyte at a time,
so no Python object is made for a word. Words are runs of bytes of a given
kind; A-Z count as a-z.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text handled at once, unless one text is longer.
CHUNK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: An odd base for the positions of bytes and words.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
_libc = ctypes.CDLL(None)


def byte_kind(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes (inclusive ranges) that words consist of."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_kind((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NOT_SPACE = byte_kind((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))


def powers(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, CHUNK) + 1, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


#: An unrelated 64-bit value for each byte.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """Word hashes of a run of texts; text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, one per start, and which lie in one text."""
        count = max(len(self.hashes) - size + 1, 0)
        total = np.full(count, size, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + self.hashes[i:i + count]
        return mix(total), self.room()[:count] >= size

    def room(self) -> np.ndarray:
        """How many words each word's text has from there on."""
        lengths = np.diff(self.bounds)
        return np.repeat(self.bounds[1:], lengths) - np.arange(len(self.hashes))


def read(texts: pa.Array, kind: np.ndarray) -> Iterator[Words]:
    """The words of an array of texts, in runs of about CHUNK bytes; NULL has none."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK, "right")) - 1)
        stop = min(stop, len(texts))
        yield _words(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start], kind)
        start = stop


def _words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    edge = np.diff(inside)
    begins, ends = edge[:-1] == 1, edge[1:] == -1
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # words that touch across two texts
    begins[joined] = True
    ends[joined - 1] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * powers(_INVERSE, len(data) + 1)[begins])
    return Words(hashes, np.searchsorted(begins, offsets))


def release_memory() -> None:
    """Hands memory that a finished task no longer needs back to the machine.

    Workers wait for their next task while other stages run in the same
    executor, and would keep it until then.
    """
    _powers.clear()
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):
        _libc.malloc_trim(0)


def row_key() -> Column:
    """Tells documents apart by id and text, so that repeated ids keep their own results."""
    return F.xxhash64("doc_id", "text")


def without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """``documents`` but for those whose :func:`row_key` is in the column ``row_key`` of ``gone``."""
    gone = gone.select(F.col("row_key").alias("_gone_key")).distinct()
    return documents.join(gone, row_key() == F.col("_gone_key"), "left_anti")


class HashFilter:
    """A fixed-size table of bits that knows most values it has not been given.

    It thins out rows before a join: whatever it lets through by mistake, the
    join drops. Its size never depends on the data.
    """

    BITS = 26

    def __init__(self, values: DataFrame, column: str):
        word = F.shiftrightunsigned(F.col(column), 64 - self.BITS + 6)
        bit = F.shiftrightunsigned(F.col(column), 64 - self.BITS).bitwiseAND(F.lit(63)).cast("int")
        found = (
            values.select(word.alias("word"), F.expr("1L").alias("one"), bit.alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
        ).toArrow()
        words = np.zeros(1 << (self.BITS - 6), np.uint64)
        words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        self.words = words

    def passes(self, spark: SparkSession, hashed: Column) -> Column:
        """:meth:`may_hold` for a column of hashes."""
        shared = spark.sparkContext.broadcast(self)

        def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for hashes in batches:
                yield pa.array(shared.value.may_hold(hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

        return F.arrow_udf(check, "boolean")(hashed)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - self.BITS)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
