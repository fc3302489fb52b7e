"""Finds stretches of words that repeat with a fixed period, in every text.

Such runs (one word over and over, a line pasted twenty times) are found by
matching a text with itself:

1. All blocks of 1, 2, 4, 8 ... words are ranked by refining a suffix array, so
   equal blocks have equal ranks and stand side by side in the array.
2. A wavelet matrix over the suffix array answers where a block starts next.
   In a run of period q, a block of at least q words starts again exactly q
   words later, so a block that recurs within its own length names a candidate
   period. Blocks every half length are enough to meet each run of four periods.
3. Each candidate is extended to both sides with the ranks, longest blocks first.

Texts are handled together, a bounded number of words at a time; words of
different texts never count as equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words handled at once, unless one text has more.
CHUNK_WORDS = 1 << 17

_RUNS = "array<struct<start: long, length: long, period: long>>"


class Blocks:
    """Ranks of all blocks of 2**k words, and the suffix array that they refine."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.size = size = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        ranks = np.zeros(size + 1, np.int64)
        ranks[size] = -1  # past the end, equal to nothing
        held = symbols[self.order]
        first = np.concatenate([[True], held[1:] != held[:-1]])
        ranks[self.order] = np.maximum.accumulate(np.where(first, np.arange(size), 0))
        #: By k: the place in the suffix array where the block's equals begin.
        self.ranks = [ranks]
        while 1 << len(self.ranks) <= longest and self._refine():
            pass

    def members(self, level: int) -> np.ndarray:
        """How many blocks begin each stretch of equals."""
        return np.bincount(self.ranks[level][:-1], minlength=self.size)

    def _refine(self) -> bool:
        """Doubles the block length; False once no block occurs twice."""
        level = len(self.ranks) - 1
        ranks = self.ranks[level]
        place = np.flatnonzero(self.members(level)[ranks[self.order]] > 1)
        if not len(place):
            return False
        starts = self.order[place]
        own, after = ranks[starts], ranks[np.minimum(starts + (1 << level), self.size)]
        order = np.argsort(own * (self.size + 2) + after, kind="stable")
        starts, own, after = starts[order], own[order], after[order]
        self.order[place] = starts
        first = np.concatenate([[True], (own[1:] != own[:-1]) | (after[1:] != after[:-1])])
        finer = ranks.copy()
        finer[starts] = np.maximum.accumulate(np.where(first, place, 0))
        self.ranks.append(finer)
        return True

    def extend(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Moves both places of each pair apart from what they share: to the first words that differ.

        Returns how many words before, and how many from the places on, are equal.
        """
        before, after = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            ranks, step = self.ranks[level], 1 << level
            open_after = open_before = np.arange(len(left))
            while len(open_after):
                a, b = left[open_after] + after[open_after], right[open_after] + after[open_after]
                open_after = open_after[(b < self.size) & (ranks[a] == ranks[np.minimum(b, self.size)])]
                after[open_after] += step
            while len(open_before):
                a, b = left[open_before] - before[open_before] - step, right[open_before] - before[open_before] - step
                open_before = open_before[(a >= 0) & (ranks[a] == ranks[b])]
                before[open_before] += step
        return before, after


class Successors:
    """A wavelet matrix: the next larger value within any stretch of an array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]))
            values = np.concatenate([values[zero], values[~zero]])

    def after(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest entry of [low, high) above ``value``, or -1."""
        smaller = self._count_below(low, high, value + 1)
        found = np.full(len(low), -1)
        some = smaller < high - low
        found[some] = self._smallest(low[some], high[some], smaller[some])
        return found

    def _count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        total = np.where(limit >> self.bits > 0, high - low, 0)
        for zeros, bit in zip(self.zeros, range(self.bits - 1, -1, -1), strict=True):
            one = (limit >> bit & 1) == 1
            low_zeros, high_zeros = zeros[low], zeros[high]
            total += np.where(one & (limit >> self.bits == 0), high_zeros - low_zeros, 0)
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return total

    def _smallest(self, low: np.ndarray, high: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = skipped >= high_zeros - low_zeros
            skipped = np.where(one, skipped - (high_zeros - low_zeros), skipped)
            value = value << 1 | one
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return value


def periodic_runs(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, by start, then period.

    ``symbols`` are the words of one or more texts as numbers; no number
    stands in two texts. ``longest`` is the length of the longest text.
    """
    found = [np.zeros((3, 0), np.int64)]
    if longest >= LEAST_WORDS:
        blocks = Blocks(symbols, max(longest // 2, 1))
        successors = Successors(blocks.order)
        for level, ranks in enumerate(blocks.ranks):
            length = 1 << level
            starts = np.arange(0, len(symbols), max(length // 2, 1))
            low = ranks[starts]
            held = blocks.members(level)[low]
            often = held >= (LEAST_WORDS if length == 1 else 2)
            starts, low, held = starts[often], low[often], held[often]
            period = successors.after(low, low + held, starts) - starts
            near = (period > length // 2) & (period <= length)  # shorter periods belong to shorter blocks
            starts, period = starts[near], period[near]
            before, after = blocks.extend(starts, starts + period)
            found.append(np.stack([starts - before, starts + period + after, period]))
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    whole = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Word numbers, words and text bounds of runs of texts; NULL has no words."""
    number = count()
    symbols, words, bounds = [], [], [0]
    for value in texts:
        own = (value.as_py() or "").encode().split()  # at ASCII white space
        numbers = defaultdict(number.__next__)
        symbols.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
        words += own
        bounds.append(len(words))
        if len(words) >= CHUNK_WORDS:
            yield np.concatenate(symbols), words, np.array(bounds)
            symbols, words, bounds = [], [], [0]
    if len(bounds) > 1:
        yield np.concatenate(symbols), words, np.array(bounds)


def _collapsed(words: list[bytes], bounds: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> list[bytes]:
    """Each text's words without those that repeat an earlier period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    dropped = np.cumsum(change)[:-1] > 0
    touched = np.add.reduceat(np.append(dropped, False), bounds[:-1]) > 0
    touched &= np.diff(bounds) > 0
    texts = []
    for low, high, cut in zip(bounds[:-1].tolist(), bounds[1:].tolist(), touched.tolist(), strict=True):
        kept = words[low:high]
        if cut:
            kept = [kept[i] for i in np.flatnonzero(~dropped[low:high]).tolist()]
        texts.append(b" ".join(kept))
    return texts


def repetitions(documents: DataFrame) -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to one period.

    Returns doc_id, runs and collapsed, one row per row of ``documents``. A
    run (start, length, period; counted in words from 0) is a longest stretch
    in which words ``period`` apart are identical, for its smallest such
    period, of at least LEAST_PERIODS periods and LEAST_WORDS words. Runs are
    ordered by start, then period, and may overlap. ``collapsed`` holds the
    words that no run repeats, joined by one space. Words end at ASCII white
    space and are compared exactly. Texts that are NULL, empty or without
    words have no runs and collapse to ''. Other columns are not read.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for symbols, words, bounds in _chunks(batch):
                start, end, period = periodic_runs(symbols, int(np.diff(bounds).max(initial=0)))
                text = np.searchsorted(bounds, start, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - bounds[text]), pa.array(end - start), pa.array(period)], names=["start", "length", "period"]
                )
                offsets = np.searchsorted(text, np.arange(len(bounds)))
                parts.append(pa.StructArray.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                        pa.array(_collapsed(words, bounds, start, end, period), pa.binary()).cast(pa.string()),
                    ],
                    names=["runs", "collapsed"],
                ))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    found = F.arrow_udf(find, f"struct<runs: {_RUNS}, collapsed: string>")("text")
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def repetition_report(documents: DataFrame) -> DataFrame:
    """Every document's number of runs, its longest run and digests of all runs and of the collapsed text.

    The longest run has the most words; of equal ones the first counts, then
    that with the smaller period. Documents without runs have NULLs there.
    Otherwise as :func:`repetitions`.
    """
    longest = F.reduce(
        "runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repetitions(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
