"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are equal, at least two
periods long, that no neighbouring word extends. Its period is the smallest one.

Runs are found by internal pattern matching. Words are cut into dyadic blocks: blocks of ``2**k``
words, one at every half block. A run holds such a block together with its copy one period
later, so each block asks for its own occurrences in a window of the words that follow. The
occurrences of a block are neighbours in the suffix array, and a wavelet tree over that array
finds the first one at or after a given word. Occurrences closer than half a block form an
arithmetic progression, which is answered at once; the distances give the candidate periods.
Each is then stretched to both sides by comparing dyadic blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 18
NOWHERE = np.int64(1) << 40
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Values in a fixed order; answers how many, and which, of a range are small."""

    def __init__(self, values: np.ndarray):
        self.bits, self.zeros = range(len(values).bit_length() - 1, -1, -1), []
        for bit in self.bits:
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``bound`` at places ``low`` to ``high`` (excluded); -1 if there is none."""
        smaller, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in zip(self.bits, self.zeros):
            one, za, zb = bound >> bit & 1 == 1, zeros[a], zeros[b]
            smaller += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found, value, a, b, rank = smaller < high - low, np.zeros(len(low), np.int64), low, high, smaller
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = found & (rank >= zb - za)
            rank = np.where(one, rank - (zb - za), rank)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(found, value, -1)


class BlockNames:
    """Names for all blocks of 1, 2, 4, ... words: two blocks of a length have one name if their words are equal.

    Names are places in the suffix array, so the last ones, all different, are that array's inverse.
    ``words`` are numbers; the last one must occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        name, size = self._sorted(words, np.arange(len(words)), np.zeros(len(words), np.int64))
        self.names, open_words, width = [name], np.flatnonzero(size > 1), 1
        while len(open_words):
            pairs = name[open_words].astype(np.int64) * len(words) + name[open_words + width]
            fresh, size = self._sorted(pairs, open_words, name[open_words])
            name = name.copy()
            name[open_words] = fresh
            self.names.append(name)
            open_words, width = open_words[size > 1], 2 * width

    @staticmethod
    def _sorted(keys: np.ndarray, places: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """New names of the words at ``places``, and how many share each; ``before`` are their old names."""
        order = np.argsort(keys, kind="stable")
        first = lambda values: np.maximum.accumulate(np.where(np.r_[True, values[1:] != values[:-1]], np.arange(len(values)), 0))
        group, old = first(keys[order]), before[order]
        names, sizes = np.empty(len(keys), np.int32), np.empty(len(keys), np.int64)
        names[order] = old + group - first(old)
        sizes[order] = np.bincount(group, minlength=len(keys))[group]
        return names, sizes

    def same_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        start = a
        for k in range(len(self.names) - 1, -1, -1):
            same = (self.names[k][a] == self.names[k][b]).astype(np.int64) << k
            a, b = a + same, b + same
        return a - start

    def same_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, which is the larger one."""
        start = a
        for k in range(len(self.names) - 1, -1, -1):
            inside, back = a >= 1 << k, np.minimum(a, 1 << k)
            same = (inside & (self.names[k][a - back] == self.names[k][b - back])).astype(np.int64) << k
            a, b = a - same, b - same
        return start - a


def find_runs(words: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of at least ``least`` words, by start and then period.

    ``words`` are numbers; the last one must occur nowhere else.
    """
    if least < 10:
        raise ValueError("runs of fewer than 10 words can't be told by blocks of 4")
    blocks, starts, periods = BlockNames(words), [], []
    top = len(blocks.names) - 1
    if top > 2:
        order = np.argsort(blocks.names[2], kind="stable")
        name = blocks.names[2][order]
        repeated = np.sort(order[np.r_[name[1:] == name[:-1], False] | np.r_[False, name[1:] == name[:-1]]])
        suffixes = np.argsort(blocks.names[top][repeated])  # the suffix array of the repeated blocks
        tree = WaveletTree(suffixes)
    for k in range(2, top):
        width = 1 << k
        names = blocks.names[k][repeated[suffixes]]
        block = repeated[repeated % (width // 2) == 0]
        shortest, longest = (1, 10) if k == 2 else (3 * width // 2 - 1, 3 * width - 2)
        at, end = block + shortest, block + longest

        def occurrence(block: np.ndarray, at: np.ndarray) -> np.ndarray:
            own = blocks.names[k][block]
            found = tree.successor(np.searchsorted(names, own), np.searchsorted(names, own, "right"), np.searchsorted(repeated, at))
            return np.where(found >= 0, repeated[found], NOWHERE)

        while len(block):
            there = occurrence(block, at)
            near = there <= end
            block, end, there = block[near], end[near], there[near]
            step = occurrence(block, there + 1) - there
            dense = 2 * step <= width
            starts.append(block[~dense])
            periods.append((there - block)[~dense])
            at = there + 1
            if dense.any():
                own, other, step = block[dense], there[dense], step[dense]
                stretch = lambda x: (x - blocks.same_before(x, x + step), x + step + blocks.same_after(x, x + step))
                (left, right), (other_left, other_right) = stretch(own), stretch(other)
                at[dense] = other_right - width + 1
                # Both lie in stretches of the small period, which is a candidate. A larger one ties the
                # left or right ends of two stretches, or these touch and it is any term of the progression.
                for distance in (step, other_left - left, other_right - right):
                    starts.append(own[distance > 0])
                    periods.append(distance[distance > 0])
                most = np.minimum(np.minimum(right - left, other_right - other_left), end[dense] - own) - (other - own)
                count = np.where((left < other_left) & (other_left <= right), np.maximum(most // step + 1, 0), 0)
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                starts.append(np.repeat(own, count))
                periods.append(np.repeat(other - own, count) + number * np.repeat(step, count))
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    start, period = np.concatenate(starts), np.concatenate(periods)
    inside = start + period < len(words)
    start, period = start[inside], period[inside]
    left = start - blocks.same_before(start, start + period)
    length = start + period + blocks.same_after(start, start + period) - left
    long_enough = length >= np.maximum(least, 2 * period)
    left, length, period = left[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort([period, length, left])
    left, length, period = left[order], length[order], period[order]
    smallest = np.r_[True, (left[1:] != left[:-1]) | (length[1:] != length[:-1])][: len(left)]
    left, length, period = left[smallest], length[smallest], period[smallest]
    order = np.lexsort([period, left])
    return left[order], length[order], period[order]


def _searched(keys: pa.Array, texts: list[list[bytes]], least: int) -> pa.RecordBatch:
    """Runs and remaining words of some texts, which are searched as one row of words."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    flat = np.empty(ends[-1], object)  # None after each text
    for words, end in zip(texts, ends):
        flat[end - len(words) - 1 : end - 1] = words
    codes = pd.factorize(flat)[0].astype(np.int64)
    own = np.repeat(np.arange(len(texts)), sizes)
    codes += own * (codes.max() + 1)
    codes[ends - 1] = -1 - np.arange(len(texts))
    start, length, period = find_runs(codes, least)
    change = np.bincount(start + period, minlength=len(codes) + 1) - np.bincount(start + length, minlength=len(codes) + 1)
    kept = np.cumsum(change)[:-1] == 0
    left = [
        b" ".join(words if kept[end - len(words) - 1 : end].all() else compress(words, kept[end - len(words) - 1 : end].tolist()))
        for words, end in zip(texts, ends)
    ]
    runs = pa.StructArray.from_arrays([pa.array(a) for a in (start - (ends - sizes)[own[start]], length, period)], fields=list(RUN))
    offsets = np.searchsorted(start, np.r_[ends - sizes, len(codes)]).astype(np.int32)
    columns = [keys, pa.array(sizes - 1), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(left, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["key", "words", "runs", "text"])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """``key``, ``words`` (their number), ``runs`` and ``text`` without repeats, for every row of ``docs``.

    ASCII white space parts words, which are numbered from 0. ``runs`` has start, length and
    period of each run of ``least`` words or more, by start and then period. Of every run, the
    text keeps the first period; a word goes if any run repeats it. The words left are joined by
    single blanks. A text that is null or has no words gives no run and an empty text. Rows with
    one key are searched each by itself, and other columns are not read.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, total = [], 0, 0
            for i, content in enumerate(batch.column(1)):
                texts.append((content.as_py() or b"").split())
                total += len(texts[-1])
                if total >= SLICE or i == batch.num_rows - 1:
                    yield _searched(batch.column(0).slice(first, len(texts)), texts, least)
                    texts, first, total = [], i + 1, 0

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    found = rows.mapInArrow(search, f"key {kind}, words long, runs array<struct<start: long, length: long, period: long>>, text binary")
    return found.select(F.col("key").alias(key), "words", "runs", F.col("text").cast("string").alias("text"))
