"""Training documents that contain benchmark items.

The items form a BM25 inverted index. Every passage of every document is a query, and all
items that score above a threshold are retrieved with block-max WAND: postings lie in blocks
of items with the highest impact of each, and a block whose summed impacts stay below the
threshold is skipped. What is retrieved counts once the passage also holds the item's question
and answer in its own words, or nearly the whole item with a few words changed.

Impacts are shares of the item's best possible score, so one threshold serves short and long
items alike. Items of a few words have no shingles to compare; they count where their exact
words stand in a row.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

K1, B = 1.2, 0.75
SMALLEST_BLOCK, MOST_BLOCKS = 4, 256
RARE = 0.02
SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no blanks between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
SENTENCE_END = re.compile("[.?!\n\u3002\uff0e\uff1f\uff01\uff61]")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation parts them. In scripts without blanks, each character is a word."""
    text = text or ""
    if not text.isascii() and (UNSPACED.search(text) or WIDE_MARKS.search(text)):
        text = UNSPACED.sub(r" \g<0> ", WIDE_MARKS.sub(" ", text))
    return text.lower().encode("utf-8", "surrogatepass").translate(SEPARATORS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer and the rest its question; a single sentence is all question."""
    sentences = [s for s in SENTENCE_END.split(text) if words_of(s)]
    return words_of(" ".join(sentences[:-1] or sentences)), words_of(sentences[-1]) if len(sentences) > 1 else []


def changes(part: list[bytes], words: list[bytes]) -> int:
    """The fewest words to replace, add or drop until ``part`` stands somewhere in ``words``."""
    numbers = {word: i for i, word in enumerate(part)}
    text, places = np.array([numbers.get(word, -1) for word in words], np.int64), np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for word in part:
        longer = row + 1
        longer[1:] = np.minimum(longer[1:], row[:-1] + (text != numbers[word]))
        row = np.minimum.accumulate(longer - places) + places
    return int(row.min())


@dataclass
class Statistics:
    """What scores depend on: the benchmark's items, their mean and greatest length, and how many have a word."""

    count: int
    mean: float
    longest: int
    spread: dict[bytes, int]


class ItemIndex:
    """BM25 impacts of the items' words, by blocks of items.

    Items of fewer than ``shingle`` words are kept apart, by their exact words. ``whole`` describes
    the whole benchmark where ``items`` are a part of it.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, shingle: int, whole: Statistics | None = None):
        self.items = [(i, words_of(text), *question_and_answer(text)) for i, text in items]
        self.short: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
        self.lengths: dict[bytes, set[int]] = defaultdict(set)
        for item, words, *_ in self.items:
            if 0 < len(words) < shingle:
                self.short[tuple(words)].append(item)
                self.lengths[words[0]].add(len(words))
        self.items = [item for item in self.items if len(item[1]) >= shingle]
        self.threshold, self.shingle = threshold, shingle
        lengths = [len(words) for _, words, _, _ in self.items]
        own = Counter(w for _, words, _, _ in self.items for w in set(words))
        whole = whole or Statistics(len(lengths), sum(lengths) / max(1, len(lengths)), max(lengths, default=1), own)
        all_items, spread, mean, self.passage = whole.count, whole.spread, whole.mean, whole.longest
        count = len(self.items)
        self.postings: dict[bytes, dict[int, float]] = defaultdict(dict)
        rare = [w for w in own if spread[w] <= max(1, RARE * all_items)]
        self.rare = {w: i for i, w in enumerate(rare)}
        self.block = block = max(SMALLEST_BLOCK, -(-count // MOST_BLOCKS))
        blocks = -(-count // block)
        self.most = np.zeros((len(rare), blocks), np.float32)
        common = np.zeros(blocks * block, np.float32)
        for number, (_, words, _, _) in enumerate(self.items):
            impact = {
                w: math.log(1 + (all_items - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words) / mean))
                for w, n in Counter(words).items()
            }
            total = sum(impact.values())
            for w, value in impact.items():
                self.postings[w][number] = value / total
                if w in self.rare:
                    slot = (self.rare[w], number // block)
                    self.most[slot] = max(self.most[slot], value / total)
                else:
                    common[number] += value / total
        self.common = common.reshape(blocks, block).max(axis=1) if count else common

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """``(start of the passage, item number, score)`` of all passages and items above the threshold.

        Common words add at most what they weigh in a block's items, so a block is only opened
        where the rare words of the passage can supply the rest.
        """
        rare = np.fromiter(map(self.rare.get, words, [-1] * len(words)), np.int64, len(words))
        places = np.flatnonzero(rare >= 0)
        stride = max(1, self.passage // 4)
        starts = np.arange(max(1, -(-(len(words) - self.passage) // stride) + 1)) * stride
        for at in range(0, len(starts), 4096):
            some = starts[at : at + 4096]
            near = places[np.searchsorted(places, some[0]) : np.searchsorted(places, some[-1] + self.passage)]
            sums = np.zeros((len(near) + 1, len(self.common)))
            np.cumsum(self.most[rare[near]], axis=0, out=sums[1:])
            bound = sums[np.searchsorted(near, some + self.passage)] - sums[np.searchsorted(near, some)] + self.common
            passages, blocks = np.nonzero(bound >= self.threshold - 1e-6)
            for start, block in zip(some[passages].tolist(), blocks.tolist()):
                scores: dict[int, float] = defaultdict(float)
                for word in set(words[start : start + self.passage]):
                    listed = self.postings.get(word)
                    if listed:
                        for number in range(block * self.block, (block + 1) * self.block):
                            if number in listed:
                                scores[number] += listed[number]
                for number, score in scores.items():
                    if score >= self.threshold:
                        yield start, number, score

    def exact(self, words: list[bytes]) -> set[int]:
        """The short items whose words stand in a row in ``words``."""
        starts = [i for i, word in enumerate(words) if word in self.lengths] if self.short else []
        runs = {tuple(words[i : i + length]) for i in starts for length in self.lengths[words[i]]}
        return {item for run in runs & self.short.keys() for item in self.short[run]}

    def contained(self, item: tuple, around: list[bytes], least: float) -> tuple[float, float] | None:
        """Shares of the question and of the answer that ``around`` holds; None if it lacks the item.

        Either both parts have enough of their shingles, wherever they stand, or the whole item
        has. A short part loses most shingles to one changed word, so in the second case its
        words are compared: one may always differ, and more in a longer part.
        """
        _, words, *parts = item
        shares = [self.overlap(part, around) for part in parts]
        if min(shares) < least:
            if self.overlap(words, around) < least:
                return None
            changed = [changes(part, around) for part in parts]
            if any(n > max(1, (1 - least) * len(part)) for n, part in zip(changed, parts)):
                return None
            shares = [1 - n / max(1, len(part)) for n, part in zip(changed, parts)]
        return shares[0], shares[1]

    def overlap(self, wanted: list[bytes], words: list[bytes]) -> float:
        """Share of the wanted words' shingles that occur in ``words``; 1 if nothing is wanted."""
        size = min(self.shingle, len(wanted))
        cut = lambda text: set(zip(*(text[i:] for i in range(size))))
        return len(cut(wanted) & cut(words)) / len(cut(wanted)) if size else 1.0

    def leaks(self, text: str | None, least: float) -> list[tuple[int, float, float, float]]:
        """``(item id, score, question overlap, answer overlap)`` of the items that a text contains."""
        words = words_of(text)
        found = {item: (item, 1.0, 1.0, 1.0) for item in self.exact(words)}
        for start, number, score in self.search(words) if self.items else ():
            item = self.items[number][0]
            if item in found and found[item][1] >= score:
                continue
            around = words[max(0, start - self.passage // 4) : start + self.passage + self.passage // 4]
            overlaps = self.contained(self.items[number], around, least)
            if overlaps:
                found[item] = (item, score, *overlaps)
        return list(found.values())


def part_statistics(items: DataFrame, shingle: int) -> Callable[[int], Statistics]:
    """The statistics of the whole benchmark, for each part (column ``part``) with the words that it has.

    ``items`` has ``content`` and ``part``. Words are counted on the executors, and only those of one
    part are sent back at a time.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(t) for t in batch["content"]]
            rows = [(p, len(w), sorted(set(w))) for p, w in zip(batch["part"], words) if len(w) >= shingle]
            yield pd.DataFrame(rows, columns=["part", "length", "words"])

    worded = stored(items.select("part", "content").mapInPandas(listed, "part long, length long, words array<binary>"))
    count, total, longest = worded.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.max("length"), F.lit(1))).first()
    words = worded.select("part", F.explode("words").alias("word"))
    spread = stored(words.distinct().join(words.groupBy("word").agg(F.count("*").alias("items")), "word"))
    return lambda part: Statistics(count, total / max(1, count), longest, {bytes(r.word): r["items"] for r in spread.where(F.col("part") == part).collect()})


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    threshold: float = 0.6, least_overlap: float = 0.8, shingle: int = 5, index_bytes: int = 1 << 24,
) -> DataFrame:
    """``key, item_id, score, question_overlap, answer_overlap`` for each item that a document contains.

    Null, empty and wordless texts contain nothing, and such items are in nothing. An item of
    one common word is in every document that has the word. Repeated
    rows are reported as often as they occur. An index covers at most about ``index_bytes`` of
    items; a larger benchmark is dealt over several, and each of them reads the documents. Scores
    are the same at every ``index_bytes``.
    """
    items = benchmark.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("content")).where("content is not null")
    size = items.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    parts = max(1, -(-size // index_bytes))
    kind = docs.select(key).schema[0].dataType.simpleString()
    items = items.withColumn("part", F.pmod(F.xxhash64("item", "content"), F.lit(parts)))
    statistics = part_statistics(items, shingle) if parts > 1 else lambda part: None  # a single part is the whole
    found = None
    for part in range(parts):
        own, whole = items.where(F.col("part") == part).drop("part"), docs.sparkSession.sparkContext.broadcast(statistics(part))
        listed = docs.sparkSession.sparkContext.broadcast(sorted(map(tuple, own.collect()), key=lambda i: (i[0] is None, i)))

        def search(batches: Iterator[pd.DataFrame], listed=listed, whole=whole) -> Iterator[pd.DataFrame]:
            index = ItemIndex(listed.value, threshold, shingle, whole.value)
            for batch in batches:
                rows = [(k, *leak) for k, content in zip(batch["key"], batch["content"]) for leak in index.leaks(content, least_overlap)]
                yield pd.DataFrame(rows, columns=["key", "item_id", "score", "question_overlap", "answer_overlap"])

        leaks = docs.select(F.col(key).alias("key"), F.col(text).alias("content")).mapInPandas(
            search, f"key {kind}, item_id long, score double, question_overlap double, answer_overlap double"
        )
        found = leaks if found is None else found.union(leaks)
    return found.withColumnRenamed("key", key)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` whose document contains no benchmark item; rows with a null key stay."""
    leaking = benchmark_leaks(docs, benchmark, key, **settings).select(key).distinct()
    return docs.join(leaking, key, "left_anti").select(*docs.columns)
