"""Groups of texts that share most of their word shingles, by an exact similarity join.

Two texts are linked when their sets of shingles have a Jaccard similarity of at least a given
percentage, and groups are what links connect. Texts with equal sets are one set from the start.

- Shingles are ordered by how rare they are in the whole corpus. Two similar sets share at least
  one of the few rarest of each, its prefix, so sets are joined on the shingles of their prefixes.
- Sets that meet are filtered by their sizes, by where the common shingle stands in both orders,
  and by how many shingles of each kind the sets hold. No similar pair fails these filters.
- What passes is tied together by as few candidate links as connect it. Each candidate group then
  gets the whole sets once, and compares every pair of them at most once, shingle by shingle.
  Groups with very many shingles are cut into parts, and every two parts are compared by themselves.

How rare a shingle is comes from a table of a fixed size that counts all shingles of the corpus by
a part of their hash. It only decides the order, so what shingles share a cell costs time but no link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwise.llm.simhash import connected
from tickwise.llm.storage import stored

CELLS = 1 << 20
BLOCK = 1 << 14
KINDS, PER_KIND = 64, 32
BROADCAST_ROWS = 500_000
SLICE = 1 << 18
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of ``words`` words."""
    split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    flat = np.empty(sum(map(len, split)), object)
    flat[:] = [w for found in split for w in found]
    codes, distinct = pd.factorize(flat)
    hashes = np.array([xxh64_intdigest(w) for w in distinct], np.uint64)[codes]
    start = 0
    for found in split:
        own, start = hashes[start : start + len(found)], start + len(found)
        width = min(words, len(own))
        mixed = np.full(len(own) - width + 1 if width else 0, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ own[i : i + len(mixed)]) * ODD
            mixed ^= mixed >> np.uint64(29)
        yield np.unique(mixed)


def _sliced(batches: Iterator[pd.DataFrame], words: int) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Batches (column ``text``) in parts of a bounded size, with their shingle sets."""
    for batch in batches:
        sizes = np.cumsum([len(t or "") for t in batch["text"]]) // (8 * SLICE)
        for _, part in batch.groupby(sizes, sort=False):
            yield part, list(shingle_sets(part["text"].tolist(), words))


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all texts (column ``text``) fall into each of ``CELLS`` cells."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, np.int64)
        for _, sets in _sliced(batches, words):
            cells += np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=CELLS)
        for block in range(0, CELLS, BLOCK):
            yield pd.DataFrame({"block": [block], "cells": [cells[block : block + BLOCK].tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows["cells"])
        return pd.DataFrame({"block": rows["block"].iloc[:1], "cells": [total.tobytes()]})

    schema = "block int, cells binary"
    blocks = texts.mapInPandas(count, schema).groupBy("block").applyInPandas(add, schema).collect()  # always CELLS numbers
    counts = np.zeros(CELLS, np.int64)
    for block, cells in blocks:
        counts[block : block + BLOCK] = np.frombuffer(cells, np.int64)
    return counts


def kinds_of(shingles: np.ndarray) -> np.ndarray:
    """How many shingles are of each kind, a power of two of kinds that grows with the set.

    Unrelated sets of any size differ clearly in these numbers, and similar ones hardly.
    """
    count = max(KINDS, 1 << (len(shingles) // PER_KIND).bit_length())
    return np.minimum(np.bincount((shingles % np.uint64(count)).astype(np.int64), minlength=count), 255).astype(np.uint8)


def _named_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``key, size, set, prefix, kinds`` of every text: the set's name, its rarest shingles, and its shingles by kind."""
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts.select("text"), words))
    kind = texts.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in _sliced(batches, words):
            prefixes, kinds = [], []
            for found in sets:
                rare = np.lexsort([found, counts.value[found >> np.uint64(44)]])
                prefixes.append(found[rare[: len(found) - -(-percent * len(found) // 100) + 1]].view(np.int64))
                kinds.append(kinds_of(found).tobytes())
            names = [np.uint64(xxh64_intdigest(s.tobytes())).astype(np.int64) for s in sets]
            yield pd.DataFrame({"key": part["key"], "size": [len(s) for s in sets], "set": names, "prefix": prefixes, "kinds": kinds})

    return texts.mapInPandas(describe, f"key {kind}, size long, set long, prefix array<long>, kinds binary")


def tied(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """The fewest links that connect what ``linked`` connects among ``count`` things.

    ``linked(i, others)`` tells which of the ``others``, all before ``i``, are linked with ``i``.
    It is asked at most once for a pair, and not for pairs that are connected already.
    """
    group, links = np.arange(count), []
    for i in range(1, count):
        others = np.array([i - 1])
        while len(others):
            for j in others[linked(i, others)]:
                if group[j] != group[i]:
                    links.append((i, int(j)))
                    group[group == group[i]] = group[j]
            others = np.flatnonzero(group[: i - 1] != group[i]) if others[-1] == i - 1 else others[:0]
    return links


def _by_group(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``columns`` in frames that never part a group, and where groups start."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        new = np.zeros(len(batch), bool)
        for column in columns:
            new[1:] |= batch[column].to_numpy()[1:] != batch[column].to_numpy()[:-1]
        last = int(np.flatnonzero(new)[-1]) if new.any() else 0
        rest = batch.iloc[last:]
        if last:
            yield batch.iloc[:last], np.r_[0, np.flatnonzero(new[:last]), last]
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _part_pairs(rows: DataFrame, group: str, name: str, parts) -> DataFrame:
    """Rows once for every pair of parts that theirs belongs to; groups of one part stay as they are."""
    own = F.pmod(F.xxhash64(name), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.least(p, own) * F.col("parts") + F.greatest(p, own))
    return rows.withColumn("parts", parts).withColumn("pair", F.explode(pairs)).drop("parts").repartition(group, "pair")


def candidate_links(sets: DataFrame, percent: int, most: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all sets that may be similar, by their prefixes."""
    entries = sets.select("set", "size", F.posexplode("prefix").alias("at", "shingle"))
    shared = entries.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("sets > 1")
    met = _part_pairs(shared.join(sets.select("set", "kinds"), "set"), "shingle", "set", F.ceil(F.col("sets") / most))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _by_group(batches, ["shingle", "pair"]):
            names, all_sizes, places = (rows[c].to_numpy() for c in ("set", "size", "at"))
            all_kinds, links = rows["kinds"].to_numpy(), []
            for start, end in zip(starts, starts[1:]):
                size, at, widths = all_sizes[start:end], places[start:end], np.array([len(k) for k in all_kinds[start:end]])
                # Sorted by size, so sets with one number of kinds stand together.
                kinds = {w: np.frombuffer(b"".join(all_kinds[start:end][widths == w]), np.uint8).reshape(-1, w).astype(np.int32) for w in np.unique(widths)}
                first = {w: int(np.argmax(widths == w)) for w in kinds}

                def apart(i: int, others: np.ndarray) -> np.ndarray:
                    """At least so many shingles are in one set and not in the other."""
                    own, found = kinds[widths[i]][i - first[widths[i]]], np.zeros(len(others), np.int64)
                    for width in np.unique(widths[others]):
                        same = widths[others] == width
                        found[same] = np.abs(kinds[width][others[same] - first[width]] - own.reshape(-1, width).sum(0)).sum(1)
                    return found

                def passes(i: int, others: np.ndarray) -> np.ndarray:
                    both, least = size[i] + size[others], np.minimum(size[i], size[others])
                    common = -(-percent * both // (100 + percent))
                    behind = np.minimum(size[i] - at[i], size[others] - at[others])
                    passed = (100 * least >= percent * (both - least)) & (np.minimum(at[i], at[others]) + behind >= common)
                    passed[passed] = apart(i, others[passed]) <= (both - 2 * common)[passed]
                    return passed

                links += [(names[start + i], names[start + j]) for i, j in tied(end - start, passes)]
            yield pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])

    return met.sortWithinPartitions("shingle", "pair", "size", "set").mapInPandas(search, "a long, b long").distinct()


def similar_links(texts: DataFrame, members: DataFrame, words: int, percent: int, most: int = 1 << 21) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets of each candidate group.

    ``members`` has ``root`` (the group), ``set``, ``size`` and ``least``, a key by which ``texts``
    (``key``, ``text``) has the set. Parts of a group hold about ``most`` shingles.
    """
    total = members.groupBy("root").agg(F.ceil(F.sum("size") / most).alias("many"))
    members = stored(members.join(total, "root"))
    members = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members
    members = texts.join(members, texts["key"].eqNullSafe(members["least"])).select("root", "set", "size", "many", "text")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in _sliced(batches, words):
            names = [np.uint64(xxh64_intdigest(s.tobytes())).astype(np.int64) for s in sets]
            part = part.drop(columns="text").assign(shingles=[s.tobytes() for s in sets])
            yield part[part["set"].to_numpy() == np.array(names)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _by_group(batches, ["root", "pair"]):
            names, links = rows["set"].to_numpy(), []
            for start, end in zip(starts, starts[1:]):
                sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].iloc[start:end]]
                size = np.array([len(s) for s in sets])
                begin = np.cumsum(size) - size
                distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
                mine = np.zeros(len(distinct), bool)

                def similar(i: int, others: np.ndarray) -> np.ndarray:
                    mine[codes[begin[i] : begin[i] + size[i]]] = True
                    first = others[0]
                    common = np.add.reduceat(mine[codes[begin[first] : begin[i]]], begin[first:i] - begin[first], dtype=np.int64)[others - first]
                    mine[codes[begin[i] : begin[i] + size[i]]] = False
                    return 100 * common >= percent * (size[i] + size[others] - common)

                links += [(names[start + i], names[start + j]) for i, j in tied(end - start, similar)]
            yield pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])

    sets = members.mapInPandas(hashed, "root long, set long, size long, many long, shingles binary")
    dealt = _part_pairs(sets, "root", "set", F.col("many"))
    return dealt.sortWithinPartitions("root", "pair", "size", "set").mapInPandas(compare, "a long, b long").distinct()


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    A to Z are lower-cased and ASCII white space parts words. A text with fewer than ``words`` words
    is one shingle. ``component_id`` is the smallest key that links reach, the row's own included;
    null keys are never the smallest. A text that is null or has no words is linked with nothing.
    Repeated rows are linked, as their sets are equal. Other columns are not read.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    named = stored(_named_sets(texts, words, percent))
    sets = stored(named.where("size > 0").groupBy("set").agg(F.min("key").alias("least"), *[F.first(c).alias(c) for c in ("size", "prefix", "kinds")]))
    candidates = connected(candidate_links(sets, percent))
    members = candidates.join(sets.select("set", "size", "least"), F.col("node") == F.col("set")).select("root", "set", "size", "least")
    # Nodes sort by key, so that a group's smallest node names it.
    nodes = sets.select("set", F.struct(F.col("least").isNull().alias("nameless"), "least", "set").alias("node"))
    links = similar_links(texts, members, words, percent)
    for end in ("a", "b"):
        links = links.join(nodes, F.col(end) == F.col("set")).withColumn(end, F.col("node")).drop("node", "set")
    groups = connected(links).select(F.col("node.set").alias("set"), F.col("root.least").alias("root"))
    groups = sets.select("set", "least").join(groups, "set", "left").select("set", F.coalesce("root", "least").alias("group"))
    whole = named.select("key", "size", F.when(F.col("size") > 0, F.col("set")).alias("set")).join(groups, "set", "left")
    return whole.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("group", "key").alias("component_id"))
