"""Near-copies by SimHash fingerprints and BK-trees.

A text's fingerprint has 64 bits, each the majority over the hashes of its word shingles.
Two texts are linked when their fingerprints differ in at most ``radius`` bits, and groups
are what links connect.

Of ``b`` blocks of a fingerprint, ``b - radius`` agree in any linked pair. So fingerprints are
dealt into shards by the value of every such choice of blocks, and each linked pair meets in
one shard at least. Every shard builds a BK-tree, whose edges carry the distance to the
parent, and looks up each fingerprint by the edges within the radius. Shards travel by a
shuffle, so no machine ever holds all trees.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tickwise.llm.storage import stored

BITS = 64
SEED = 42
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.int64)
SLICE = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """Fingerprint of the text's shingles of ``words`` words, repeats included.

    A to Z are lower-cased and ASCII white space parts words. A text with fewer words is one
    shingle; one without words, or null, has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    ones, total = np.zeros((8, 8), np.int64), 0
    for start in range(0, max(1, len(found) - words + 1), SLICE):
        part = found[start : start + SLICE + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(part) >= words else [b" ".join(part)]
        hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
        ones += np.stack([np.bincount(column, minlength=256) @ BYTE_BITS for column in hashes.T])
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones.ravel() > total).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, words: int = 4) -> Column:
    """Fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return fingerprints(text)


class BKTree:
    """Fingerprints by their distance to a parent: a node is ``[fingerprint, {distance: child}]``."""

    def __init__(self):
        self.root = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = [value, {}]
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All fingerprints at most ``radius`` bits away."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            other, children = open_nodes.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                found.append(other)
            if children:
                open_nodes += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in one shard: each member with its group's smallest.

    ``values`` are distinct and unsigned.
    """
    tree, leader = BKTree(), {v: v for v in values}

    def top(value: int) -> int:
        while leader[value] != value:
            leader[value] = value = leader[leader[value]]
        return value

    for value in values:
        for other in tree.within(value, radius):
            a, b = sorted((top(value), top(other)))
            leader[b] = a
        tree.add(value)
    return [(v, top(v)) for v in values if top(v) != v]


def _block_choices(count: int, radius: int, per_shard: int) -> list[list[tuple[int, int]]]:
    """Choices of bit ranges, one of which agrees in any linked pair; the fewest that keep shards small."""
    for blocks in range(radius + 1, BITS + 1):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        if count >> (BITS * (blocks - radius) // blocks) <= per_shard or blocks == radius + 4:
            return [list(c) for c in combinations(list(zip(edges, edges[1:])), blocks - radius)]


def link_fingerprints(prints: DataFrame, radius: int = 4, per_shard: int = 128, most: int = 4096) -> DataFrame:
    """Links ``(a, b)`` among distinct fingerprints (column ``fingerprint``) that connect all groups.

    Shards of more than ``most`` fingerprints are split into parts, and each pair of parts is
    searched by itself, so that no task grows with the largest group.
    """
    choices = _block_choices(prints.count(), radius, per_shard)
    bits = lambda low, high: F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
    keys = [
        F.xxhash64(F.lit(i), *[bits(low, high) for low, high in choice]).alias(f"k{i}") for i, choice in enumerate(choices)
    ]
    dealt = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))
    large = dealt.groupBy("shard").count().where(F.col("count") > most).select("shard", F.ceil(F.col("count") / most).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.least(p, own) * F.col("parts") + F.greatest(p, own)
    )
    dealt = dealt.join(large, "shard", "left").select(
        "fingerprint", "shard", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("pair")
    )

    def search(batches):
        """Rows come sorted by shard; the last shard of a batch may go on in the next."""
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            shard, pair, values = (batch[c].to_numpy() for c in ("shard", "pair", "fingerprint"))
            starts = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (pair[1:] != pair[:-1])])
            rest = batch.iloc[starts[-1] :]
            yield linked(values, starts)
        if rest is not None:
            yield linked(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]))

    def linked(values, starts):
        found, values = [], values.view(np.uint64)
        for i in np.flatnonzero(np.diff(starts) > 1):
            found += shard_links(values[starts[i] : starts[i + 1]].tolist(), radius)
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    ordered = dealt.repartition("shard", "pair").sortWithinPartitions("shard", "pair", "fingerprint")
    return ordered.mapInPandas(search, "a long, b long").distinct()


def connected(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: the smallest node that it reaches.

    In turn, each node's larger neighbours, then its smaller ones, are tied to the smallest
    neighbour, until only stars are left. A node with very many links is split by the join.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    for _ in range(most_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        edges = both.join(least, both["a"] == least["n"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        tied = edges.join(least, edges["a"] == least["n"])
        edges = tied.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(edges.select("e.a", "e.b").where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
    raise RuntimeError(f"links still change after {most_rounds} rounds")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest key that links reach, the row's own included; null keys
    are never the smallest. Rows with one fingerprint are linked, be they empty, null or
    repeated. Other columns are not read.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprint_of(F.col(text), words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    groups = connected(link_fingerprints(distinct, radius))
    tied = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
    tied = tied.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least")
    smallest = tied.groupBy("root").agg(F.min("least").alias("component_id"))
    named = tied.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` less all documents of a group but that with the smallest key.

    Rows with one key are one document. Rows with a null key can't be named and stay.
    """
    extra = near_copies(docs, key, text, words, radius).where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(extra, key, "left_anti").select(*docs.columns)
