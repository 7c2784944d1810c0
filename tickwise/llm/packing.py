"""Packing of documents into training sequences of a fixed length.

Pieces are dealt at random to parts. Each part is packed by best-fit decreasing, and
dual-feasible functions give a lower bound on its number of sequences. A part that meets its
bound is proven optimal and keeps its sequences, but for those with room that documents of
other parts might fill. What these hold, and what unfilled sequences of the other parts hold,
is exchanged: it is pooled, dealt anew and packed again, for as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored
from tickwise.llm.tokens import ID, encoder
from tickwise.session import new_work_dir

END = 2


def tokenized_pieces(
    docs: DataFrame, ranks_path: str, size: int = 1024, key: str = "doc_id", text: str = "text", end: int = END
) -> DataFrame:
    """``key, piece, start, length, ids``: each document's token ids and then ``end``.

    A document of more than ``size`` ids is cut into pieces of ``size``, of which the first
    may be shorter. ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text
    is the id ``end`` alone.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                keys, numbers, starts, lengths, ids = [], [], [], [], []
                part = batch.slice(at, 256)
                for i, content in enumerate(part.column(1).to_pylist()):
                    own = np.array([*encode(content or ""), end], ID)
                    edges = [0, *range(len(own) % size or size, len(own) + 1, size)]
                    if len(own) <= size:
                        edges = [0, len(own)]
                    for number, (a, b) in enumerate(zip(edges, edges[1:])):
                        keys.append(i)
                        numbers.append(number)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(own[a:b].tobytes())
                columns = [pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(keys, pa.int64())), *columns], ["key", "piece", "start", "length", "ids"])

    pieces = docs.select(key, text).mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length: longest first, each where the least room is left."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, count = 0, 0  # bit r of rooms: some sequence has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = size, count, count + 1
        bins[i], offsets[i] = chosen, size - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the sequences that any packing needs.

    Each dual-feasible function maps lengths to shares of a sequence so that no packable set
    sums to more than one; the sum over all lengths is then a bound. Used are the identity, the
    functions that count lengths over ``size - t`` as whole and drop those under ``t``, and
    those that round to multiples of 1/k.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    x, best = np.arange(size + 1, dtype=np.int64), -(-int(lengths.sum()) // size)
    heavy, mass = np.cumsum(counts[::-1])[::-1], np.concatenate([[0], np.cumsum(counts * x)])
    for t in range(1, size // 2 + 1):
        whole = int(heavy[size - t + 1])
        best = max(best, whole - (-int(mass[size - t + 1] - mass[t]) // size))
    for k in range(1, 21):
        share = np.where((k + 1) * x % size == 0, x * k * (k + 1), (k + 1) * x // size * size * (k + 1))  # of size * k * (k + 1)
        best = max(best, -(-int((counts * share).sum()) // (size * k * (k + 1))))
    return best


def _packer(size: int, number: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one part in round ``number``; settled rows keep their places for good."""

    def pack_part(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "key"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit(lengths, size)
        fill = np.bincount(bins, lengths)
        proven = len(fill) <= fewest_sequences(lengths, size)
        keeps = (fill == size) | (proven & (fill * 64 >= size * 63))
        base = (number << 58) + (int(rows["part"].iloc[0]) << 24)
        return pd.DataFrame({"key": rows["key"], "length": lengths, "sequence_id": base + bins, "offset": offsets, "settled": keeps[bins]})

    return pack_part


def pack(pieces: DataFrame, size: int = 1024, key: str = "key", part_rows: int = 200_000, most_rounds: int = 6) -> DataFrame:
    """``key, sequence_id, offset`` for every row of ``pieces`` (unique ``key`` long, ``length`` 1 to ``size``).

    Parts hold about ``part_rows`` pieces. Sequences have no gaps, and their numbers are
    arbitrary.
    """
    full = pieces.where(F.col("length") == size).select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_rows = pieces.where(F.col("length") < size).select("key", "length", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"), F.lit(None).cast("boolean").alias("settled"))
    settled, sequences = [full], None
    for number in range(most_rounds):
        parts = max(1, -(-open_rows.count() // part_rows))

        dealt = open_rows.select("key", "length", F.pmod(F.xxhash64("key", F.lit(number)), F.lit(parts)).alias("part"))
        packed = stored(dealt.groupBy("part").applyInPandas(_packer(size, number), "key long, length long, sequence_id long, offset long, settled boolean"))
        used = packed.agg(F.count_distinct("sequence_id")).first()[0]
        if sequences is not None and used >= sequences:
            packed = open_rows
        settled.append(packed.where("settled"))
        left = packed.where("not settled")
        sequences = left.agg(F.count_distinct("sequence_id")).first()[0]
        stop = packed is open_rows or parts == 1 or not sequences
        open_rows = left
        if stop:
            break
    settled.append(open_rows)
    result = settled[0]
    for rows in settled[1:]:
        result = result.union(rows.select("key", "sequence_id", "offset"))
    return result


def packed_corpus(docs: DataFrame, ranks_path: str, size: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, piece, start, length, ids, sequence_id, offset``: all tokens and their places.

    The ids are kept as Parquet while lengths alone are packed, so texts are tokenized once.
    """
    folder = new_work_dir(docs.sparkSession, "pieces")
    pieces = tokenized_pieces(docs, ranks_path, size, key, text).withColumn("number", F.monotonically_increasing_id())
    pieces.write.option("compression", "zstd").parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    places = pack(pieces.select(F.col("number").alias("key"), "length"), size).withColumnRenamed("key", "number")
    return pieces.join(places, "number").drop("number")
