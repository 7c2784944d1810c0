"""Fill-in-the-middle training texts: the middle of a document moves to its end, behind marks.

A document is cut twice into prefix, middle and suffix, by numbers drawn from its key. Its pieces,
each of a bounded size, are sent with their place in the training text and sorted by it inside
every partition, so the text is put together as a stream and no long text is held whole. The
original comes back in the same way: pieces are told apart by the marks of the training text
alone, and sorted again by where they came from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Where the part behind a mark stands in the original.
ORIGIN = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}


def _draw(key: Column, seed: int, number: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain: int = 10, suffix_first: int = 20, size: int = 1 << 18
) -> DataFrame:
    """The training text of every row of ``docs`` in pieces of at most ``size`` characters and a mark.

    Columns: ``row`` (a number for the row of ``docs``), ``key``, ``n`` (characters), ``form``,
    ``prefix_chars``, ``middle_chars``, ``pieces`` (their number), ``place`` (from 0) and ``piece``.
    The pieces of a row lie in one partition, by place, and make its training text when put together:

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first`` percent of the others
    - ``plain``: the text as it is, for ``plain`` percent of all and where it is empty, null or holds
      a mark; it has no prefix and middle lengths

    Rows with one key are cut alike, each by itself. Other columns are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), content.alias("text"))
    rows = rows.withColumn("n", F.char_length("text").cast("long"))
    a, b = (F.pmod(_draw(F.col("key"), seed, i), F.col("n") + 1) for i in (0, 1))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    kept = (F.col("n") == 0) | marked | (_draw(F.col("key"), seed, 2) % 100 >= 100 - plain)
    form = F.when(kept, "plain").when(_draw(F.col("key"), seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumns({"form": form, "first": F.least(a, b), "second": F.greatest(a, b)})

    def part(mark: str, start: Column, end: Column) -> Column:
        """The pieces of one part of the text; an empty part has one, for its mark."""
        piece = lambda at: F.concat(F.when(at == start, mark).otherwise(""), F.substring("text", at + 1, F.least(F.lit(size), end - at)))
        return F.transform(F.sequence(start, F.greatest(start, end - 1), F.lit(size).cast("long")), piece)

    first, second, n, zero = F.col("first"), F.col("second"), F.col("n"), F.lit(0).cast("long")
    prefix, middle, suffix = part(PREFIX, zero, first), part(MIDDLE, first, second), part(SUFFIX, second, n)
    pieces = F.when(F.col("form") == "plain", part("", zero, n)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    lengths = [F.when(F.col("form") != "plain", c).alias(name) for name, c in (("prefix_chars", first), ("middle_chars", second - first))]
    cut = rows.select("row", "key", "n", "form", *lengths, pieces.alias("all"))
    cut = cut.select("row", "key", "n", "form", "prefix_chars", "middle_chars", F.size("all").alias("pieces"), F.posexplode("all").alias("place", "piece"))
    return cut.repartition("row").sortWithinPartitions("row", "place").withColumnRenamed("key", key)


def _with_columns(batch: pa.RecordBatch, taken: list[int] | None, **more: pa.Array) -> pa.RecordBatch:
    """The document columns of a batch, or of the rows ``taken`` from it, with ``more`` columns."""
    about = batch.select([c for c in batch.schema.names if c not in ("piece", "output_sha256", *more)])
    about = about if taken is None else about.take(pa.array(taken, pa.int64()))
    return pa.RecordBatch.from_arrays([*about.columns, *more.values()], [*about.schema.names, *more])


def _schema(pieces: DataFrame, more: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "piece"] + [more])


def training_texts(pieces: DataFrame) -> DataFrame:
    """One row for each document of :func:`fill_in_middle`, with its training text whole in ``text``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            ends, texts = [], []
            for i, (place, count, piece) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "pieces", "piece")))):
                parts.append(piece)
                if place == count - 1:
                    ends.append(i)
                    texts.append(b"".join(parts))
                    parts = []
            yield _with_columns(batch, ends, text=pa.array(texts, pa.binary()))

    joined = pieces.withColumn("piece", F.col("piece").cast("binary")).mapInArrow(join, _schema(pieces, "text binary"))
    return joined.withColumn("text", F.col("text").cast("string")).drop("row", "place", "pieces")


def restored_digests(pieces: DataFrame) -> DataFrame:
    """One row for each document of :func:`fill_in_middle`, with digests of its training text
    (``output_sha256``) and of the original rebuilt from that text (``restored_sha256``).

    Neither is ever held whole. The pieces stay in their partition and are only sorted again.
    """

    def taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests training texts, and tells from their marks where each piece belongs."""
        digest, origin = hashlib.sha256(), 0
        for batch in batches:
            origins, bare, digests = [], [], []
            for place, count, form, piece in zip(*(batch.column(c).to_pylist() for c in ("place", "pieces", "form", "piece"))):
                digest.update(piece)
                if form != "plain" and piece[:3] in ORIGIN:
                    origin, piece = ORIGIN[piece[:3]], piece[3:]
                origins.append(origin)
                bare.append(piece)
                digests.append(digest.hexdigest() if place == count - 1 else None)
                if place == count - 1:
                    digest, origin = hashlib.sha256(), 0
            yield _with_columns(batch, None, origin=pa.array(origins, pa.int32()), piece=pa.array(bare, pa.binary()), output_sha256=pa.array(digests, pa.string()))

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, seen, output = hashlib.sha256(), 0, None
        for batch in batches:
            ends, outputs, digests = [], [], []
            for i, (count, piece, whole) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("pieces", "piece", "output_sha256")))):
                digest.update(piece)
                seen, output = seen + 1, whole or output
                if seen == count:
                    ends.append(i)
                    outputs.append(output)
                    digests.append(digest.hexdigest())
                    digest, seen = hashlib.sha256(), 0
            yield _with_columns(batch, ends, output_sha256=pa.array(outputs, pa.string()), restored_sha256=pa.array(digests, pa.string()))

    sent = pieces.withColumn("piece", F.col("piece").cast("binary"))
    apart = sent.mapInArrow(taken_apart, _schema(pieces, "origin int, piece binary, output_sha256 string"))
    ordered = apart.sortWithinPartitions("row", "origin", "place")
    back = ordered.mapInArrow(put_back, _schema(pieces, "origin int, output_sha256 string, restored_sha256 string"))
    return back.drop("row", "place", "pieces", "origin")
