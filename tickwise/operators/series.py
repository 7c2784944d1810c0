"""Skew-safe layout of ordered per-key series for row-based window functions.

Indicators look back a fixed number of rows and labels look one row ahead, but a
plain ``Window.partitionBy(symbol)`` sends a whole series to one task: a symbol that
holds a third of the rows would be one task. Instead every series is

1. numbered: rows get their 1-based position ``_rn`` and series length ``_n``. The
   position is a local rank inside a coarse chunk of the order key (a day by default)
   plus the row count of the earlier chunks, so no step sorts a whole series at once;
2. cut into buckets of ``bucket_rows`` consecutive positions, and each bucket receives
   copies (``_halo``) of the ``lookback`` rows before it and the ``lookahead`` rows after it.

A window ``partitionBy(key, _bucket).orderBy(_rn)`` then sees every row with all the
neighbours it needs, and each task holds at most ``bucket_rows + lookback + lookahead``
rows. Halo rows are dropped with :func:`unframe` once the window columns exist.

Quantities that run over a whole series, such as running sums, are built inside chunks or
buckets and carried on by a table with one row for each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RN = "_rn"
N = "_n"
BUCKET = "_bucket"
HALO = "_halo"
CHUNK = "_chunk"
HELPERS = [RN, N, BUCKET, HALO]


@dataclass(frozen=True)
class SeriesLayout:
    """How series are cut into tasks.

    bucket_rows: consecutive rows per window task (memory bound of one task).
    chunk: unit of the coarse order-key chunk used to number rows ("day", "hour", ...),
        or None to use the order column divided by ``chunk_width`` when it is numeric.
    """

    bucket_rows: int = 1_000_000
    chunk: str | None = "day"
    chunk_width: int = 100_000


DEFAULT_LAYOUT = SeriesLayout()


def _chunk_expr(order_col: str, layout: SeriesLayout) -> Column:
    # Never null: a nullable join key would make the optimizer add a null filter to one
    # side only, and the two uses of the numbered rows would no longer share one shuffle.
    if layout.chunk is None:
        return F.coalesce(F.floor(F.col(order_col) / F.lit(layout.chunk_width)), F.lit(0).cast("long"))
    return F.coalesce(F.date_trunc(layout.chunk, F.col(order_col)), F.lit(0).cast("timestamp"))


def join_on_key(left: DataFrame, right: DataFrame, key: str, other: str, how: str = "inner") -> DataFrame:
    """Join on (key, other) (neither is null), keeping the left's columns plus the right's new ones."""
    r = right.withColumnRenamed(key, "_rkey").withColumnRenamed(other, "_rother")
    cond = (left[key] == r["_rkey"]) & (left[other] == r["_rother"])
    return left.join(r, cond, how).drop("_rkey", "_rother")


def by_chunk(df: DataFrame, key: str, order: str, layout: SeriesLayout = DEFAULT_LAYOUT, distinct: bool = False) -> DataFrame:
    """``df`` partitioned by ``key`` and ``_chunk``, the coarse chunk of its order column. A null key raises.

    With ``distinct``, rows identical in every column are kept once, inside the same
    partitioning, so deduplication costs no shuffle of its own.
    """
    named = F.coalesce(F.col(key), F.raise_error(F.lit(f"null {key} in a series")).cast("string"), F.lit(""))
    local = df.withColumns({key: named, CHUNK: _chunk_expr(order, layout)}).repartition(key, CHUNK)
    return local.dropDuplicates() if distinct else local


def number_series(df: DataFrame, key: str, order: list[str], layout: SeriesLayout = DEFAULT_LAYOUT,
                  distinct: bool = False, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``_rn`` (1-based position in the key's series by ``order``) and ``_n`` (series length).

    ``order`` must be a total order within a key. Ranking happens per (key, chunk);
    chunk counts are aggregated and prefixed per key (a table of keys x chunks), then
    joined back, so the plan never gathers a series in one task. ``distinct`` is that of
    :func:`by_chunk`. ``earlier`` has a row ``key, bars`` for each series that goes on in ``df``:
    its rows so far, from which numbers and lengths go on.
    """
    chunk = CHUNK
    local = by_chunk(df, key, order[0], layout, distinct).withColumn("_local_rn", F.row_number().over(Window.partitionBy(key, chunk).orderBy(*order)))
    counts = local.groupBy(key, chunk).agg(F.count(F.lit(1)).alias("_cnt"))
    by_key = Window.partitionBy(key).orderBy(chunk)
    offsets = counts.select(
        key,
        chunk,
        F.coalesce(F.sum("_cnt").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(key)).alias(N),
    )
    if earlier is not None:
        so_far = F.coalesce("_so_far", F.lit(0))
        offsets = offsets.join(earlier.select(key, F.col("bars").alias("_so_far")), key, "left").select(
            key, chunk, (F.col("_before") + so_far).alias("_before"), (F.col(N) + so_far).alias(N))
    return (
        join_on_key(local, offsets, key, chunk)
        .withColumn(RN, (F.col("_before") + F.col("_local_rn")).cast("long"))
        .withColumn(N, F.col(N).cast("long"))
        .drop(chunk, "_local_rn", "_before")
    )


def frame_numbered(df: DataFrame, key: str, lookback: int, lookahead: int, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Cut numbered series (``_rn``, ``_n``) into buckets with halo copies of their neighbours."""
    b = layout.bucket_rows
    if lookback > b or lookahead > b:
        raise ValueError("bucket_rows must be at least the look-back and look-ahead")
    pos = F.col(RN) - 1
    bucket = F.floor(pos / F.lit(b)).cast("long")
    within = pos - bucket * F.lit(b)
    own = F.struct(bucket.alias("b"), F.lit(False).alias("h"))
    to_next = F.when((within >= F.lit(b - lookback)) & (F.col(RN) < F.col(N)), F.struct((bucket + 1).alias("b"), F.lit(True).alias("h")))
    to_prev = F.when((within < F.lit(lookahead)) & (bucket > 0), F.struct((bucket - 1).alias("b"), F.lit(True).alias("h")))
    targets = [own]
    if lookback > 0:
        targets.append(to_next)
    if lookahead > 0:
        targets.append(to_prev)
    return (
        df.withColumn("_t", F.explode(F.array_compact(F.array(*targets))))
        .withColumn(BUCKET, F.col("_t.b"))
        .withColumn(HALO, F.col("_t.h"))
        .drop("_t")
        .repartition(key, BUCKET)
    )


def frame_series(df: DataFrame, key: str, order: list[str], lookback: int, lookahead: int,
                 layout: SeriesLayout = DEFAULT_LAYOUT, distinct: bool = False) -> DataFrame:
    """Number the series of ``key`` by ``order`` and frame them for row windows."""
    return frame_numbered(number_series(df, key, order, layout, distinct), key, lookback, lookahead, layout)


def with_next_event(rows: DataFrame, events: DataFrame, key: str, time: str, value: str,
                    layout: SeriesLayout = SeriesLayout(chunk="minute")) -> DataFrame:
    """``rows`` plus ``value`` of the first event of the same key that is later than the row.

    ``events`` has one row per (``key``, ``time``) with a non-null ``value``; rows without a
    later event get null. Rows look ahead inside their own time chunk, and where it has no
    later event they take the first one of the next chunk that has any, from a table of keys
    x chunks. No task holds more than one chunk of a key.
    """
    empty = F.lit(None).cast(events.schema[value].dataType)
    both = rows.withColumns({value: empty, "_event": F.lit(False)}).unionByName(
        events.select(key, time, value, F.lit(True).alias("_event")), allowMissingColumns=True)
    both = by_chunk(both, key, time, layout)
    # Latest first, so that what follows a row in time precedes it here; events at the row's own time come after it.
    latest_first = Window.partitionBy(key, CHUNK).orderBy(F.desc(time), "_event")
    earlier_rows = (Window.unboundedPreceding, -1)
    near = both.withColumn("_near", F.last(value, ignorenulls=True).over(latest_first.rowsBetween(*earlier_rows)))
    firsts = both.groupBy(key, CHUNK).agg(F.min_by(value, F.when(F.col("_event"), F.col(time))).alias("_first"))
    by_key = Window.partitionBy(key).orderBy(F.desc(CHUNK)).rowsBetween(*earlier_rows)
    later = firsts.select(key, CHUNK, F.last("_first", ignorenulls=True).over(by_key).alias("_later"))
    joined = join_on_key(near.filter(~F.col("_event")), later, key, CHUNK)
    return joined.withColumn(value, F.coalesce("_near", "_later")).select(*rows.columns, value)


def window(key: str) -> Window:
    """The window spec for a framed series: one bucket, in series order."""
    return Window.partitionBy(key, BUCKET).orderBy(RN)


def unframe(df: DataFrame) -> DataFrame:
    """Drop halo copies and the layout's helper columns."""
    return df.filter(~F.col(HALO)).drop(*HELPERS)


def running_sum(framed: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows 1..``_rn`` of the series (nulls add nothing).

    Works on a framed series: a running sum inside each bucket plus the total of the
    series' earlier buckets, from a small (key, bucket) table. Halo rows get null.
    """
    w = window(key)
    real_value = F.when(~F.col(HALO), value)
    inner = framed.withColumn("_v", real_value).withColumn(
        "_cum", F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = inner.filter(~F.col(HALO)).groupBy(key, BUCKET).agg(F.sum("_v").alias("_bt"))
    prefix = totals.select(
        key, BUCKET,
        F.coalesce(
            F.sum("_bt").over(Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        ).alias("_prior"),
    )
    return (
        join_on_key(inner, prefix, key, BUCKET, "left")
        .withColumn(name, F.when(~F.col(HALO), F.coalesce(F.col("_prior"), F.lit(0.0)) + F.coalesce(F.col("_cum"), F.lit(0.0))))
        .drop("_v", "_cum", "_prior")
    )
