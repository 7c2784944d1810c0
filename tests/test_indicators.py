"""Indicator, label and split formulas on small hand-made series."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickwise.operators import dataset as D
from tickwise.operators import indicators as I
from tickwise.operators import series as S

CLOSES = [100, 102, 101, 105, 107, 106, 104, 108, 110, 109, 111, 115, 113, 112, 116, 114]
# Expected values worked out from the formulas: returns, ma_5, volatility, rsi, label.
EXPECTED = [
    (0.000000, 100.0, 0.000000, 0.000000, 102), (0.019608, 100.0, 0.000000, 0.000000, 101),
    (-0.009901, 100.0, 0.000000, 0.000000, 105), (0.038095, 100.0, 0.000000, 0.000000, 107),
    (0.018692, 103.0, 2.915476, 0.000000, 106), (-0.009434, 104.2, 2.588436, 0.000000, 104),
    (-0.019231, 104.6, 2.302173, 0.000000, 108), (0.037037, 106.0, 1.581139, 0.000000, 110),
    (0.018182, 107.0, 2.236068, 0.000000, 109), (-0.009174, 107.4, 2.408319, 0.000000, 111),
    (0.018018, 108.4, 2.701851, 0.000000, 115), (0.034783, 110.6, 2.701851, 0.000000, 113),
    (-0.017699, 111.6, 2.408319, 0.000000, 112), (-0.008929, 112.0, 2.236068, 71.428571, 116),
    (0.034483, 113.4, 2.073644, 75.000000, 114), (-0.017544, 114.0, 1.581139, 68.750000, 114),
]


def bars(spark, series: dict, start=datetime(2026, 1, 1), step=timedelta(minutes=1)):
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            rows.append((start + i * step, sym, None if c is None else float(c)))
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, stock_symbol string, close double")
    extra = {"open": F.col("close"), "high": F.col("close") + 1, "low": F.col("close") - 1, "volume": F.lit(1000.0),
             "bid_price": F.col("close") - 0.5, "ask_price": F.col("close") + 0.5, "market_sentiment": F.lit(0.0)}
    return df.withColumns(extra)


def ordered(df):
    return df.orderBy("stock_symbol", "timestamp").collect()


def test_expected_values(spark):
    df = D.labelled_training_table(bars(spark, {"AAA": CLOSES}))
    for r, (ret, ma, vol, rsi, label) in zip(ordered(df), EXPECTED):
        assert r["returns"] == pytest.approx(ret, abs=1e-6)
        assert r["ma_5"] == pytest.approx(ma, abs=1e-6)
        assert r["volatility"] == pytest.approx(vol, abs=1e-6)
        assert r["rsi"] == pytest.approx(rsi, abs=1e-6)
        assert r["label"] == pytest.approx(label)


def test_average_gain_loss_rows_14_to_16(spark):
    rows = ordered(I.average_gain_loss(bars(spark, {"AAA": CLOSES})))
    sums = [(r["avg_gain"] * 14, r["avg_loss"] * 14) for r in rows[13:16]]
    assert sums == [pytest.approx((20, 8)), pytest.approx((24, 8)), pytest.approx((22, 10))]
    assert all(r["avg_gain"] == 0 and r["avg_loss"] == 0 for r in rows[:13])


def test_edge_series(spark):
    df = I.add_indicators(bars(spark, {"FLAT": [50] * 20, "UP": list(range(1, 21)), "DOWN": list(range(40, 20, -1)),
                                       "ONE": [7]}))
    rows = {}
    for r in ordered(df):
        rows.setdefault(r["stock_symbol"], []).append(r)
    assert all(r["returns"] == 0 and r["volatility"] == 0 and r["rsi"] == 0 for r in rows["FLAT"])
    up = [r["rsi"] for r in rows["UP"]]
    assert all(v == 0 for v in up[:13]) and all(99.9999999 < v < 100 for v in up[13:])
    assert all(r["rsi"] == 0 for r in rows["DOWN"])
    one = rows["ONE"][0]
    assert (one["returns"], one["volatility"], one["rsi"], one["ma_5"]) == (0.0, 0.0, 0.0, 7.0)
    label = ordered(D.next_close_label(bars(spark, {"ONE": [7]})))[0]["label"]
    assert label is None


def test_zero_close_gives_null_return(spark):
    rows = ordered(I.returns(bars(spark, {"Z": [0, 5, 0, 4]})))
    assert [r["returns"] for r in rows] == [None, 1.0, None, 1.0]


def test_split_counts(spark):
    series = {f"S{n}": [100 + i for i in range(n)] for n in (1, 4, 5, 16)}
    df = D.chronological_split(bars(spark, series))
    counts = {r["stock_symbol"]: r["n"] for r in df.groupBy("stock_symbol").agg(F.sum(F.col("is_train").cast("int")).alias("n")).collect()}
    assert counts == {"S1": 0, "S4": 3, "S5": 4, "S16": 12}


def test_compound_prices_from_log_returns(spark):
    df = bars(spark, {"A": [1, 2, 3]}).withColumn(
        "lr", F.when(F.col("close") == 2, math.log(1.1)).when(F.col("close") == 3, math.log(0.5)).otherwise(123.0))
    rows = ordered(I.compound_prices(df, log_return="lr"))
    assert [r["price_index"] for r in rows] == [100.0, pytest.approx(110.0), pytest.approx(55.0)]


def test_compound_prices_rebase(spark):
    rows = ordered(I.compound_prices(bars(spark, {"A": [50, 55, 40, 60]})))
    assert [r["price_index"] for r in rows] == [100.0, pytest.approx(110.0), pytest.approx(80.0), pytest.approx(120.0)]


def test_layout_does_not_change_results(spark):
    """Tiny buckets and hourly chunks cut every series into many tasks with halos."""
    series = {"HOT": [100 + ((i * 37) % 23) - 11 * (i % 3) for i in range(300)], "B": CLOSES, "C": [5, 6], "D": [9]}
    df = bars(spark, series, step=timedelta(minutes=7))
    small = I.SeriesSpec(layout=S.SeriesLayout(bucket_rows=15, chunk="hour"))
    cols = ["stock_symbol", "timestamp", "returns", "volatility", "rsi", "ma_5", "label", "is_train"]
    base = [tuple(r) for r in ordered(D.labelled_training_table(df).select(*cols))]
    cut = [tuple(r) for r in ordered(D.labelled_training_table(df, small).select(*cols))]
    assert len(base) == len(cut) == 300 + 16 + 2 + 1
    for a, b in zip(base, cut):
        assert a[:2] == b[:2] and a[6:] == b[6:]
        for x, y in zip(a[2:6], b[2:6]):
            assert x == pytest.approx(y, rel=1e-12, abs=1e-12)
    ci_base = ordered(I.compound_prices(df))
    ci_cut = ordered(I.compound_prices(df, small))
    for a, b in zip(ci_base, ci_cut):
        assert a["price_index"] == pytest.approx(b["price_index"], rel=1e-12)


def test_dedup_while_numbering_equals_clean_first(spark):
    """Repeated deliveries dropped inside the numbering shuffle give the clean-bars result."""
    from tickwise.operators import bars as B
    df = bars(spark, {"HOT": [100 + (i % 9) for i in range(120)], "B": CLOSES}, step=timedelta(minutes=11))
    repeated = df.unionByName(df.filter(F.col("close") > 104)).unionByName(
        df.limit(3).withColumn("close", F.lit(float("nan"))))
    layout = S.SeriesLayout(bucket_rows=15, chunk="hour")
    cols = ["stock_symbol", "timestamp", "returns", "volatility", "rsi", "ma_5", "label", "is_train"]
    want = ordered(D.labelled_training_table(B.clean_bars(repeated), I.SeriesSpec(layout=layout)).select(*cols))
    got = ordered(D.labelled_training_table(B.usable_bars(repeated), I.SeriesSpec(layout=layout, distinct=True)).select(*cols))
    assert len(got) == len(want) == 120 + 16
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
