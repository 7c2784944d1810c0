"""Tick decoding and validation on hand-made messages (all values made up for the test)."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tickwise.schemas import TICK_FIELDS
from tickwise.sources import messages as MSG

GOOD = {"timestamp": "2025-01-01 09:30:00", "stock_symbol": "AAA", "open": 100.5, "high": 102.0, "low": 99.0,
        "close": 101.0, "volume": 5000.0, "returns": 0.004, "volatility": 0.8, "bid_price": 99.5,
        "ask_price": 103.0, "rsi": 55.0, "ma_5": 100.2, "market_sentiment": 0.1}


def with_(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    ("good", json.dumps(GOOD), None),
    ("integer volume", with_(volume=5000), None),
    ("extra field", with_(venue="X", note="ünïcödé " * 300), None),
    ("number symbol", with_(stock_symbol=1234), None),
    ("T timestamp", with_(timestamp="2025-01-01T09:30:00.123"), None),
    ("lower-case symbol with space", with_(stock_symbol="aaa "), None),
    ("missing close", with_(close=...), "missing_field"),
    ("wrong case key", json.dumps({("Close" if k == "close" else k): v for k, v in GOOD.items()}), "missing_field"),
    ("null close", with_(close=None), "missing_field"),
    ("string number", with_(close="101.5"), "bad_type"),
    ("text number", with_(open="n/a"), "bad_type"),
    ("empty string number", with_(rsi=""), "bad_type"),
    ("string NaN", with_(rsi="NaN"), "bad_type"),
    ("boolean symbol", with_(stock_symbol=True), "bad_type"),
    ("object timestamp", with_(timestamp={"a": 1}), "bad_type"),
    ("bare NaN", json.dumps(GOOD).replace('"close": 101.0', '"close": NaN'), "not_finite"),
    ("bare Infinity", json.dumps(GOOD).replace('"high": 102.0', '"high": Infinity'), "not_finite"),
    ("bare -Infinity", json.dumps(GOOD).replace('"low": 99.0', '"low": -Infinity'), "not_finite"),
    ("missing beats bad type", with_(close=..., open="1.0"), "missing_field"),
    ("bad type beats not finite", json.dumps(GOOD).replace('"close": 101.0', '"close": NaN').replace('"open": 100.5', '"open": "x"'), "bad_type"),
    ("not json", "hello there", "unreadable"),
    ("truncated", json.dumps(GOOD)[:40], "unreadable"),
    ("array", json.dumps([GOOD]), "unreadable"),
    ("empty", "", "unreadable"),
    ("null value", None, "unreadable"),
    ("text after the object", json.dumps(GOOD) + " xyz", "unreadable"),
    ("two objects", json.dumps(GOOD) * 2, "unreadable"),
    ("two listed objects", json.dumps(GOOD) + "," + json.dumps(GOOD), "unreadable"),
    ("single quotes", json.dumps(GOOD).replace('"', "'"), "unreadable"),
    ("number as written", json.dumps(GOOD).replace('"AAA"', "7.10"), None),
    ("number, then text under the same name", json.dumps(GOOD)[:-1] + ', "open": "x"}', "bad_type"),
    ("text, then number under the same name", '{"open": "x", ' + json.dumps(GOOD)[1:], None),
    ("text that looks like a list", with_(stock_symbol="[A]"), None),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, (_, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_offset bigint, msg_value binary")
    return {r["msg_offset"]: r for r in MSG.split_valid_ticks(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_reason(checked, i):
    assert checked[i]["reason"] == CASES[i][2]


def test_one_typed_parse_is_enough_for_plain_messages(spark):
    texts, numbers = TICK_FIELDS[:2], TICK_FIELDS[2:]
    df = spark.createDataFrame([(name, text) for name, text, _ in CASES], "name string, value string")
    parsed = df.withColumn("p", MSG.parse_plain_fields(F.col("value"), texts, numbers))
    plain = parsed.filter(MSG.is_plain(F.col("value"), F.col("p"), F.get("p.found", F.lit(0)), texts, numbers))
    assert {r["name"] for r in plain.collect()} == {
        "good", "integer volume", "extra field", "T timestamp", "lower-case symbol with space"}


def test_decoded_values(checked):
    good = checked[0]
    assert [good[f] for f in TICK_FIELDS] == [GOOD[f] for f in TICK_FIELDS]
    assert checked[3]["stock_symbol"] == "1234"
    assert checked[4]["timestamp"] == "2025-01-01T09:30:00.123"
    assert checked[5]["stock_symbol"] == "aaa "
    assert checked[9]["close"] is None and checked[9]["open"] == 100.5
    assert math.isnan(checked[15]["close"])
    assert checked[16]["high"] == math.inf and checked[17]["low"] == -math.inf
    assert checked[13]["stock_symbol"] is None
    assert checked[29]["stock_symbol"] == "7.10"
    for i in range(20, 29):
        assert all(checked[i][f] is None for f in TICK_FIELDS)


def test_prediction_round_trip(spark):
    rows = [("2025-01-01 09:30:00", "AAA", 101.25, 101.0), ("t", "B", 1.0e7, -0.5), (None, "C", None, 3.0)]
    df = spark.createDataFrame(rows, "timestamp string, stock_symbol string, predicted_price double, actual_price double")
    enc = MSG.encode_predictions(df)
    back = MSG.decode_predictions(enc, "value").select("timestamp", "stock_symbol", "predicted_price", "actual_price")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_tick_round_trip(spark):
    from datetime import datetime
    row = dict(GOOD, timestamp=datetime(2025, 1, 1, 9, 30), close=float("nan"))
    df = spark.createDataFrame([tuple(row[f] for f in TICK_FIELDS)],
                               "timestamp timestamp_ntz, stock_symbol string, " + ", ".join(f"{f} double" for f in TICK_FIELDS[2:]))
    enc = MSG.encode_ticks(df)
    assert enc.collect()[0]["key"] is None
    dec = MSG.decode_ticks(enc, "value").collect()[0]
    assert dec["timestamp"] == "2025-01-01 09:30:00" and dec["close"] is None and dec["open"] == 100.5
