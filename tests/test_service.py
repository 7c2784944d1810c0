"""The service from end to end on hand-made data: restarts, round trips, switches and its monitoring."""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickwise.operators import forest as M
from tickwise.plans import model_jobs, recovery
from tickwise.schemas import FEATURES, MESSAGE_SCHEMA, TICK_FIELDS
from tickwise.sources import messages as MSG
from tickwise.sources import topics as TP
from tickwise.streaming import scoring as SC

START = datetime(2026, 3, 8, 2, 30)


def tick(symbol, minute, close, **other):
    """A tick message's JSON, made up for these tests."""
    values = dict.fromkeys(TICK_FIELDS, 1.0) | {"timestamp": str(START + timedelta(minutes=minute)), "stock_symbol": symbol, "close": close}
    return json.dumps(values | other)


def messages(spark, values, first=0):
    """Messages that arrive one second apart; a value may carry its own arrival in seconds."""
    pairs = [v if isinstance(v, tuple) else (v, first + i) for i, v in enumerate(values)]
    rows = [(0, first + i, START + timedelta(seconds=s), None, bytearray(v, "utf-8")) for i, (v, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def constant(spark, version, *values, at=START):
    """A forest of single-leaf trees."""
    rows = [(version, at, i, [-1], [-1], [-1], [None], [float(v)]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, M.FOREST_SCHEMA)


def prediction(symbol, minute, predicted, actual):
    return json.dumps({"timestamp": str(START + timedelta(minutes=minute)), "stock_symbol": symbol, "predicted_price": predicted, "actual_price": actual})


def test_messages_that_arrive_while_the_service_is_down_are_scored_once(spark, tmp_path):
    topic, table, ck = TP.Topic("files", str(tmp_path / "topic")), str(tmp_path / "table"), str(tmp_path / "ck")
    publish = lambda values, first: messages(spark, values, first).write.mode("append").parquet(topic.path)
    run = lambda: SC.drain(SC.run_scoring_to_table(spark, topic, constant(spark, "v", 5), table, ck, available_now=True))
    publish([tick("OLD", i, 1.0) for i in range(3)], 0)
    run()
    publish([tick("NEW", i, 1.0) for i in range(4)], 3)
    run()
    publish([tick("NEW", i, 1.0) for i in range(4, 9)], 7)
    run()
    got = SC.read_batch_table(spark, table, "timestamp string, stock_symbol string, predicted_price double, actual_price double")
    assert sorted(r.timestamp for r in got.collect()) == [str(START + timedelta(minutes=i)) for i in range(9)]
    assert {r.stock_symbol for r in got.collect()} == {"NEW"}


def test_published_ticks_are_scored_and_read_back(spark, tmp_path):
    ticks, out = TP.Topic("files", str(tmp_path / "ticks")), TP.Topic("files", str(tmp_path / "out"))
    bars = spark.createDataFrame([(START + timedelta(minutes=i), "A", *[float(i + 1)] * 12) for i in range(20)],
                                 "timestamp timestamp_ntz, stock_symbol string, " + ", ".join(f"{f} double" for f in TICK_FIELDS[2:]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # the clock skips 02:30 on that day
    try:
        for half in ("minute(timestamp) < 40", "minute(timestamp) >= 40"):
            TP.write_topic(MSG.encode_ticks(bars.where(half)), ticks)
        SC.drain(SC.run_scoring(spark, ticks, constant(spark, "v", 1, 2), out, str(tmp_path / "ck"), TP.EARLIEST, available_now=True))
        got = MSG.decode_predictions(TP.read_topic(spark, out)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.timestamp, r.predicted_price, r.actual_price) for r in got) == [(str(START + timedelta(minutes=i)), 1.5, i + 1.0) for i in range(20)]
    sent = TP.read_topic(spark, ticks)
    assert sent.select("msg_partition", "msg_offset").distinct().count() == 20


def test_versions_with_different_tree_counts_score_at_any_bound(spark):
    forest = constant(spark, "a", 1, 3).union(constant(spark, "b", 1, 2, 3, 4, 5, 9))
    rows = spark.createDataFrame([("a",), ("b",), ("b",), ("none",)], "v string").select("v", *[F.lit(1.0).alias(f) for f in FEATURES])
    for bound in (1, 3, 100):
        got = M.predict(rows, forest, version_col="v", max_broadcast_nodes=bound).select("v", "prediction").collect()
        assert sorted(map(tuple, got), key=str) == [("a", 2.0), ("b", 4.0), ("b", 4.0), ("none", None)]
    with pytest.raises(M.ForestError):
        M.predict(rows, forest, max_broadcast_nodes=0)


def test_a_switch_takes_effect_on_time_and_a_new_save_replaces_the_old(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    registry, topic = str(tmp_path / "registry"), TP.Topic("files", str(tmp_path / "topic"))
    for forest in (constant(spark, "a", 1), constant(spark, "a", 2), constant(spark, "b", 3, at=START + timedelta(minutes=30))):
        M.save_forest(forest, registry)
    messages(spark, [(tick("A", 0, 1.0), s * 60) for s in (0, 29, 30, 31)]).write.parquet(topic.path)
    table = str(tmp_path / "table")
    SC.drain(SC.score_with_latest_model(spark, topic, SC.PublishedModels(spark, registry), table, str(tmp_path / "ck"), TP.EARLIEST, True))
    assert sorted(r.predicted_price for r in spark.read.parquet(table).collect()) == [2, 2, 3, 3]


def test_training_saves_at_the_given_path(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = spark.range(400).select(
        F.lit("A").alias("stock_symbol"), F.expr("timestamp_ntz'2026-01-01' + make_interval(0,0,0,0,0,cast(id as int),0)").alias("timestamp"),
        *[(F.col("id") % 20 + i).cast("double").alias(f) for i, f in enumerate(FEATURES)], (F.col("id") % 20 + 50).cast("double").alias("label"), (F.col("id") < 320).alias("is_train"))
    names = []
    for _ in range(2):
        result = model_jobs.train_model(rows, path, trees=3, depth=6).first()
        assert (result.train_rows, result.test_rows) == (320, 80) and result.relative_mae < 2
        saved = M.read_saved_forest(spark, path)
        assert saved.count() == 3
        names.append(M.latest_version(saved))
    assert names[0] < names[1]


def test_a_broken_saved_model_raises(spark, tmp_path):
    constant(spark, "a", 1).withColumn("left_child", F.array(F.lit(7))).write.parquet(str(tmp_path / "forest_trees.parquet"))
    with pytest.raises(M.ForestError):
        model_jobs.load_model(spark, str(tmp_path))


@pytest.fixture(scope="module")
def live(spark, tmp_path_factory):
    """Four ticks of A (one sent twice), one of B, a bad one, and predictions for two of them."""
    folder = str(tmp_path_factory.mktemp("live"))
    ticks = [(tick("A", 0, 10.0, open=9.0, high=12.0), 0), (tick("A", 0, 11.0, low=0.5), 5), (tick("A", 1, 12.0), 60), (tick("A", 1, 12.0), 70), (tick("B", 0, 5.0), 80), ("{", 90)]
    messages(spark, ticks).write.parquet(os.path.join(folder, "tick_messages.parquet"))
    sent = [(prediction("A", 0, 11.5, 11.0), 7), (prediction("A", 1, 13.0, 12.0), 65), (prediction("A", 1, 13.0, 12.0), 75), (prediction("B", 0, 6.0, 5.0), 79)]
    messages(spark, sent).write.parquet(os.path.join(folder, "prediction_messages.parquet"))
    constant(spark, "v", 8).write.parquet(os.path.join(folder, "forest_trees.parquet"))
    return folder


def test_ticks_become_minute_bars(spark, live):
    bars = {(r.stock_symbol, r.timestamp): r for r in recovery.bars_from_ticks(spark, live).collect()}
    first = bars["A", START]
    assert len(bars) == 3
    assert (first.open, first.high, first.low, first.close, first.volume) == (9.0, 12.0, 0.5, 11.0, 2.0)
    assert bars["A", START + timedelta(minutes=1)].volume == 1.0


def test_missed_predictions_are_filled_in(spark, live):
    rows = recovery.backfill_missed_predictions(spark, live).collect()
    assert [(r.msg_offset, r.predicted_price, r.actual_price) for r in rows] == [(0, 8.0, 10.0)]


def test_missed_predictions_are_scored_only_once(spark, live):
    found = recovery.backfill_missed_predictions(spark, live)
    assert found.inputFiles() and not any(f.startswith(f"file://{live}") for f in found.inputFiles())


def test_counts_and_preview_of_each_batch(spark, live, tmp_path):
    topic, forest = TP.Topic("files", os.path.join(live, "tick_messages.parquet")), constant(spark, "v", 8)
    place = lambda name: str(tmp_path / name)
    SC.drain(SC.prediction_counts(spark, topic, forest, place("p"), place("n"), place("ck1"), TP.EARLIEST, True))
    assert sum(r.predictions for r in spark.read.parquet(place("n")).collect()) == 5
    SC.drain(SC.preview_predictions(spark, topic, forest, place("v"), place("ck2"), 2, TP.EARLIEST, True))
    assert {r.predicted_price for r in spark.read.parquet(place("v")).collect()} == {8.0}
