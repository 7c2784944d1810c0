"""Streaming services over file topics: stream equals batch, restarts, replays and bad input."""

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import forest as M
from tickwise.sources import messages as MSG
from tickwise.sources import topics as TP
from tickwise.sources.tables import read_forest, read_messages
from tickwise.streaming import scoring as SC

COLS = ["timestamp", "stock_symbol", "predicted_price", "actual_price"]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tickwise-stream-")


def stage(spark, folder, slices=3):
    msgs = read_messages(spark, data_dir("sf0.001"), "tick_messages")
    sliced = msgs.withColumn("_s", F.pmod(F.col("msg_offset"), F.lit(slices)))
    for i in range(slices):
        sliced.filter(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(folder)
    return TP.Topic("files", folder), msgs


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_stream_equals_batch_and_resumes(spark, work):
    topic, msgs = stage(spark, os.path.join(work, "topic"))
    forest = read_forest(spark, data_dir("sf0.001"))
    want = rows(SC.score_stream(msgs, forest))
    table, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    q = SC.run_scoring_to_table(spark, topic, forest, table, ck, TP.EARLIEST, max_per_trigger=1, every="20 seconds")
    deadline = time.time() + 120
    while not any(p.get("numInputRows", 0) > 0 for p in q.recentProgress) and time.time() < deadline:
        time.sleep(0.1)
    q.stop()
    partial = SC.read_batch_table(spark, table).count()
    assert 0 < partial < len(want)
    SC.drain(SC.run_scoring_to_table(spark, topic, forest, table, ck, TP.EARLIEST, max_per_trigger=1, available_now=True))
    assert rows(SC.read_batch_table(spark, table)) == want


def test_replayed_batch_is_not_doubled(spark, work):
    topic, msgs = stage(spark, os.path.join(work, "topic"), slices=2)
    table, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    seen = []

    def flaky(batch, batch_id):
        SC.write_batch_table(batch, table, batch_id)
        if not seen:
            seen.append(batch_id)
            raise RuntimeError("sink failed after writing (simulated crash)")

    stream = MSG.valid_ticks(TP.read_topic_stream(spark, topic, TP.EARLIEST, 1)).select("msg_partition", "msg_offset")
    q = stream.writeStream.foreachBatch(flaky).option("checkpointLocation", ck).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        SC.drain(q)
    q = stream.writeStream.foreachBatch(flaky).option("checkpointLocation", ck).trigger(availableNow=True).start()
    SC.drain(q)
    got = SC.read_batch_table(spark, table)
    assert got.count() == MSG.valid_ticks(msgs).count() == got.distinct().count()


def test_latest_start_skips_existing_messages(spark, work):
    folder = os.path.join(work, "topic")
    msgs = read_messages(spark, data_dir("sf0.001"), "tick_messages")
    rank = F.percent_rank().over(Window.partitionBy("msg_partition").orderBy("msg_offset"))
    msgs = msgs.withColumn("_late", rank >= 0.5)
    old = msgs.filter(~F.col("_late")).drop("_late")
    old.write.parquet(folder)
    topic = TP.Topic("files", folder)
    q = (TP.read_topic_stream(spark, topic).writeStream.format("memory").queryName("latest_probe")
         .option("checkpointLocation", os.path.join(work, "ck")).start())
    try:
        q.processAllAvailable()
        assert spark.table("latest_probe").count() == 0
        new = msgs.filter(F.col("_late")).drop("_late")
        new.write.mode("append").parquet(folder)
        q.processAllAvailable()
        assert spark.table("latest_probe").count() == new.count()
    finally:
        q.stop()


def test_landing_splits_every_message_once(spark, work):
    topic, msgs = stage(spark, os.path.join(work, "topic"))
    landed, quarantine = os.path.join(work, "landed"), os.path.join(work, "quarantine")
    SC.drain(SC.land_tick_stream(spark, topic, landed, quarantine, os.path.join(work, "ck"), TP.EARLIEST, True, 1))
    good = spark.read.parquet(landed)
    bad = spark.read.parquet(quarantine)
    assert good.count() + bad.count() == msgs.count()
    assert good.join(bad, ["msg_partition", "msg_offset"]).count() == 0
    assert set(r["reason"] for r in bad.select("reason").distinct().collect()) <= set(MSG.REASONS)


def test_model_version_follows_arrival_time(spark, work):
    topic, msgs = stage(spark, os.path.join(work, "topic"))
    forest = read_forest(spark, data_dir("sf0.001"))
    registry = os.path.join(work, "registry")
    for version, _ in M.versions(forest):
        M.save_forest(M.load_forest(forest, version), registry)
    table = os.path.join(work, "out")
    SC.drain(SC.score_with_latest_model(spark, topic, SC.PublishedModels(spark, registry), table,
                                        os.path.join(work, "ck"), TP.EARLIEST, True, 1))
    got = SC.read_batch_table(spark, table)
    vs = M.versions(forest)
    ticks = SC.assign_version(MSG.valid_ticks(msgs), vs)
    want = sorted(tuple(r) for r in M.predict(ticks, forest, version_col="model_version").select(
        "timestamp", "stock_symbol", "prediction", "close", "model_version").collect())
    assert sorted(tuple(r) for r in got.collect()) == want
    switch = vs[-1][1]
    late = ticks.filter(F.col("msg_ts") >= F.lit(switch)).select("model_version").distinct().collect()
    assert [r[0] for r in late] in ([vs[-1][0]], [])


def test_missing_model_fails_at_start(spark, work):
    topic, _ = stage(spark, os.path.join(work, "topic"), slices=1)
    with pytest.raises(M.ForestError):
        M.read_saved_forest(spark, os.path.join(work, "no-model"))
    empty = read_forest(spark, data_dir("sf0.001")).limit(0)
    with pytest.raises(M.ForestError):
        SC.run_scoring(spark, topic, empty, TP.Topic("files", os.path.join(work, "sink")), os.path.join(work, "ck"),
                       TP.EARLIEST)
