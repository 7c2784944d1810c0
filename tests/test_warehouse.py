"""Catalog tables as sinks, a service that a container stops, and new forests for it."""

import os
import signal
import subprocess
import sys
import uuid

from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.conftest import data_dir
from tests.test_streaming import rows, stage
from tickwise.operators import forest as M
from tickwise.plans import model_jobs, recovery
from tickwise.sources import topics as TP
from tickwise.sources.tables import read_forest, read_messages, table_path
from tickwise.streaming import scoring as SC

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SERVICE = """
import sys
from pyspark.sql import SparkSession
from tickwise.sources import topics as TP
from tickwise.sources.tables import read_forest
from tickwise.streaming import scoring as SC

tables, topic, out, checkpoint = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
query = SC.run_scoring_to_table(spark, TP.Topic("files", topic), read_forest(spark, tables), out, checkpoint, TP.EARLIEST, max_per_trigger=1)
print("started", flush=True)
SC.run_until_stopped(query)
print("stopped after", query.lastProgress["batchId"], flush=True)
spark.stop()
"""


def test_replayed_batches_leave_a_catalog_table_unchanged(spark, tmp_path):
    table = SC.CatalogTable(f"predictions_{uuid.uuid4().hex}")
    topic = TP.Topic("files", table_path(data_dir("sf0.001"), "prediction_messages"))
    SC.drain(SC.append_predictions(spark, topic, table, str(tmp_path / "ck"), available_now=True))
    want = rows(SC.read_batch_table(spark, table))
    assert len(want) == read_messages(spark, data_dir("sf0.001"), "prediction_messages").count()
    # A new checkpoint numbers its batches from 0 again, so this run replays the first one.
    SC.drain(SC.append_predictions(spark, topic, table, str(tmp_path / "again"), available_now=True))
    assert rows(SC.read_batch_table(spark, table)) == want
    more = spark.createDataFrame([("t", "s", 1.0, 2.0)], SC.read_batch_table(spark, table).schema)
    for _ in range(2):
        SC.write_batch_table(more, table, 7)
    assert SC.read_batch_table(spark, table).count() == len(want) + 1


def test_stop_signal_ends_the_running_batch_and_a_restart_goes_on(spark, tmp_path):
    topic, messages = stage(spark, str(tmp_path / "topic"), slices=12)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    child = subprocess.Popen([sys.executable, "-c", SERVICE, data_dir("sf0.001"), topic.path, out, checkpoint],
                             stdout=subprocess.PIPE, text=True, env=os.environ | {"PYTHONPATH": ROOT})
    assert child.stdout.readline().strip() == "started"
    while not os.path.exists(os.path.join(checkpoint, "commits", "0")):
        assert child.poll() is None
    child.send_signal(signal.SIGTERM)
    said, _ = child.communicate(timeout=120)
    assert child.returncode == 0 and "stopped after" in said
    forest = read_forest(spark, data_dir("sf0.001"))
    want = rows(SC.score_stream(messages, forest))
    assert 0 < SC.read_batch_table(spark, out).count() < len(want)
    SC.drain(SC.run_scoring_to_table(spark, topic, forest, out, checkpoint, TP.EARLIEST, available_now=True))
    assert rows(SC.read_batch_table(spark, out)) == want


def test_models_are_read_only_when_versions_change(spark, tmp_path):
    registry, reads = str(tmp_path / "models"), []
    M.save_forest(read_forest(spark, data_dir("sf0.001")), registry)

    class Counted(SC.PublishedModels):
        def __call__(self):
            reads.append(self.stamp())
            return super().__call__()

    topic, _ = stage(spark, str(tmp_path / "topic"))
    query = SC.score_with_latest_model(spark, topic, Counted(spark, registry), str(tmp_path / "out"), str(tmp_path / "ck"), TP.EARLIEST, True, 1)
    SC.drain(query)
    assert query.lastProgress["batchId"] >= 2 and len(reads) == 1


def test_feature_importance(spark):
    """Each error is that of a forecast with the feature's column replaced."""
    tables = data_dir("sf0.001")
    got = {r.feature: r for r in model_jobs.feature_importance(spark, tables).collect()}
    holdout, forest = model_jobs._holdout(spark, tables).cache(), read_forest(spark, tables)
    error = lambda df: M.predict(df, forest).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    assert len(got) == 11
    for name in ("open", "rsi"):
        mean = round(holdout.agg(F.avg(name)).first()[0], 8)
        want = (error(holdout), error(holdout.withColumn(name, F.lit(mean))))
        assert diff_rows([(got[name].mae, got[name].mae_without)], [want], rel=1e-9, abs_=1e-9) == []


def test_retrained_forest_is_published_if_it_is_better(spark, tmp_path):
    tables, registry = data_dir("sf0.001"), str(tmp_path / "models")
    saved = lambda: [v for v, _ in M.versions(SC.PublishedModels(spark, registry)())]
    result = recovery.retrain_and_promote(spark, tables, registry, trees=1, depth=1).first()
    assert not result.promoted and result.new_mae > result.serving_mae and len(saved()) == 2
    M.save_forest(read_forest(spark, tables).withColumns({  # a useless forest goes into service
        "model_version": F.concat("model_version", F.lit("-flat")), "trained_at": F.lit("2026-03-01").cast("timestamp_ntz"),
        "prediction": F.transform("prediction", lambda p: F.lit(0.0))}), registry)
    result = recovery.retrain_and_promote(spark, tables, registry, trees=1, depth=1).first()
    assert result.promoted and result.new_mae < result.serving_mae and result.train_rows > result.test_rows > 0
    assert len(saved()) == 5 and saved()[-1].startswith("trained-")
