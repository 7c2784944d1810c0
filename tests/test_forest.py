"""Forest scoring against a plain Python tree walk, checks, and save / load."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import forest as M
from tickwise.plans import model_jobs
from tickwise.schemas import FEATURES
from tickwise.sources import messages as MSG
from tickwise.sources.tables import read_forest, read_messages


def walk(tree, x):
    i = 0
    while tree["left_child"][i] != -1:
        i = tree["left_child"][i] if x[tree["feature_index"][i]] <= tree["threshold"][i] else tree["right_child"][i]
    return tree["prediction"][i]


@pytest.fixture(scope="module")
def forest(spark):
    return read_forest(spark, data_dir("sf0.001"))


def test_predict_matches_python_walk(spark, forest):
    ticks = MSG.valid_ticks(read_messages(spark, data_dir("sf0.001"), "tick_messages"))
    version = M.latest_version(forest)
    trees = [r.asDict() for r in forest.filter(F.col("model_version") == version).collect()]
    got = M.predict(ticks, forest).select("msg_offset", "msg_partition", "prediction", *FEATURES).collect()
    assert len(got) > 100
    for r in got:
        x = [r[f] for f in FEATURES]
        want = sum(walk(t, x) for t in trees) / len(trees)
        assert r["prediction"] == pytest.approx(want, rel=1e-12)


def test_versions_and_stats(forest):
    vs = M.versions(forest)
    assert [v for v, _ in vs] == ["fc-20260211-a", "fc-20260213-b"]
    stats = {r["model_version"]: r for r in M.forest_stats(forest).collect()}
    assert all(s["valid"] and s["trees"] == 10 and 0 < s["max_depth"] <= 9 for s in stats.values())


def test_grouped_scoring_equals_single_broadcast(spark, forest):
    ticks = MSG.valid_ticks(read_messages(spark, data_dir("sf0.001"), "tick_messages"))
    one = {(r[0], r[1]): r[2] for r in M.predict(ticks, forest).select("msg_partition", "msg_offset", "prediction").collect()}
    many = {(r[0], r[1]): r[2] for r in M.predict(ticks, forest, max_broadcast_nodes=300)
            .select("msg_partition", "msg_offset", "prediction").collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert one[k] == pytest.approx(many[k], rel=1e-12)


def broken(spark, **change):
    tree = {"left_child": [1, -1, -1], "right_child": [2, -1, -1], "feature_index": [0, -1, -1],
            "threshold": [1.0, None, None], "prediction": [0.0, 1.0, 2.0]}
    tree.update(change)
    return spark.createDataFrame([("v", None, 0, tree["left_child"], tree["right_child"], tree["feature_index"],
                                   tree["threshold"], tree["prediction"])], schema=M.FOREST_SCHEMA)


def test_malformed_trees_raise(spark):
    assert M.load_forest(broken(spark), "v").count() == 1
    for change in [dict(left_child=[1, -1]), dict(left_child=[5, -1, -1]), dict(threshold=[None, None, None]),
                   dict(left_child=[1, 0, -1], right_child=[2, 0, -1], feature_index=[0, 0, -1], threshold=[1.0, 1.0, None])]:
        with pytest.raises(M.ForestError):
            M.load_forest(broken(spark, **change), "v")
    with pytest.raises(M.ForestError):
        M.load_forest(broken(spark), "missing")


def test_save_replaces_and_round_trips(spark, forest):
    path = os.path.join(tempfile.mkdtemp(prefix="tickwise-model-"), "model")
    with pytest.raises(M.ForestError):
        M.read_saved_forest(spark, path)
    a, b = M.versions(forest)[0][0], M.versions(forest)[-1][0]
    M.save_forest(M.load_forest(forest, a), path)
    M.save_forest(M.load_forest(forest, b), path)
    back = M.read_saved_forest(spark, path)
    assert {r["model_version"] for r in back.collect()} == {b}
    cols = ["tree_id", "left_child", "right_child", "feature_index", "threshold", "prediction"]
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(map(tuple, M.load_forest(forest, b).select(cols).collect()))


def test_fit_small_forest_laws(spark):
    rows = [(float(i % 7), float(i % 5), float(i), 100.0 + (i % 7) * 2 + (i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    fitted = M.fit_forest(df, features=["a", "b", "c"], trees=5, depth=3, order=["c"])
    trees = fitted.collect()
    assert sorted(r["tree_id"] for r in trees) == list(range(5))
    labels = [r[3] for r in rows]
    for t in trees:
        n = len(t["left_child"])
        assert all(len(t[c]) == n for c in ["right_child", "feature_index", "threshold", "prediction"])
        for i in range(n):
            if t["left_child"][i] == -1:
                assert min(labels) <= t["prediction"][i] <= max(labels) and t["threshold"][i] is None
            else:
                assert 0 <= t["left_child"][i] < n and 0 <= t["feature_index"][i] < 3
    model = fitted.withColumn("model_version", F.lit("t")).withColumn("trained_at", F.localtimestamp())
    scored = M.predict(df, model, features=["a", "b", "c"]).collect()
    assert all(min(labels) <= r["prediction"] <= max(labels) for r in scored)


def wavy_rows(spark, n=4000):
    rows = [(float(i * 37 % 1009), float(i * 91 % 613), float(i % 3), float((i * 37 % 1009) // 50 * 3 + (i * 91 % 613) ** 0.5)) for i in range(n)]
    return spark.createDataFrame(rows, "a double, b double, c double, label double").repartition(3)


def mean_error(df, fitted):
    model = fitted.withColumn("model_version", F.lit("t")).withColumn("trained_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    return M.predict(df, model, features=["a", "b", "c"]).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]


def test_fit_learns_as_well_as_mllib(spark, tmp_path):
    df = wavy_rows(spark)
    vectors = df.select(array_to_vector(F.array("a", "b", "c")).alias("features"), "label")
    peer = RandomForestRegressor(numTrees=10, maxDepth=6, maxBins=64, seed=1, featureSubsetStrategy="all").fit(vectors)
    peer.write().save(str(tmp_path / "mllib"))
    fitted = M.fit_forest(df, ["a", "b", "c"], trees=10, depth=6, max_bins=64)
    assert mean_error(df, fitted) <= 1.1 * mean_error(df, M.export_mllib_forest(spark, str(tmp_path / "mllib")))


def test_fit_repeats_with_its_seed_and_refuses_missing_values(spark):
    df = wavy_rows(spark, 500)
    fit = lambda frame, **settings: sorted(map(tuple, M.fit_forest(frame, ["a", "b", "c"], trees=3, depth=4, **settings).collect()))
    assert fit(df) == fit(df.repartition(5)) != fit(df, seed=7)
    with pytest.raises(M.ForestError):
        fit(df.withColumn("a", F.when(F.col("b") > 5, F.col("a"))))


def test_deeper_trees_take_no_more_jobs(spark):
    df, context = wavy_rows(spark, 500), spark.sparkContext

    def jobs(depth):
        context.setJobGroup(f"fit-{depth}", "")
        M.fit_forest(df, ["a", "b", "c"], trees=3, depth=depth)
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(f"fit-{depth}"))

    assert 0 < jobs(8) <= jobs(2)


def test_training_reads_its_table_in_few_tasks_and_removes_it(spark, tmp_path, monkeypatch):
    rows = wavy_rows(spark, 500).withColumn("stock_symbol", F.lit("A")).withColumn("timestamp", F.localtimestamp())
    table = rows.withColumns({c: F.col("a") for c in FEATURES}).withColumn("is_train", F.col("b") > 100).repartition(60)
    read, fit, folders, new = [], M.fit_forest, [], model_jobs.new_work_dir
    monkeypatch.setattr(M, "fit_forest", lambda train, **s: (read.append(train.rdd.getNumPartitions()), fit(train, **s))[1])
    monkeypatch.setattr(model_jobs, "new_work_dir", lambda *a: (folders.append(new(*a)), folders[-1])[1])
    result = model_jobs.train_model(table, str(tmp_path / "model"), trees=2, depth=2).first()
    assert result["train_rows"] + result["test_rows"] == 500 and result["mae"] >= 0
    assert read[0] <= 30
    assert folders and not any(map(os.path.exists, folders))
