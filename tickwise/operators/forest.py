"""Regression forests stored as node tables, scored on the JVM.

A forest is a table with one row per tree (``model_version``, ``trained_at``,
``tree_id`` and the node lists ``left_child``, ``right_child``, ``feature_index``,
``threshold``, ``prediction``; node i is element i, node 0 the root, -1 marks a leaf).
This one format is what the fitter exports, what is saved and loaded, and what the
scorer reads, so a forest trained here and one trained elsewhere score alike.

Scoring walks the trees over whole column batches with NumPy. The trees travel as broadcast
variables, in groups of at most ``max_broadcast_nodes`` nodes; each group adds its trees'
sums and numbers of trees to a row, so every row is scored by all trees of its version.
"""

from __future__ import annotations

import os
import time
import uuid
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.functions.numeric import all_finite
from tickwise.operators.growing import grow_forest, training_parts
from tickwise.schemas import FEATURES, FOREST_SCHEMA, TREE_COLUMNS

MODEL_VERSION = "model_version"
TRAINED_AT = "trained_at"
MAX_BROADCAST_NODES = 2_000_000
FITTED_TREES = StructType([f for f in FOREST_SCHEMA.fields if f.name not in (MODEL_VERSION, TRAINED_AT)])


class ForestError(ValueError):
    """A forest that is missing or malformed."""


# ---------------------------------------------------------------------------
# Checks and statistics

_VALID_TREE = """
  size(left_child) > 0
  AND size(left_child) = size(right_child) AND size(left_child) = size(feature_index)
  AND size(left_child) = size(threshold) AND size(left_child) = size(prediction)
  AND forall(sequence(0, size(left_child) - 1), i ->
        (left_child[i] = -1 AND right_child[i] = -1 AND prediction[i] IS NOT NULL)
        OR (left_child[i] BETWEEN 0 AND size(left_child) - 1
            AND right_child[i] BETWEEN 0 AND size(left_child) - 1
            AND feature_index[i] >= 0 AND threshold[i] IS NOT NULL))
"""

# Edges on the longest root-to-leaf path: expand the frontier one level per step.
_DEPTH = """
  aggregate(sequence(1, size(left_child) + 1),
            named_struct('frontier', array(0), 'depth', -1),
            (acc, s) -> IF(size(acc.frontier) = 0, acc,
                           named_struct('frontier',
                                        array_distinct(filter(flatten(transform(acc.frontier,
                                            i -> array(left_child[i], right_child[i]))), j -> j >= 0)),
                                        'depth', acc.depth + 1)),
            acc -> IF(size(acc.frontier) = 0, acc.depth, -1))
"""


def check_trees(forest: DataFrame) -> DataFrame:
    """Adds ``valid`` (lists of equal length, children inside the tree, splits with a
    feature and threshold, no cycle) and ``depth`` (-1 for an invalid tree)."""
    valid = F.coalesce(F.expr(_VALID_TREE), F.lit(False))
    checked = forest.withColumn("valid", valid)
    depth = F.when(F.col("valid"), F.expr(_DEPTH)).otherwise(F.lit(-1))
    checked = checked.withColumn("depth", depth.cast("int"))
    return checked.withColumn("valid", F.col("valid") & (F.col("depth") >= 0))


def forest_stats(forest: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per version: trees, nodes, leaves, max_depth and whether every tree is valid."""
    by = by if by is not None else [MODEL_VERSION]
    checked = check_trees(forest)
    return checked.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("trees"),
        F.sum(F.size("left_child")).cast("long").alias("nodes"),
        F.sum(F.size(F.filter("left_child", lambda c: c == -1))).cast("long").alias("leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.bool_and("valid").alias("valid"),
        *([F.max(TRAINED_AT).alias(TRAINED_AT)] if TRAINED_AT in forest.columns and TRAINED_AT not in by else []),
    )


def versions(forest: DataFrame) -> list[tuple[str, object]]:
    """(model_version, trained_at) of every version, oldest first. A small aggregate."""
    rows = (forest.groupBy(MODEL_VERSION).agg(F.max(TRAINED_AT).alias(TRAINED_AT))
            .orderBy(TRAINED_AT, MODEL_VERSION).collect())
    return [(r[MODEL_VERSION], r[TRAINED_AT]) for r in rows]


def latest_version(forest: DataFrame) -> str:
    """The version with the latest trained_at."""
    vs = versions(forest)
    if not vs:
        raise ForestError("the forest table holds no model")
    return vs[-1][0]


def select_version(forest: DataFrame, version: str | None = None) -> DataFrame:
    """The trees of one version (default: the latest trained_at)."""
    version = version or latest_version(forest)
    return forest.filter(F.col(MODEL_VERSION) == F.lit(version))


def load_forest(forest: DataFrame, version: str | None = None) -> DataFrame:
    """The trees of one version, checked. Raises ForestError when the version is
    missing or has a broken tree; never returns an empty model."""
    trees = select_version(forest, version)
    stats = forest_stats(trees.withColumn("_all", F.lit(1)), by=["_all"]).collect()
    if not stats or stats[0]["trees"] == 0:
        raise ForestError(f"model version {version!r} not found")
    if not stats[0]["valid"]:
        raise ForestError(f"model version {version!r} has a malformed tree")
    return trees


# ---------------------------------------------------------------------------
# Scoring

class Tree:
    """One tree's node lists as arrays, walked by all rows of a batch at once."""

    def __init__(self, row):
        self.version = row[MODEL_VERSION]
        self.left, self.right, self.feature = (np.array(row[c], np.int64) for c in ("left_child", "right_child", "feature_index"))
        self.threshold, self.prediction = (np.array(row[c], np.float64) for c in ("threshold", "prediction"))

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The prediction of the leaf that each row of ``x`` reaches."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while True:
            rows = rows[self.left[node[rows]] >= 0]
            if not len(rows):
                return self.prediction[node]
            at = node[rows]
            goes_left = x[rows, self.feature[at]] <= self.threshold[at]
            node[rows] = np.where(goes_left, self.left[at], self.right[at])


def _tree_groups(forest: DataFrame, max_nodes: int) -> list[list]:
    """(version, tree_id) of every tree, cut into groups of at most ``max_nodes`` nodes."""
    sizes = forest.select(MODEL_VERSION, "tree_id", F.size("left_child").alias("n")).orderBy(MODEL_VERSION, "tree_id").collect()
    groups, total = [[]], 0
    for version, tree, n in sizes:
        if n > max_nodes:
            raise ForestError(f"tree {tree} of {version!r} has {n} nodes; max_broadcast_nodes is {max_nodes}")
        if total + n > max_nodes:
            groups.append([])
            total = 0
        groups[-1].append((version, tree))
        total += n
    return groups


class Scorer:
    """A checked forest on its way to the executors; prepare it once and score any number of frames.

    ``version`` limits it to one version (default: the latest); with ``all_versions`` each
    row names its own. A missing version or a malformed tree raises ForestError.
    """

    def __init__(self, forest: DataFrame, version: str | None = None, all_versions: bool = False,
                 max_broadcast_nodes: int = MAX_BROADCAST_NODES):
        self.version = None if all_versions else version or latest_version(forest)
        if not all_versions:
            forest = forest.filter(F.col(MODEL_VERSION) == F.lit(self.version))
        stats = forest_stats(forest).select(MODEL_VERSION, "valid").collect()
        if not stats:
            raise ForestError(f"model version {self.version!r} not found")
        broken = [r[MODEL_VERSION] for r in stats if not r["valid"]]
        if broken:
            raise ForestError(f"malformed trees in model versions {broken}")
        self.groups = []
        for group in _tree_groups(forest, max_broadcast_nodes):
            wanted = defaultdict(list)
            for name, tree in group:
                wanted[name].append(tree)
            chosen = F.lit(False)
            for name, trees in wanted.items():
                chosen = chosen | ((F.col(MODEL_VERSION) == name) & F.col("tree_id").between(min(trees), max(trees)))
            rows = forest.filter(chosen).orderBy(MODEL_VERSION, "tree_id").collect()
            self.groups.append(forest.sparkSession.sparkContext.broadcast([Tree(r) for r in rows]))

    def predict(self, df: DataFrame, features: list[str] = FEATURES, version_col: str | None = None,
                output: str = "prediction") -> DataFrame:
        """Adds ``output``; null for rows whose version has no trees."""
        version = F.col(version_col) if version_col else F.lit(self.version)
        parts = [_group_sums(g)(version.cast("string"), *[F.col(c).cast("double") for c in features]) for g in self.groups]
        scored = df.withColumns({f"_part{i}": part for i, part in enumerate(parts)})
        total, trees = (sum((F.col(f"_part{i}")[name] for i in range(len(parts))), F.lit(0)) for name in ("total", "trees"))
        return scored.withColumn(output, F.try_divide(total, trees)).drop(*[f"_part{i}" for i in range(len(parts))])


def _group_sums(group):
    """A function of version and features: the sum of a group's trees and their number."""

    @F.pandas_udf("total double, trees long")
    def sums(version: pd.Series, *columns: pd.Series) -> pd.DataFrame:
        x, names = np.column_stack([c.to_numpy(np.float64, na_value=np.nan) for c in columns]), version.to_numpy()
        total, trees = np.zeros(len(x)), np.zeros(len(x), np.int64)
        own = {name: np.flatnonzero(names == name) for name in {t.version for t in group.value}}
        for tree in group.value:
            rows = own[tree.version]
            if len(rows):
                total[rows] += tree.leaves(x[rows])
                trees[rows] += 1
        return pd.DataFrame({"total": total, "trees": trees})

    return sums


def predict(df: DataFrame, forest: DataFrame, features: list[str] = FEATURES, version: str | None = None,
            version_col: str | None = None, output: str = "prediction",
            max_broadcast_nodes: int = MAX_BROADCAST_NODES) -> DataFrame:
    """Adds ``output``: the mean over the version's trees of the leaf each row reaches.

    In each tree, start at node 0; while the node has children, go left when
    feature[feature_index] <= threshold, else right (also for a null feature). ``version_col``
    names a column that picks the version per row; otherwise ``version`` (default: the latest)
    scores every row. Works on batch and streaming frames alike.
    """
    scorer = Scorer(forest, version, version_col is not None, max_broadcast_nodes)
    return scorer.predict(df, features, version_col, output)


def without_features(df: DataFrame, forest: DataFrame, features: list[str] = FEATURES, label: str = "label") -> DataFrame:
    """For each feature, the forest's error as it is (``mae``) and with that feature held at its mean (``mae_without``).

    All rows of ``df`` are scored in one pass, once as they are and once for each feature; the means,
    rounded to 8 decimals, come from an aggregate before it. Without rows both errors are null.
    """
    scorer = Scorer(forest)
    means = df.agg(*[F.round(F.avg(c), 8).alias(c) for c in features]).first()
    scored = scorer.predict(df, features, output="_as_is")
    for i, name in enumerate(features):
        held = scored.withColumn("_held", F.lit(means[name]).cast("double"))
        scored = scorer.predict(held, [("_held" if f == name else f) for f in features], output=f"_without_{i}").drop("_held")
    error = lambda c: F.avg(F.abs(F.col(label) - F.col(c)))
    rows = [F.struct(F.lit(f).alias("feature"), F.col("mae"), F.col(f"e{i}").alias("mae_without")) for i, f in enumerate(features)]
    errors = scored.agg(error("_as_is").alias("mae"), *[error(f"_without_{i}").alias(f"e{i}") for i in range(len(features))])
    return errors.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Fitting

def _features_tried(subset: str, features: int) -> int:
    """How many features a node tries: 'all', 'onethird' (also 'auto'), 'sqrt', 'log2', or a number or share as text."""
    named = {"all": features, "auto": features / 3, "onethird": features / 3, "sqrt": features**0.5, "log2": np.log2(features)}
    tried = named[subset] if subset in named else int(subset) if subset.isdigit() else float(subset) * features
    return int(min(features, max(1, np.ceil(tried))))


def fit_forest(train: DataFrame, features: list[str] = FEATURES, label: str = "label", trees: int = 100,
               depth: int = 10, seed: int = 42, max_bins: int = 256, subset: str = "all",
               order: list[str] | None = None, partitions: int | None = None,
               work_dir: str | None = None) -> DataFrame:
    """Fit one regression forest and return it in the node-table layout.

    Every feature is considered at each split (``subset='all'``), with bootstrap
    samples as usual for a forest. The trees grow together, level by level
    (:mod:`tickwise.operators.growing`). The draws depend on the row layout, so rows are
    hash-partitioned and sorted by ``order`` first (default: all columns used); a fixed
    number of ``partitions`` gives a repeatable fit. Missing and non-finite values raise
    an error. The forest is written under ``work_dir`` and read from there.
    """
    from tickwise.session import new_work_dir

    spark = train.sparkSession
    names = [f"feature_{i}" for i in range(len(features))]
    sort = [f"order_{i}" for i in range(len(order or []))]
    data = train.select(*[F.col(c).alias(n) for c, n in zip(order or [], sort)],
                        *[F.col(c).cast("double").alias(n) for c, n in zip(features, names)], F.col(label).cast("double").alias("label"))
    data = data.persist()
    rows, whole = data.agg(F.count(F.lit(1)), F.count_if(all_finite([*names, "label"]))).first()
    if not rows or whole < rows:
        data.unpersist()
        raise ForestError(f"of {rows} training rows, {whole} have a label and features that are all finite numbers")
    sort = sort or data.columns
    laid_out = data.repartition(partitions or training_parts(rows), *sort).sortWithinPartitions(*sort).select(*names, "label").persist()
    try:
        grown = grow_forest(laid_out, names, "label", trees, depth, seed, max_bins, _features_tried(subset, len(features)))
    finally:
        laid_out.unpersist()
        data.unpersist()
    path = os.path.join(work_dir or new_work_dir(spark, "forest-export"), "trees")
    spark.createDataFrame(grown, FITTED_TREES).write.parquet(path)
    return spark.read.schema(FITTED_TREES).parquet(path)


def export_mllib_forest(spark: SparkSession, path: str) -> DataFrame:
    """Reshape a saved MLlib tree-ensemble model's node data into the node-table layout."""
    nodes = spark.read.parquet(os.path.join(path, "data"))
    leaf = F.col("nodeData.leftChild") < 0
    node = F.struct(
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").cast("int").alias("left_child"),
        F.col("nodeData.rightChild").cast("int").alias("right_child"),
        F.when(leaf, F.lit(-1)).otherwise(F.col("nodeData.split.featureIndex")).cast("int").alias("feature_index"),
        F.when(~leaf, F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1))).cast("double").alias("threshold"),
        F.col("nodeData.prediction").cast("double").alias("prediction"),
    )
    grouped = nodes.groupBy(F.col("treeID").cast("int").alias("tree_id")).agg(F.array_sort(F.collect_list(node)).alias("n"))
    return grouped.select(
        "tree_id",
        F.col("n.left_child").alias("left_child"),
        F.col("n.right_child").alias("right_child"),
        F.col("n.feature_index").alias("feature_index"),
        F.col("n.threshold").alias("threshold"),
        F.col("n.prediction").alias("prediction"),
    )


# ---------------------------------------------------------------------------
# Saving and loading

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a working folder that the calling job has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def save_forest(forest: DataFrame, path: str) -> str:
    """Save a forest under ``path``, replacing what readers of ``path`` see.

    Each save writes a new version folder; a reader takes the newest folder whose
    write has committed (it has ``_SUCCESS``), so it never sees a half-written model
    and, after this returns, never the model saved there before.
    """
    name = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(path, name)
    forest.select(*[c for c in FOREST_SCHEMA.fieldNames() if c in forest.columns]).write.parquet(target)
    return target


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders under a model path, oldest first."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        child = st.getPath()
        if st.isDirectory() and child.getName().startswith("v-") and fs.exists(child.suffix("/_SUCCESS")):
            out.append(child.toString())
    return sorted(out)


def read_saved_forest(spark: SparkSession, path: str) -> DataFrame:
    """The forest most recently saved under ``path``. Raises ForestError if none."""
    found = committed_versions(spark, path)
    if not found:
        raise ForestError(f"no saved model under {path}")
    return spark.read.parquet(found[-1])
