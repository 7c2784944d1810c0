"""A quality score of texts from their statistics.

Document statistics are mapped to random Fourier features, whose products approximate a
Gaussian kernel. Ridge regression on them needs only sums over rows: each partition adds up
its own normal equations, and the sums of all partitions are solved. Isotonic regression on
other labelled rows turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = [
    "log_characters", "log_words", "word_length", "distinct_words", "commonest_word", "repeated_pairs", "letters", "digits",
    "spaces", "capitals", "punctuation", "symbols", "line_length", "repeated_lines", "symbol_words", "stopped_lines",
]
DIGITS, SPACES, CAPITALS = b"0123456789", b" \t\n\r\x0b\x0c", bytes(range(65, 91))
PUNCTUATION, SYMBOLS = b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"
SYMBOL_WORD = re.compile(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]+(?=\s|$)")
STEPS = 1000


def statistics(text: str | None) -> list[float]:
    """The statistics named in ``STATISTICS``, over the whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.splitlines()
    size, count = max(1, len(data)), max(1, len(words))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    kinds = Counter(words)
    digits, spaces, capitals, punctuation, symbols = map(share, (DIGITS, SPACES, CAPITALS, PUNCTUATION, SYMBOLS))
    return [
        np.log1p(len(data)), np.log1p(len(words)), min(50.0, (len(data) - spaces * size) / count), len(kinds) / np.sqrt(count) / 10,
        max(kinds.values(), default=0) / count, sum(map(bytes.__eq__, words, words[1:])) / count,
        1 - digits - spaces - punctuation - symbols, digits, spaces, capitals, punctuation, symbols,
        np.log1p(len(data) / max(1, len(lines))), 1 - len(set(lines)) / max(1, len(lines)), len(SYMBOL_WORD.findall(data)) / count,
        sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines) / max(1, len(lines)),
    ]


def statistics_of(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""

    @F.pandas_udf("array<double>")
    def collect(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return collect(text)


@dataclass(frozen=True)
class QualityModel:
    """Standardization, random features, ridge weights, and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        near = ((rows - self.mean) / self.scale).clip(-8, 8)
        return np.hstack([np.cos(near @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts)), np.ones((len(rows), 1))])

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(rows), self.raw, self.calibrated)


def isotonic(x: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising means of ``total / count`` over rising ``x`` by pooling adjacent violators: centres, means."""
    blocks: list[list[float]] = []
    for a, t, n in zip(x, total, count):
        blocks.append([a * n, t, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def _column(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["statistics"].to_numpy()).reshape(len(batch), -1)


def _summed(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Features' products with each other and with the label, summed over all rows."""
    size = len(model.shifts) + 1

    def own_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                features = model.features(_column(batch))
                total += features.T @ np.column_stack([features, batch["label"]])
        yield pd.DataFrame({"i": np.arange(size), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"].iloc[:1], "sums": [np.sum(np.stack(group["sums"].to_numpy()), axis=0)]})

    kind = "i long, sums array<double>"
    found = {r["i"]: r["sums"] for r in rows.mapInPandas(own_sums, kind).groupBy("i").applyInPandas(add, kind).collect()}
    return np.array([found.get(i, [0.0] * (size + 1)) for i in range(size)])


def fit_quality(training: DataFrame, calibration: DataFrame, features: int = 256, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Learn from all rows of ``training`` and calibrate on all of ``calibration``.

    Both have ``statistics`` and a ``label`` of 0 or 1; rows with a null label are left out.
    Without calibration rows, scores are the raw ones cut to 0 to 1; without training rows,
    every score is one half.
    """
    training, calibration = (rows.select("statistics", F.col("label").cast("double").alias("label")).where("label is not null") for rows in (training, calibration))
    each = [F.get("statistics", F.lit(i)) for i in range(len(STATISTICS))]
    moments = training.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    width, rng = len(STATISTICS), np.random.default_rng(seed)
    waves, shifts = rng.standard_normal((width, features)) / np.sqrt(width), rng.uniform(0, 2 * np.pi, features)
    line = np.array([0.0, 1.0])
    if not moments[0]:
        return QualityModel(np.zeros(width), np.ones(width), waves, shifts, np.append(np.zeros(features), 0.5), line, line)
    mean, scale = np.array(moments[1 : width + 1], float), np.maximum(np.array(moments[width + 1 :], float), 1e-6)
    model = QualityModel(mean, scale, waves, shifts, np.zeros(features + 1), line, line)
    sums = _summed(training, model)
    weights = np.linalg.solve(sums[:, :-1] + ridge * moments[0] / features * np.eye(features + 1), sums[:, -1])
    model = QualityModel(mean, scale, waves, shifts, weights, line, line)

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"step": np.rint(model.raw_scores(_column(batch)).clip(-1, 2) * STEPS).astype(int), "label": batch["label"]})

    steps = calibration.mapInPandas(raw, "step long, label double").groupBy("step").agg(F.sum("label"), F.count("*"))
    found = np.array(sorted(map(tuple, steps.collect())), float)
    if not len(found):
        return model
    return QualityModel(mean, scale, waves, shifts, weights, *isotonic(found[:, 0] / STEPS, found[:, 1], found[:, 2]))


def quality_of(statistics: Column, model: QualityModel) -> Column:
    """The probability of label 1, from a column of statistics."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy()))) if len(rows) else pd.Series([], dtype=float)

    return score(statistics)
