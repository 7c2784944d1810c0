"""Language identification with a string kernel.

Two texts are alike in the measure in which they share character n-grams of one to three
characters, counted by presence (a blended-spectrum kernel), over lower-cased letters with
everything else taken as a space. N-grams are hashed into ``BUCKETS`` features. Kernel ridge
regression with Nystroem landmarks gives one score per language, and the best one wins.

The kernel of a text with the landmarks is a matrix product, and so is the score from it.
For scoring, the two matrices are multiplied into one beforehand: the result is the same.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
MAX_GRAM = 3
UNKNOWN = "und"
ROWS, CHARS = 64, 1 << 20
SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """``weights[b, l]``: what n-gram bucket ``b`` adds to the score of ``languages[l]``."""

    languages: list[str]
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else SPACE for c in chars), np.uint32, 0x110000)


def mark_grams(text: str, row: np.ndarray) -> bool:
    """Set the buckets of the text's n-grams in ``row``; false if the text has no letter."""
    found = False
    for start in range(0, len(text), CHARS):
        part = text[start : start + CHARS + MAX_GRAM - 1].encode("utf-32-le", "surrogatepass")
        codes = _letters()[np.frombuffer(part, np.uint32)]
        found = found or bool((codes != SPACE).any())
        grams = np.zeros(len(codes), np.uint32)
        for n in range(MAX_GRAM):
            grams = grams[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            row[(grams * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return found


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' n-gram presence as a 0/1 matrix, and which texts have a letter."""
    rows = np.zeros((len(texts), BUCKETS), bool)
    return rows, np.array([bool(t) and mark_grams(t, row) for t, row in zip(texts, rows)], bool)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled so that the kernel of a text with itself is 1."""
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400, landmarks: int = 200,
    ridge: float = 1e-3, seed: int = 17,
) -> LanguageModel:
    """Learn languages from a bounded random sample of the labelled rows.

    About ``per_language`` rows of each language are drawn, and never more than twice that
    many in all. The driver gets ``BUCKETS`` bits for each, whatever the texts' lengths. Rows
    with a null language or without a letter teach nothing; without any rows, the model knows
    no language and calls every text ``UNKNOWN``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    fractions = {name: min(1.0, per_language / n) for name, n in counts.items()}

    def packed(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start : start + ROWS]
                grams, lettered = presence(part["text"].tolist())
                bits = [row.tobytes() for row in np.packbits(grams, axis=1)]
                yield pd.DataFrame({"lang": part["lang"].tolist(), "bits": bits})[lettered]

    drawn = rows.sampleBy("lang", fractions, seed).mapInPandas(packed, "lang string, bits binary")
    sample = sorted((r["lang"], bytes(r["bits"])) for r in drawn.limit(2 * per_language * max(1, len(counts))).collect())
    languages = sorted({name for name, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    grams = _unit(np.unpackbits(np.frombuffer(b"".join(b for _, b in sample), np.uint8).reshape(len(sample), -1), axis=1))
    wanted = np.array([[name == other for other in languages] for name, _ in sample], np.float64)
    chosen = grams[np.random.default_rng(seed).permutation(len(sample))[:landmarks]]
    among, across = (chosen @ chosen.T).astype(np.float64), (grams @ chosen.T).astype(np.float64)
    system = across.T @ across + ridge * len(sample) * among + 1e-6 * np.eye(len(chosen))
    return LanguageModel(languages, (chosen.T @ np.linalg.solve(system, across.T @ wanted)).astype(np.float32))


def score_languages(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The best language of each text and its score, cut to 0 to 1; ``UNKNOWN`` scores 0."""
    names, scores = [], np.zeros(len(texts))
    for start in range(0, len(texts), ROWS):
        grams, lettered = presence(texts[start : start + ROWS])
        if not model.languages:
            names += [UNKNOWN] * len(grams)
            continue
        each = _unit(grams) @ model.weights
        best = each.argmax(axis=1)
        names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        scores[start : start + ROWS] = np.where(lettered, each.max(axis=1).clip(0, 1), 0)
    return names, scores


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang_pred, score)`` of a text column.

    Null, empty and letterless texts are ``UNKNOWN``; equal scores go to the language that
    sorts first.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = score_languages(texts.tolist(), model)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)
