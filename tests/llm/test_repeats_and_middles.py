"""Repeated stretches against a search of every period, and fill-in-the-middle texts against slices."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import jobs, middle, runs

SCHEMA = "doc_id long, text string, n string, row string"
ODD = [None, "", "  \n ", "one", "<P> is a mark", "naïve 漢字 \U0001f600 " * 40, "a a a a a a a a a a a a", "tick tock " * 5000]


def every_run(words, least=12):
    """(start, length, period) of all runs, by start and period, from comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looped(rng, size, kinds):
    """Random words, parts of which go on as copies of what came before."""
    words = [rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randint(0, 4)):
        start, period = rng.randrange(size), rng.randint(1, max(1, size // 3))
        for i in range(start, min(size, start + int(period * rng.uniform(2, 6)))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_every_period():
    rng = random.Random(11)
    for _ in range(1500):
        words = looped(rng, rng.choice([1, 12, 25, 60, 150]), rng.choice([1, 2, 3, 5]))
        assert list(zip(*(a.tolist() for a in runs.find_runs(np.array(words + [99]))))) == every_run(words)


def test_short_runs_are_refused():
    with pytest.raises(ValueError):
        runs.find_runs(np.arange(5), least=9)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    return ODD + ODD[:3] + [" ".join(f"w{w}" for w in looped(rng, rng.randint(1, 400), 40)) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i % 65, t, "other", None) for i, t in enumerate(texts)]  # some keys are repeated
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_collapsed_documents(docs, texts):
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = every_run(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {w for s, n, p in found for w in range(s + p, s + n)}
        longest = min(found, key=lambda r: (-r[1], r[0], r[2])) if found else (None, None, None)
        share = 1000 * longest[1] // longest[2] if found else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in found)
        want.append((i % 65, len(found), *longest, share, sha(lines), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    got = [tuple(r) for r in jobs.collapsed_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert runs.collapse_runs(none).count() == 0
    assert middle.restored_digests(middle.fill_in_middle(none)).count() == 0


@pytest.mark.parametrize("size", [7, 1 << 18])
def test_middle_filled_texts(docs, texts, size):
    """Texts have the marked parts in order, and both digests are those of whole texts, whatever the size of a piece."""
    pieces = middle.fill_in_middle(docs, size=size)
    if size == 7:  # the longest text would make thousands of pieces
        pieces = middle.fill_in_middle(docs.where(F.length("text") < 5000), size=size)
    wanted = {}
    for i, text in enumerate(texts):
        key, text = i % 65, text or ""
        h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        plain = not text or "<P>" in text or h[2] % 100 >= 90
        prefix, moved, suffix = text[:a], text[a:b], text[b:]
        orders = {"psm": f"<P>{prefix}<S>{suffix}<M>{moved}", "spm": f"<S>{suffix}<P>{prefix}<M>{moved}", "plain": text}
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        wanted[key, sha(text)] = (len(text), form, None if plain else a, None if plain else b - a, orders[form])
    checked = middle.restored_digests(pieces).collect()
    assert {r.form for r in checked} == {"psm", "spm", "plain"}
    for r in checked:
        n, form, first, moved, text = wanted[r.doc_id, r.restored_sha256]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == (n, form, first, moved, sha(text))
    whole = [(r.doc_id, sha(r.text)) for r in middle.training_texts(pieces).collect()]
    assert sorted(whole) == sorted((r.doc_id, r.output_sha256) for r in checked)
    assert len(checked) == (len(texts) if size > 7 else docs.where(F.length("text") < 5000).count())
