"""Groups of similar texts against a comparison of all pairs, on made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from tickwise.llm import jaccard_join

SCHEMA = "doc_id long, text string, size string, root string"


def made_up_texts():
    """Copies with few and with many changed words, one frequent passage, one large loose group, and odd texts."""
    rng = random.Random(21)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n\t", "One", "one", "one two three", "ONE two three", "one two three four", "ÀB c d e", "àb c d e"]
    for _ in range(60):
        base = [word() for _ in range(rng.choice([6, 30, 120, 400, 2030]))] + (passage if rng.random() < 0.5 else [])
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            changed = [word() if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append("  ".join(changed))
    base = [word() for _ in range(150)]
    texts += [" ".join(word() if rng.random() < 0.02 else w for w in base) for _ in range(120)]
    return texts


def shingles(text):
    words = bytes(text or "", "utf-8").lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def all_pairs_groups(keyed, percent):
    sets = [shingles(t) for _, t in keyed]
    group = list(range(len(keyed)))
    for i, j in combinations(range(len(keyed)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    smallest = {}
    for (key, _), g in zip(keyed, group):
        smallest[g] = min([k for k in (smallest.get(g), key) if k is not None], default=None)
    return sorted(((key, len(s), smallest[g]) for (key, _), s, g in zip(keyed, sets, group)), key=str)


@pytest.mark.parametrize("percent", [85, 60])
def test_groups_match_all_pairs(spark, percent):
    texts = made_up_texts()
    keyed = [(None if i == 15 else (i * 37) % 1009, t) for i, t in enumerate(texts)] + [(5000, texts[20]), (5000, texts[20])]
    docs = spark.createDataFrame([(k, t, "x", None) for k, t in keyed], SCHEMA).repartition(3)
    got = [tuple(r) for r in jaccard_join.similar_groups(docs, percent=percent).collect()]
    assert sorted(got, key=str) == all_pairs_groups(keyed, percent)


def test_groups_cut_into_parts_keep_all_links(spark):
    """Small parts for frequent shingles and for large candidate groups give the same groups."""
    texts = [t for t in made_up_texts() if shingles(t)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    named = jaccard_join._named_sets(docs, 4, 85)
    sets = named.dropDuplicates(["set"]).cache()

    def partition(links):
        group = {r.set: r.set for r in sets.select("set").collect()}
        for a, b in links.collect():
            old, new = group[a], group[b]
            group = {k: new if g == old else g for k, g in group.items()}
        return {frozenset(k for k, g in group.items() if g == v) for v in group.values()}

    whole, parted = (jaccard_join.candidate_links(sets, 85, most=m) for m in (4096, 10))
    members = sets.selectExpr("0L as root", "set", "size", "key as least")
    similar = [partition(jaccard_join.similar_links(docs, members, 4, 85, most=m)) for m in (1 << 22, 3000)]
    assert similar[0] == similar[1]
    for candidates in (partition(whole), partition(parted)):
        assert all(any(s <= c for c in candidates) for s in similar[0])


def test_each_pair_is_asked_once():
    asked = []

    def linked(i, others):
        asked.extend((i, int(j)) for j in others)
        return (others + i) % 3 == 0

    links = jaccard_join.tied(30, linked)
    assert len(asked) == len(set(asked))
    assert len(links) == 28  # multiples of 3 make one group, all others the second


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_groups(none).count() == 0


def test_equal_texts_have_equal_sets():
    a, b = jaccard_join.shingle_sets(["a b c d e", "A  B\nc D e"], 4)
    assert np.array_equal(a, b) and len(a) == 2
