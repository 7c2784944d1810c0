"""Scores of benchmark leaks don't depend on how many indexes hold the items."""

import random

from tickwise.llm import decontaminate


def test_scores_are_equal_at_every_index_size(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(n))
    items = [(i, f"{text(rng.randint(6, 25))}? {text(rng.randint(1, 12))}.") for i in range(80)] + [(90, "three short words"), (91, None), (92, "")]
    documents = [(i, f"{text(60)} {items[i][1]} {text(40)}") for i in range(0, 80, 2)] + [(100 + i, text(200)) for i in range(20)] + [(200, None), (201, "has three short words")]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [sorted(map(tuple, decontaminate.benchmark_leaks(docs, benchmark, index_bytes=size).collect())) for size in (1 << 24, 3000)]
    assert found[0] == found[1]
    assert {(i, i) for i in range(0, 80, 2)} <= {r[:2] for r in found[0]} and (201, 90) in {r[:2] for r in found[0]}
