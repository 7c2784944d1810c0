"""URL rules and vector search on small made-up tables, against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import url_filter, vector_search

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def judged(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    best = max(fits, key=len, default=None)
    return host, path, best, rules.get(best, "allow")


def test_rules_match_brute_force(spark):
    rng = random.Random(1)
    hosts = ["example.org", "a.example.org", "b.a.Example.ORG", "xexample.org", "example.com", "org", "de", "", "m.x.com"]
    urls = [f"http{s}://{h}{p}{e}" for s in ("", "s") for h in hosts for p in ("", "/", "/es/1", "/en/12", "/en/2", "/fr/", "/de", "/de/x") for e in ("", "?a=/fr/", "#/de/")]
    urls += [None, "", "example.org/es/", "http://a://b/c", "x\n://example.org/es/\ny"]
    more = {f"h{i}.example.net/{rng.choice('abc')}{i}": rng.choice(["allow", "block"]) for i in range(500)}
    urls += [f"http://{r[:-1]}{rng.randint(0, 9)}/z" for r in more]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    for rules in (dict(RULES), dict(RULES) | more, {}):
        table = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
        rows = url_filter.judge_urls(pages, table).collect()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: judged(u, rules) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=12).round(1).tolist(), "x") for i in range(400)]
    rows += [(400 + i, rows[i][1], "x") for i in range(60)]
    odd = [(500, None, "x"), (510, [None] * 12, "x"), (520, [float("nan")] * 12, "x"), (530, [float("inf")] * 12, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    vectors = table.withColumn("vector", vector_search.integer_vector(F.col("embedding")))
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), shard_rows=90, block_rows=20).collect()
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0
