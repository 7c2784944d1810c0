"""URL rules by exact set membership, without a join.

Rules are pairs of a host and the start of a path, written as one string such as
``example.org/es/``. A rule fits its host and all subdomains.

Which of a URL's possible rules exist is answered by a cascade of Bloom filters. The first
holds the rules, the second those keys of the corpus that the first takes for rules, the third
the rules that the second takes for such keys, and so on until nobody is mistaken. All keys
that the corpus can ask for take part, so every answer is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

HASHES = 4
BITS_PER_KEY = 8
BYTE = 7  # bits used of each byte, so that it can be read as a character
MOST_BYTES = 4 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def possible_rules(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """All rules that could fit a URL, for the numbers of host labels and path lengths that rules have."""
    parts = F.split(host, r"\.")
    hosts = F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(parts))
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(
        F.transform(hosts, lambda n: F.transform(starts, lambda m: F.concat(F.call_function("substring_index", host, F.lit("."), -n), F.substring(path, F.lit(1), m))))
    )


def _places(key: Column, level: int, bits: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)])


def _passes(key: Column, level: int, filter_bytes: bytes) -> Column:
    """Whether a level's filter takes ``key`` for one of its own."""
    byte = lambda place: F.ascii(F.substring(F.lit(filter_bytes), (F.floor(place / BYTE) + 1).cast("int"), F.lit(1)).cast("string"))
    return F.forall(_places(key, level, len(filter_bytes) * BYTE), lambda p: F.getbit(byte(p), (p % BYTE).cast("int")) == 1)


def _filter_of(keys: DataFrame, level: int, count: int) -> bytes:
    """A Bloom filter over the ``count`` rows of ``keys``, whose size depends on the count alone."""
    size = -(-count * BITS_PER_KEY // BYTE) + 8
    place = keys.select(F.explode(_places(F.col("key"), level, size * BYTE)).alias("p"))
    bits = place.select(F.floor(F.col("p") / BYTE).alias("byte"), F.call_function("shiftleft", F.lit(1), (F.col("p") % BYTE).cast("int")).alias("bits"))
    blank = keys.sparkSession.range(size).select(F.col("id").alias("byte"), F.lit(0).alias("bits"))
    filled = bits.union(blank).groupBy("byte").agg(F.bit_or("bits").alias("bits"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("byte", "bits"))), lambda b: F.lpad(F.hex(b.bits), 2, "0")), "")
    return bytes(filled.agg(F.unhex(text)).first()[0])


def build_cascade(keys: DataFrame) -> list[bytes]:
    """Filters that tell listed from other keys; ``keys`` holds every ``key`` once, with ``listed``."""
    own, others, levels = keys.where("listed"), keys.where("not listed"), []
    while count := own.count():
        levels.append(_filter_of(own, len(levels), count))
        own, others = others.where(_passes(F.col("key"), len(levels) - 1, levels[-1])), own
    return levels


def is_listed(key: Column, levels: list[bytes], level: int = 0) -> Column:
    """Exact membership of a key of the corpus, by the filters of ``build_cascade``."""
    if level == len(levels):
        return F.lit(False)
    return _passes(key, level, levels[level]) & ~is_listed(key, levels, level + 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has the strings ``rule`` and ``verdict`` (``allow`` or ``block``). Of all rules
    that fit, the longest decides. Where none does, ``rule`` is null and ``default`` holds. A
    null URL, or one without ``://``, has an empty host and path, which no rule fits.
    """
    rules = stored(rules.select("rule", "verdict").where(F.col("rule").contains("/")).distinct())
    if rules.count() * BITS_PER_KEY // BYTE > MOST_BYTES:
        raise ValueError(f"the rules' filter would exceed {MOST_BYTES} bytes; split the rules and judge by each part in turn")
    shape = rules.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("length"),
    ).agg(F.array_sort(F.collect_set("labels")), F.array_sort(F.collect_set("length"))).first()
    parsed = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not shape[0]:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    possible = possible_rules(F.col("host"), F.col("path"), *shape)
    asked = parsed.select(F.explode(possible).alias("key"), F.lit(None).cast("string").alias("verdict"))
    keys = stored(rules.select(F.col("rule").alias("key"), "verdict").union(asked).groupBy("key").agg(F.max("verdict").alias("verdict")))
    allowed, blocked = (
        build_cascade(keys.select("key", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed"))) for v in ("allow", "block")
    )
    fitting = F.filter(possible, lambda k: is_listed(k, allowed) | is_listed(k, blocked))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))["rule"]
    found = parsed.withColumn("rule", longest)
    verdict = F.when(F.col("rule").isNull(), default).when(is_listed(F.col("rule"), allowed), "allow").otherwise("block")
    return found.withColumn("verdict", verdict)
