"""Allow and block urls by host and path, with exact membership from cascades of Bloom filters."""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import stored

#: The rules a crawl starts from: host with its subdomains, start of the path, verdict.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
RULE_SCHEMA = "host string, path string, verdict string"
#: Share of keys that pass a level by mistake. The first level lets fewer through if the universe is large.
PASSING = 1 / 16
WORD_BITS = 64


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A to Z in lower case, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """Distinct numbers of host labels and path characters among the rules.
    Only parts of a url with one of these shapes can be a rule."""
    found = rules.select(F.size(F.split("host", r"\.", -1)).alias("labels"), F.length("path").alias("length")).distinct()
    return sorted((r.labels, r.length) for r in found.collect())


def candidate_keys(host: Column, path: Column, found: list[tuple[int, int]]) -> list[Column]:
    """For each shape the part of a url that can be a rule, as length, host
    length and key; null where the url is too short for it."""
    dots = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit("")))

    def part(labels: int, length: int) -> Column:
        of_host = F.substring_index(host, ".", -labels)
        fits = (host != "") & (dots >= labels - 1) & (F.length(path) >= length)
        key = F.concat(of_host, F.substring(path, 1, length))
        return F.when(fits, F.struct(F.length(key).alias("length"), F.length(of_host).alias("host_length"), key.alias("key")))

    return [part(*shape) for shape in found]


def places(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    """The bits of ``key`` in the filter of one level."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


class Cascade:
    """Exact membership in a set of listed keys, for every key of a known universe.

    The first Bloom filter holds the listed keys, the second those other keys of
    the universe that pass the first, the third the listed keys that pass the
    second, and so on until none passes. The level where a key fails tells whether
    it is listed. Every level is a row of 64-bit words, which plans read as a
    scalar subquery, so that asking takes no join.

    ``listed`` and ``universe`` have a column ``key``; the universe may repeat
    keys. The first level is sized by the ratio of other to listed keys, so the
    second needs to hold about as many keys as the first. A listed key takes about
    1.44 * log2(universe / listed) + 12 bits: the size follows the list, and the
    corpus by its logarithm only.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, universe_count: int):
        self.levels: list[tuple[Column, int, int]] = []
        inside = stored(listed.select("key").distinct(), "url-filter-keys")
        count = inside.count()
        if not count:
            return
        self.add(inside, count, min(PASSING, count / max(universe_count, 1)))
        # Only keys that pass the first level are shuffled.
        passed = universe.select("key").where(self.passes(F.col("key"), 0)).distinct()
        outside = stored(passed.join(inside, "key", "left_anti"), "url-filter-keys")
        while count := outside.count():
            self.add(outside, count, PASSING)
            inside, outside = outside, stored(inside.where(self.passes(F.col("key"), len(self.levels) - 1)), "url-filter-keys")

    def add(self, keys: DataFrame, count: int, passing: float) -> None:
        hashes = max(1, round(-math.log2(passing)))
        words = math.ceil(count * hashes / math.log(2) / WORD_BITS)
        at = F.explode(F.array(*places(F.col("key"), len(self.levels), hashes, words * WORD_BITS)))
        bits = keys.select(at.alias("at")).select(
            F.floor(F.col("at") / WORD_BITS).alias("word"), F.expr(f"shiftleft(1L, cast(at % {WORD_BITS} as int))").alias("bits")
        )
        # A word for each place, also where no bit is set.
        every = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        filled = bits.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        row = filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("row")).select(F.col("row.bits").alias("bits"))
        self.levels.append((stored(row, "url-filter-level").scalar(), hashes, words * WORD_BITS))

    def passes(self, key: Column, level: int) -> Column:
        """Whether all bits of ``key`` are set at one level."""
        words, hashes, bits = self.levels[level]
        found = [F.getbit(F.get(words, F.floor(p / WORD_BITS).cast("int")), (p % WORD_BITS).cast("int")) == 1 for p in places(key, level, hashes, bits)]
        return reduce(Column.__and__, found)

    def holds(self, key: Column) -> Column:
        """Whether ``key``, of the universe, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def filter_urls(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Judge every url by the longest rule that fits it.

    A rule (``host``, ``path``, ``verdict`` allow or block) fits its host and all
    subdomains if the url's path starts with the rule's. Two cascades, one for the
    keys to allow and one for those to block, are built for all parts of all urls
    that can be rules, and answer for each part without a join. Of rules of one
    length the one with the longer host wins, and of equal rules ``block``.
    A url without a listed part is allowed.

    Returns page_id, host, path, rule (host and path as one text, or null) and
    verdict, one row per row of ``pages`` (``page_id``, ``url``). Null urls and
    urls without ``://`` have an empty host and path and fit no rule. Repeated rows
    are judged alike; an empty table gives an empty result. Rules with a null, or
    with a path that doesn't start with a slash, fit nothing. Further columns are
    ignored. The plan has a part for each combination of host labels and path
    length among the rules.
    """
    if rules is None:
        rules = pages.sparkSession.createDataFrame(RULES, RULE_SCHEMA)
    rules = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
    rules = rules.where("host != '' and verdict is not null and (path = '' or startswith(path, '/'))")
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), shapes(rules))
    if not keys:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    universe = parts.select(F.explode(F.array(*keys)).alias("part")).where("part is not null").select("part.key")
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    fitting = []
    for verdict in ("allow", "block"):
        listed = rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key"))
        cascade = Cascade(listed, universe, size)
        fitting += [F.when(cascade.holds(k["key"]), F.struct(k["length"], k["host_length"], k["key"].alias("key"), F.lit(verdict).alias("verdict"))) for k in keys]
    longest = F.greatest(*fitting) if len(fitting) > 1 else fitting[0]
    return parts.withColumn("longest", longest).select(
        "page_id", "host", "path", F.col("longest.key").alias("rule"), F.coalesce("longest.verdict", F.lit("allow")).alias("verdict")
    )
