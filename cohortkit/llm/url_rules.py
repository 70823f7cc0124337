"""Allow and block rules for web addresses, looked up in Bloom filter cascades."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import new_work_dir

# A rule is a host and a path written together; it holds for the host's subdomains as well.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}

# Bits per key in the first filter and in all later ones, and hashes per key.
BITS_PER_KEY = 12
HASHES = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z as a to z) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0,
                  F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key that a rule for this address could have, the longest first.

    That is each host suffix that starts at a label, with each path prefix of a length that
    occurs in the rules.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))
    lengths = F.array(*map(F.lit, path_lengths)).cast("array<int>")
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: path.substr(F.lit(1), n))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    return F.array_sort(F.array_distinct(keys), lambda a, b: F.when(
        F.length(a) != F.length(b), F.length(b) - F.length(a)).when(a < b, -1).when(a > b, 1).otherwise(0))


class Cascade:
    """Exact membership of keys from a known universe, without a join or a list of the keys.

    The first Bloom filter holds the listed keys, the second those unlisted keys of the
    universe that the first one takes for listed, the third the listed keys that the second
    one takes for unlisted, and so on until nothing is mistaken. A key is listed if the
    number of filters that accept it in a row is odd.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """Both have one column, ``key``; ``universe`` holds all keys that will ever be asked for.

        Listed keys that no one asks for take no room in the filters.
        """
        self.levels: list[tuple[Column, int]] = []
        inside, outside = universe.join(listed, "key", "left_semi"), universe.join(listed, "key", "left_anti")
        count = inside.count()
        while count:
            self.levels.append(self._filter(inside, count, len(self.levels)))
            outside = outside.where(self._accepts(F.col("key"), len(self.levels) - 1))
            inside, outside = outside, inside
            count = inside.count()

    def _bits(self, key: Column, level: int, size: int) -> Column:
        return F.array(*[F.pmod(F.xxhash64(key, F.lit(level), F.lit(h)), F.lit(size)).cast("int")
                         for h in range(HASHES)])

    def _filter(self, keys: DataFrame, count: int, level: int) -> tuple[Column, int]:
        """The filter's 64-bit words as an array; its size follows the number of its keys."""
        size = 64 * math.ceil(count * BITS_PER_KEY / 64)
        bits = keys.select(F.explode(self._bits(F.col("key"), level, size)).alias("bit"))
        found = (bits.groupBy(F.expr("bit div 64").alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("bits")).collect())
        words = dict(map(tuple, found))
        text = ",".join(str(words.get(k, 0)) for k in range(size // 64))
        return F.split(F.lit(text), ",").cast("array<bigint>"), size

    def _accepts(self, key: Column, level: int) -> Column:
        words, size = self.levels[level]
        return F.forall(self._bits(key, level, size), lambda bit: F.getbit(
            F.get(words, F.floor(bit / 64).cast("int")), bit % 64) == 1)

    def holds(self, key: Column) -> Column:
        """Whether ``key``, one of the universe, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self._accepts(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Finds the rule that decides on each page's ``url``, and its verdict.

    ``rules`` has a ``rule`` such as ``example.com/de/`` and its ``verdict``, ``allow`` or
    ``block``, in each row, and may be a long list; null rules are ignored. A rule holds
    for its host and all subdomains if the address's path starts with the rule's; the
    longest such rule decides. Addresses without one, null ones among them, get
    ``otherwise``. Each verdict's rules form a cascade over all keys that the pages can ask
    for, so a lookup is exact. Returns ``page_id, host, path, rule, verdict``, one row per
    page row.
    """
    rules = rules.where(F.col("rule").contains("/"))
    path_lengths = sorted(n for n, in rules.select(
        F.length("rule") - F.instr("rule", "/") + 1).distinct().collect())
    host, path = host_and_path(F.col("url").cast("string"))
    asked = (pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
             .withColumn("keys", candidate_keys(F.col("host"), F.col("path"), path_lengths)))
    keys_table = new_work_dir(pages.sparkSession, "url-keys")
    asked.select(F.explode("keys").alias("key")).distinct().write.parquet(keys_table)
    universe = pages.sparkSession.read.parquet(keys_table)
    cascades = {verdict: Cascade(universe, rules.where(F.col("verdict") == verdict).select(F.col("rule").alias("key")))
                for verdict in ("allow", "block")}
    found = {verdict: F.filter("keys", cascade.holds) for verdict, cascade in cascades.items()}
    judged = asked.withColumns({f"by_{v}": F.get(x, F.lit(0)) for v, x in found.items()})
    longest = F.lit(None).cast("string")
    for verdict in found:
        own = F.col(f"by_{verdict}")
        longest = F.when(F.length(own) > F.coalesce(F.length(longest), F.lit(-1)), own).otherwise(longest)
    judged = judged.withColumn("rule", longest)
    decision = F.lit(otherwise)
    for verdict in found:
        decision = F.when(F.col("rule") == F.col(f"by_{verdict}"), F.lit(verdict)).otherwise(decision)
    return judged.select("page_id", "host", "path", "rule", decision.alias("verdict"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's address with the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), rules)
