"""Allow and block lists of web addresses, by host and leading path.

The list is turned into a blocked Bloom filter: one array of 64-bit numbers in
which every key sets a few bits of a single block. It is small and travels with
the plan, so that all but a few addresses without any listed key are sorted out
while they are read. What passes meets the list itself in an exact hash join,
which removes the filter's false hits. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.session import materialise
from skyframe.sources.tables import read_table

# A block is so many 64-bit numbers; a key sets one bit in each.
BLOCK_NUMBERS = 4
KEYS_PER_BLOCK = 16
# The filter never takes more than 8 MB. A longer list only lets more false hits through to the join.
MOST_BLOCKS = 1 << 18

# Hosts with their subdomains, and the start of the path.
WEB_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``rule, verdict`` of a short list written in code."""
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])))


def _places(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The key's block, and its bit in each number of the block, from two independent hashes."""
    second = F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(second, 6 * i).bitwiseAND(63).cast("int")) for i in range(BLOCK_NUMBERS)]
    return F.pmod(F.xxhash64(key), F.lit(blocks)), bits


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of the column ``key``: an array of ``blocks * BLOCK_NUMBERS`` numbers."""
    block, bits = _places(F.col("key"), blocks)
    filled = keys.groupBy(block.alias("id")).agg(F.array(*[F.bit_or(bit) for bit in bits]).alias("numbers"))
    empty = F.array_repeat(F.lit(0).cast("long"), BLOCK_NUMBERS)
    every = keys.sparkSession.range(blocks).join(filled, "id", "left").select("id", F.coalesce("numbers", empty).alias("numbers"))
    return every.agg(F.flatten(F.array_sort(F.collect_list(F.struct("id", "numbers")))["numbers"]).alias("filter"))


def might_contain(bloom: Column, key: Column, blocks: int) -> Column:
    """Whether all bits of ``key`` are set: true for every key of the filter, and for few others."""
    block, bits = _places(key, blocks)
    found = [F.get(bloom, (block * BLOCK_NUMBERS + i).cast("int")).bitwiseAND(bit) != 0 for i, bit in enumerate(bits)]
    return reduce(Column.__and__, found)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages`` by its column ``url``.

    ``rules`` has ``rule`` (a host, then perhaps the start of a path) and
    ``verdict``. A rule fits its host and all subdomains if the address's path
    starts with the rule's path. The longest fitting rule decides, of equally
    long ones that with the longer host. A rule that is listed with several
    verdicts has the alphabetically last one (block rather than allow). Without
    a fitting rule, ``rule`` is null and the verdict ``otherwise``. Null addresses
    and ones without ``://`` have an empty host and path, which no rule fits; rules
    that are null, have no host or no verdict are left out. All rows stay, repeated
    ones too. Columns of ``pages`` under the four names are replaced.
    """
    split = [F.regexp_extract("rule", "(?s)^([^/]*)(.*)$", i) for i in (1, 2)]
    listed = rules.select(_lower(split[0]).alias("domain"), split[1].alias("start"), "verdict").where("domain <> '' and verdict is not null")
    listed = materialise(listed.groupBy(F.concat("domain", "start").alias("rule"), "domain", "start").agg(F.max("verdict").alias("verdict")), "rules")
    n, longest, lengths = listed.agg(F.count("*"), F.max(F.length("domain")), F.collect_set(F.length("start"))).first()
    # Domains are keys as well, so an address on no listed domain is done before its path is looked at.
    keys = listed.select(F.explode(F.array("rule", "domain")).alias("key"))
    blocks = min(MOST_BLOCKS, 1 + 2 * n // KEYS_PER_BLOCK)
    bloom = materialise(bloom_filter(keys, blocks), "bloom-filter").scalar()

    addresses = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Domains longer than any listed one need not be tried: the end of the host is enough.
    labels = F.split(F.right("host", F.lit((longest or 0) + 1)), "[.]")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*map(F.lit, sorted(lengths))).cast("array<int>")
    starts = F.transform(F.filter(starts, lambda size: size <= F.length("path")), lambda size: F.concat("domain", F.substring("path", F.lit(1), size)))
    tried = addresses.select("host", "path", F.explode(domains).alias("domain")).where(might_contain(bloom, F.col("domain"), blocks))
    tried = tried.select("host", "path", F.explode(starts).alias("rule")).where(might_contain(bloom, F.col("rule"), blocks))
    best = F.max(F.struct(F.length("rule"), F.length("domain"), "rule", "verdict"))
    fitting = tried.join(listed, "rule").groupBy("host", "path").agg(best.alias("best"))
    fitting = fitting.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("best.rule").alias("_rule"), F.col("best.verdict").alias("_verdict"))

    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.join(fitting, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return judged.withColumns({"rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit(otherwise))}).drop("_host", "_path", "_rule", "_verdict")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict of ``WEB_RULES`` on the address of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, WEB_RULES)).drop("url")
