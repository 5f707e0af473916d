"""URL rules looked up in cascades of Bloom filters, exactly and without a join.

A rule is a host and the beginning of a path, such as "example.net/en/".  It fits its host
and all subdomains, for urls whose path begins like that; the longest rule that fits wins.
So every url has a few keys that a rule could be: its host's last labels, in as many labels
as rules have, with as much of its path.

The first filter of a cascade holds the listed keys.  The second holds those keys of the
corpus that pass the first though not listed, the third the listed keys that pass the
second, and so on until nothing passes wrongly.  As every key of the corpus was tried, the
answers for it are exact.  The first filter is made so selective that about as many keys
pass wrongly as are listed: a cascade takes a few bytes for each listed key, however large
the corpus is, and every task gets it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.batches import unused
from lexicode.llm.words import mix

ALLOW, BLOCK = "allow", "block"

#: Rules that a cascade may list; every task gets some 10 bytes for each.
MOST_RULES = 20_000_000


@dataclass
class BloomFilter:
    """A bit for each of some hashes of a key; seed makes the filters of a cascade differ."""

    bits: np.ndarray
    hashes: int
    seed: int

    @classmethod
    def of(cls, keys: np.ndarray, false_share: float, seed: int) -> BloomFilter:
        hashes = max(1, round(-np.log2(false_share)))
        size = max(64, int(np.ceil(len(keys) * hashes / np.log(2))))
        made = cls(np.zeros(size, bool), hashes, seed)
        for places in made._places(keys):
            made.bits[places] = True
        made.bits = np.packbits(made.bits)
        made.size = size
        return made

    def _places(self, keys: np.ndarray):
        size = np.uint64(getattr(self, "size", len(self.bits)))
        for i in range(self.hashes):
            yield mix(keys + np.uint64((self.seed * 1000 + i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % size

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for places in self._places(keys):
            out &= (self.bits[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8) & 1) > 0
        return out


@dataclass
class Cascade:
    """Whether a key is listed: the first filter that lacks it decides, by its level."""

    levels: list[BloomFilter] = field(default_factory=list)

    def lists(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), len(self.levels) % 2 == 1)
        open_ = np.arange(len(keys))
        for level, bloom in enumerate(self.levels):
            passed = bloom.holds(keys[open_])
            out[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        return out


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty if it has no "://"."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"^([^/]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return (F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit("")))


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rules that could fit, longest first.  shapes: labels and path length of rules."""
    keys = F.array_distinct(F.array(*(
        F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))
        for labels, length in shapes)))
    return F.array_sort(keys, lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a))
                        .when(a < b, -1).when(a > b, 1).otherwise(0))


def _number(key: Column) -> Column:
    return F.xxhash64(key)


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """listed and corpus have a column key, 64-bit numbers of keys."""
    wanted = np.unique(np.array([x.key for x in listed.select("key").distinct().collect()], np.int64)).view(np.uint64)
    cascade = Cascade()
    if not len(wanted):
        return cascade
    keys = corpus.select(F.approx_count_distinct("key").alias("n")).first().n
    share = min(0.5, len(wanted) / max(keys, 1))
    cascade.levels.append(BloomFilter.of(wanted, share, 0))
    sent = corpus.sparkSession.sparkContext.broadcast(cascade.levels[0])

    @F.arrow_udf("boolean")
    def passes(keys: pa.Array) -> pa.Array:
        return pa.array(sent.value.holds(keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))

    wrong = corpus.where(passes("key")).select("key").distinct().join(listed, "key", "left_anti")
    unlisted = np.array([x.key for x in wrong.collect()], np.int64).view(np.uint64)
    inside, outside = unlisted, wanted
    while len(inside):
        cascade.levels.append(BloomFilter.of(inside, 0.5, len(cascade.levels)))
        inside, outside = outside[cascade.levels[-1].holds(outside)], inside
    return cascade


def judge(urls: DataFrame, rules: dict[str, str], url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """urls with host, path, rule and verdict; such columns are replaced.

    rules: "host/path" to ALLOW or BLOCK.  A url that no rule fits gets otherwise.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; a cascade is sent to all tasks and takes up to {MOST_RULES}")
    parts = [(rule, *rule.partition("/")[::2]) for rule in rules]
    shapes = sorted({(host.count(".") + 1, len(rule) - len(host)) for rule, host, _ in parts})
    host, path = split_url(F.col(url))
    keys, place = unused(urls, "keys"), unused(urls, "place")
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    with_keys = urls.select(*kept, host.alias("host"), path.alias("path"))
    with_keys = with_keys.withColumn(keys, rule_keys(F.col("host"), F.col("path"), shapes) if shapes
                                     else F.array().cast("array<string>"))
    corpus = with_keys.select(F.explode(keys).alias("key")).select(_number(F.col("key")).alias("key"))
    spark = urls.sparkSession
    cascades = {}
    for verdict in (ALLOW, BLOCK):
        own = spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string")
        cascades[verdict] = build_cascade(own.select(_number(F.col("key")).alias("key")), corpus)
    sent = spark.sparkContext.broadcast(cascades)

    @F.arrow_udf("struct<place:int,verdict:string>")
    def first_listed(numbers: pa.Array) -> pa.Array:
        flat = numbers.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        row = np.repeat(np.arange(len(numbers)), numbers.value_lengths().to_numpy(zero_copy_only=False))
        first = np.searchsorted(row, np.arange(len(numbers)))
        place = np.full(len(numbers), np.iinfo(np.int32).max, np.int64)
        found = np.full(len(numbers), None, object)
        for verdict, cascade in sent.value.items():
            hit = np.flatnonzero(cascade.lists(flat))[::-1]
            own = np.full(len(numbers), np.iinfo(np.int32).max, np.int64)
            own[row[hit]] = hit - first[row[hit]]
            found[own < place] = verdict
            place = np.minimum(place, own)
        none = place == np.iinfo(np.int32).max
        return pa.StructArray.from_arrays(
            [pa.array(np.where(none, 0, place + 1), pa.int32()), pa.array(found, pa.string())],
            ["place", "verdict"])

    judged = with_keys.withColumn(place, first_listed(F.transform(keys, _number)))
    return judged.select(
        *kept, "host", "path",
        F.when(F.col(place).place > 0, F.try_element_at(keys, F.col(place).place)).alias("rule"),
        F.coalesce(F.col(place).verdict, F.lit(otherwise)).alias("verdict"))


#: The longest rule that fits a url decides.
RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the rules allow or block each page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict")


#: The same for DuckDB, over a view named pages.
JUDGED_PAGES_SQL = r"""
WITH rests AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0
                         THEN regexp_extract(substr(url, instr(url, '://') + 3), '^([^?#]*)', 1) ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT page_id, rest, regexp_extract(rest, '^([^/]*)', 1) AS host FROM rests
), split AS (
    SELECT page_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(rest, length(host) + 1) AS path
    FROM parts
), rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT s.page_id, s.host, s.path, r.rule, coalesce(r.verdict, 'allow') AS verdict
FROM split s LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict FROM rules
    WHERE (s.host = rules.host OR ends_with(s.host, '.' || rules.host)) AND starts_with(s.path, rules.path)
    ORDER BY length(rules.host || rules.path) DESC LIMIT 1
) r ON true
"""
