"""Allow and block rules for urls, by cascades of Bloom filters.

A rule is a host and the start of a path, such as ``example.com/de/``. It fits
the host and its subdomains where the url's path starts with the rule's, and
the longest fitting rule decides. Each url has a few candidate keys, one for
each shape of rule (labels of the host, characters of the path), and asks for
each whether it is listed.

A cascade answers that exactly and without a join. Its first Bloom filter
encodes the listed keys, the second those other keys of the corpus that the
first lets through by mistake, the third the listed keys that the second lets
through, and so on until no mistake is left. A key is listed if the first
filter that does not know it stands at an even place. That holds for all keys
of the corpus it was built for, its universe.

Defined results: a null url, or one without ``://``, has an empty host and
path and fits no rule. A url that no rule fits is allowed. A rule that is both
blocked and allowed blocks. Repeated urls are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import ascii_lower, read_columns, written

BITS_PER_KEY = 12
HASHES = 6
MAX_FILTER_BYTES = 64 << 20
MAX_SHAPES = 1_000
BLOCK, ALLOW = "block", "allow"
PRODUCTION_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column, level: int, size: int) -> list[Column]:
    """The places of a key in a filter of ``size`` bits, from two hashes."""
    first, step = F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)
    return [F.pmod(F.pmod(first, F.lit(size)) + i * F.pmod(step, F.lit(size)), F.lit(size)) for i in range(HASHES)]


@dataclass
class BloomFilter:
    """A filter as bytes that travel with the query's plan.

    Where the keys need more than :data:`MAX_FILTER_BYTES`, a hash deals them to several parts of ``size`` bits.
    """

    level: int
    size: int
    parts: list[bytes]

    @staticmethod
    def _part(key: Column, level: int, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(-1 - level), key), F.lit(parts))

    @classmethod
    def of(cls, keys: DataFrame, level: int, count: int) -> BloomFilter:
        n = max(1, -(-count * BITS_PER_KEY // (8 * MAX_FILTER_BYTES)))
        size = max(64, -(-count // n) * BITS_PER_KEY)
        parts = []
        for part in range(n):
            own = keys if n == 1 else keys.where(cls._part(F.col("key"), level, n) == part)
            places = own.select(F.explode(F.array(*_bits(F.col("key"), level, size))).alias("at"))
            filled = places.groupBy((F.col("at") / 8).cast("int").alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("at") % 8).cast("int"))).alias("bits"))
            data = bytearray(-(-size // 8))
            for row in filled.collect():
                data[row.byte] = row.bits
            parts.append(bytes(data))
        return cls(level, size, parts)

    def contains(self, key: Column) -> Column:
        found, data = F.lit(True), F.lit(self.parts[0])
        for k, part in enumerate(self.parts[1:], 1):
            data = F.when(self._part(key, self.level, len(self.parts)) == k, F.lit(part)).otherwise(data)
        for at in _bits(key, self.level, self.size):
            byte = F.conv(F.hex(F.substring(data, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            found = found & (F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return found


@dataclass
class Cascade:
    """Exact membership in a list, for every key of the universe that it was built for."""

    filters: list[BloomFilter]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed`` and ``universe`` have distinct strings in ``key``."""
        filters: list[BloomFilter] = []
        inside, outside = listed, None
        while count := inside.count():
            filters.append(BloomFilter.of(inside, len(filters), count))
            passed = (universe if outside is None else outside).where(filters[-1].contains(F.col("key")))
            mistaken = written(passed.join(listed, "key", "left_anti") if outside is None else passed, "url-filter")
            inside, outside = mistaken, inside
        return cls(filters)

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.filters) % 2 == 1)
        for k in range(len(self.filters) - 1, -1, -1):
            answer = F.when(~self.filters[k].contains(key), F.lit(k % 2 == 1)).otherwise(answer)
        return answer


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The keys under which a rule for this url could be listed, longest first."""
    labels = F.size(F.split(host, r"\."))
    keys = [
        F.when((labels >= n) & (F.length(path) >= m), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m)))
        for n, m in shapes
    ]
    return F.array_sort(F.array_compact(F.array(*keys)), lambda a, b: F.length(b) - F.length(a))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has strings ``rule`` and ``verdict`` (``block`` or ``allow``).
    """
    rules = rules.where("rule IS NOT NULL").select("rule", "verdict").distinct()
    slash = F.instr("rule", "/")
    host_part = F.when(slash > 0, F.substring(F.col("rule"), F.lit(1), slash - 1)).otherwise(F.col("rule"))
    found = rules.select(F.size(F.split(host_part, r"\.")).alias("labels"), (F.length("rule") - F.length(host_part)).alias("path")).distinct()
    shapes = sorted(tuple(r) for r in found.limit(MAX_SHAPES + 1).collect())
    if len(shapes) > MAX_SHAPES:
        raise ValueError(f"the rules have over {MAX_SHAPES} different shapes; split the list")
    out = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not shapes:
        return out.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(ALLOW)})
    candidates = _candidates(F.col("host"), F.col("path"), shapes)
    universe = written(out.select(F.explode(candidates).alias("key")).distinct(), "url-keys")
    blocked, allowed = (
        Cascade.build(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")).distinct(), universe) for v in (BLOCK, ALLOW)
    )
    verdict = lambda key: F.when(blocked.contains(key), F.lit(BLOCK)).when(allowed.contains(key), F.lit(ALLOW))
    judged = F.filter(F.transform(candidates, lambda key: F.struct(key.alias("rule"), verdict(key).alias("verdict"))), lambda x: x["verdict"].isNotNull())
    decided = F.get(judged, F.lit(0))
    return out.withColumn("_decided", decided).withColumns({"rule": F.col("_decided.rule"), "verdict": F.coalesce("_decided.verdict", F.lit(ALLOW))}).drop("_decided")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under :data:`PRODUCTION_RULES`."""
    rules = spark.createDataFrame([*PRODUCTION_RULES.items()], "rule string, verdict string")
    return judge(read_columns(spark, data_dir, "pages", "page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
