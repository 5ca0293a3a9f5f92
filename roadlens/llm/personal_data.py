"""Finding and redacting personal data.

Four kinds are certain by their form: e-mail addresses, IP addresses, card
numbers with a valid check digit and international phone numbers. Further
candidates come from generators that miss little and propose much: secrets,
written-out addresses, national phone numbers and long numbers.

Where the words before a candidate say what it is (``token = "..."``, ``commit
4f2a...``), that settles it. All others are scored by boosted trees, which see
a candidate's form and punctuation but not those words, and learn from the
candidates that are named. Unnamed ones are no examples, except that each
combination of features counts as one more harmless example: what no named
personal data resembles is left alone. For each kind a threshold, calibrated
for precision on its own examples, selects which to redact. Examples are
counted by their features, which have few values, so the table that the trees
are fitted on has at most :data:`MAX_CASES` rows, whatever the size of the
corpus. The fitted trees are column expressions, like everything that touches
the text.

Spans are ``kind``, ``start`` and ``end`` in code points, the end exclusive.

Defined results: null and empty texts have no spans. Matches of one kind do not
overlap; spans of different kinds may. Very long texts are searched whole, in
time that grows with their length, however many matches they hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import let, read_columns, written

# Each pattern begins where a run of its first characters begins or the match before it ended, so that no run is
# tried from its middle, and its repetitions never give back what they took.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"  # shorter runs of digits can't be cards
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_VALID = r"^0*(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1\d\d|\d?\d)){3}$"
BASE_KINDS = ["email", "ip", "card", "phone"]

# What the generators look for besides: kind, pattern, and what a text must contain for it.
GENERATORS = {
    "secret": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}+", r"[0-9]"),
    "written_email": (r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)++", r"[\[(](?:at|AT)[\])]"),
    "national_phone": (r"(?<![0-9+.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])", r"[0-9]"),
    "number": (r"(?<![A-Za-z0-9_.,+/-])[0-9](?:-?[0-9]){8,}+(?![A-Za-z0-9_/]|[.,:-][0-9])", r"[0-9]"),
}
SECRET_WORDS = r"(?i)(?:token|secret|api.?key|access.?key|passw(?:or)?d|pwd|credential|auth(?!or))[^\n]{0,12}$"
CONTACT_WORDS = r"(?i)(?<![a-z])(?:phone|call|tel|mobile|fax|contact|account|acct|ssn|social security|iban|passport)s?(?![a-z])[^\n]{0,12}$"
HARMLESS_WORDS = r"(?i)(?<![a-z])(?:commit|sha-?[0-9]*|hash|md5|digest|checksum|revision|version|order|invoice|isbn|issn|doi|page|figure|serial|part|build|ticket|date|https?|file|path)s?(?![a-z])[^\n]{0,12}$"
CONTEXT_CHARS = 32
FEATURES = ["kind", "length", "digits", "mixed", "upper", "quoted", "assigned", "after_name"]
MAX_CASES = len(GENERATORS) * 6 * 5 * 2**5
PRECISION = 0.95
SPANS = "array<struct<value:string,start:int,end:int,before:string>>"


def running(numbers: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """For each element, all elements up to it combined (their sum, say, or the greatest), starting from 0.

    An array that grows by one element is copied each time, so this is done
    for blocks of the array, and then for the blocks' last values.
    """
    last = lambda values, i: F.coalesce(F.get(values, i), F.lit(0))
    add = lambda done, x: F.concat(done, F.array(combine(last(done, F.size(done) - 1), x)))
    within = lambda values: F.aggregate(values, F.array().cast("array<int>"), add)
    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))

    def joined(blocks: Column) -> Column:
        before = within(F.transform(blocks, lambda values: last(values, F.size(values) - 1)))
        later = lambda x, values: F.transform(values, lambda v: combine(x, v))
        return let(before, lambda b: F.flatten(F.transform(blocks, lambda values, i: let(last(b, i - 1), lambda x: later(x, values)))))

    return let(F.transform(starts, lambda at: within(F.slice(numbers, at, block))), joined)


def spans_of(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right: ``value``, ``start``, ``end``, and the text ``before``, back to the last match."""

    def placed(rests: Column, values: Column) -> Column:
        lengths = F.transform(values, lambda v, i: F.length(F.get(rests, i)) + F.length(v))
        span = lambda ends, v, i: F.struct(
            v.alias("value"),
            (F.get(ends, i) - F.length(v)).alias("start"),
            F.get(ends, i).alias("end"),
            F.substring(F.get(rests, i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
        )
        return let(let(lengths, lambda n: running(n, lambda x, y: x + y)), lambda ends: F.transform(values, lambda v, i: span(ends, v, i)))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(values, lambda v: F.when(F.size(v) == 0, F.array().cast(SPANS)).otherwise(let(F.split(text, pattern), lambda rests: placed(rests, v))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before it."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.get(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d)).otherwise(d)
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a base kind is what it looks like."""
    if kind == "ip":
        return value.rlike(IP_VALID)
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _candidate(kind: str, span: Column) -> Column:
    """A span with its features, and whether it is known to be personal data (null: unknown)."""
    value, before = span["value"], span["before"]
    if kind in BASE_KINDS or kind == "written_email":
        known = F.lit(True)
    else:
        named = before.rlike(SECRET_WORDS) & before.rlike("[=:]") if kind == "secret" else before.rlike(CONTACT_WORDS)
        known = F.when(named, True).when(before.rlike(HARMLESS_WORDS), False)
    digits = F.length(_digits(value))
    return F.struct(
        F.lit(kind).alias("name"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        F.lit([*BASE_KINDS, *GENERATORS].index(kind)).alias("kind"),
        F.least(F.lit(5), (F.length(value) / 8).cast("int")).alias("length"),
        (4 * digits / F.length(value)).cast("int").alias("digits"),
        (value.rlike("[A-Za-z]") & (digits > 0)).cast("int").alias("mixed"),
        (~value.rlike("[a-z]")).cast("int").alias("upper"),
        before.rlike("[\"'`]$").cast("int").alias("quoted"),
        before.rlike(r"[=:]\s*[\"'`]?$").cast("int").alias("assigned"),
        before.rlike(r"[A-Z][a-z]+[,;:]?\s*$").cast("int").alias("after_name"),
        known.alias("known"),
    )


def candidates(text: Column) -> Column:
    """The certain spans of a text, and all that the generators propose."""
    text = F.coalesce(text, F.lit(""))
    sources = {
        "email": (EMAIL, F.contains(text, F.lit("@"))),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]")),
        "card": (CARD, text.rlike("[0-9]")),
        "phone": (PHONE, F.contains(text, F.lit("+"))),
    } | {kind: (pattern, text.rlike(needed)) for kind, (pattern, needed) in GENERATORS.items()}
    found = []
    for kind, (pattern, worth) in sources.items():
        spans = F.when(worth, spans_of(text, pattern)).otherwise(F.array().cast(SPANS))
        if kind in BASE_KINDS:
            spans = F.filter(spans, lambda s: is_valid(kind, s["value"]))
        found.append(F.transform(spans, partial(_candidate, kind)))
    return F.concat(*found)


@dataclass
class BoostedTrees:
    """Trees of two splits each, fitted to weighted cases, and for each kind the score from which spans are redacted."""

    prior: float = 0.0
    trees: list[tuple] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    @staticmethod
    def _leaf(cases: list[tuple], slopes: list[tuple[float, float]]) -> tuple[float, float]:
        """The best value for all cases together, and how much it gains."""
        g, h = sum(x[0] for x in slopes), sum(x[1] for x in slopes) + 1.0
        return 0.3 * g / h, g * g / h

    def _split(self, cases: list[tuple], slopes: list[tuple[float, float]], depth: int):
        value, gain = self._leaf(cases, slopes)
        best = None
        for k in range(len(FEATURES)) if depth else ():
            for limit in sorted({c[k] for c in cases})[1:]:
                left = [i for i, c in enumerate(cases) if c[k] < limit]
                right = [i for i, c in enumerate(cases) if c[k] >= limit]
                total = sum(self._leaf([cases[i] for i in x], [slopes[i] for i in x])[1] for x in (left, right))
                if total > gain + 1e-6 and (best is None or total > best[0]):
                    best = total, k, limit, left, right
        if best is None:
            return value
        _, k, limit, left, right = best
        return (k, limit, *(self._split([cases[i] for i in x], [slopes[i] for i in x], depth - 1) for x in (left, right)))

    @staticmethod
    def _value(tree, case: tuple) -> float:
        while isinstance(tree, tuple):
            k, limit, low, high = tree
            tree = low if case[k] < limit else high
        return tree

    def raw(self, case: tuple) -> float:
        return self.prior + sum(self._value(t, case) for t in self.trees)

    @classmethod
    def fit(cls, cases: list[tuple], rounds: int = 20, precision: float = PRECISION) -> BoostedTrees:
        """``cases`` are features followed by the numbers of all examples, with one added as harmless, and of positive ones."""
        if not cases:
            return cls()
        weight = sum(math.sqrt(c[-2]) for c in cases)
        share = sum(math.sqrt(c[-2]) * c[-1] / c[-2] for c in cases) / weight
        model = cls(math.log((share + 1e-3) / (1 - share + 1e-3)))
        for _ in range(rounds):
            slopes = []
            for c in cases:
                p, w = 1 / (1 + math.exp(-model.raw(c))), math.sqrt(c[-2])
                slopes.append((w * (c[-1] / c[-2] - p), w * p * (1 - p)))
            model.trees.append(model._split(cases, slopes, 2))
        # In each kind from the highest score down, as far as the redacted examples so far are precise enough.
        for kind in {c[0] for c in cases}:
            seen, right = 1, 0  # one harmless example in the kind, instead of one in each case
            by_score: dict[float, list[int]] = {}
            for c in cases:
                if c[0] == kind and c[-2] > 1:
                    x = by_score.setdefault(round(model.raw(c), 9), [0, 0])
                    x[0], x[1] = x[0] + c[-2] - 1, x[1] + c[-1]
            for score in sorted(by_score, reverse=True):
                seen, right = seen + by_score[score][0], right + by_score[score][1]
                if right >= precision * seen:
                    model.thresholds[kind] = score - 1e-6
        return model

    def selects(self, candidate: Column) -> Column:
        """Whether a candidate's score reaches the threshold of its kind."""

        def grown(tree) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            k, limit, low, high = tree
            return F.when(candidate[FEATURES[k]] < limit, grown(low)).otherwise(grown(high))

        least = F.lit(math.inf)
        for kind, threshold in self.thresholds.items():
            least = F.when(candidate["kind"] == kind, threshold).otherwise(least)
        score = F.lit(self.prior)
        for tree in self.trees:
            score = score + grown(tree)
        return score >= least


def find(documents: DataFrame, text: str = "text", spans: str = "spans", base_spans: str = "base_spans") -> DataFrame:
    """``documents`` with two arrays of spans in place of ``text``: the certain ones, and all to redact."""
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in (text, spans, base_spans)]
    proposed = written(documents.select(*rest, candidates(F.col(text)).alias(spans)), "personal-data")
    each = proposed.select(F.explode(F.filter(spans, lambda c: c["kind"] >= len(BASE_KINDS))).alias("c")).groupBy(*[F.col(f"c.{f}").alias(f) for f in FEATURES])
    cases = each.agg((F.count("c.known") + 1).alias("n"), F.count_if("c.known").alias("positive")).limit(MAX_CASES).collect()
    trees = BoostedTrees.fit(sorted(tuple(r) for r in cases))
    plain = lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("order"), c["end"].alias("end"), c["name"].alias("kind"))
    ordered = lambda kept: F.sort_array(F.transform(F.filter(spans, kept), plain))
    certain = ordered(lambda c: c["kind"] < len(BASE_KINDS))
    return proposed.select(*rest, certain.alias(base_spans), ordered(lambda c: F.coalesce(c["known"], trees.selects(c))).alias(spans))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every span replaced by its kind in brackets; spans that overlap become one, of the first's kind."""
    used = {c.lower() for c in documents.columns}
    original, spans, base_spans = (next(n for i in count() if (n := f"{name}_{i}") not in used) for name in ("original", "spans", "base_spans"))
    found = find(documents.withColumn(original, F.col(f"`{text}`")), text, spans, base_spans)
    # Four bytes a character, so that a piece is found without reading what stands before it.
    characters = F.encode(F.col(original), "UTF-32")
    piece = lambda chars, start, end: F.decode(F.substring(chars, start * 4 + 1, (end - start) * 4), "UTF-32")

    def whole(chars: Column, ends: Column) -> Column:
        done = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        replaced = lambda s, i: F.when(s["start"] < done(i), "").otherwise(F.concat(piece(chars, done(i), s["start"]), F.lit("["), s["kind"], F.lit("]")))
        rest = piece(chars, done(F.size(ends)), (F.length(chars) / 4).cast("int"))
        return F.concat(F.array_join(F.transform(spans, replaced), ""), rest)

    ends = let(F.transform(spans, lambda s: s["end"]), lambda e: running(e, lambda x, y: F.greatest(x, y)))
    clean = F.when(F.size(spans) == 0, F.col(original)).otherwise(let(characters, lambda chars: let(ends, lambda e: whole(chars, e))))
    return found.select(*[clean.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns])


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much personal data of each certain kind it holds, and all spans to redact."""
    found = find(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
