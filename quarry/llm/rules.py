"""Quality rules: fixed limits, and an ordered list of rejecting rules learned from labelled documents.

Everything runs as DataFrame expressions; learning looks at counts by threshold, never at rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus, labelled_sample, stored, uniform
from quarry.llm.words import WORD

#: What rules may test: counts of :func:`with_statistics`, each for a word of the text.
RATES = {
    "characters per word": "word_chars", "symbols per word": "n_symbols", "repeated lines per word": "n_dup_lines",
    "share of repeated words": "n_repeat_words", "share of distinct words": "n_distinct_words",
}
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words")


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeated_runs(words: Column, n: int = 5) -> Column:
    """Words that lie in a run of ``n`` words found twice or more in the same list."""
    run = lambda w, i: F.xxhash64(*(F.get(w, i + k) for k in range(n)))
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: run(words, i))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, i: F.coalesce(x["h"] == F.get(s, i)["h"], F.lit(False))  # no neighbour: not the same
        repeated = _let(by_hash, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(n), F.coalesce(F.get(s, i + 1) - x, F.lit(n)))), F.lit(0), lambda a, b: a + b))

    # Most texts repeat no run, and a set tells so without sorting.
    counted = _let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= n, counted).otherwise(0)


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """Add a struct ``name`` of counts over the whole text; a null text has none of anything.

    n_words; word_chars, code points in words; n_symbols, characters of ``#*$%&|<>``;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, words
    in runs of five found twice or more; n_distinct_words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    parts = F.struct(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"), lines.alias("lines"),
                     F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("symbols"))

    def counts(part: Column) -> Column:
        words, lines = part["words"], part["lines"]
        values = (F.size(words), F.length(F.array_join(words, "")), part["symbols"],
                  F.size(lines) - F.size(F.array_distinct(lines)), _words_in_repeated_runs(words), F.size(F.array_distinct(words)))
        return F.struct(*(v.cast("long").alias(name) for name, v in zip(_STATISTICS, values)))

    return docs.withColumn(name, _let(parts, counts))


def breaks_limits(stats: Column, least_words: int = 10, most_repeated_percent: int = 20) -> Column:
    """Whether a document is too short or repeats itself too much to be worth a closer look."""
    return (stats["n_words"] < least_words) | (100 * stats["n_repeat_words"] > most_repeated_percent * stats["n_words"])


def _rate(stats: Column, name: str) -> Column:
    return F.coalesce(stats[RATES[name]] / F.nullif(stats["n_words"], F.lit(0)), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = _rate(stats, self.rate)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def verdict(rules: list[Rule], stats: Column) -> Column:
    """The rules as one conditional expression: the first that holds rejects, and what none rejects is kept."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(reduce(and_, (c.column(stats) for c in rule)), F.lit(False)).otherwise(kept)
    return kept


def learn_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 20_000, most_rules: int = 8,
                most_conditions: int = 3, least_precision: float = 0.9, cuts: int = 16) -> list[Rule]:
    """Learn rejecting rules by sequential covering from about ``most`` labelled documents (label 0: reject).

    A rule grows by the threshold condition with the greatest information gain on two
    thirds of the documents that no earlier rule covers, and is pruned to the
    beginning that separates best on the other third. It is kept if
    ``least_precision`` of what it rejects there is labelled so; the first that is
    not ends the list. Thresholds are tried at
    quantiles of either class. Without labels of both classes there are no rules.
    """
    sample, stats = with_statistics(labelled_sample(docs, labels, label, most), "stats"), F.col("stats")
    rows = stored(sample.select("label", (uniform(17, F.col("doc_id")) < 2 / 3).alias("grow"), breaks_limits(stats).alias("failed"),
                                F.array(*(_rate(stats, name) for name in RATES)).alias("rates")))
    # Filtered only once stored: a filter on the statistics would be moved before the join and look at all documents.
    rows = rows.where("not failed")
    shares = [i / cuts for i in range(cuts + 1)]
    found = rows.groupBy("label").agg(*(F.percentile_approx(F.col("rates")[i], shares, 1000).alias(str(i)) for i in range(len(RATES)))).collect()
    edges = [sorted({edge for row in found for edge in row[str(i)] or []}) for i in range(len(RATES))]

    def bin_of(rate: int) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, edges[rate])), lambda t: t < F.col("rates")[rate])) if edges[rate] else F.lit(0)

    bins = F.array(*map(bin_of, range(len(RATES))))
    left = rows = stored(rows.select("label", "grow", "rates", bins.alias("bins")))

    def holds(test: tuple[int, bool, int]) -> Column:
        rate, above, edge = test
        return F.col("bins")[rate] > edge if above else F.col("bins")[rate] <= edge

    def best_test(covered: DataFrame) -> tuple[int, bool, int] | None:
        counts = (covered.select("label", F.posexplode("bins").alias("rate", "bin")).groupBy("rate", "bin")
                  .agg(F.sum(1 - F.col("label")).alias("bad"), F.sum("label").alias("good")).collect())
        table = {(r["rate"], r["bin"]): (r["bad"], r["good"]) for r in counts}
        total = [sum(v[k] for (rate, _), v in table.items() if rate == 0) for k in (0, 1)]
        if not total[0] or not total[1]:
            return None
        gains = []
        for rate, own in enumerate(edges):
            below = [0, 0]
            for edge in range(len(own)):
                below = [a + b for a, b in zip(below, table.get((rate, edge), (0, 0)))]
                for above, (bad, good) in ((False, below), (True, [t - b for t, b in zip(total, below)])):
                    if bad:
                        gain = bad * (math.log2(bad / (bad + good)) - math.log2(total[0] / sum(total)))
                        gains.append((gain, rate, above, edge))
        gain, *test = max(gains, default=(0, 0, False, 0))
        return tuple(test) if gain > 1e-9 else None

    def condition(test: tuple[int, bool, int]) -> Condition:
        """The test with its threshold halfway between the values on either side of the cut."""
        rate, above, edge = test
        value, cut = F.col("rates")[rate], float(edges[rate][edge])
        low, high = rows.agg(F.max(F.when(value <= cut, value)), F.min(F.when(value > cut, value))).first()
        return Condition(list(RATES)[rate], above, cut if low is None or high is None else (low + high) / 2)

    rules: list[Rule] = []
    while len(rules) < most_rules:
        tests: list[tuple[int, bool, int]] = []
        growing = left.where("grow")
        while len(tests) < most_conditions and (test := best_test(growing)):
            tests.append(test)
            growing = growing.where(holds(test))
        if not tests:
            break
        upto = [reduce(and_, map(holds, tests[:n])) for n in range(1, len(tests) + 1)]
        counts = left.where("not grow").agg(*(F.count(F.when(c & (F.col("label") == k), 1)) for c in upto for k in (0, 1))).first()
        worth = [((bad - good) / max(1, bad + good), -n, bad, good) for n, (bad, good) in enumerate(zip(counts[::2], counts[1::2]))]
        _, n, bad, good = max(worth)
        if not bad or bad < least_precision * (bad + good):
            break
        rules.append(tuple(condition(test) for test in tests[:1 - n]))
        left = left.where(~upto[-n])
    return rules


def judged(docs: DataFrame, labels: DataFrame, name: str = "judgement") -> DataFrame:
    """``docs`` with a struct ``name``: the statistics, base_failed, and kept if no limit and no learned rule rejects.

    Null, empty and short texts fail the limits. Repeated rows get the same verdict.
    All other columns stay.
    """
    rules = learn_rules(docs, labels)
    stats = F.col(name)
    failed = breaks_limits(stats)
    return with_statistics(docs, name).withColumn(name, F.struct(
        *(stats[n].alias(n) for n in _STATISTICS), failed.alias("base_failed"), (~failed & verdict(rules, stats)).alias("kept")))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    found = judged(corpus(spark, base_dir).select("doc_id", "text"), corpus(spark, base_dir, "labels"))
    return found.select("doc_id", *(f"judgement.{name}" for name in (*_STATISTICS[:5], "base_failed", "kept")))
