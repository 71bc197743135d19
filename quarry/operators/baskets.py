"""Basket analysis: baskets, frequent itemsets, association rules and rule-based recommendations.

Frequent itemsets are counted level by level: tasks hold their baskets as one
bitmap for each frequent item and return how many baskets hold each candidate
set, so the work grows with the baskets and only counts leave a task. Rules are
expanded from the itemsets with array expressions (every split of every
itemset by bit mask) and priced by joining subset supports: no dense
basket-by-item matrix.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def baskets(lines: DataFrame, basket: str, item: str, quantity: str) -> DataFrame:
    """(basket, items): an item is in a basket when its summed quantity there is > 0."""
    per = lines.groupBy(basket, item).agg(F.sum(quantity).alias("__q")).where(F.col("__q") > 0)
    return per.groupBy(F.col(basket).alias("basket")).agg(F.array_sort(F.collect_set(item)).alias("items"))


def _candidates(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets of one item more whose subsets are all among ``sets``, which are sorted and equally long."""
    known, endings = set(sets), defaultdict(list)
    for s in sets:
        endings[s[:-1]].append(s[-1])
    pairs = ((*start, *ends) for start, last in endings.items() for ends in itertools.combinations(last, 2))
    return [c for c in pairs if all(c[:i] + c[i + 1:] in known for i in range(len(c) - 2))]


def _baskets_holding(basket_df: DataFrame, codes: list[str], sets: list[tuple[int, ...]], least: int, block: int = 1024) -> dict[tuple, int]:
    """Each of ``sets`` (places in ``codes``) that at least ``least`` baskets hold, with their number."""
    shared = basket_df.sparkSession.sparkContext.broadcast((pa.array(codes, pa.string()), np.array(sets, np.int32)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, wanted = shared.value
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            items = batch.column("items")
            code = pc.index_in(items.flatten(), value_set=known)
            basket = pc.list_parent_indices(items).filter(code.is_valid()).to_numpy()
            held = np.zeros((len(known), -(-batch.num_rows // 64) * 64), bool)
            held[code.drop_null().to_numpy(), basket] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            for i in range(0, len(wanted), block):
                both = bits[wanted[i:i + block, 0]]
                for place in wanted[i:i + block, 1:].T:
                    both &= bits[place]
                found[i:i + block] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(some), pa.array(found[some])], ["i", "n"])

    totals = basket_df.select("items").mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n"))
    return {sets[r["i"]]: r["n"] for r in totals.where(F.col("n") >= least).orderBy("i").collect()}


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.01, min_baskets: int = 2) -> tuple[DataFrame, int]:
    """Itemsets in at least ``min_support`` of baskets and ``min_baskets`` baskets; returns (itemsets, N).

    The driver holds the itemsets found. Their number depends on the support, not on the number of baskets.
    """
    basket_df = stored(basket_df.select("items"))  # every level passes over the baskets
    n = basket_df.count()
    least = max(math.ceil(min_support * n - 1e-9), min_baskets)
    single = (basket_df.select(F.explode(F.array_distinct("items")).alias("code")).groupBy("code").count()
              .where(F.col("count") >= least).orderBy("code").collect())
    codes = [r["code"] for r in single]
    level = {(i,): r["count"] for i, r in enumerate(single)}
    found = []
    while level:
        found += [([codes[i] for i in s], len(s), held, held / n) for s, held in level.items()]
        wanted = _candidates(list(level))
        level = _baskets_holding(basket_df, codes, wanted, least) if wanted else {}
    return basket_df.sparkSession.createDataFrame(found, "items array<string>, size int, baskets long, support double"), n


def association_rules(itemsets: DataFrame, min_support: float = 0.0) -> DataFrame:
    """Every split A -> C of every itemset of size >= 2 with support, confidence, lift, leverage, conviction."""
    multi = itemsets.where(F.col("size") >= 2).where(F.col("support") >= min_support)
    masks = multi.select("items", "support", F.explode(
        F.sequence(F.lit(1), F.expr("shiftleft(1, size) - 2"))).alias("mask"))
    split = masks.select(
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequents"),
        "support")
    sup = itemsets.select("items", "support")
    rules = (split.join(sup.withColumnsRenamed({"items": "antecedents", "support": "antecedent_support"}), "antecedents")
             .join(sup.withColumnsRenamed({"items": "consequents", "support": "consequent_support"}), "consequents"))
    conf = F.col("support") / F.col("antecedent_support")
    rules = rules.withColumn("confidence", conf)
    return rules.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support", "confidence",
        (F.col("confidence") / F.col("consequent_support")).alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(F.col("confidence") < 1, (F.lit(1.0) - F.col("consequent_support")) / (F.lit(1.0) - F.col("confidence")))
        .alias("conviction"))


def basket_recommendations(basket_df: DataFrame, rules: DataFrame, rec_count: int = 3) -> DataFrame:
    """For each basket: the codes that its applying rules suggest and that it doesn't hold yet, best lift first.

    A rule applies when the basket holds all its antecedents. Rules are filed under
    their rarest antecedent, so a basket meets only those it holds that code of, and
    never the whole list of rules.
    """
    codes = rules.select(F.explode(F.concat("antecedents", "consequents")).alias("code")).distinct()
    held = basket_df.select("basket", F.explode("items").alias("code")).join(codes, "code")
    known = held.groupBy("basket").agg(F.collect_list("code").alias("known"))  # no other codes matter to the rules
    counts = held.groupBy("code").agg(F.count("*").alias("n"))
    suggested = (rules.select("antecedents", "lift", F.explode("consequents").alias("stock_code"))
                 .groupBy("antecedents", "stock_code").agg(F.max("lift").alias("lift")))
    filed = (rules.select("antecedents", F.explode("antecedents").alias("code")).distinct().join(counts, "code")
             .groupBy("antecedents").agg(F.min_by("code", F.struct("n", "code")).alias("code")))
    applying = (known.select("basket", "known", F.explode("known").alias("code")).join(filed, "code")
                .where(F.size(F.array_except("antecedents", "known")) == 0))
    best = (applying.join(suggested, "antecedents").where(~F.array_contains("known", F.col("stock_code")))
            .groupBy("basket", "stock_code").agg(F.max("lift").alias("lift")))
    w = Window.partitionBy("basket").orderBy(F.round("lift", 9).desc(), F.col("stock_code"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= rec_count)
            .select("basket", "rank", "stock_code", "lift"))


def rule_recommendations(rules: DataFrame, seeds: DataFrame | None = None, rec_count: int = 1) -> DataFrame:
    """For each seed code: consequent codes of rules whose antecedents hold it, best lift first.

    ``seeds`` has one column ``seed_code``; by default every code that occurs
    in an antecedent is a seed.
    """
    pairs = rules.select(F.explode("antecedents").alias("seed_code"), "consequents", "lift") \
        .select("seed_code", F.explode("consequents").alias("stock_code"), "lift") \
        .where(F.col("seed_code") != F.col("stock_code"))
    if seeds is not None:
        pairs = pairs.join(seeds.select("seed_code").distinct(), "seed_code", "left_semi")
    best = pairs.groupBy("seed_code", "stock_code").agg(F.max("lift").alias("lift"))
    w = Window.partitionBy("seed_code").orderBy(F.col("lift").desc(), F.col("stock_code"))
    return (best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= rec_count)
            .select("seed_code", "rank", "stock_code", "lift"))
