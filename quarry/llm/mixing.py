"""Mixing of sources to target weights, with an even schedule over the whole training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.order import group_key, running_total
from quarry.llm.tables import corpus, shuffled, stored, with_row_ids
from quarry.llm.words import WORD

GOLDEN = 0.6180339887498949
#: The unit interval is cut into so many cells to find a point's source by an equality join.
_CELLS = 4096


def word_count(column: str) -> F.Column:
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Words to take from each source: key, source_size, target.

    Sources in code point order, null last, get the ``weights`` in turn and share
    the total size. A target stops at ``most_repeats`` times its source's size and
    the excess is shared again by weight. The targets of the sources that stay
    below are weight * level, where the level solves total = sum of all targets:
    ordered by the level at which they stop, those that stop are the first ones.
    """
    sizes = docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    last = F.when(F.col("key") == "", 1).otherwise(0)
    turn = (F.row_number().over(Window.orderBy(last, "key")) - 1) % len(weights) + 1
    stops = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
             .withColumn("most", (F.col("source_size") * most_repeats).cast("double"))
             .withColumn("stop", F.col("most") / F.col("weight")))
    order, everything = Window.orderBy("stop", "key"), Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    levels = stops.withColumn("level", level)
    # From the first source that does not stop, the level only falls: the greatest such level is the first.
    final = F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(everything)
    return levels.withColumn("final", final).select(
        "key", "source_size", F.least("most", F.col("weight") * F.coalesce("final", "stop")).alias("target"))


def mix(docs: DataFrame, targets: DataFrame, block: int = 8192, seed: int = 3) -> DataFrame:
    """Schedule the documents' words so that every stretch of the mix has the sources near their target shares.

    ``docs`` has row (unique id), doc_id, key (source) and size (words); ``targets`` has
    key, source_size and target. Each source's documents are shuffled and laid end
    to end in blocks of ``block`` words. Slot i of the mix belongs to the source
    whose part of the cumulative shares holds the fraction of i times the golden
    ratio; the source's n-th slot takes its n-th block, starting over as often as
    the target asks. Returns a row per piece of a document: slot, row, n_words.
    A source's pieces add up to its target, rounded. Empty documents have none.
    """
    spark = docs.sparkSession
    plan = targets.where("source_size > 0").select(
        "key", "source_size", F.round("target").cast("long").alias("words"), F.ceil(F.col("source_size") / block).alias("blocks"))
    plan = plan.withColumn("slots", F.expr(f"words div source_size * blocks + ceil(words % source_size / {block})"))
    upto = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plan = stored(plan.where("slots > 0").withColumn("upto", F.sum("slots").over(upto)))
    n = plan.agg(F.max("upto")).first()[0] or 0

    # The slots that the points give to each source, numbered within it.
    shares = plan.select("key", ((F.col("upto") - F.col("slots")) / n).alias("low"), (F.col("upto") / n).alias("high"))
    shares = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))))
    points = (spark.range(n).withColumn("point", F.col("id") * GOLDEN % 1.0)
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    drawn = points.join(shares, "cell").where("point >= low and point < high").select(
        "key", F.col("id").alias("slot"), (F.col("id") / n).alias("place"))
    drawn = running_total(stored(drawn), ["key"], "place", [], F.lit(1).cast("long")).select(
        "key", F.col("before").alias("turn"), "slot")
    # Points miss a source's number of slots by a few: spare ones go, missing ones follow at the end.
    turns = plan.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
    schedule = (turns.join(drawn, ["key", "turn"], "left").withColumn("slot", F.coalesce("slot", F.lit(n) + F.col("turn")))
                .withColumn("number", F.col("turn") % F.col("blocks"))
                .withColumn("end", F.when(F.expr("turn div blocks = words div source_size"), F.expr("words % source_size"))
                            .otherwise(F.col("source_size")))
                .select("key", "number", "slot", "end"))

    laid = running_total(docs.where("size > 0").withColumn("place", shuffled(seed)),
                         ["key"], "place", ["row"], F.col("size"))
    pieces = (laid.withColumn("number", F.explode(F.expr(f"sequence(before div {block}, (before + size - 1) div {block})")))
              .select("key", "number", "row", F.greatest("before", F.col("number") * block).alias("start"),
                      F.least(F.col("before") + F.col("size"), (F.col("number") + 1) * block).alias("stop")))
    return (pieces.join(schedule, ["key", "number"])
            .select("slot", "row", (F.least("stop", "end") - F.col("start")).alias("n_words")).where("n_words > 0"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = with_row_ids(corpus(spark, base_dir).select("doc_id", group_key("source").alias("key"), word_count("text").alias("size")))
    targets = stored(source_targets(docs))
    taken = mix(docs, targets).groupBy("row").agg(F.sum("n_words").alias("taken"))
    return docs.join(targets, "key").join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
