"""Shards that all have the mixture of the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.order import group_key, running_total
from quarry.llm.tables import corpus, shuffled, stored, uniform, with_row_ids


def assign_shards(rows: DataFrame, shards: int = 8, seed: int = 11) -> DataFrame:
    """Give each row (row: unique id, doc_id, source) a shard and a slot in it; returns row, shard, slot.

    Rows are shuffled by a seeded hash within their source. The k-th of n rows
    of a source stands at (k + offset) / n of the whole order, so any stretch of it
    has the sources in proportion, and the order is cut into equal parts. The offset
    is a seeded number in [0, 1) for each source, which spreads sources of a single
    row or a few over all shards. Shard sizes differ by one row at most, and so does
    a source's share of a shard from its exact part, but for the rounding at the
    cuts. Slots count from 0 without gaps. A null source is a source of its own.
    """
    order = rows.select("row", group_key("source").alias("source"), shuffled(seed).alias("place"))
    ranked = running_total(order, ["source"], "place", ["row"], F.lit(1).cast("long"))
    fraction = (F.col("before") + uniform(seed, F.col("source"))) / F.col("total")
    spread = ranked.select("row", F.lit(0).alias("all"), fraction.alias("fraction"), F.col("place").alias("tie"))
    placed = running_total(stored(spread), ["all"], "fraction", ["tie", "row"], F.lit(1).cast("long"))
    shard = F.expr(f"before * {int(shards)} div total")
    first = F.expr(f"(shard * total + {int(shards) - 1}) div {int(shards)}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("before") - first)
            .select("row", F.col("shard").cast("int").alias("shard"), "slot"))


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document: eight shards with equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = with_row_ids(corpus(spark, base_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    return docs.join(assign_shards(docs), "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
