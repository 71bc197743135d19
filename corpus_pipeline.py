"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard a corpus.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; it is written to the shared checkpoint folder
and read again as the next stage's documents, so a stage that fails is repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.benchmarks import without_benchmark
from quarry.llm.mixing import mix, source_targets, word_count
from quarry.llm.near_copies import near_duplicates
from quarry.llm.order import group_key
from quarry.llm.rules import judged
from quarry.llm.sharding import assign_shards
from quarry.llm.tables import corpus, stored, with_row_ids

#: Names with two underscores are the pipeline's own and never reach a result.
ROW = "__row"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents within the fixed limits that no learned rule rejects."""
    return judged(docs, corpus(spark, base_dir, "labels"), "__judgement").where("__judgement.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in two bits or fewer."""
    rows = with_row_ids(docs, ROW)
    first = near_duplicates(rows, key=ROW, shingle=3, max_distance=2).where(F.col(ROW) == F.col("component_id")).select(ROW)
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the evaluation benchmark."""
    return without_benchmark(docs, corpus(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Whole documents, as often as the mix takes them: sources approach their target shares.

    The mix cuts at most one document of a source, which counts as taken if it is taken by half or more.
    """
    rows = with_row_ids(docs, ROW)
    sizes = stored(rows.select(F.col(ROW).alias("row"), "doc_id", group_key("source").alias("key"), word_count("text").alias("size")))
    taken = mix(sizes, source_targets(sizes)).groupBy("row").agg(F.sum("n_words").alias("taken"))
    copies = taken.join(sizes, "row").select(F.col("row").alias(ROW), F.round(F.col("taken") / F.col("size")).cast("int").alias("__copies"))
    return (rows.join(copies.where("__copies > 0"), ROW)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns))


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document with its shard and its slot in it."""
    rows = with_row_ids(docs.drop("shard", "slot"), ROW)
    places = assign_shards(rows.select(F.col(ROW).alias("row"), "doc_id", "source")).withColumnRenamed("row", ROW)
    return rows.join(places, ROW).drop(ROW)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = corpus(spark, base_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
