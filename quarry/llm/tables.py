"""Tables of a corpus and intermediate results that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def corpus(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor never sets off the work
    that made them, and values such as row ids stay as they were written.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(df: DataFrame, name: str = "row") -> DataFrame:
    """``df`` stored with a unique long per row; repeated rows and null keys stay apart."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


def uniform(seed: int, *keys: Column) -> Column:
    """Number in [0, 1) that depends on seed and keys only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") / float(1 << 53)


def shuffled(seed: int, row: str = "row", doc_id: str = "doc_id") -> Column:
    """Place of a document in a seeded shuffle: by its id, so it stays however files are cut; by its row id without one."""
    return uniform(seed, F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(row)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, seed: int = 5) -> DataFrame:
    """(doc_id, text, label) of about ``most`` labelled training documents, all of them when there are fewer.

    Documents whose crc32 of the id leaves 1 modulo 3 are held out for evaluation and never returned.
    An id with several labels counts as positive if any of them is.
    """
    ids = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
           .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label")))
    share = most / max(1, ids.count())
    # At most about `most` ids: a bounded broadcast, so texts are not shuffled.
    chosen = ids.where(uniform(seed, F.col("doc_id")) < share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
