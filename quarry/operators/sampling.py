"""Repeatable randomness that does not depend on partitioning.

Every draw is a hash of (seed, key): the same rows come out whatever the
partition count, task order or retries, which ``rand()``/``randomSplit``
cannot promise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import global_row_number

_SCALE = 1 << 53


def uniform(seed: int, *keys: Column) -> Column:
    """A uniform number in [0, 1) determined by ``seed`` and ``keys`` only."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def hash_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
               train: str = "train", test: str = "test") -> DataFrame:
    """Label each row 'test' or 'train' by a seeded hash of its key."""
    return df.withColumn("split", F.when(uniform(seed, F.col(key)) < test_size, test).otherwise(train))


def fold_of(key: Column, folds: int, seed: int = 7) -> Column:
    """Fold number 0..folds-1 from a seeded hash of the key."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), key), F.lit(folds)).cast("int")


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash of row content.

    Identical rows hash alike, so copies tie and are interchangeable. The
    top-n selection runs per partition and merges n rows per partition at
    most, never sorting the table.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("__u", F.xxhash64(F.lit(int(seed)), *cols))
    return keyed.orderBy("__u", *cols).limit(n).drop("__u")


def bootstrap_means(df: DataFrame, value: str, order_key: str, replicates: int = 100, size: int = 100,
                    seed: int = 42) -> DataFrame:
    """Means of ``replicates`` samples of ``size`` rows drawn with replacement, and their grand mean.

    Rows are numbered 1..n in ``order_key`` order without a single-task
    window; draw j of replicate r picks row 1 + floor(u(seed, r, j) * n). The
    draw table has replicates * size rows, a parameter-bounded broadcast.
    """
    base = df.where(F.col(value).isNotNull()).select(order_key, value)
    numbered = global_row_number(base, [F.col(order_key), F.col(value)], name="__row")
    n = numbered.count()
    spark = df.sparkSession
    draws = (spark.range(replicates * size)
             .select((F.floor(F.col("id") / size) + 1).cast("int").alias("replicate"),
                     (F.col("id") % size).alias("draw")))
    draws = draws.withColumn("__row", (F.floor(uniform(seed, F.col("replicate"), F.col("draw")) * n) + 1).cast("long"))
    picked = numbered.join(F.broadcast(draws), "__row")
    means = picked.groupBy("replicate").agg(F.avg(value).alias("mean"))
    grand = means.agg(F.avg("mean").alias("grand_mean"))
    return means.crossJoin(F.broadcast(grand)).select("replicate", "mean", "grand_mean")
