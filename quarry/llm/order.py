"""Running totals over any number of rows, however many of them share a group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_key(column: str) -> Column:
    """A string that is never null and differs for every value of ``column``, null included."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def running_total(df: DataFrame, groups: list[str], place: str, ties: list[str], value: Column,
                  rows_per_bucket: int = 5_000) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the earlier rows of the group, and ``total``, that of the whole group.

    Rows are ordered by ``place``, a number in [0, 1) spread about evenly, then
    by ``ties``. Each group is cut into ranges of ``place``; a range is summed
    row by row in one task and the ranges' totals are added up on their own, so
    a group that holds most rows is shared by many tasks.
    """
    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    df = df.withColumns({"bucket": F.floor(F.col(place) * buckets).cast("int"), "value": value})
    ranges = Window.partitionBy(*groups)
    earlier = ranges.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = df.groupBy(*groups, "bucket").agg(F.sum("value").alias("s")).select(
        *groups, "bucket", (F.sum("s").over(earlier) - F.col("s")).alias("base"), F.sum("s").over(ranges).alias("total"))
    inside = (Window.partitionBy(*groups, "bucket").orderBy(place, *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("before", F.sum("value").over(inside) - F.col("value")).join(sums, [*groups, "bucket"])
            .withColumn("before", F.col("before") + F.col("base")).drop("bucket", "value", "base"))
