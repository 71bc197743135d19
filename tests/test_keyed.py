import pytest
from pyspark.sql import functions as F
from quarry.sources.keyed import KeyedTable
from tests.helpers import normalize


def same(a, b) -> bool:
    return normalize(map(tuple, a.select(*b.columns).collect())) == normalize(map(tuple, b.collect()))


def totals(spark, root, buckets=8):
    """A table of sums by key and name; null keys form a key of their own."""
    return KeyedTable(spark, str(root), ["key", "name"], "key long, name string, n long",
                      lambda rows: rows.groupBy("key", "name").agg(F.sum("n").alias("n")), buckets)


def test_loads_change_only_their_buckets(spark, tmp_path):
    table = totals(spark, tmp_path)
    assert table.read().isEmpty()
    assert table.upsert(spark.range(1000).select(F.col("id").alias("key"), F.lit("a").alias("name"), F.lit(1).alias("n")), 0)
    before = table._state()[2]
    change = spark.createDataFrame([(5, "a", 10), (None, None, 3), (None, None, 4)], "key long, name string, n long")
    assert table.upsert(change, 3) and not table.upsert(change, 3) and not table.upsert(change, 2)
    after = totals(spark, tmp_path, buckets=99)._state()[2]  # the number of buckets is that of the first load
    assert set(before) == set(after) == set(range(8)) and 1 <= sum(before[b] != after[b] for b in before) <= 2
    got = {(r["key"], r["name"]): r["n"] for r in table.read().collect()}
    assert len(got) == 1001 and got[5, "a"] == 11 and got[6, "a"] == 1 and got[None, None] == 7


def test_an_empty_first_load(spark, tmp_path):
    table = totals(spark, tmp_path)
    nothing = spark.createDataFrame([], "key long, name string, n long")
    assert table.upsert(nothing, 0) and table.read().isEmpty() and table.upsert(nothing, 1)
    assert table.upsert(spark.createDataFrame([(1, "a", 1)], nothing.schema), 2) and table.read().count() == 1
