import pytest
from pyspark.sql import functions as F

from quarry.functions.scores import bayesian_rating, vote_difference, vote_ratio, wilson_lower_bound
from quarry.plans import ranking
from tests.helpers import assert_matches_sql


def test_wilson_known_values(spark):
    df = spark.createDataFrame([(600, 400), (5500, 4500), (2, 0), (100, 1), (0, 0)], "up long, down long")
    got = [round(r[0], 6) for r in df.select(wilson_lower_bound("up", "down")).collect()]
    assert got == [0.569309, 0.540232, 0.342380, 0.946033, 0.0]


def test_vote_difference_and_ratio(spark):
    df = spark.createDataFrame([(600, 400), (5500, 4500), (0, 0)], "up long, down long")
    rows = df.select(vote_difference("up", "down"), vote_ratio("up", "down")).collect()
    assert [(r[0], round(r[1], 2)) for r in rows] == [(200, 0.6), (1000, 0.55), (0, 0.0)]


def test_bayesian_rating_known_values(spark):
    df = spark.createDataFrame([(2, 40, 56, 12, 90), (0, 0, 0, 0, 0)], "a long, b long, c long, d long, e long")
    got = [round(r[0], 6) for r in df.select(bayesian_rating(["a", "b", "c", "d", "e"])).collect()]
    assert got == [3.5505, 0.0]


@pytest.mark.parametrize("name,fn,sql", [
    ("helpfulness", ranking.review_helpfulness_ranking, ranking.REVIEW_HELPFULNESS_SQL),
    ("product", ranking.product_rating_summary, ranking.PRODUCT_RATING_SUMMARY_SQL),
    ("course_sort", ranking.course_sorting_scores, ranking.COURSE_SORTING_SQL),
    ("course_weighted", ranking.course_weighted_ratings, ranking.COURSE_WEIGHTED_RATINGS_SQL),
    ("popularity", ranking.movie_popularity_scores, ranking.MOVIE_POPULARITY_SQL),
])
def test_ranking_jobs_match_sql(spark, sf_small, name, fn, sql):
    assert_matches_sql(fn(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("key", ["id % 97", "greatest(id - 4000, 0)"])  # the second: 80% of rows share a key
def test_global_row_number(spark, key):
    from quarry.operators.ordering import global_row_number
    df = spark.range(0, 5000).select(F.expr(key).alias("k"), F.col("id"))
    out = global_row_number(df, [F.col("k"), F.col("id")])
    rows = out.orderBy("row_number").collect()
    assert [r["row_number"] for r in rows] == list(range(1, 5001))
    keys = [(r["k"], r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_dealt_tasks_stay_small_however_long_the_table(spark):
    from quarry.operators.ordering import dealt_evenly
    rows = 1_000_000
    sizes = dealt_evenly(spark.range(rows), rows, "id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == rows and max(r["count"] for r in sizes) < 65_000


def test_ordering_shares_tied_rows_among_tasks(spark):
    from quarry.operators.ordering import _placed, running_totals
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000).select(F.expr("greatest(id - 4000, 0)").alias("k"), F.col("id"))
        sizes = [r["count"] for r in _placed(df, [F.col("k"), F.col("id")]).groupBy("__part").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * 5000 / 8
        sums = running_totals(df, [F.col("k"), F.col("id")], {"s": F.col("id")}).collect()
        assert all(r["s"] == r["id"] * (r["id"] + 1) // 2 for r in sums)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
