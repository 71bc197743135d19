"""Rating and ranking jobs: review helpfulness, product and course scores, film popularity.

Each job is a single scan plus, where a rank is asked for, a global ordering
that never funnels the whole table through one task
(:func:`quarry.operators.ordering.global_row_number`). Catalog-sized inputs
(courses, films) are fixed in size however large the fact tables grow, so
their ranks use an ordinary window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scores import (Z_95, bayesian_rating, scale_to_range, shrunk_rating,
                                     vote_difference, vote_ratio, wilson_lower_bound)
from quarry.operators.columns import union_common
from quarry.operators.ordering import global_row_number
from quarry.sources import read_table


def rank_reviews_by_helpfulness(reviews: DataFrame, z: float = Z_95) -> DataFrame:
    """Up-down difference, up ratio and Wilson lower bound per review, ranked by the bound."""
    scored = reviews.select(
        "review_id", "product_id",
        F.col("helpful_yes").alias("up"),
        (F.col("total_votes") - F.col("helpful_yes")).alias("down"),
    ).select(
        "*",
        vote_difference("up", "down").alias("diff"),
        vote_ratio("up", "down").alias("ratio"),
        wilson_lower_bound("up", "down", z).alias("wilson"),
    )
    ranked = global_row_number(scored, [F.col("wilson").desc(), F.col("review_id").asc()], name="rank")
    return ranked.select("review_id", "product_id", "up", "down", "diff", "ratio", "wilson",
                         F.col("rank").cast("int").alias("rank"))


def review_helpfulness_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank product reviews by how confidently readers found them helpful."""
    return rank_reviews_by_helpfulness(read_table(spark, base_dir, "product_reviews"))


REVIEW_HELPFULNESS_SQL = """
WITH s AS (
  SELECT review_id, product_id, helpful_yes AS up, total_votes - helpful_yes AS down
  FROM product_reviews
), w AS (
  SELECT *, up - down AS diff,
    CASE WHEN up + down = 0 THEN 0.0 ELSE up::DOUBLE / (up + down) END AS ratio,
    CASE WHEN up + down = 0 THEN 0.0 ELSE
      (2.0 * up + 1.959964 * 1.959964
       - 1.959964 * sqrt(1.959964 * 1.959964 + 4.0 * up * down / (up + down)))
      / (2.0 * (up + down + 1.959964 * 1.959964)) END AS wilson
  FROM s
)
SELECT review_id, product_id, up, down, diff, ratio, wilson,
  CAST(row_number() OVER (ORDER BY wilson DESC, review_id) AS INTEGER) AS rank
FROM w
"""


def summarize_product_ratings(reviews: DataFrame, z: float = Z_95) -> DataFrame:
    """Review count, mean stars, star histogram and Bayesian average per product."""
    stars = [F.count_if(F.col("overall") == k).alias(f"stars_{k}") for k in range(1, 6)]
    agg = reviews.groupBy("product_id").agg(F.avg("overall").alias("mean_overall"), *stars)
    total = sum((F.col(f"stars_{k}") for k in range(2, 6)), F.col("stars_1"))
    return agg.select(
        "product_id", total.alias("reviews"), "mean_overall",
        *[f"stars_{k}" for k in range(1, 6)],
        bayesian_rating([f"stars_{k}" for k in range(1, 6)], z).alias("bar"),
    )


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: volume, mean stars, histogram and a confidence-adjusted rating."""
    return summarize_product_ratings(read_table(spark, base_dir, "product_reviews"))


PRODUCT_RATING_SUMMARY_SQL = """
WITH a AS (
  SELECT product_id, avg(overall) AS mean_overall,
    count(*) FILTER (WHERE overall = 1) AS stars_1, count(*) FILTER (WHERE overall = 2) AS stars_2,
    count(*) FILTER (WHERE overall = 3) AS stars_3, count(*) FILTER (WHERE overall = 4) AS stars_4,
    count(*) FILTER (WHERE overall = 5) AS stars_5
  FROM product_reviews GROUP BY product_id
), p AS (
  SELECT *, stars_1 + stars_2 + stars_3 + stars_4 + stars_5 AS reviews,
    (stars_1 + 1.0) / (stars_1 + stars_2 + stars_3 + stars_4 + stars_5 + 5.0) AS p1,
    (stars_2 + 1.0) / (stars_1 + stars_2 + stars_3 + stars_4 + stars_5 + 5.0) AS p2,
    (stars_3 + 1.0) / (stars_1 + stars_2 + stars_3 + stars_4 + stars_5 + 5.0) AS p3,
    (stars_4 + 1.0) / (stars_1 + stars_2 + stars_3 + stars_4 + stars_5 + 5.0) AS p4,
    (stars_5 + 1.0) / (stars_1 + stars_2 + stars_3 + stars_4 + stars_5 + 5.0) AS p5
  FROM a
), m AS (
  SELECT *, p1 + 2 * p2 + 3 * p3 + 4 * p4 + 5 * p5 AS m1,
    p1 + 4 * p2 + 9 * p3 + 16 * p4 + 25 * p5 AS m2 FROM p
)
SELECT product_id, reviews, mean_overall, stars_1, stars_2, stars_3, stars_4, stars_5,
  CASE WHEN reviews = 0 THEN 0.0 ELSE m1 - 1.959964 * sqrt((m2 - m1 * m1) / (reviews + 6.0)) END AS bar
FROM m
"""


def course_sorting(courses: DataFrame, w_comment: float = 0.32, w_purchase: float = 0.26,
                   w_rating: float = 0.42, w_bar: float = 0.6, w_wss: float = 0.4,
                   z: float = Z_95) -> DataFrame:
    """Weighted sorting score, Bayesian star average and their hybrid, ranked.

    Counts are rescaled to 1..5 by their catalog-wide min and max, taken in
    the same pass as a window over the whole (fixed-size) catalog.
    """
    whole = Window.partitionBy()
    scaled = courses.select(
        "course_id", "course_name", "rating",
        *[f"star_{k}" for k in range(1, 6)],
        scale_to_range("comment_count", F.min("comment_count").over(whole),
                       F.max("comment_count").over(whole)).alias("comment_scaled"),
        scale_to_range("purchase_count", F.min("purchase_count").over(whole),
                       F.max("purchase_count").over(whole)).alias("purchase_scaled"),
    )
    scored = scaled.select(
        "course_id", "course_name",
        (F.lit(w_comment) * F.col("comment_scaled") + F.lit(w_purchase) * F.col("purchase_scaled")
         + F.lit(w_rating) * F.col("rating")).alias("wss"),
        bayesian_rating([f"star_{k}" for k in range(1, 6)], z).alias("bar"),
    ).withColumn("hybrid", F.lit(w_bar) * F.col("bar") + F.lit(w_wss) * F.col("wss"))
    order = Window.orderBy(F.col("hybrid").desc_nulls_last(), F.col("course_id"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


def course_sorting_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sort the course catalog by social proof and star distribution together."""
    return course_sorting(read_table(spark, base_dir, "course_catalog"))


COURSE_SORTING_SQL = """
WITH b AS (
  SELECT *, min(comment_count) OVER () AS cmin, max(comment_count) OVER () AS cmax,
    min(purchase_count) OVER () AS pmin, max(purchase_count) OVER () AS pmax,
    star_1 + star_2 + star_3 + star_4 + star_5 AS n
  FROM course_catalog
), s AS (
  SELECT course_id, course_name, n,
    0.32 * CASE WHEN cmax = cmin THEN 1.0 ELSE 1 + 4.0 * (comment_count - cmin) / (cmax - cmin) END
    + 0.26 * CASE WHEN pmax = pmin THEN 1.0 ELSE 1 + 4.0 * (purchase_count - pmin) / (pmax - pmin) END
    + 0.42 * rating AS wss,
    (star_1 + 1.0) / (n + 5.0) AS p1, (star_2 + 1.0) / (n + 5.0) AS p2, (star_3 + 1.0) / (n + 5.0) AS p3,
    (star_4 + 1.0) / (n + 5.0) AS p4, (star_5 + 1.0) / (n + 5.0) AS p5
  FROM b
), m AS (
  SELECT *, p1 + 2 * p2 + 3 * p3 + 4 * p4 + 5 * p5 AS m1,
    p1 + 4 * p2 + 9 * p3 + 16 * p4 + 25 * p5 AS m2 FROM s
), r AS (
  SELECT course_id, course_name, wss,
    CASE WHEN n = 0 THEN 0.0 ELSE m1 - 1.959964 * sqrt((m2 - m1 * m1) / (n + 6.0)) END AS bar
  FROM m
)
SELECT course_id, course_name, wss, bar, 0.6 * bar + 0.4 * wss AS hybrid,
  CAST(row_number() OVER (ORDER BY 0.6 * bar + 0.4 * wss DESC NULLS LAST, course_id) AS INTEGER) AS rank
FROM r
"""


def weighted_course_ratings(reviews: DataFrame, as_of: dt.datetime,
                            time_bands=(30, 90, 180), time_weights=(28, 26, 24, 22),
                            progress_bands=(10, 45, 75), progress_weights=(22, 24, 26, 28),
                            blend: float = 0.5) -> DataFrame:
    """Mean rating weighted over review-age bands and over learner-progress bands.

    A band with no reviews makes that weighted rating null. One aggregation
    pass; the elapsed days are whole days from ``reviewed_at`` to ``as_of``.
    """
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("reviewed_at"), F.lit(as_of))
                   / F.lit(86_400_000_000.0))
    prog = F.col("progress")

    def banded(x, edges, weights):
        conds = [x <= edges[0]]
        for lo, hi in zip(edges[:-1], edges[1:]):
            conds.append((x > lo) & (x <= hi))
        conds.append(x > edges[-1])
        total = None
        for cond, w in zip(conds, weights):
            term = F.lit(w / 100.0) * F.avg(F.when(cond, F.col("rating")))
            total = term if total is None else total + term
        return total

    agg = reviews.withColumn("__days", days).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        banded(F.col("__days"), time_bands, time_weights).alias("time_weighted"),
        banded(prog, progress_bands, progress_weights).alias("progress_weighted"),
    )
    return agg.withColumn("blended", F.lit(blend) * F.col("time_weighted")
                          + F.lit(1.0 - blend) * F.col("progress_weighted"))


def course_weighted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course, ratings weighted toward recent reviews and engaged learners."""
    return weighted_course_ratings(read_table(spark, base_dir, "course_reviews"),
                                   dt.datetime(2021, 2, 10))


COURSE_WEIGHTED_RATINGS_SQL = """
WITH d AS (
  SELECT course_id, rating, progress,
    floor((epoch_us(TIMESTAMP '2021-02-10 00:00:00') - epoch_us(reviewed_at)) / 86400000000.0) AS days
  FROM course_reviews
), a AS (
  SELECT course_id, count(*) AS reviews, avg(rating) AS mean_rating,
    0.28 * avg(rating) FILTER (WHERE days <= 30) + 0.26 * avg(rating) FILTER (WHERE days > 30 AND days <= 90)
    + 0.24 * avg(rating) FILTER (WHERE days > 90 AND days <= 180) + 0.22 * avg(rating) FILTER (WHERE days > 180)
      AS time_weighted,
    0.22 * avg(rating) FILTER (WHERE progress <= 10) + 0.24 * avg(rating) FILTER (WHERE progress > 10 AND progress <= 45)
    + 0.26 * avg(rating) FILTER (WHERE progress > 45 AND progress <= 75) + 0.28 * avg(rating) FILTER (WHERE progress > 75)
      AS progress_weighted
  FROM d GROUP BY course_id
)
SELECT course_id, reviews, mean_rating, time_weighted, progress_weighted,
  0.5 * time_weighted + 0.5 * progress_weighted AS blended
FROM a
"""


def film_popularity(catalog: DataFrame, prior_votes: float = 2500.0) -> DataFrame:
    """Shrunk (weighted) rating and average-times-count score per film, ranked.

    The prior mean C is one global aggregate joined back as a single row.
    """
    rated = catalog.where(F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull())
    prior = rated.agg(F.avg("vote_average").alias("__c"))
    scored = rated.crossJoin(F.broadcast(prior)).select(
        "movie_id", "title", "vote_average", "vote_count",
        shrunk_rating("vote_average", "vote_count", prior_votes, F.col("__c")).alias("weighted_rating"),
        (F.col("vote_average") * F.col("vote_count")).alias("count_score"),
    )
    order = Window.orderBy(F.col("weighted_rating").desc(), F.col("movie_id"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


def movie_popularity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank films by vote-count-shrunk rating and by popularity volume."""
    return film_popularity(read_table(spark, base_dir, "movie_catalog"))


MOVIE_POPULARITY_SQL = """
WITH r AS (
  SELECT * FROM movie_catalog WHERE vote_average IS NOT NULL AND vote_count IS NOT NULL
), c AS (SELECT avg(vote_average) AS c FROM r)
SELECT movie_id, title, vote_average, vote_count,
  (vote_count * vote_average + 2500.0 * c) / (vote_count + 2500.0) AS weighted_rating,
  vote_average * vote_count AS count_score,
  CAST(row_number() OVER (ORDER BY (vote_count * vote_average + 2500.0 * c) / (vote_count + 2500.0) DESC,
       movie_id) AS INTEGER) AS rank
FROM r, c
"""


#: The names that each table of ratings has for the same things.
RATING_TABLES = {
    "film": ("movie_ratings", {"movie_id": "item_id"}),
    "course": ("course_reviews", {"learner_id": "user_id", "course_id": "item_id", "reviewed_at": "rated_at"}),
    "product": ("product_reviews", {"reviewer_id": "user_id", "product_id": "item_id", "overall": "rating",
                                    "review_time": "rated_at"}),
}


def all_ratings_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film, course and product ratings in one table of the columns they share under common names."""
    frames = [read_table(spark, base_dir, table).withColumnsRenamed(names).withColumns(
        {"source": F.lit(source), "user_id": F.col("user_id").cast("string"), "item_id": F.col("item_id").cast("string")})
        for source, (table, names) in RATING_TABLES.items()]
    return union_common(frames).select("source", "user_id", "item_id", "rating", "rated_at")


ALL_RATINGS_UNION_SQL = """
SELECT 'film' AS source, user_id::VARCHAR AS user_id, movie_id::VARCHAR AS item_id, rating, rated_at FROM movie_ratings
UNION ALL SELECT 'course', learner_id::VARCHAR, course_id::VARCHAR, rating, reviewed_at FROM course_reviews
UNION ALL SELECT 'product', reviewer_id, product_id, overall, review_time FROM product_reviews
"""
