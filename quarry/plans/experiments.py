"""A/B tests, intervals, resampling and score evaluation on the course and passenger tables.

Two-arm tests compare course ratings of learners who asked questions,
split by whether any question was answered. Many-group tests compare
passenger fares across ports of embarkation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation, sampling, stats
from quarry.operators.comparisons import compare_arms
from quarry.session import fresh_output_path
from quarry.sources import read_table


def _asked(spark, base_dir):
    reviews = read_table(spark, base_dir, "course_reviews")
    return reviews.where(F.col("questions_asked") > 0)


def _unanswered_arm():
    return F.col("questions_answered") < 1


def _passengers(spark, base_dir):
    return read_table(spark, base_dir, "passenger_manifest")


def mean_confidence_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean course rating with its 95% t interval, per course."""
    return stats.mean_confidence_interval(read_table(spark, base_dir, "course_reviews"), "rating", "course_id")


def bootstrap_means(spark: SparkSession, base_dir: str, replicates: int = 100, size: int = 100,
                    seed: int = 42) -> DataFrame:
    """Bootstrap means of passenger age and their grand mean."""
    return sampling.bootstrap_means(_passengers(spark, base_dir), "age", "passenger_id",
                                    replicates, size, seed)


def normality_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk test of course ratings, every course at once; normal when p >= 0.05."""
    sw = stats.shapiro_wilk(read_table(spark, base_dir, "course_reviews"), "rating", "course_id")
    return sw.select(F.col("group").cast("long").alias("course_id"), "n", "w", "p_value",
                     (F.col("p_value") >= 0.05).alias("normal"))


def levene_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-variance test of fares across ports of embarkation."""
    return stats.levene_test(_passengers(spark, base_dir), "fare", "embarked")


def one_way_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA of fares across ports of embarkation."""
    return stats.one_way_anova(_passengers(spark, base_dir), "fare", "embarked")


def kruskal_wallis_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank test of fares across ports of embarkation."""
    return stats.kruskal_wallis(_passengers(spark, base_dir), "fare", "embarked")


def tukey_hsd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tukey comparison of mean fares between every pair of ports."""
    return stats.tukey_hsd(_passengers(spark, base_dir), "fare", "embarked")


def pairwise_t_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise fare contrasts between ports with Holm-Sidak adjustment."""
    return stats.pairwise_t_tests(_passengers(spark, base_dir), "fare", "embarked")


def two_sample_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled and Welch t-tests of ratings: unanswered (A) versus answered (B) learners."""
    return stats.two_sample_t(_asked(spark, base_dir), "rating", _unanswered_arm())


def mann_whitney_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-sum test of ratings: unanswered (A) versus answered (B) learners."""
    return stats.mann_whitney(_asked(spark, base_dir), "rating", _unanswered_arm())


def proportion_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival share of women (A) versus men (B)."""
    return stats.proportion_z_test(_passengers(spark, base_dir), F.col("survived") == 1,
                                   F.col("sex"), "female", "male")


def course_questions_ab_test(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """Do answered questions go with different ratings? The standard decision procedure.

    Both arms normal (Shapiro-Wilk) -> t-test, pooled when Levene keeps equal
    variances, Welch otherwise; any arm non-normal -> Mann-Whitney. One row
    with the evidence behind the choice and the verdict.
    """
    df = _asked(spark, base_dir).withColumn(
        "arm", F.when(_unanswered_arm(), F.lit("A")).otherwise(F.lit("B")))
    sw = stats.shapiro_wilk(df, "rating", "arm")
    normality = sw.agg(F.min("p_value").alias("normality_p"),
                       F.min(F.coalesce(F.col("p_value") >= alpha, F.lit(False))).alias("both_normal"))
    lev = stats.levene_test(df, "rating", "arm").select(F.col("p_value").alias("levene_p"))
    t = stats.two_sample_t(df, "rating", _unanswered_arm())
    tt = t.groupBy().pivot("method", ["pooled", "welch"]).agg(F.first("p_value")).withColumnsRenamed(
        {"pooled": "pooled_p", "welch": "welch_p"})
    means = t.where(F.col("method") == "pooled").select("n_a", "n_b", "mean_a", "mean_b")
    mw = stats.mann_whitney(df, "rating", _unanswered_arm()).select(F.col("p_value").alias("mann_whitney_p"))
    row = means.crossJoin(normality).crossJoin(lev).crossJoin(tt).crossJoin(mw)
    test = (F.when(~F.col("both_normal"), F.lit("mann_whitney"))
            .when(F.col("levene_p") >= alpha, F.lit("pooled_t")).otherwise(F.lit("welch_t")))
    p = (F.when(~F.col("both_normal"), F.col("mann_whitney_p"))
         .when(F.col("levene_p") >= alpha, F.col("pooled_p")).otherwise(F.col("welch_p")))
    return row.select("n_a", "n_b", "mean_a", "mean_b", "normality_p", "levene_p",
                      test.alias("test"), p.alias("p_value"), (p < alpha).alias("different"))


def course_progress_comparison(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """Do learners at different progress rate a course differently? One verdict for each course.

    The arms are learners who watched up to 10, 45, 75 and 100 percent. Where an arm differs,
    a table beside the result tells which pairs do.
    """
    progress = F.col("progress")
    arm = F.when(progress <= 10, "0-10").when(progress <= 45, "10-45").when(progress <= 75, "45-75").otherwise("75-100")
    reviews = read_table(spark, base_dir, "course_reviews").where(progress.isNotNull()).select("course_id", "rating", arm.alias("arm"))
    verdicts, pairs = compare_arms(reviews, "course_id", "rating", "arm", alpha=alpha)
    pairs.write.parquet(fresh_output_path(spark, "course_progress_pairs"))
    return verdicts


def score_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points and exact area of fare as a survival score."""
    return evaluation.roc_curve(_passengers(spark, base_dir), F.col("fare"), F.col("survived"))


SCORE_ROC_CURVE_SQL = """
WITH per AS (
  SELECT fare AS s, sum(survived)::DOUBLE AS pos, sum(1 - survived)::DOUBLE AS neg
  FROM passenger_manifest WHERE fare IS NOT NULL AND survived IS NOT NULL GROUP BY fare
), tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM per),
auc AS (SELECT sum(pos * ((n - fp) + 0.5 * neg)) / (max(p) * max(n)) AS auc FROM cum, tot)
SELECT s AS threshold, tp / p AS tpr, fp / n AS fpr, auc FROM cum, tot, auc
"""


def classification_report(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Class report for the rule 'survived when fare >= threshold'."""
    df = _passengers(spark, base_dir).where(F.col("fare").isNotNull())
    return evaluation.classification_report(
        df, F.col("survived"), F.when(F.col("fare") >= threshold, 1).otherwise(0))


CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT survived AS a, CASE WHEN fare >= 30 THEN 1 ELSE 0 END AS p FROM passenger_manifest
           WHERE fare IS NOT NULL AND survived IS NOT NULL),
k AS (SELECT * FROM (VALUES (0), (1)) t(k)),
m AS (SELECT k, count(*) FILTER (WHERE a = k AND p = k) AS tp, count(*) FILTER (WHERE a <> k AND p = k) AS fp,
      count(*) FILTER (WHERE a = k AND p <> k) AS fn FROM k, c GROUP BY k),
acc AS (SELECT count(*) FILTER (WHERE a = p)::DOUBLE / count(*) AS accuracy FROM c),
r AS (SELECT CAST(k AS VARCHAR) AS class, tp, fp, fn,
      CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
      CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall, tp + fn AS support FROM m),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM r)
SELECT class, tp, fp, fn, precision, recall, f1, support, accuracy FROM f, acc
UNION ALL SELECT 'macro', NULL, NULL, NULL, avg(precision), avg(recall), avg(f1), sum(support), any_value(accuracy) FROM f, acc
UNION ALL SELECT 'weighted', NULL, NULL, NULL, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support), any_value(accuracy) FROM f, acc
"""


def holdout_split(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 train/test assignment of passengers by a seeded hash."""
    return sampling.hash_split(_passengers(spark, base_dir).select("passenger_id"), "passenger_id",
                               test_size, seed)


def sample_rows(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly n ratings, the same ones on every run for a seed."""
    return sampling.sample_exact(read_table(spark, base_dir, "movie_ratings"), n, seed)
