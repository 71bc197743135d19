"""The standard comparison of several arms, for many subjects at once.

For every subject (a course, a shop, an experiment): are its arms normal with equal variances?
Then analysis of variance decides whether they differ, else the Kruskal-Wallis rank test. All
statistics but normality come from the number of rows for each subject, arm and value, which are
counted before any shuffle, so a subject with very many rows costs no more than its distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import stat_columns as S
from quarry.operators.stats import shapiro_wilk
from quarry.session import stored


def _variance_ratio(mean: str, squares: str) -> Column:
    """F of an analysis of variance over a subject's arms; null where nothing varies within them."""
    within, spare = F.sum(squares), F.sum("size") - F.count(F.lit(1))
    between = F.sum(F.col("size") * (F.col(mean) - F.col(f"all_{mean}")) ** 2)
    return F.when((within > 0) & (spare > 0), between / (F.count(F.lit(1)) - 1) / (within / spare))


def _arm_statistics(counts: DataFrame) -> DataFrame:
    """For each subject and arm: size, mean, and squares around the mean, of values and of their distances from the median; rank sum and ties."""
    per_value = Window.partitionBy("subject", "value")
    up_to = Window.partitionBy("subject").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    medians = counts.groupBy("subject", "arm").agg(F.expr("percentile(value, 0.5, n)").alias("median"))
    tied = F.sum("n").over(per_value)
    ranked = counts.withColumns({"tied": tied, "rank": F.sum("n").over(up_to) - (tied - 1) / 2}).join(medians, ["subject", "arm"])
    within = Window.partitionBy("subject", "arm")
    spread = F.abs(F.col("value") - F.col("median"))
    ranked = ranked.withColumn("distance", spread).withColumns({
        "mean": F.sum(F.col("n") * F.col("value")).over(within) / F.sum("n").over(within),
        "mean_distance": F.sum(F.col("n") * F.col("distance")).over(within) / F.sum("n").over(within)})

    def squares(value: str, mean: str) -> Column:  # exactly zero where all are equal
        return F.when(F.min(value) < F.max(value), F.sum(F.col("n") * (F.col(value) - F.col(mean)) ** 2)).otherwise(0.0)

    arms = ranked.groupBy("subject", "arm").agg(
        F.sum("n").alias("size"), F.first("mean").alias("mean"), F.first("mean_distance").alias("mean_distance"),
        squares("value", "mean").alias("squares"), squares("distance", "mean_distance").alias("distance_squares"),
        F.sum(F.col("n") * F.col("rank")).alias("ranks"), F.sum(F.col("n") * (F.col("tied").cast("double") ** 2 - 1)).alias("ties"),
        F.min("value").alias("least"), F.max("value").alias("most"))
    subject = Window.partitionBy("subject")
    return arms.withColumns({f"all_{mean}": F.sum(F.col("size") * F.col(mean)).over(subject) / F.sum("size").over(subject)
                             for mean in ("mean", "mean_distance")})


def compare_arms(df: DataFrame, subject: str, value: str, arm: str, least_rows: int = 3, alpha: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """(one verdict for each subject, pairs of arms of the subjects whose arms differ).

    Rows without a value or arm are left out, as are arms with fewer than ``least_rows`` rows and
    subjects with fewer than two arms left. A test whose statistic would divide by zero is null, and
    so is the normality of a subject with an arm of equal values. Pairs are judged by Tukey's
    honest significant difference at family level ``alpha``.
    """
    rows = df.select(F.col(subject).alias("subject"), F.col(arm).cast("string").alias("arm"), F.col(value).cast("double").alias("value")) \
        .where(F.col("value").isNotNull() & F.col("arm").isNotNull() & F.col("subject").isNotNull())
    counts = rows.groupBy("subject", "arm", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("size", F.sum("n").over(Window.partitionBy("subject", "arm"))).where(F.col("size") >= least_rows)
    arms = stored(_arm_statistics(stored(counts.drop("size"))))

    total = F.sum("size").cast("double")
    ranks = 12 / (total * (total + 1)) * F.sum(F.col("ranks") ** 2 / F.col("size")) - 3 * (total + 1)
    tests = arms.groupBy("subject").agg(
        F.count(F.lit(1)).cast("int").alias("arms"), F.sum("size").alias("rows"),
        _variance_ratio("mean", "squares").alias("f"), _variance_ratio("mean_distance", "distance_squares").alias("levene"),
        F.when(F.min("least") < F.max("most"), ranks / (1 - F.sum("ties") / (total ** 3 - total))).alias("h")).where(F.col("arms") > 1)

    names = arms.select("subject", "arm", F.to_json(F.struct("subject", "arm")).alias("group"))
    normal = shapiro_wilk(rows.join(names, ["subject", "arm"]), "value", "group").join(names, "group").groupBy("subject").agg(
        F.when(F.count("p_value") == F.count(F.lit(1)), F.min("p_value")).alias("normal_p"))

    between, within = (F.col("arms") - 1).cast("double"), (F.col("rows") - F.col("arms")).cast("double")
    judged = tests.join(normal, "subject").withColumns({
        "levene_p": S.f_upper_p("levene", between, within), "anova_p": S.f_upper_p("f", between, within), "kruskal_p": S.chi2_upper_p("h", between)})
    regular = (F.col("normal_p") >= alpha) & (F.col("levene_p") >= alpha)
    judged = judged.withColumn("test", F.when(regular, "anova").otherwise("kruskal"))
    judged = judged.withColumn("p_value", F.when(F.col("test") == "anova", F.col("anova_p")).otherwise(F.col("kruskal_p")))
    verdicts = stored(judged.select("subject", "arms", "rows", "normal_p", "levene_p", "anova_p", "kruskal_p", "test", "p_value",
                                    (F.col("p_value") < alpha).alias("differs")))
    return verdicts.withColumnRenamed("subject", subject), _differing_pairs(arms, verdicts, alpha).withColumnRenamed("subject", subject)


def _differing_pairs(arms: DataFrame, verdicts: DataFrame, alpha: float) -> DataFrame:
    """Every pair of arms of the subjects that differ, with the difference of their means."""
    spare = F.sum("size") - F.count(F.lit(1))
    error = arms.groupBy("subject").agg(spare.cast("double").alias("spare"), (F.sum("squares") / spare).alias("error"))
    kept = verdicts.where("differs").select("subject", F.col("arms").cast("double").alias("arms")).join(error, "subject")
    one, other = (arms.select("subject", F.col("arm").alias(f"arm_{x}"), F.col("size").alias(f"size_{x}"), F.col("mean").alias(f"mean_{x}"))
                  for x in "ab")
    pairs = kept.join(one, "subject").join(other, "subject").where(F.col("arm_a") < F.col("arm_b"))
    width = F.sqrt(F.col("error") / 2 * (1 / F.col("size_a") + 1 / F.col("size_b")))
    pairs = pairs.withColumn("difference", F.col("mean_b") - F.col("mean_a"))
    pairs = pairs.withColumn("p_value", S.tukey_upper_p(F.when(width > 0, F.abs("difference") / width), "arms", "spare"))
    return pairs.select("subject", "arm_a", "arm_b", "difference", "p_value", (F.col("p_value") < alpha).alias("differs"))
