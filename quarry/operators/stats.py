"""Hypothesis tests and intervals over whole tables.

Each test takes ``(df, value, group)`` column names, reduces the rows on
Spark to per-group moments or per-value counts, and computes its statistic
from those few rows. Only the final tail probability is Python (a pandas UDF
over the reduced rows). Rank tests never sort raw rows globally: they count
rows per distinct value and take running totals range by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import stat_columns as S
from quarry.operators.ordering import running_totals
from quarry.operators.profile import q, quantile_expr


def _clean(df: DataFrame, value: str, group: str | Column) -> DataFrame:
    g = q(group) if isinstance(group, str) else group
    return (df.select(q(value).cast("double").alias("value"), g.cast("string").alias("group"))
            .where(F.col("value").isNotNull() & F.col("group").isNotNull()))


def group_moments(df: DataFrame) -> DataFrame:
    """n, mean and sum of squared deviations per group of a cleaned (value, group) frame."""
    return df.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.coalesce(F.var_samp("value") * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("ss"))


def _anova_from_moments(m: DataFrame) -> DataFrame:
    # m has one row per group: a bounded self-join through a one-row total.
    tot = m.agg(F.count(F.lit(1)).cast("int").alias("groups"), F.sum("n").alias("rows"),
                (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
                F.sum("ss").alias("ss_within"))
    between = m.crossJoin(F.broadcast(tot)).groupBy("groups", "rows", "ss_within").agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("ss_between"))
    out = between.select(
        "groups", "rows", "ss_between", "ss_within",
        (F.col("groups") - 1).cast("int").alias("df_between"),
        (F.col("rows") - F.col("groups")).cast("long").alias("df_within"))
    f = (F.col("ss_between") / F.col("df_between")) / (F.col("ss_within") / F.col("df_within"))
    out = out.withColumn("f", F.when((F.col("df_between") > 0) & (F.col("df_within") > 0)
                                     & (F.col("ss_within") > 0), f))
    return out.withColumn("p_value", S.f_upper_p(F.col("f"), F.col("df_between").cast("double"),
                                                  F.col("df_within").cast("double")))


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """Between/within sums of squares, F and its upper-tail p-value."""
    return _anova_from_moments(group_moments(_clean(df, value, group)))


def levene_test(df: DataFrame, value: str, group: str, relative_error: float | None = None) -> DataFrame:
    """Brown-Forsythe/Levene test: ANOVA of distances from each group's exact median."""
    c = _clean(df, value, group)
    med = c.groupBy("group").agg(quantile_expr(F.col("value"), (0.5,), relative_error)[0].alias("med"))
    z = c.join(med, "group").select("group", F.abs(F.col("value") - F.col("med")).alias("value"))
    a = _anova_from_moments(group_moments(z))
    return a.select("groups", "rows", F.col("f").alias("statistic"), "p_value")


def value_counts_by_group(c: DataFrame) -> DataFrame:
    """Rows per (value, group) plus mid-ranks of each distinct value over all rows."""
    per = c.groupBy("value", "group").agg(F.count(F.lit(1)).alias("c"))
    per_value = per.groupBy("value").agg(F.sum("c").alias("t"))
    ranked = running_totals(per_value, [F.col("value")], {"cum": F.col("t").cast("double")})
    ranked = ranked.withColumn("midrank", F.col("cum") - F.col("t") + (F.col("t") + F.lit(1.0)) / 2.0)
    return per.join(ranked.select("value", "t", "midrank"), "value")


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H and its chi-square p-value."""
    c = _clean(df, value, group)
    vc = value_counts_by_group(c)
    per_group = vc.groupBy("group").agg(F.sum("c").alias("n"),
                                        F.sum(F.col("c") * F.col("midrank")).alias("r"))
    ties = vc.select("value", "t").distinct().agg(
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("tie"))
    tot = per_group.agg(F.count(F.lit(1)).cast("int").alias("groups"),
                        F.sum("n").alias("rows"),
                        F.sum(F.col("r") ** 2 / F.col("n")).alias("s"))
    n = F.col("rows").cast("double")
    h = (F.lit(12.0) / (n * (n + 1)) * F.col("s") - F.lit(3.0) * (n + 1)) / \
        (F.lit(1.0) - F.col("tie") / (n ** 3 - n))
    out = tot.crossJoin(ties).select("groups", "rows", h.alias("h"))
    return out.withColumn("p_value", S.chi2_upper_p(F.col("h"), (F.col("groups") - 1).cast("double")))


def mann_whitney(df: DataFrame, value: str, arm: Column) -> DataFrame:
    """Two-sided rank-sum test with tie and continuity corrections; arm is a boolean (true = A)."""
    c = df.select(q(value).cast("double").alias("value"),
                  F.when(arm, "A").when(~arm, "B").alias("group")).where(
        F.col("value").isNotNull() & F.col("group").isNotNull())
    vc = value_counts_by_group(c)
    agg = vc.agg(
        F.sum(F.when(F.col("group") == "A", F.col("c")).otherwise(0)).alias("n_a"),
        F.sum(F.when(F.col("group") == "B", F.col("c")).otherwise(0)).alias("n_b"),
        F.sum(F.when(F.col("group") == "A", F.col("c") * F.col("midrank")).otherwise(0.0)).alias("r_a"))
    ties = vc.select("value", "t").distinct().agg(
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("tie"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    u = F.col("r_a") - na * (na + 1) / 2.0
    sigma = F.sqrt(na * nb / 12.0 * ((n + 1) - F.col("tie") / (n * (n - 1))))
    z = (F.abs(u - na * nb / 2.0) - F.lit(0.5)) / sigma
    out = agg.crossJoin(ties).select(F.col("n_a").cast("long").alias("n_a"),
                                     F.col("n_b").cast("long").alias("n_b"), u.alias("u"),
                                     F.when(sigma > 0, z).alias("z"))
    # The continuity correction makes z negative where the ranks hardly differ: twice the tail is then above 1 and capped.
    return out.withColumn("p_value", S.normal_two_sided_p(F.when(F.col("z") < 0, 0.0).otherwise(F.col("z"))))


def two_sample_t(df: DataFrame, value: str, arm: Column) -> DataFrame:
    """Pooled and Welch two-sample t-tests between arm A (true) and B (false)."""
    c = df.select(q(value).cast("double").alias("v"), arm.alias("a")).where(
        F.col("v").isNotNull() & F.col("a").isNotNull())
    m = c.agg(
        F.count_if(F.col("a")).alias("n_a"), F.count_if(~F.col("a")).alias("n_b"),
        F.avg(F.when(F.col("a"), F.col("v"))).alias("mean_a"),
        F.avg(F.when(~F.col("a"), F.col("v"))).alias("mean_b"),
        F.var_samp(F.when(F.col("a"), F.col("v"))).alias("var_a"),
        F.var_samp(F.when(~F.col("a"), F.col("v"))).alias("var_b"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("var_a"), F.col("var_b")
    sp2 = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    pooled = m.select(F.lit("pooled").alias("method"), "n_a", "n_b", "mean_a", "mean_b",
                      ((F.col("mean_a") - F.col("mean_b")) / F.sqrt(sp2 * (1 / na + 1 / nb))).alias("t"),
                      (na + nb - 2).alias("df"))
    se2 = va / na + vb / nb
    welch_df = se2 ** 2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1))
    welch = m.select(F.lit("welch").alias("method"), "n_a", "n_b", "mean_a", "mean_b",
                     ((F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2)).alias("t"), welch_df.alias("df"))
    out = pooled.unionByName(welch)
    return out.withColumn("p_value", S.t_two_sided_p(F.col("t"), F.col("df")))


def proportion_z_test(df: DataFrame, success: Column, group: Column, a: str, b: str) -> DataFrame:
    """Two-sample z-test of a success share between groups ``a`` and ``b`` (pooled variance)."""
    c = df.select(success.cast("int").alias("s"), group.alias("g")).where(F.col("g").isin(a, b))
    m = c.agg(F.sum(F.when(F.col("g") == a, F.col("s")).otherwise(0)).cast("long").alias("x_a"),
              F.count_if(F.col("g") == a).alias("n_a"),
              F.sum(F.when(F.col("g") == b, F.col("s")).otherwise(0)).cast("long").alias("x_b"),
              F.count_if(F.col("g") == b).alias("n_b"))
    ra, rb = F.col("x_a") / F.col("n_a"), F.col("x_b") / F.col("n_b")
    p = (F.col("x_a") + F.col("x_b")) / (F.col("n_a") + F.col("n_b"))
    z = (ra - rb) / F.sqrt(p * (1 - p) * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    out = m.select("x_a", "n_a", "x_b", "n_b", ra.alias("rate_a"), rb.alias("rate_b"), z.alias("z"))
    return out.withColumn("p_value", S.normal_two_sided_p(F.col("z")))


def _pairs(m: DataFrame) -> DataFrame:
    """Group pairs a < b with the pooled MSE; m has one row per group (k rows, k^2/2 pairs)."""
    tot = m.agg(F.count(F.lit(1)).alias("k"), (F.sum("n") - F.count(F.lit(1))).alias("df_within"),
                (F.sum("ss") / (F.sum("n") - F.count(F.lit(1)))).alias("mse"))
    a = m.select(F.col("group").alias("group_a"), F.col("n").alias("n_a"), F.col("mean").alias("mean_a"))
    b = m.select(F.col("group").alias("group_b"), F.col("n").alias("n_b"), F.col("mean").alias("mean_b"))
    return (a.join(b, F.col("group_a") < F.col("group_b")).crossJoin(F.broadcast(tot))
            .withColumn("diff", F.col("mean_b") - F.col("mean_a")))


def tukey_hsd(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Tukey honest-significant-difference comparison of every pair of group means."""
    p = _pairs(group_moments(_clean(df, value, group)))
    se = F.sqrt(F.col("mse") / 2.0 * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    p = p.withColumn("se", se).withColumn("q", F.abs("diff") / F.col("se"))
    p = p.withColumn("p_value", S.tukey_upper_p(F.col("q"), F.col("k").cast("double"),
                                                F.col("df_within").cast("double")))
    p = p.withColumn("qcrit", S.tukey_quantile(F.lit(1.0 - alpha), F.col("k").cast("double"),
                                               F.col("df_within").cast("double")))
    half = F.col("qcrit") * F.col("se")
    return p.select("group_a", "group_b", "diff", (F.col("diff") - half).alias("lower"),
                    (F.col("diff") + half).alias("upper"), "p_value",
                    (F.col("p_value") < alpha).alias("reject"))


def pairwise_t_tests(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Pairwise mean contrasts on the pooled error with Holm-Sidak adjusted p-values."""
    p = _pairs(group_moments(_clean(df, value, group)))
    t = F.col("diff") / F.sqrt(F.col("mse") * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    p = p.withColumn("t", t).withColumn("p_value", S.t_two_sided_p(F.col("t"), F.col("df_within").cast("double")))
    # Pairs are k(k-1)/2 rows: a single small window is bounded by the group count.
    order = Window.orderBy("p_value", "group_a", "group_b")
    m = F.count(F.lit(1)).over(Window.partitionBy())
    i = F.row_number().over(order)
    step = F.lit(1.0) - F.pow(F.lit(1.0) - F.col("p_value"), (m - i + 1).cast("double"))
    p = p.withColumn("__step", step)
    adj = F.least(F.lit(1.0), F.max("__step").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return p.select("group_a", "group_b", "diff", "t", "p_value", adj.alias("p_adjusted")).withColumn(
        "reject", F.col("p_adjusted") < alpha)


def mean_confidence_interval(df: DataFrame, value: str, group: str, level: float = 0.95) -> DataFrame:
    """Per group: n, mean and the t interval mean +- t(level) * s / sqrt(n); null bounds when n < 2."""
    m = (df.where(q(value).isNotNull()).groupBy(q(group).alias(group))
         .agg(F.count(q(value)).alias("n"), F.avg(q(value)).alias("mean"), F.stddev_samp(q(value)).alias("s")))
    # The quantile depends only on n: computed once per distinct n.
    dfs = m.select("n").distinct().where(F.col("n") >= 2).withColumn(
        "tq", S.t_quantile(F.lit(1.0 - (1.0 - level) / 2.0), (F.col("n") - 1).cast("double")))
    out = m.join(dfs, "n", "left")
    half = F.col("tq") * F.col("s") / F.sqrt(F.col("n"))
    return out.select(group, "n", "mean", F.when(F.col("n") >= 2, F.col("mean") - half).alias("lower"),
                      F.when(F.col("n") >= 2, F.col("mean") + half).alias("upper"))


def shapiro_wilk(df: DataFrame, value: str, group: str) -> DataFrame:
    """Shapiro-Wilk W and Royston p-value for every group at once.

    Order statistics come from a window per group; the expected normal
    scores m_i are a JVM-side expression, and the weighted sum of order
    statistics is one aggregation. Only the per-group finishing step
    (end coefficients, p-value) runs in Python, on one row per group.
    """
    from quarry.functions.stat_columns import normal_quantile
    c = _clean(df, value, group)
    sizes = c.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
    w = Window.partitionBy("group").orderBy("value")
    ranked = c.join(sizes, "group").withColumn("i", F.row_number().over(w))
    ranked = ranked.withColumn("m", normal_quantile((F.col("i") - F.lit(0.375)) / (F.col("n") + F.lit(0.25))))
    n = F.col("n")
    agg = ranked.groupBy("group", "n", "s").agg(
        F.sum(F.col("m") * F.col("m")).alias("sum_m2"),
        F.sum(F.col("m") * F.col("value")).alias("sum_mx"),
        F.max(F.when(F.col("i") == 1, F.col("value"))).alias("x1"),
        F.max(F.when(F.col("i") == 2, F.col("value"))).alias("x2"),
        F.max(F.when(F.col("i") == n - 1, F.col("value"))).alias("xn1"),
        F.max(F.when(F.col("i") == n, F.col("value"))).alias("xn"),
        F.max(F.when(F.col("i") == n, F.col("m"))).alias("m_n"),
        F.max(F.when(F.col("i") == n - 1, F.col("m"))).alias("m_n1"))
    agg = agg.withColumn("t", S.shapiro_terms(F.col("n").cast("double"), "m_n", "m_n1", "sum_m2"))
    a_n, a_n1, scale = F.col("t.a_n"), F.col("t.a_n1"), F.col("t.scale")
    big = F.col("n") > 5
    middle = F.col("sum_mx") - F.col("m_n") * (F.col("xn") - F.col("x1")) - F.when(
        big, F.col("m_n1") * (F.col("xn1") - F.col("x2"))).otherwise(0.0)
    weighted = (a_n * (F.col("xn") - F.col("x1"))
                + F.when(big, a_n1 * (F.col("xn1") - F.col("x2"))).otherwise(0.0)
                + scale * middle)
    ss = F.col("s") * F.col("s") * (F.col("n") - 1)
    out = agg.withColumn("w", F.when((F.col("n") >= 3) & (ss > 0), F.least(F.lit(1.0), weighted * weighted / ss)))
    out = out.withColumn("p_value", S.shapiro_p(F.col("w"), F.col("n").cast("double")))
    return out.select(F.col("group"), "n", "w", "p_value")
