import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import sampling, stats
from quarry.plans import experiments as X
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def groups(spark):
    # Made-up measurements in three groups with ties.
    rng = np.random.default_rng(3)
    rows = []
    for g, mu, n in (("a", 10.0, 40), ("b", 12.0, 55), ("c", 11.0, 30)):
        for v in np.round(rng.normal(mu, 2.0, n), 1):
            rows.append((float(v), g))
    rows += [(None, "a"), (5.0, None)]
    return spark.createDataFrame(rows, "v double, g string"), rows


def _clean(rows):
    out = {}
    for v, g in rows:
        if v is not None and g is not None:
            out.setdefault(g, []).append(v)
    return out


def _midranks(values):
    order = sorted(values)
    ranks = {}
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and order[j] == order[i]:
            j += 1
        ranks[order[i]] = (i + 1 + j) / 2.0
        i = j
    return ranks


def test_mann_whitney_p_is_one_where_ranks_hardly_differ(spark):
    df = spark.createDataFrame([(v, a) for v in (1.0, 2.0, 3.0) for a in (True, False)], "v double, a boolean")
    r = stats.mann_whitney(df, "v", F.col("a")).first()
    assert r["z"] < 0 and r["p_value"] == 1.0


def test_t_tests(groups):
    df, rows = groups
    data = _clean(rows)
    a, b = np.array(data["a"]), np.array(data["b"])
    out = {r["method"]: r for r in stats.two_sample_t(df.where(F.col("g").isin("a", "b")), "v",
                                                      F.col("g") == "a").collect()}
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert math.isclose(out["pooled"]["t"], t, rel_tol=1e-9)
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    assert math.isclose(out["welch"]["t"], (a.mean() - b.mean()) / math.sqrt(va + vb), rel_tol=1e-9)


def test_proportion_known_value(spark):
    rows = [(1, "x")] * 300 + [(0, "x")] * 700 + [(1, "y")] * 250 + [(0, "y")] * 850
    df = spark.createDataFrame(rows, "s int, g string")
    r = stats.proportion_z_test(df, F.col("s") == 1, F.col("g"), "x", "y").first()
    assert round(r["z"], 6) == 3.785786
    assert round(r["p_value"], 6) == 0.000153


def test_shapiro_on_normal_and_skewed(spark):
    rng = np.random.default_rng(1)
    normal = rng.normal(0, 1, 400)
    skewed = rng.exponential(1.0, 400)
    rows = [(float(v), "n") for v in normal] + [(float(v), "s") for v in skewed]
    out = {r["group"]: r for r in stats.shapiro_wilk(spark.createDataFrame(rows, "v double, g string"),
                                                      "v", "g").collect()}
    assert out["n"]["w"] > 0.99 and out["n"]["p_value"] > 0.01
    assert out["s"]["w"] < 0.9 and out["s"]["p_value"] < 1e-6


def test_tukey_and_pairwise(groups):
    df, _ = groups
    tk = {(r["group_a"], r["group_b"]): r for r in stats.tukey_hsd(df, "v", "g").collect()}
    assert set(tk) == {("a", "b"), ("a", "c"), ("b", "c")}
    for r in tk.values():
        assert r["lower"] <= r["diff"] <= r["upper"]
    pw = stats.pairwise_t_tests(df, "v", "g").collect()
    for r in pw:
        assert r["p_adjusted"] >= r["p_value"] - 1e-15 and r["p_adjusted"] <= 1.0


def test_roc_matches_sql(spark, sf_small):
    assert_matches_sql(X.score_roc_curve(spark, sf_small), X.SCORE_ROC_CURVE_SQL, sf_small)


def test_classification_report_matches_sql(spark, sf_small):
    assert_matches_sql(X.classification_report(spark, sf_small), X.CLASSIFICATION_REPORT_SQL, sf_small)


def test_sampling_is_partition_independent(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("x"))
    a = sorted(tuple(r) for r in sampling.sample_exact(df.repartition(3), 100, seed=5).collect())
    b = sorted(tuple(r) for r in sampling.sample_exact(df.repartition(11), 100, seed=5).collect())
    c = sorted(tuple(r) for r in sampling.sample_exact(df, 100, seed=6).collect())
    assert a == b and len(a) == 100 and a != c


def test_bootstrap_bounds(spark, sf_small):
    out = X.bootstrap_means(spark, sf_small).collect()
    ages = spark.read.parquet(f"{sf_small}/passenger_manifest.parquet").where("age is not null")
    mn, mx, mean, sd = ages.agg(F.min("age"), F.max("age"), F.avg("age"), F.stddev_pop("age")).first()
    assert len(out) == 100 and sorted(r["replicate"] for r in out) == list(range(1, 101))
    assert all(mn <= r["mean"] <= mx for r in out)
    assert abs(out[0]["grand_mean"] - mean) <= 4 * sd / math.sqrt(100 * 100)
    again = X.bootstrap_means(spark, sf_small).collect()
    assert sorted(tuple(r) for r in out) == sorted(tuple(r) for r in again)


def test_holdout_share(spark, sf_small):
    out = X.holdout_split(spark, sf_small)
    n = out.count()
    share = out.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.2 * 0.8 / n)


@pytest.mark.parametrize("fn", [X.mean_confidence_interval, X.normality_test, X.levene_test,
                                X.tukey_hsd, X.pairwise_t_tests, X.two_sample_t_test, X.mann_whitney_test,
                                X.proportion_test, X.course_questions_ab_test, X.kruskal_wallis_test,
                                X.one_way_anova])
def test_experiment_jobs_run(spark, sf_small, fn):
    rows = fn(spark, sf_small).collect()
    assert rows
