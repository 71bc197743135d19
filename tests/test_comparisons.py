import pytest
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.operators.comparisons import compare_arms
from quarry.plans import experiments as E


def test_subjects_agree_with_tests_of_one_table(spark, sf_small):
    got = E.course_progress_comparison(spark, sf_small)
    largest = got.orderBy(F.desc("rows")).limit(2).collect()
    assert got.count() == got.select("course_id").distinct().count() > 10
    for row in largest:
        progress = F.col("progress")
        arm = F.when(progress <= 10, 1).when(progress <= 45, 2).when(progress <= 75, 3).otherwise(4)
        one = spark.read.parquet(f"{sf_small}/course_reviews.parquet").where((F.col("course_id") == row["course_id"]) & progress.isNotNull())
        one = one.withColumn("arm", arm)
        few = [r["arm"] for r in one.groupBy("arm").count().where("count < 3").collect()]
        one = one.where(~F.col("arm").isin(few)) if few else one
        assert row["rows"] == one.count()
        for name, test in (("levene_p", stats.levene_test), ("anova_p", stats.one_way_anova), ("kruskal_p", stats.kruskal_wallis)):
            assert row[name] == pytest.approx(test(one, "rating", "arm").first()["p_value"], abs=1e-9), name
        assert row["normal_p"] == pytest.approx(min(r["p_value"] for r in stats.shapiro_wilk(one, "rating", "arm").collect()), abs=1e-9)


def test_odd_subjects(spark):
    data = [("far", a, float(v + 10 * (a == "y"))) for a in "xyz" for v in (1, 2, 3, 4, 5, 6)]
    data += [("equal", a, 3.0) for a in "xxxyyy"] + [("split", a, float(a == "y")) for a in "xxxyyy"]
    data += [("one arm", "x", 1.0)] * 5 + [("one arm", "y", 2.0)] * 2 + [("none", "x", None), (None, "x", 1.0), ("none", None, 1.0)]
    rows = spark.createDataFrame(data, "subject string, arm string, value double")
    verdicts, pairs = compare_arms(rows, "subject", "value", "arm")
    got = {r["subject"]: r for r in verdicts.collect()}
    assert set(got) == {"far", "equal", "split"}
    assert got["far"]["test"] == "anova" and got["far"]["differs"] and got["far"]["arms"] == 3
    assert got["equal"]["p_value"] is None and got["equal"]["differs"] is None and got["equal"]["test"] == "kruskal"
    assert got["split"]["anova_p"] is None and got["split"]["normal_p"] is None and got["split"]["differs"]
    assert {(r["arm_a"], r["arm_b"]): r["differs"] for r in pairs.where("subject = 'far'").collect()} == {
        ("x", "y"): True, ("x", "z"): False, ("y", "z"): True}
    assert compare_arms(rows.limit(0), "subject", "value", "arm")[0].isEmpty()
