import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import houses as H
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("fn,sql", [(H.simple_regression, H.SIMPLE_REGRESSION_SQL),
                                    (H.gradient_descent_line, H.GRADIENT_DESCENT_SQL)], ids=["ols", "gd"])
def test_house_lines_match_sql(spark, sf_small, fn, sql):
    assert_matches_sql(fn(spark, sf_small), sql, sf_small)


def test_pca_matches_numpy(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/house_listings.parquet").select(*H.PCA_COLUMNS).dropna().collect()
    x = np.array(rows, dtype=float)
    z = (x - x.mean(0)) / x.std(0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    got = H.pca_variance(spark, sf_small).orderBy("component").collect()
    assert np.allclose([r["eigenvalue"] for r in got], vals, rtol=1e-6)
    assert math.isclose(got[-1]["cumulative"], 1.0)
    proj = H.pca_project(spark, sf_small)
    m = proj.agg(F.avg("pc1"), F.avg("pc2"), F.var_pop("pc1"), F.var_pop("pc2")).first()
    assert abs(m[0]) < 1e-9 and abs(m[1]) < 1e-9
    assert math.isclose(m[2], vals[0], rel_tol=1e-6) and math.isclose(m[3], vals[1], rel_tol=1e-6)


def test_kmeans_fixed_point(spark, sf_small):
    out = H.kmeans_clusters(spark, sf_small).collect()
    clusters = {r["cluster"] for r in out}
    assert clusters == {1, 2, 3, 4}
    inertia = out[0]["inertia"]
    assert math.isclose(sum(r["distance"] ** 2 for r in out), inertia, rel_tol=1e-9)


def test_models_bounds(spark, sf_small):
    comp = {r["model"]: r["cv_rmse"] for r in H.component_regression(spark, sf_small).collect()}
    assert set(comp) == {"linear", "tree"} and comp["linear"] <= 0.45
    pen = H.penalized_regression(spark, sf_small).collect()
    zeros = {m: sum(1 for r in pen if r["model"] == m and r["feature"] != "(intercept)" and r["coefficient"] == 0)
             for m in ("ridge", "lasso")}
    assert zeros["lasso"] >= zeros["ridge"]
    assert all(r["cv_rmse"] <= 0.4 for r in pen)
    assert all(r["coefficient"] > 0 for r in pen if r["feature"] == "overall_qual")


def test_price_predictions(spark, sf_small):
    import glob
    out = H.house_price_regression(spark, sf_small).collect()
    root = spark.conf.get("spark.quarry.output.dir")
    scores = dict(spark.read.parquet(sorted(glob.glob(f"{root}/house_price_regression/*/cv_rmse"))[-1]).collect())
    priced = spark.read.parquet(f"{sf_small}/house_listings.parquet").where("sale_price is not null") \
        .withColumn("y", F.log("sale_price"))
    means = priced.groupBy("neighborhood").agg(F.avg("y").alias("m"))
    base = priced.join(means, "neighborhood").agg(F.sqrt(F.avg((F.col("y") - F.col("m")) ** 2))).first()[0]
    assert min(scores.values()) <= 0.2 and min(scores.values()) < base
    unpriced = spark.read.parquet(f"{sf_small}/house_listings.parquet").where("sale_price is null").count()
    assert len(out) == unpriced and len({r["house_id"] for r in out}) == unpriced
    assert all(r["predicted_price"] > 0 for r in out)


def test_elbow_and_hierarchy(spark, sf_small):
    e = H.elbow_search(spark, sf_small).collect()
    assert len(e) == 18 and sum(r["elbow"] for r in e) == 1
    h = H.hierarchical_clusters(spark, sf_small).collect()
    assert {r["cluster"] for r in h} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_prepared_houses_are_numbers(spark, data_root, size):
    folder = os.path.join(data_root, size)
    out, raw = H.house_price_prep(spark, folder).cache(), spark.read.parquet(f"{folder}/house_listings.parquet")
    assert not [f.name for f in out.schema if f.dataType.simpleString() == "string"]
    row = out.agg(F.count(F.lit(1)), *[F.count(F.when(F.isnan(F.col(f"`{c}`").cast("double")), None).otherwise(F.col(f"`{c}`")))
                                       for c in out.columns if c != "sale_price"]).first()
    assert set(row) == {raw.count()}
    assert out.agg(F.max("lot_area")).first()[0] < raw.agg(F.max("lot_area")).first()[0]


def test_regression_leaderboard(spark, sf_small):
    got = {r["model"]: r["cv_rmse"] for r in H.model_leaderboard_regression(spark, sf_small).collect()}
    spread = spark.read.parquet(f"{sf_small}/house_listings.parquet").agg(F.stddev("sale_price")).first()[0]
    assert len(got) == 11 and all(0 < error < spread for error in got.values())
    assert max(got["linear"], got["ridge"], got["forest"], got["support_vector"]) < 0.75 * spread
