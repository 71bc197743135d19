"""House sales: regression lines, penalized and tree regressors, principal components and clustering.

Statistics that define a fit (sums, moments, correlation matrices) are one
Spark aggregate each; only those fixed-size summaries (a few numbers, a p x p
matrix for p columns, k centres) are used on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.encode import merge_levels, one_hot_wide, rare_encode, row_sum
from quarry.operators.models import add_folds
from quarry.operators.neighbors import knn_impute, local_outlier_factor
from quarry.operators.outliers import clamp, fence_bounds
from quarry.operators.regressors import cross_validated_errors
from quarry.session import fresh_output_path, stored
from quarry.sources import read_table

PCA_COLUMNS = ["lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area", "overall_qual", "overall_cond",
               "year_built", "year_remod_add"]
PENALIZED_COLUMNS = ["lot_area", "gr_liv_area", "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "garage_area",
                     "overall_qual", "overall_cond", "year_built", "year_remod_add"]


def _houses(spark, base_dir):
    return read_table(spark, base_dir, "house_listings")


def simple_regression(spark: SparkSession, base_dir: str, x: str = "gr_liv_area", y: str = "sale_price") -> DataFrame:
    """Least-squares line of sale price on living area with R^2, MSE, RMSE and MAE."""
    d = _houses(spark, base_dir).where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    fit = d.agg(F.count(F.lit(1)).alias("n"),
                F.when(F.regr_sxx("y", "x") > 0, F.regr_slope("y", "x")).alias("slope"),
                F.avg("x").alias("mx"), F.avg("y").alias("my"), F.regr_syy("y", "x").alias("sst"))
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    e = F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    errs = d.crossJoin(F.broadcast(fit)).groupBy("n", "slope", "intercept", "sst").agg(
        F.sum(e * e).alias("sse"), F.avg(F.abs(e)).alias("mae"))
    return errs.select("n", "slope", "intercept", (F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
                       (F.col("sse") / F.col("n")).alias("mse"), F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae")


SIMPLE_REGRESSION_SQL = """
WITH d AS (SELECT gr_liv_area::DOUBLE AS x, sale_price::DOUBLE AS y FROM house_listings
           WHERE gr_liv_area IS NOT NULL AND sale_price IS NOT NULL),
f AS (SELECT count(*) AS n, CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope, avg(x) AS mx, avg(y) AS my,
      regr_syy(y, x) AS sst FROM d),
g AS (SELECT n, slope, my - slope * mx AS intercept, sst FROM f)
SELECT n, slope, intercept, 1 - sum((y - intercept - slope * x) ^ 2) / sst AS r2,
  sum((y - intercept - slope * x) ^ 2) / n AS mse, sqrt(sum((y - intercept - slope * x) ^ 2) / n) AS rmse,
  avg(abs(y - intercept - slope * x)) AS mae
FROM d, g GROUP BY n, slope, intercept, sst
"""


def gradient_descent_line(spark: SparkSession, base_dir: str, rate: float = 0.001, b0: float = 0.001,
                          w0: float = 0.001, iterations: int = 10_000, scale: float = 100_000.0) -> DataFrame:
    """Full-batch gradient descent on a line (no factor 2), cost after every iteration.

    Every step depends on the data only through n, sum x, sum y, sum x^2,
    sum xy and sum y^2, which one aggregate provides; the iterations then
    run on those six numbers.
    """
    d = _houses(spark, base_dir).where(F.col("overall_qual").isNotNull() & F.col("sale_price").isNotNull()).select(
        F.col("overall_qual").cast("double").alias("x"), (F.col("sale_price") / scale).alias("y"))
    s = d.agg(F.avg("x"), F.avg("y"), F.avg(F.col("x") * F.col("x")), F.avg(F.col("x") * F.col("y")),
              F.avg(F.col("y") * F.col("y"))).first()
    mx, my, mxx, mxy, myy = (float(v) for v in s)
    b, w, rows = b0, w0, []
    for i in range(1, iterations + 1):
        me = b + w * mx - my
        mex = b * mx + w * mxx - mxy
        b, w = b - rate * me, w - rate * mex
        cost = b * b + w * w * mxx + myy + 2 * b * w * mx - 2 * b * my - 2 * w * mxy
        rows.append((i, b, w, cost))
    return spark.createDataFrame(rows, "iteration int, b double, w double, cost double")


GRADIENT_DESCENT_SQL = """
WITH RECURSIVE s AS (
  SELECT avg(overall_qual::DOUBLE) AS mx, avg(sale_price / 100000.0) AS my, avg(overall_qual::DOUBLE * overall_qual) AS mxx,
    avg(overall_qual * sale_price / 100000.0) AS mxy, avg((sale_price / 100000.0) ^ 2) AS myy
  FROM house_listings WHERE overall_qual IS NOT NULL AND sale_price IS NOT NULL
), it(i, b, w) AS (
  SELECT 0, 0.001::DOUBLE, 0.001::DOUBLE
  UNION ALL
  SELECT i + 1, b - 0.001 * (b + w * mx - my), w - 0.001 * (b * mx + w * mxx - mxy) FROM it, s WHERE i < 10000
)
SELECT CAST(i AS INTEGER) AS iteration, b, w, b * b + w * w * mxx + myy + 2 * b * w * mx - 2 * b * my - 2 * w * mxy AS cost
FROM it, s WHERE i >= 1
"""


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def pca_fit(df: DataFrame, cols: list[str]):
    """Means, population stds and eigen-decomposition of the correlation matrix (p x p, from one aggregate)."""
    p = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)] + \
           [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(p):
        for j in range(i + 1, p):
            aggs.append(F.corr(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    corr = np.eye(p)
    for i in range(p):
        for j in range(i + 1, p):
            corr[i, j] = corr[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    for k in range(p):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    means = [row[f"m{i}"] for i in range(p)]
    stds = [row[f"s{i}"] for i in range(p)]
    return means, stds, vals, vecs


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explained and cumulative variance ratio of the principal components of eight house measures."""
    d = _complete(_houses(spark, base_dir), PCA_COLUMNS)
    _, _, vals, _ = pca_fit(d, PCA_COLUMNS)
    total = float(vals.sum())
    cum, rows = 0.0, []
    for k, v in enumerate(vals, start=1):
        cum += v / total
        rows.append((k, float(v), float(v / total), float(cum)))
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained double, cumulative double")


def pca_scores(d: DataFrame, cols: list[str], components: int):
    means, stds, vals, vecs = pca_fit(d, cols)
    z = [(F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, means, stds)]
    scores = {}
    for k in range(components):
        expr = F.lit(0.0)
        for i in range(len(cols)):
            expr = expr + z[i] * F.lit(float(vecs[i, k]))
        scores[f"pc{k + 1}"] = expr
    return scores, vals


def pca_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """First two principal-component scores of every house beside its neighbourhood."""
    d = _complete(_houses(spark, base_dir), PCA_COLUMNS)
    scores, _ = pca_scores(d, PCA_COLUMNS, 2)
    return d.select("house_id", "neighborhood", scores["pc1"].alias("pc1"), scores["pc2"].alias("pc2"))


def _cv_rmse(stages: list, data: DataFrame, folds: int, label: str = "label") -> float:
    """Mean of per-fold RMSE; the folds' fits are submitted from parallel driver threads."""
    from concurrent.futures import ThreadPoolExecutor

    def one(f: int) -> float:
        model = Pipeline(stages=stages).fit(data.where(F.col("fold") != f))
        e = model.transform(data.where(F.col("fold") == f)).agg(
            F.sum((F.col("prediction") - F.col(label)) ** 2), F.count(F.lit(1))).first()
        return (e[0] / e[1]) ** 0.5 if e[1] else 0.0

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return sum(pool.map(one, range(folds))) / folds


def component_regression(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated RMSE of log price regressed on three components plus the encoded neighbourhood."""
    d = _complete(_houses(spark, base_dir), PCA_COLUMNS).where(F.col("sale_price").isNotNull())
    scores, _ = pca_scores(d, PCA_COLUMNS, 3)
    data = add_folds(d.select("house_id", "neighborhood", *[v.alias(k) for k, v in scores.items()],
                              F.log("sale_price").alias("label")), "house_id", folds).cache()
    idx = StringIndexer(inputCol="neighborhood", outputCol="nb", handleInvalid="keep", stringOrderType="alphabetAsc")
    asm = VectorAssembler(inputCols=["pc1", "pc2", "pc3", "nb"], outputCol="features")
    linear = _cv_rmse([idx, asm, LinearRegression(featuresCol="features", labelCol="label")], data, folds)
    from pyspark.ml.regression import DecisionTreeRegressor
    tree = _cv_rmse([idx, asm, DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=6,
                                                     maxBins=64)], data, folds)
    return spark.createDataFrame([("linear", linear), ("tree", tree)], "model string, cv_rmse double")


def penalized_regression(spark: SparkSession, base_dir: str, folds: int = 5,
                         penalties=(0.001, 0.01, 0.1)) -> DataFrame:
    """Ridge, lasso and elastic-net coefficients on standardized features with five-fold RMSE."""
    d = _complete(_houses(spark, base_dir), PENALIZED_COLUMNS).where(F.col("sale_price").isNotNull())
    data = add_folds(d.select("house_id", *[F.col(c).cast("double") for c in PENALIZED_COLUMNS],
                              F.log("sale_price").alias("label")), "house_id", folds).cache()
    asm = VectorAssembler(inputCols=PENALIZED_COLUMNS, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    rows = []
    for name, mix in (("ridge", 0.0), ("lasso", 1.0), ("elastic_net", 0.5)):
        best = None
        for reg in penalties:
            lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=mix,
                                  standardization=False)
            rmse = _cv_rmse([asm, scaler, lr], data, folds)
            if best is None or rmse < best[0]:
                best = (rmse, reg)
        model = Pipeline(stages=[asm, scaler, LinearRegression(
            featuresCol="features", labelCol="label", regParam=best[1], elasticNetParam=mix,
            standardization=False)]).fit(data)
        lm = model.stages[-1]
        for c, v in zip(PENALIZED_COLUMNS, lm.coefficients.toArray().tolist()):
            rows.append((name, c, float(v), best[0]))
        rows.append((name, "(intercept)", float(lm.intercept), best[0]))
    return spark.createDataFrame(rows, "model string, feature string, coefficient double, cv_rmse double")


GRADES = {"Ex": 5, "Gd": 4, "TA": 3, "Fa": 2, "Po": 1}


def house_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lot shapes and garage grades merged into fewer levels, and totals over the grades of a house."""
    number = F.create_map(*[F.lit(x) for item in GRADES.items() for x in item])
    overall = [F.col("overall_qual"), F.col("overall_cond")]
    garage = merge_levels(F.col("garage_qual"), {"FaPo": ["Fa", "Po"], "ExGd": ["Ex", "Gd", "TA"]})
    return _houses(spark, base_dir).select(
        "house_id", merge_levels(F.col("lot_shape"), {"IR": ["IR1", "IR2", "IR3"]}).alias("lot_shape"),
        F.coalesce(garage, F.lit("No")).alias("garage_qual"), row_sum(*overall).alias("overall"),
        row_sum(*overall, F.try_element_at(number, "kitchen_qual"), F.try_element_at(number, "garage_qual")).alias("total_qual"))


HOUSE_QUALITY_SCORES_SQL = """
WITH g(grade, n) AS (VALUES ('Po', 1), ('Fa', 2), ('TA', 3), ('Gd', 4), ('Ex', 5)),
h AS (SELECT *, coalesce(overall_qual, 0)::BIGINT + coalesce(overall_cond, 0) AS overall FROM house_listings)
SELECT house_id, CASE WHEN lot_shape IN ('IR1', 'IR2', 'IR3') THEN 'IR' ELSE lot_shape END AS lot_shape,
  CASE WHEN garage_qual IN ('Fa', 'Po') THEN 'FaPo' WHEN garage_qual IN ('Ex', 'Gd', 'TA') THEN 'ExGd'
       ELSE coalesce(garage_qual, 'No') END AS garage_qual,
  overall, overall + coalesce(k.n, 0) + coalesce(q.n, 0) AS total_qual
FROM h LEFT JOIN g k ON k.grade = kitchen_qual LEFT JOIN g q ON q.grade = h.garage_qual
"""


def prepare_houses(df: DataFrame) -> DataFrame:
    """Regression preparation: grades to numbers, 'none' for absent features, medians, derived areas and ages."""
    from quarry.operators.encode import auto_impute
    out = df
    for c in ("kitchen_qual", "bsmt_qual", "garage_qual", "pool_qc"):
        out = out.withColumn(f"{c}_score", F.coalesce(
            F.element_at(F.create_map(*[x for k, v in GRADES.items() for x in (F.lit(k), F.lit(v))]), F.col(c)),
            F.lit(0)).cast("double"))
    for c in ("alley", "fence", "pool_qc", "bsmt_qual", "garage_qual"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("None")))
    out = auto_impute(out, key="house_id", target="sale_price")
    return out.withColumns({
        "total_sf": F.col("total_bsmt_sf") + F.col("first_flr_sf") + F.col("second_flr_sf"),
        "house_age": (F.col("yr_sold") - F.col("year_built")).cast("double"),
        "remod_age": (F.col("yr_sold") - F.col("year_remod_add")).cast("double"),
        "qual_area": F.col("overall_qual") * F.col("gr_liv_area"),
        "log_lot_area": F.log1p("lot_area"),
        "log_living_area": F.log1p("gr_liv_area"),
        "log_total_sf": F.log1p(F.col("total_bsmt_sf") + F.col("first_flr_sf") + F.col("second_flr_sf")),
        "qual_squared": (F.col("overall_qual") * F.col("overall_qual")).cast("double"),
    })


MEASURES = ["lot_frontage", "lot_area", "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "gr_liv_area", "garage_area"]


def encode_houses(df: DataFrame, rare_share: float = 0.01) -> DataFrame:
    """Fully numeric house table: measures capped, gaps filled, levels merged, features derived, text turned into flags.

    Grades become numbers and their text is dropped, as are text columns with one level only
    after merging. Levels rarer than ``rare_share`` share a flag. Only ``sale_price`` may be null,
    and numbers that no house has.
    """
    caps = fence_bounds(df, MEASURES, q1=0.05, q3=0.95)
    capped = df.withColumns({c: clamp(c, lo, hi) for c, (lo, hi) in caps.items()})
    out = prepare_houses(capped).drop("kitchen_qual", "bsmt_qual", "garage_qual", "pool_qc")
    out = out.withColumns({"lot_shape": merge_levels(F.col("lot_shape"), {"IR": ["IR1", "IR2", "IR3"]}),
                           "has_alley": (F.col("alley") != "None").cast("int"), "has_fence": (F.col("fence") != "None").cast("int")})
    texts = [f.name for f in out.schema if f.dataType.simpleString() == "string"]
    return one_hot_wide(rare_encode(out, texts, rare_share), texts, drop_first=True)


def house_price_prep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every house with numbers only, ready for any regression model."""
    return encode_houses(_houses(spark, base_dir))


HOUSE_MODEL_FEATURES = ["overall_qual", "overall_cond", "gr_liv_area", "total_sf", "house_age", "remod_age",
                        "qual_area", "log_lot_area", "garage_area", "full_bath", "bedroom_abv_gr",
                        "kitchen_qual_score", "bsmt_qual_score", "garage_qual_score", "lot_frontage", "mo_sold",
                        "log_living_area", "log_total_sf", "qual_squared"]


def house_price_regression(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Compare regressors of log price by five-fold RMSE and predict the unpriced houses with the best."""
    prepared = prepare_houses(_houses(spark, base_dir))
    from pyspark.ml.feature import OneHotEncoder
    idx = StringIndexer(inputCol="neighborhood", outputCol="nb", handleInvalid="keep")
    onehot = OneHotEncoder(inputCol="nb", outputCol="nb_vec", handleInvalid="keep")
    asm = VectorAssembler(inputCols=HOUSE_MODEL_FEATURES + ["nb"], outputCol="features", handleInvalid="keep")
    lin_asm = VectorAssembler(inputCols=HOUSE_MODEL_FEATURES, outputCol="num", handleInvalid="keep")
    lin_scale = StandardScaler(inputCol="num", outputCol="num_s", withMean=True, withStd=True)
    lin_all = VectorAssembler(inputCols=["num_s", "nb_vec"], outputCol="sf")
    priced = add_folds(prepared.where(F.col("sale_price").isNotNull()).withColumn("label", F.log("sale_price")),
                       "house_id", folds).cache()
    candidates = {
        "ridge": [idx, onehot, lin_asm, lin_scale, lin_all],
        "gradient_boosting": [idx, asm],
    }
    candidates["ridge"].append(LinearRegression(featuresCol="sf", labelCol="label", regParam=0.001))
    candidates["gradient_boosting"].append(GBTRegressor(featuresCol="features", labelCol="label", maxIter=80,
                                                        maxDepth=5, stepSize=0.1, maxBins=64, seed=42))
    scores = {name: _cv_rmse(stages, priced, folds) for name, stages in candidates.items()}
    best = min(scores, key=scores.get)
    model = Pipeline(stages=candidates[best]).fit(priced)
    run = fresh_output_path(spark, "house_price_regression")
    spark.createDataFrame(list(scores.items()), "model string, cv_rmse double").write.parquet(f"{run}/cv_rmse")
    unpriced = prepared.where(F.col("sale_price").isNull())
    out = model.transform(unpriced).select("house_id", F.exp("prediction").alias("predicted_price"))
    out.write.option("header", True).csv(f"{run}/predictions")
    return spark.read.schema("house_id long, predicted_price double").option("header", True).csv(f"{run}/predictions")


def model_leaderboard_regression(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated error, in price units, of eleven regression families on the priced houses."""
    houses = _houses(spark, base_dir)
    texts = [f.name for f in houses.schema if f.dataType.simpleString() == "string"]
    numbers = [c for c in houses.columns if c not in (*texts, "house_id", "sale_price")]
    priced = add_folds(houses.where(F.col("sale_price").isNotNull()), "house_id", folds)
    errors = cross_validated_errors(priced, "house_id", "sale_price", numbers, texts,
                                    ["overall_qual", "gr_liv_area", "total_bsmt_sf", "garage_area", "year_built"])
    return spark.createDataFrame(list(errors.items()), "model string, cv_rmse double")


KMEANS_COLUMNS = ["lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area", "overall_qual", "overall_cond",
                  "year_built", "year_remod_add"]


def _minmax(d: DataFrame, cols: list[str]):
    row = d.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    scaled = []
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        scaled.append((F.lit(0.0) if hi == lo else (F.col(c) - F.lit(lo)) / F.lit(float(hi - lo))).alias(f"s_{c}"))
    return d.select("*", *scaled)


def kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means on min-max scaled house measures; each house with its cluster, distance and total inertia."""
    d = _minmax(_complete(_houses(spark, base_dir), KMEANS_COLUMNS), KMEANS_COLUMNS)
    scols = [f"s_{c}" for c in KMEANS_COLUMNS]
    vec = VectorAssembler(inputCols=scols, outputCol="features").transform(d).cache()
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features").fit(vec)
    centres = model.clusterCenters()
    scored = model.transform(vec)
    dist2 = None
    for i, c in enumerate(scols):
        centre = F.element_at(F.array(*[F.array(*[F.lit(float(ct[j])) for j in range(len(scols))]) for ct in centres]),
                              F.col("prediction") + 1)[i]
        term = (F.col(c) - centre) ** 2
        dist2 = term if dist2 is None else dist2 + term
    out = scored.select("house_id", (F.col("prediction") + 1).cast("int").alias("cluster"), *KMEANS_COLUMNS,
                        F.sqrt(dist2).alias("distance"))
    out = out.cache()
    inertia = out.agg(F.sum(F.col("distance") ** 2)).first()[0]
    profile = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in KMEANS_COLUMNS])
    profile.write.parquet(fresh_output_path(spark, "kmeans_cluster_profiles"))
    return out.select("house_id", "cluster", "distance", F.lit(float(inertia)).alias("inertia"))


def elbow_search(spark: SparkSession, base_dir: str, k_min: int = 2, k_max: int = 19, seed: int = 42) -> DataFrame:
    """K-means inertia for k = 2..19 and the elbow: the k farthest from the chord of the curve."""
    d = _minmax(_complete(_houses(spark, base_dir), KMEANS_COLUMNS), KMEANS_COLUMNS)
    vec = VectorAssembler(inputCols=[f"s_{c}" for c in KMEANS_COLUMNS], outputCol="features").transform(d).cache()
    ks = list(range(k_min, k_max + 1))
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=6) as pool:
        inertia = list(pool.map(lambda k: KMeans(k=k, seed=seed, featuresCol="features").fit(vec).summary.trainingCost, ks))
    x0, y0, x1, y1 = ks[0], inertia[0], ks[-1], inertia[-1]
    dist = [abs((y1 - y0) * k - (x1 - x0) * v + x1 * y0 - y1 * x0) / ((y1 - y0) ** 2 + (x1 - x0) ** 2) ** 0.5
            for k, v in zip(ks, inertia)]
    elbow = ks[int(np.argmax(dist))]
    return spark.createDataFrame([(k, float(v), k == elbow) for k, v in zip(ks, inertia)],
                                 "k int, inertia double, elbow boolean")


def hierarchical_clusters(spark: SparkSession, base_dir: str, linkage: str = "ward", clusters: int = 5,
                          centres: int = 200, seed: int = 42) -> DataFrame:
    """Agglomerative clusters of scaled houses: k-means first reduces rows to weighted centres, which are merged.

    The merge runs on at most ``centres`` weighted points (a fixed-size
    summary), using Lance-Williams updates for complete, average or Ward
    linkage; every house then takes its centre's cluster.
    """
    d = _minmax(_complete(_houses(spark, base_dir), KMEANS_COLUMNS), KMEANS_COLUMNS)
    vec = VectorAssembler(inputCols=[f"s_{c}" for c in KMEANS_COLUMNS], outputCol="features").transform(d).cache()
    n = vec.count()
    km = KMeans(k=min(centres, max(2, n)), seed=seed, featuresCol="features").fit(vec)
    assigned = km.transform(vec)
    sizes = dict(assigned.groupBy("prediction").count().collect())
    pts = np.array(km.clusterCenters())
    ids = sorted(sizes)
    labels = _agglomerate(pts[ids], np.array([sizes[i] for i in ids], dtype=float), linkage, clusters)
    mapping = spark.createDataFrame([(int(i), int(l) + 1) for i, l in zip(ids, labels)], "prediction int, cluster int")
    return assigned.join(F.broadcast(mapping), "prediction").select("house_id", "cluster")


def _agglomerate(points: np.ndarray, weights: np.ndarray, linkage: str, clusters: int) -> list[int]:
    m = len(points)
    diff = points[:, None, :] - points[None, :, :]
    dist = np.sqrt((diff ** 2).sum(-1))
    if linkage == "ward":
        dist = np.sqrt(2 * weights[:, None] * weights[None, :] / (weights[:, None] + weights[None, :])) * dist
    np.fill_diagonal(dist, np.inf)
    size = weights.copy()
    members = {i: [i] for i in range(m)}
    active = set(range(m))
    while len(active) > clusters:
        idx = np.array(sorted(active))
        sub = dist[np.ix_(idx, idx)]
        a, b = np.unravel_index(np.argmin(sub), sub.shape)
        i, j = idx[a], idx[b]
        for k in active - {i, j}:
            if linkage == "complete":
                new = max(dist[i, k], dist[j, k])
            elif linkage == "average":
                new = (size[i] * dist[i, k] + size[j] * dist[j, k]) / (size[i] + size[j])
            else:
                t = size[i] + size[j] + size[k]
                new = np.sqrt(((size[i] + size[k]) * dist[i, k] ** 2 + (size[j] + size[k]) * dist[j, k] ** 2
                               - size[k] * dist[i, j] ** 2) / t)
            dist[i, k] = dist[k, i] = new
        size[i] += size[j]
        members[i] += members.pop(j)
        active.discard(j)
        dist[j, :] = dist[:, j] = np.inf
    labels = [0] * m
    for c, root in enumerate(sorted(active, key=lambda r: min(members[r]))):
        for p in members[root]:
            labels[p] = c
    return labels


def local_outliers(spark: SparkSession, base_dir: str, k: int = 20, cut: int = 4) -> DataFrame:
    """Local outlier factor of every house by size, area and grade; outliers score below the ``cut``-th lowest score."""
    features = ["lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area", "overall_qual"]
    scores = stored(local_outlier_factor(read_table(spark, base_dir, "house_listings").dropna(subset=features), "house_id", features, k))
    lowest = scores.select("score").orderBy("score").limit(cut).agg(F.max("score").alias("limit"))
    return scores.crossJoin(F.broadcast(lowest)).select("house_id", "score", (F.col("score") < F.col("limit")).alias("outlier"))


IMPUTED_COLUMNS = ["lot_frontage", "lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area", "overall_qual", "year_built"]


def imputed_houses(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Sizes, grade and year of every house, gaps filled by the mean of the ``k`` most similar houses that have the value."""
    houses = _houses(spark, base_dir).select("house_id", *[F.col(c).cast("double").alias(c) for c in IMPUTED_COLUMNS])
    return knn_impute(houses, "house_id", IMPUTED_COLUMNS, k)
