import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from quarry.operators.trees import load_forest, staged_scores


def test_staged_scores_add_up_to_the_model(spark, sf_tiny):
    rows = spark.range(300).selectExpr("double(id % 17) as a", "double(id % 5) as b", "double(id % 17 * (id % 5)) as label")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    model = GBTRegressor(labelCol="label", maxIter=5, maxDepth=3, seed=1).fit(rows)
    path = f"{tempfile.mkdtemp(prefix='quarry-model-')}/trees"
    model.save(path)
    x = np.array([r["features"].toArray() for r in rows.collect()])
    staged = staged_scores(load_forest(spark, path), list(model.treeWeights), x)
    assert np.allclose(staged[:, -1], [r["prediction"] for r in model.transform(rows).collect()]) and staged.shape == (300, 5)
