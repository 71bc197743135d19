import math
import random

import numpy as np
import pytest
from quarry.plans.houses import IMPUTED_COLUMNS, imputed_houses


def _brute_force_factor(x, k):
    d = np.round(np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1)), 12)
    np.fill_diagonal(d, np.inf)
    reach = np.sort(d, axis=1)[:, k - 1]
    near = d <= reach[:, None]
    density = np.array([1 / (1e-10 + np.maximum(reach[n], d[i][n]).mean()) for i, n in enumerate(near)])
    return np.array([-density[n].mean() / density[i] for i, n in enumerate(near)])


def _brute_force_fill(x, k=5):
    scaled, out = (x - np.nanmin(x, axis=0)) / (np.nanmax(x, axis=0) - np.nanmin(x, axis=0)), x.copy()
    for i, c in np.argwhere(np.isnan(x)):
        gap = (scaled - scaled[i]) ** 2
        shared = (~np.isnan(gap)).sum(axis=1)
        distance = np.where(np.isnan(x[:, c]) | (shared == 0), np.inf, np.nansum(gap, axis=1) * x.shape[1] / np.maximum(shared, 1))
        near = np.lexsort((np.arange(len(x)), np.sqrt(distance).round(12)))[:k]
        out[i, c] = x[near, c].mean() if np.isfinite(distance[near]).all() else np.nanmean(x[:, c])
    return out


def test_imputation_equals_brute_force(spark, sf_small):
    got = imputed_houses(spark, sf_small).orderBy("house_id").toPandas()
    raw = spark.read.parquet(f"{sf_small}/house_listings.parquet").orderBy("house_id").toPandas()
    assert got.house_id.tolist() == raw.house_id.tolist()
    want = _brute_force_fill(raw[IMPUTED_COLUMNS].to_numpy(float))
    assert np.isclose(got[IMPUTED_COLUMNS].to_numpy(float), want, rtol=1e-9).all()
