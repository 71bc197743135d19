import math

import pytest

from quarry.plans import houses, ranking
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (ranking.all_ratings_union, ranking.ALL_RATINGS_UNION_SQL),
    (houses.house_quality_scores, houses.HOUSE_QUALITY_SCORES_SQL),
])
def test_jobs_match_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sql, sf_small)
