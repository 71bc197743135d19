import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import audit as A
from quarry.plans import retail as R
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(A.raw_tables_audit, A.RAW_TABLES_AUDIT_SQL), (R.retail_cohort_retention, R.RETAIL_COHORT_RETENTION_SQL)],
                         ids=["audit", "retention"])
def test_jobs_match_sql(spark, data_root, size, job, sql):
    folder = os.path.join(data_root, size)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_checks_on_small_tables(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, "a")], "k long, v string")
    assert tuple(A.repeats(rows, [F.col("k"), F.col("v")]).first()) == (4, 1)
    assert tuple(A.orphans(rows, spark.createDataFrame([(1,), (1,)], "k long"), ["k"]).first()) == (4, 2)
    assert tuple(A.repeats(rows.limit(0), [F.col("k")]).first()) == (0, 0)
