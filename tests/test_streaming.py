import os
import tempfile
from quarry.plans import retail as R
from quarry.streaming.retail_revenue import run_revenue_stream
from tests.helpers import assert_matches_sql


def test_revenue_stream_matches_sql(spark, sf_small):
    assert_matches_sql(R.retail_daily_revenue_stream(spark, sf_small), R.RETAIL_DAILY_REVENUE_SQL, sf_small)


def test_revenue_stream_in_many_batches_and_restart(spark, sf_tiny):
    source, root = (tempfile.mkdtemp(prefix="quarry-revenue-") for _ in range(2))
    spark.read.parquet(f"{sf_tiny}/retail_lines.parquet").repartition(3).write.parquet(f"{source}/lines")
    for _ in range(2):
        got = run_revenue_stream(spark, f"{source}/lines", root, max_files_per_trigger=1)
        assert_matches_sql(got, R.RETAIL_DAILY_REVENUE_SQL, sf_tiny)
