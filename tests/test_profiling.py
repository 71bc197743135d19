import pytest
from pyspark.sql import functions as F

from quarry.operators import encode, profile
from quarry.plans import profiling as P
from tests.helpers import assert_matches_sql

CASES = [
    (P.table_overview, P.TABLE_OVERVIEW_SQL), (P.column_roles, P.COLUMN_ROLES_SQL),
    (P.category_summary, P.CATEGORY_SUMMARY_SQL), (P.numeric_summary, P.NUMERIC_SUMMARY_SQL),
    (P.histogram, P.HISTOGRAM_SQL), (P.box_summary, P.BOX_SUMMARY_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL), (P.correlated_columns, P.CORRELATED_COLUMNS_SQL),
    (P.missing_summary, P.MISSING_SUMMARY_SQL), (P.missing_vs_target, P.MISSING_VS_TARGET_SQL),
    (P.group_impute, P.GROUP_IMPUTE_SQL), (P.outlier_fences, P.OUTLIER_FENCES_SQL),
    (P.outlier_rows, P.OUTLIER_ROWS_SQL), (P.cap_outliers, P.CAP_OUTLIERS_SQL),
    (P.encoding_candidates, P.ENCODING_CANDIDATES_SQL), (P.rare_encode, P.RARE_ENCODE_SQL),
    (P.one_hot_encode, P.ONE_HOT_ENCODE_SQL), (P.scale_columns, P.SCALE_COLUMNS_SQL),
    (P.age_sex_segments, P.AGE_SEX_SEGMENTS_SQL), (P.survival_pivot, P.SURVIVAL_PIVOT_SQL),
    (P.quantile_bins, P.QUANTILE_BINS_SQL), (P.missing_patterns, P.MISSING_PATTERNS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_jobs_match_sql(spark, sf_small, fn, sql):
    assert_matches_sql(fn(spark, sf_small), sql, sf_small)


def test_missing_patterns_counts(spark, sf_small):
    out = P.missing_patterns(spark, sf_small)
    rows = out.collect()
    total = spark.read.parquet(f"{sf_small}/house_listings.parquet").count()
    assert sum(r["rows"] for r in rows) == total
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    for r in rows:
        assert len(r["null_columns"]) == r["pattern"].count("1")


def test_auto_impute_leaves_only_target_nulls(spark, sf_small):
    out = P.auto_impute(spark, sf_small)
    src = spark.read.parquet(f"{sf_small}/house_listings.parquet")
    assert out.columns == src.columns and out.count() == src.count()
    nulls = out.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in out.columns]).first().asDict()
    texts = dict(profile.column_counts(src, profile.string_columns(src)).select("column", "distinct").collect())
    for c, n in nulls.items():
        if c == "sale_price" or texts.get(c, 0) > 20:
            continue
        assert n == 0, c


def test_quantile_bins_ties_share_a_bin(spark):
    # Made-up fares with heavy ties.
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate([1, 1, 1, 1, 1, 2, 3, 4, 5, None])],
                               "passenger_id long, fare double")
    edges = encode.quantile_edges(df, "fare", 5)
    assert [round(e, 9) for e in edges] == [1.0, 1.8, 3.4, 5.0]
    b, lo, hi = encode.assign_bins(F.col("fare"), edges)
    rows = df.select("fare", b.alias("bin")).collect()
    ones = {r["bin"] for r in rows if r["fare"] == 1.0}
    assert ones == {1}
    assert [r["bin"] for r in rows if r["fare"] is None] == [None]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, x double")
    rows = profile.histogram(df, ["x"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0]
    assert rows[0]["lower"] == rows[0]["upper"] == 5.0


def test_one_hot_wide_keeps_what_it_does_not_encode(spark):
    from quarry.operators.encode import one_hot_wide
    df = spark.createDataFrame([(i, f"n{i}", "xy"[i % 2]) for i in range(11)], "id long, many string, few string")
    assert one_hot_wide(df, ["many", "few"], drop_first=True, max_levels=10).columns == ["id", "many", "few_y"]


def test_median_fill_leaves_a_large_group_spread(spark):
    from quarry.operators.encode import group_median_fill
    rows = spark.range(0, 20_000, 1, 4).select("id", F.when(F.col("id") % 2 == 0, F.col("id").cast("double")).alias("age"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        filled = group_median_fill(rows, "age", F.when(F.col("id") < 19_000, "Mr").otherwise("Dr"))
        tasks = filled.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert {tuple(r) for r in filled.where("age IS NULL").select("group", "age_filled").distinct().collect()} == {("Mr", 9_499.0), ("Dr", 19_499.0)}
        assert max(r["count"] for r in tasks) == 5_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
