"""Profiling, outlier, missing-value and encoding jobs on the house and passenger tables.

Every job is a thin binding of a table to an operator in
:mod:`quarry.operators.profile`, :mod:`quarry.operators.outliers` or
:mod:`quarry.operators.encode`; the SQL constants state the same results for
DuckDB and are used as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import encode, outliers, profile
from quarry.sources import read_table

HOUSE_COLUMNS = [
    ("house_id", "bigint"), ("neighborhood", "string"), ("ms_zoning", "string"),
    ("lot_frontage", "double"), ("lot_area", "double"), ("lot_shape", "string"), ("alley", "string"),
    ("overall_qual", "int"), ("overall_cond", "int"), ("year_built", "int"), ("year_remod_add", "int"),
    ("total_bsmt_sf", "double"), ("first_flr_sf", "double"), ("second_flr_sf", "double"),
    ("gr_liv_area", "double"), ("full_bath", "int"), ("bedroom_abv_gr", "int"),
    ("kitchen_qual", "string"), ("bsmt_qual", "string"), ("garage_area", "double"),
    ("garage_qual", "string"), ("pool_qc", "string"), ("fence", "string"), ("mo_sold", "int"),
    ("yr_sold", "int"), ("sale_price", "double"),
]
HOUSE_NUMERIC = [c for c, t in HOUSE_COLUMNS if t != "string" and c != "house_id"]
HOUSE_STRING = [c for c, t in HOUSE_COLUMNS if t == "string"]
PASSENGER_COLUMNS = [
    ("passenger_id", "bigint"), ("survived", "int"), ("pclass", "int"), ("name", "string"),
    ("sex", "string"), ("age", "double"), ("sibsp", "int"), ("parch", "int"), ("ticket", "string"),
    ("fare", "double"), ("cabin", "string"), ("embarked", "string"),
]
CAPPED_HOUSE_COLUMNS = ["lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area"]
SCALED_HOUSE_COLUMNS = ["lot_area", "gr_liv_area", "total_bsmt_sf", "first_flr_sf", "second_flr_sf",
                        "garage_area", "overall_qual", "overall_cond", "year_built", "year_remod_add"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _houses(spark, base_dir):
    return read_table(spark, base_dir, "house_listings")


def _passengers(spark, base_dir):
    return read_table(spark, base_dir, "passenger_manifest")


# ---------------------------------------------------------------- overview and roles

def table_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-scan profile of every house column: type, nulls, distinct values, quantiles."""
    return profile.table_overview(_houses(spark, base_dir))


TABLE_OVERVIEW_SQL = _union([
    f"""SELECT '{c}' AS "column", '{t}' AS data_type, count(*) AS rows,
  count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS "distinct",
  {', '.join(f'{"NULL::DOUBLE" if t == "string" else f"quantile_cont({c}::DOUBLE, {p})"} AS {n}'
             for p, n in [(0.0, 'q0'), (0.05, 'q05'), (0.5, 'q50'), (0.95, 'q95'), (0.99, 'q99'), (1.0, 'q100')])}
FROM house_listings""" for c, t in HOUSE_COLUMNS])


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role of every passenger column from its type and distinct count."""
    return profile.column_roles(_passengers(spark, base_dir)).drop("position")


def _roles_sql(columns, table, cat_th=10, car_th=20):
    parts = []
    for c, t in columns:
        role = (f"CASE WHEN count(DISTINCT {c}) > {car_th} THEN 'cardinal' ELSE 'categorical' END"
                if t == "string" else
                f"CASE WHEN count(DISTINCT {c}) < {cat_th} THEN 'categorical' ELSE 'numeric' END")
        parts.append(f"""SELECT '{c}' AS "column", '{t}' AS data_type, count(DISTINCT {c}) AS "distinct",
  {role} AS role FROM {table}""")
    return _union(parts)


COLUMN_ROLES_SQL = _roles_sql(PASSENGER_COLUMNS, "passenger_manifest")


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level counts, shares and survival rate of every categorical passenger column."""
    df = _passengers(spark, base_dir)
    cats = profile.columns_with_role(df, "categorical", exclude=("survived",))
    return profile.category_summary(df, cats, "survived")


CATEGORY_SUMMARY_SQL = f"""
WITH roles AS ({_roles_sql(PASSENGER_COLUMNS, 'passenger_manifest')}),
long AS ({_union([f'''SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS level, survived FROM passenger_manifest WHERE {c} IS NOT NULL''' for c, _ in PASSENGER_COLUMNS if c != 'survived'])})
SELECT l."column", l.level, count(*) AS "count",
  100.0 * count(*) / (SELECT count(*) FROM passenger_manifest) AS percent, avg(survived) AS target_mean
FROM long l JOIN roles r ON l."column" = r."column" AND r.role = 'categorical'
GROUP BY l."column", l.level
"""


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments, extremes, twelve quantiles and per-class means of numeric passenger columns."""
    df = _passengers(spark, base_dir)
    nums = profile.columns_with_role(df, "numeric")
    return profile.numeric_summary(df, nums, target="survived")


NUMERIC_SUMMARY_SQL = f"""
WITH roles AS ({_roles_sql(PASSENGER_COLUMNS, 'passenger_manifest')}),
long AS ({_union([f'''SELECT '{c}' AS "column", {c}::DOUBLE AS value, survived FROM passenger_manifest WHERE {c} IS NOT NULL''' for c, t in PASSENGER_COLUMNS if t != 'string'])})
SELECT l."column", count(*) AS "count", avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS "min", max(value) AS "max",
  quantile_cont(value, [0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99]) AS quantiles,
  avg(value) FILTER (WHERE survived = 0) AS mean_target0, avg(value) FILTER (WHERE survived = 1) AS mean_target1
FROM long l JOIN roles r ON l."column" = r."column" AND r.role = 'numeric'
GROUP BY l."column"
"""


# ---------------------------------------------------------------- distributions

def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty equal-width bin counts for every numeric house column."""
    df = _houses(spark, base_dir)
    return profile.histogram(df, profile.numeric_columns(df, exclude=("house_id",)), bins=20)


HISTOGRAM_SQL = f"""
WITH long AS ({_union([f'''SELECT '{c}' AS "column", {c}::DOUBLE AS value FROM house_listings WHERE {c} IS NOT NULL''' for c in HOUSE_NUMERIC])}),
r AS (SELECT "column", min(value) AS a, max(value) AS b, (max(value) - min(value)) / 20.0 AS width FROM long GROUP BY "column"),
binned AS (
  SELECT l."column", CASE WHEN r.width = 0 THEN 0 ELSE
    (SELECT count(*) FROM range(1, 20) e(i) WHERE r.a + e.i * r.width <= l.value) END AS bin
  FROM long l JOIN r USING ("column")
), counted AS (SELECT "column", bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT r."column", r.a, r.width, g.bin FROM r, range(0, 20) g(bin))
SELECT grid."column", CAST(grid.bin AS INTEGER) AS bin, a + grid.bin * width AS lower,
  a + (grid.bin + 1) * width AS upper, coalesce(n, 0) AS "count"
FROM grid LEFT JOIN counted ON grid."column" = counted."column" AND grid.bin = counted.bin
"""


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers for every numeric house column."""
    df = _houses(spark, base_dir)
    return profile.box_summary(df, profile.numeric_columns(df, exclude=("house_id",)))


BOX_SUMMARY_SQL = f"""
WITH long AS ({_union([f'''SELECT '{c}' AS "column", {c}::DOUBLE AS value FROM house_listings WHERE {c} IS NOT NULL''' for c in HOUSE_NUMERIC])}),
qs AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3 FROM long GROUP BY "column"),
w AS (SELECT l."column", q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM long l JOIN qs USING ("column") GROUP BY ALL)
SELECT w."column", q1, median, q3, whisker_low, whisker_high,
  (SELECT count(*) FROM long l WHERE l."column" = w."column" AND (l.value < whisker_low OR l.value > whisker_high)) AS beyond
FROM w
"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of numeric house columns on jointly present rows."""
    df = _houses(spark, base_dir)
    return profile.correlation_matrix(df, profile.numeric_columns(df, exclude=("house_id",)))


def _corr_pair_sql(a, b):
    return f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
       THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r,
  regr_count({b}, {a}) AS rows FROM house_listings"""


CORRELATION_MATRIX_SQL = _union([_corr_pair_sql(a, b) for a in HOUSE_NUMERIC for b in HOUSE_NUMERIC if a != b])


def correlated_columns(spark: SparkSession, base_dir: str, threshold: float = 0.90) -> DataFrame:
    """Numeric house columns that nearly duplicate an earlier column (|r| above the threshold)."""
    df = _houses(spark, base_dir)
    cols = profile.numeric_columns(df, exclude=("house_id",))
    return profile.correlated_columns(profile.correlation_matrix(df, cols), cols, threshold)


CORRELATED_COLUMNS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
pos AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(HOUSE_NUMERIC))}) t(name, pos)),
c AS (SELECT m.*, pa.pos AS pos_a FROM m JOIN pos pa ON pa.name = m.column_a JOIN pos pb ON pb.name = m.column_b
      WHERE pa.pos < pb.pos AND abs(r) > 0.90)
SELECT column_b AS "column", arg_min(column_a, pos_a) AS partner, arg_min(r, pos_a) AS r FROM c GROUP BY column_b
"""


# ---------------------------------------------------------------- missing values

def missing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and percentage of every house column that has gaps."""
    return profile.missing_summary(_houses(spark, base_dir))


MISSING_SUMMARY_SQL = "SELECT * FROM (" + _union([
    f"""SELECT '{c}' AS "column", count(*) - count({c}) AS n_miss,
  round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS ratio FROM house_listings"""
    for c, _ in HOUSE_COLUMNS]) + ") WHERE n_miss > 0"


def missing_vs_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate where each gappy passenger column is missing versus present."""
    df = _passengers(spark, base_dir)
    return profile.missing_vs_target(df, "survived", profile.columns_with_nulls(df))


MISSING_VS_TARGET_SQL = f"""
WITH nulls AS (SELECT * FROM ({_union([f'''SELECT '{c}' AS "column", count(*) - count({c}) AS n FROM passenger_manifest''' for c, _ in PASSENGER_COLUMNS])}) WHERE n > 0),
long AS ({_union([f'''SELECT '{c}' AS "column", CAST({c} IS NULL AS INTEGER) AS is_null, survived FROM passenger_manifest''' for c, _ in PASSENGER_COLUMNS])})
SELECT l."column", l.is_null, count(*) AS "count", avg(survived) AS target_mean
FROM long l JOIN nulls USING ("column") GROUP BY ALL
"""


def missing_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which house columns go missing together, and how often."""
    df = _houses(spark, base_dir)
    return profile.missing_patterns(df, profile.columns_with_nulls(df))


MISSING_PATTERNS_SQL = f"""
WITH hn AS (SELECT [{', '.join(f'count(*) - count({c}) > 0' for c, _ in HOUSE_COLUMNS)}] AS has FROM house_listings),
p AS (SELECT [{', '.join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c, _ in HOUSE_COLUMNS)}] AS flags FROM house_listings),
names AS (SELECT [{', '.join(f"'{c}'" for c, _ in HOUSE_COLUMNS)}] AS nm),
f AS (SELECT array_to_string(list_filter(flags, lambda x, i: has[i]), '') AS pattern,
        list_filter(nm, lambda n, i: has[i] AND flags[i] = '1') AS null_columns FROM p, hn, names)
SELECT pattern, count(*) AS rows, count(*) / (SELECT count(*) FROM house_listings) AS share, any_value(null_columns) AS null_columns
FROM f GROUP BY pattern
"""


def auto_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """House table with every gap filled by the column's mode (text) or median (numbers)."""
    return encode.auto_impute(_houses(spark, base_dir), key="house_id", target="sale_price")


def group_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger ages filled with the median age of passengers sharing the same title."""
    df = _passengers(spark, base_dir).select("passenger_id", "name", "age")
    filled = encode.group_median_fill(df, "age", encode.title_of("name"), group_name="title")
    return filled.select("passenger_id", "title", "age", "age_filled",
                         F.col("age").isNull().alias("filled"))


GROUP_IMPUTE_SQL = """
WITH t AS (
  SELECT passenger_id, age, CASE WHEN strpos(name, ', ') > 0 THEN
    trim(split_part(substr(name, strpos(name, ', ') + 2), '.', 1)) END AS title
  FROM passenger_manifest
), m AS (SELECT title, quantile_cont(age, 0.5) AS med FROM t GROUP BY title)
SELECT passenger_id, t.title, age, coalesce(age, m.med) AS age_filled, age IS NULL AS filled
FROM t LEFT JOIN m ON t.title IS NOT DISTINCT FROM m.title
"""


# ---------------------------------------------------------------- outliers

def outlier_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interquartile fences of every numeric house feature and how many values fall outside."""
    df = _houses(spark, base_dir)
    return outliers.fence_counts(df, profile.numeric_columns(df, exclude=("house_id", "sale_price")))


HOUSE_FEATURES = [c for c in HOUSE_NUMERIC if c != "sale_price"]
_FEATURE_LONG = _union([f'''SELECT house_id, '{c}' AS "column", {c}::DOUBLE AS value FROM house_listings WHERE {c} IS NOT NULL''' for c in HOUSE_FEATURES])

OUTLIER_FENCES_SQL = f"""
WITH long AS ({_FEATURE_LONG}),
f AS (SELECT "column", quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
  quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi
  FROM long GROUP BY "column")
SELECT l."column", lo, hi, count(*) FILTER (WHERE value < lo) AS below, count(*) FILTER (WHERE value > hi) AS above,
  count(*) FILTER (WHERE value < lo OR value > hi) > 0 AS has_outliers
FROM long l JOIN f USING ("column") GROUP BY ALL
"""


def outlier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Houses with a feature outside its interquartile fences, one row per flagged value."""
    df = _houses(spark, base_dir)
    return outliers.outlier_rows(df, "house_id", profile.numeric_columns(df, exclude=("house_id", "sale_price")))


OUTLIER_ROWS_SQL = f"""
WITH long AS ({_FEATURE_LONG}),
f AS (SELECT "column", quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
  quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi
  FROM long GROUP BY "column")
SELECT house_id, l."column", value, lo, hi FROM long l JOIN f USING ("column") WHERE value < lo OR value > hi
"""


def cap_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four area columns clamped to their 5-95% fences, with a flag for rows a drop would keep."""
    return outliers.cap_outliers(_houses(spark, base_dir), "house_id", CAPPED_HOUSE_COLUMNS, q1=0.05, q3=0.95)


CAP_OUTLIERS_SQL = f"""
WITH f AS (SELECT {', '.join(f'''quantile_cont({c}, 0.05) - 1.5 * (quantile_cont({c}, 0.95) - quantile_cont({c}, 0.05)) AS lo_{c},
  quantile_cont({c}, 0.95) + 1.5 * (quantile_cont({c}, 0.95) - quantile_cont({c}, 0.05)) AS hi_{c}''' for c in CAPPED_HOUSE_COLUMNS)} FROM house_listings)
SELECT house_id, {', '.join(f'CASE WHEN {c} < lo_{c} THEN lo_{c} WHEN {c} > hi_{c} THEN hi_{c} ELSE {c} END AS {c}' for c in CAPPED_HOUSE_COLUMNS)},
  NOT ({' OR '.join(f'coalesce({c} < lo_{c} OR {c} > hi_{c}, false)' for c in CAPPED_HOUSE_COLUMNS)}) AS kept
FROM house_listings, f
"""


# ---------------------------------------------------------------- encoding and scaling

def encoding_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """House columns suited to label encoding, one-hot encoding or dropping."""
    return profile.encoding_candidates(_houses(spark, base_dir))


ENCODING_CANDIDATES_SQL = f"""
WITH lv AS ({_union([f'''SELECT '{c}' AS "column", {str(t != 'string').lower()} AS is_numeric, CAST({c} AS VARCHAR) AS v, count(*) AS n FROM house_listings WHERE {c} IS NOT NULL GROUP BY ALL''' for c, t in HOUSE_COLUMNS])}),
pc AS (SELECT "column", any_value(is_numeric) AS is_numeric, count(*) AS "distinct", min(n) AS smallest FROM lv GROUP BY "column")
SELECT "column", 'binary' AS kind, "distinct" FROM pc WHERE NOT is_numeric AND "distinct" = 2
UNION ALL SELECT "column", 'one_hot', "distinct" FROM pc WHERE "distinct" BETWEEN 3 AND 10
UNION ALL SELECT "column", 'useless', "distinct" FROM pc WHERE "distinct" = 2
  AND smallest / (SELECT count(*) FROM house_listings) < 0.01
"""


def rare_encode(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Per text level of the house table: share, price mean, and its rare-grouped encoding."""
    df = _houses(spark, base_dir)
    return encode.rare_level_report(df, profile.string_columns(df), "sale_price", threshold)


RARE_ENCODE_SQL = f"""
WITH long AS ({_union([f'''SELECT '{c}' AS "column", {c} AS level, sale_price FROM house_listings''' for c in HOUSE_STRING])}),
a AS (SELECT "column", level, count(*) AS rows, count(*) / (SELECT count(*) FROM house_listings) AS share,
  avg(sale_price) AS target_mean FROM long GROUP BY ALL)
SELECT "column", level, rows, share, target_mean,
  CASE WHEN level IS NOT NULL AND share < 0.01 THEN 'Rare' ELSE level END AS encoded FROM a
"""


def one_hot_encode(spark: SparkSession, base_dir: str, drop_first: bool = False) -> DataFrame:
    """One-hot indicators, long form, for house text columns with 3 to 10 levels."""
    df = _houses(spark, base_dir)
    return encode.one_hot_long(df, "house_id", profile.string_columns(df), 3, 10, drop_first)


ONE_HOT_ENCODE_SQL = f"""
WITH long AS ({_union([f'''SELECT house_id, '{c}' AS "column", {c} AS v FROM house_listings''' for c in HOUSE_STRING])}),
lv AS (SELECT DISTINCT "column", v AS level FROM long WHERE v IS NOT NULL),
ok AS (SELECT "column" FROM lv GROUP BY "column" HAVING count(*) BETWEEN 3 AND 10)
SELECT house_id, l."column", lv.level, coalesce(CAST(l.v = lv.level AS INTEGER), 0) AS value
FROM long l JOIN ok USING ("column") JOIN lv ON lv."column" = l."column"
"""


def scale_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard, robust and min-max scaled values of ten house measures, long form."""
    return encode.scale_long(_houses(spark, base_dir), "house_id", SCALED_HOUSE_COLUMNS)


SCALE_COLUMNS_SQL = f"""
WITH long AS ({_union([f'''SELECT house_id, '{c}' AS "column", {c}::DOUBLE AS value FROM house_listings''' for c in SCALED_HOUSE_COLUMNS])}),
s AS (SELECT "column", avg(value) AS mean, stddev_pop(value) AS std, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) AS q3, min(value) AS mn, max(value) AS mx
  FROM long GROUP BY "column")
SELECT house_id, l."column", value,
  CASE WHEN std <> 0 THEN (value - mean) / std END AS standard,
  CASE WHEN q3 - q1 <> 0 THEN (value - med) / (q3 - q1) END AS robust,
  CASE WHEN value IS NULL THEN NULL WHEN mx = mn THEN 0.0 ELSE (value - mn) / (mx - mn) END AS minmax
FROM long l JOIN s USING ("column")
"""


def quantile_bins(spark: SparkSession, base_dir: str, bins: int = 5) -> DataFrame:
    """Passenger fares in equal-frequency bins cut at exact quantiles; ties share a bin."""
    df = _passengers(spark, base_dir)
    edges = encode.quantile_edges(df, "fare", bins)
    b, lo, hi = encode.assign_bins(F.col("fare"), edges)
    return df.select("passenger_id", "fare", b.cast("int").alias("bin"), lo.alias("lower"), hi.alias("upper"))


QUANTILE_BINS_SQL = """
WITH e AS (SELECT list_sort(list_distinct(quantile_cont(fare, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS ed FROM passenger_manifest),
b AS (SELECT passenger_id, fare, ed, CASE WHEN fare IS NULL THEN NULL WHEN len(ed) = 1 THEN (CASE WHEN fare = ed[1] THEN 1 END)
        ELSE CASE WHEN fare < ed[1] OR fare > ed[len(ed)] THEN NULL
                  ELSE 1 + len(list_filter(ed[2:len(ed) - 1], lambda v: v < fare)) END END AS bin
      FROM passenger_manifest, e)
SELECT passenger_id, fare, CAST(bin AS INTEGER) AS bin, ed[bin] AS lower,
  CASE WHEN len(ed) = 1 THEN ed[bin] ELSE ed[bin + 1] END AS upper FROM b
"""


def age_sex_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger segment = age band crossed with sex."""
    df = _passengers(spark, base_dir)
    band = encode.age_band(F.col("age"))
    return df.select("passenger_id", band.alias("band"), F.concat(band, F.col("sex")).alias("segment"))


AGE_SEX_SEGMENTS_SQL = """
SELECT passenger_id, band, band || sex AS segment FROM (
  SELECT passenger_id, sex, CASE WHEN age <= 21 THEN 'young' WHEN age <= 50 THEN 'mature'
    WHEN age > 50 THEN 'senior' END AS band FROM passenger_manifest)
"""


def survival_pivot(spark: SparkSession, base_dir: str, ports=("C", "Q", "S")) -> DataFrame:
    """Mean survival by sex (rows) and port of embarkation (columns)."""
    df = _passengers(spark, base_dir).where(F.col("sex").isNotNull() & F.col("embarked").isNotNull())
    return df.groupBy("sex").pivot("embarked", list(ports)).agg(F.avg("survived")).select(
        "sex", *[F.col(p).cast("double").alias(p) for p in ports])


SURVIVAL_PIVOT_SQL = """
SELECT sex, avg(survived) FILTER (WHERE embarked = 'C') AS "C", avg(survived) FILTER (WHERE embarked = 'Q') AS "Q",
  avg(survived) FILTER (WHERE embarked = 'S') AS "S"
FROM passenger_manifest WHERE sex IS NOT NULL AND embarked IS NOT NULL GROUP BY sex
"""
