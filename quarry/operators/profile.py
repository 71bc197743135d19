"""Table profiling in one pass per question, for any number of columns.

Columns are turned into long ``(column, value)`` rows inside the scan stage
(``unpivot`` is a projection, so it adds no shuffle), and every statistic is
then one ``groupBy("column")`` with map-side partial aggregation. The final
merge of different columns runs in different tasks, so wide tables profile
in parallel rather than in one reducer.

Exact quantiles use Spark's ``percentile`` (linear interpolation, like the
analyst's tools); its buffer holds one count per distinct value of a column,
so pass ``relative_error`` to switch to the bounded-memory
``percentile_approx`` for very high-cardinality columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def q(name: str) -> Column:
    """Column reference that survives spaces and leading digits in names."""
    return F.col(f"`{name}`")


def to_long(df: DataFrame, columns: list[str], ids: list[str] = (), value_type: str = "double",
            keep_nulls: bool = False) -> DataFrame:
    """Rows ``(ids..., column, value)`` for the given columns, cast to one type."""
    cast = df.select(*[q(i) for i in ids], *[q(c).cast(value_type).alias(c) for c in columns])
    long = cast.unpivot(list(ids), columns, "column", "value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def quantile_expr(value: Column, probs, relative_error: float | None = None) -> Column:
    """Exact (default) or approximate quantiles of ``value`` at ``probs`` as an array."""
    probs = [float(p) for p in probs]
    if relative_error:
        return F.percentile_approx(value, probs, int(round(1.0 / relative_error))).cast("array<double>")
    return F.percentile(value, F.array(*[F.lit(p) for p in probs]))


def column_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: data type, rows, nulls and non-null distinct values.

    Distinct values are found by a distributed ``(column, value)`` de-duplication
    rather than per-column hash sets in one task.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = to_long(df, columns, value_type="string", keep_nulls=True)
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
    )
    spark = df.sparkSession
    meta = spark.createDataFrame([(c, types[c], i) for i, c in enumerate(columns)],
                                 "column string, data_type string, position int")
    return meta.join(stats, "column", "left").select(
        "column", "data_type", "position", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))


def table_overview(df: DataFrame, probs=(0.0, 0.05, 0.5, 0.95, 0.99, 1.0),
                   relative_error: float | None = None) -> DataFrame:
    """Type, rows, nulls, distinct values and six quantiles for every column."""
    counts = column_counts(df)
    nums = numeric_columns(df)
    names = ["q0", "q05", "q50", "q95", "q99", "q100"]
    if nums:
        qs = (to_long(df, nums).groupBy("column")
              .agg(quantile_expr(F.col("value"), probs, relative_error).alias("qs"))
              .select("column", *[F.col("qs")[i].alias(n) for i, n in enumerate(names)]))
        out = counts.join(qs, "column", "left")
    else:
        out = counts.select("*", *[F.lit(None).cast("double").alias(n) for n in names])
    return out.select("column", "data_type", "rows", "nulls", "distinct", *names)


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """Role of each column: 'timestamp', 'categorical', 'cardinal' (high-cardinality text) or 'numeric'."""
    counts = column_counts(df)
    dtype = F.col("data_type")
    role = (F.when(dtype.startswith("timestamp") | (dtype == "date"), "timestamp")
            .when(dtype == "string",
                  F.when(F.col("distinct") > car_th, "cardinal").otherwise("categorical"))
            .when(F.col("distinct") < cat_th, "categorical")
            .otherwise("numeric"))
    return counts.select("column", "data_type", "distinct", role.alias("role"), "position")


def columns_with_role(df: DataFrame, role: str, cat_th: int = 10, car_th: int = 20,
                      exclude=()) -> list[str]:
    """Names of the columns of one role, in table order (a small driver-side list)."""
    rows = (column_roles(df, cat_th, car_th).where(F.col("role") == role)
            .orderBy("position").select("column").collect())
    return [r[0] for r in rows if r[0] not in exclude]


def category_summary(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Count, percent of all rows and target mean for every non-null level of each column."""
    total = df.select(F.count(F.lit(1)).alias("__total"))
    long = to_long(df, columns, ids=[target], value_type="string")
    agg = long.groupBy("column", F.col("value").alias("level")).agg(
        F.count(F.lit(1)).alias("count"), F.avg(q(target)).alias("target_mean"))
    return agg.crossJoin(F.broadcast(total)).select(
        "column", "level", "count", (F.lit(100.0) * F.col("count") / F.col("__total")).alias("percent"),
        "target_mean")


NUMERIC_SUMMARY_PROBS = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)


def numeric_summary(df: DataFrame, columns: list[str], target: str | None = None,
                    probs=NUMERIC_SUMMARY_PROBS, relative_error: float | None = None) -> DataFrame:
    """Count, mean, sample std, extremes and quantiles per column, and the mean per target class."""
    ids = [target] if target else []
    long = to_long(df, columns, ids=ids)
    aggs = [F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
            F.max("value").alias("max"),
            quantile_expr(F.col("value"), probs, relative_error).alias("quantiles")]
    if target:
        aggs += [F.avg(F.when(q(target) == 0, F.col("value"))).alias("mean_target0"),
                 F.avg(F.when(q(target) == 1, F.col("value"))).alias("mean_target1")]
    return long.groupBy("column").agg(*aggs)


def histogram(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins per column, empty bins included.

    Bin i holds lower <= x < upper with edges a + i*width; the last bin also
    holds the maximum; a constant column puts everything in bin 0.
    """
    long = to_long(df, columns)
    ranges = long.groupBy("column").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    ranges = ranges.withColumn("width", (F.col("b") - F.col("a")) / F.lit(float(bins)))
    # Bin = number of inner edges at or below the value: exactly the stated rule.
    bin_no = sum((F.when(F.col("a") + F.lit(float(i)) * F.col("width") <= F.col("value"), 1).otherwise(0)
                  for i in range(1, bins)), F.lit(0))
    bin_no = F.when(F.col("width") == 0, F.lit(0)).otherwise(bin_no)
    # One row per column: bounded by the number of columns.
    counted = (long.join(F.broadcast(ranges), "column")
               .groupBy("column", bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select("column", "a", "width",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counted, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("int").alias("bin"),
        (F.col("a") + F.col("bin") * F.col("width")).alias("lower"),
        (F.col("a") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; null when undefined (constant or < 2 rows)."""
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
                  F.regr_sxy(y, x) / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of distinct columns, from one aggregate."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        xa, xb = q(a).cast("double"), q(b).cast("double")
        aggs += [safe_corr(xa, xb).alias(f"r{i}"), F.regr_count(xb, xa).alias(f"n{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        for x, y in ((a, b), (b, a)):
            structs.append(F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"),
                                    F.col(f"r{i}").alias("r"), F.col(f"n{i}").alias("rows")))
    return wide.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def correlated_columns(corr: DataFrame, columns: list[str], threshold: float = 0.90) -> DataFrame:
    """Columns whose |r| with an earlier column exceeds ``threshold``, with the earliest such partner."""
    order = df_positions(corr.sparkSession, columns)
    c = (corr.join(order.withColumnsRenamed({"name": "column_a", "pos": "pos_a"}), "column_a")
         .join(order.withColumnsRenamed({"name": "column_b", "pos": "pos_b"}), "column_b")
         .where((F.col("pos_a") < F.col("pos_b")) & (F.abs("r") > threshold)))
    return c.groupBy(F.col("column_b").alias("column")).agg(
        F.min_by(F.struct("column_a", "r"), F.col("pos_a")).alias("p")
    ).select("column", F.col("p.column_a").alias("partner"), F.col("p.r").alias("r"))


def df_positions(spark, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "name string, pos int")


def missing_summary(df: DataFrame) -> DataFrame:
    """Null count and percentage (half-even, 2 places) of every column that has nulls."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(q(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot(["__rows"], df.columns, "column", "n_miss")
    return long.where(F.col("n_miss") > 0).select(
        "column", F.col("n_miss").cast("long").alias("n_miss"),
        F.bround(F.lit(100.0) * F.col("n_miss") / F.col("__rows"), 2).alias("ratio"))


def columns_with_nulls(df: DataFrame) -> list[str]:
    """Columns having at least one null, in table order (one aggregate, one small row)."""
    row = df.agg(*[F.max(q(c).isNull().cast("int")).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if row[c]]


def missing_vs_target(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Target mean and row count where each column is null (1) and present (0)."""
    flags = df.select(q(target), *[q(c).isNull().cast("int").alias(c) for c in columns])
    long = flags.unpivot([target], columns, "column", "is_null")
    return long.groupBy("column", "is_null").agg(F.count(F.lit(1)).alias("count"),
                                                 F.avg(q(target)).alias("target_mean"))


def missing_patterns(df: DataFrame, columns: list[str]) -> DataFrame:
    """How many rows share each pattern of null columns ('1' null, '0' present)."""
    flags = [F.when(q(c).isNull(), "1").otherwise("0") for c in columns]
    pattern = F.concat(*flags) if flags else F.lit("")
    total = df.select(F.count(F.lit(1)).alias("__total"))
    names = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    agg = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))
    return agg.crossJoin(F.broadcast(total)).select(
        "pattern", "rows", (F.col("rows") / F.col("__total")).alias("share"),
        F.filter(names, lambda n, i: F.substring(F.col("pattern"), i + 1, 1) == "1").alias("null_columns"))


def encoding_candidates(df: DataFrame, useless_share: float = 0.01) -> DataFrame:
    """Columns suited to label encoding ('binary'), one-hot ('one_hot') or dropping ('useless')."""
    types = {f.name: isinstance(f.dataType, NUMERIC_TYPES) for f in df.schema.fields}
    long = to_long(df, df.columns, value_type="string")
    levels = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1)).alias("__total"))
    per_col = levels.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"),
                                           F.min("n").alias("smallest")).crossJoin(F.broadcast(total))
    numeric = df.sparkSession.createDataFrame([(c, n) for c, n in types.items()],
                                              "column string, is_numeric boolean")
    per_col = per_col.join(F.broadcast(numeric), "column")
    kinds = F.array(
        F.when(~F.col("is_numeric") & (F.col("distinct") == 2), F.lit("binary")),
        F.when(F.col("distinct").between(3, 10), F.lit("one_hot")),
        F.when((F.col("distinct") == 2) & (F.col("smallest") / F.col("__total") < useless_share),
               F.lit("useless")))
    return (per_col.select("column", F.explode(kinds).alias("kind"), "distinct")
            .where(F.col("kind").isNotNull()).select("column", "kind", "distinct"))


def box_summary(df: DataFrame, columns: list[str], whisker: float = 1.5,
                relative_error: float | None = None) -> DataFrame:
    """Quartiles, whisker ends within ``whisker`` IQR, and the count of values beyond them."""
    long = to_long(df, columns)
    quart = long.groupBy("column").agg(
        quantile_expr(F.col("value"), (0.25, 0.5, 0.75), relative_error).alias("qs")
    ).select("column", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
             F.col("qs")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(whisker) * iqr, F.col("q3") + F.lit(whisker) * iqr
    # quart has one row per column: a proven-small broadcast.
    joined = long.join(F.broadcast(quart), "column")
    ends = joined.groupBy("column", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("whisker_high"))
    beyond = (long.join(F.broadcast(ends), "column")
              .groupBy("column").agg(F.count_if((F.col("value") < F.col("whisker_low"))
                                                | (F.col("value") > F.col("whisker_high"))).alias("beyond")))
    return ends.join(beyond, "column").select("column", "q1", "median", "q3", "whisker_low",
                                              "whisker_high", "beyond")
