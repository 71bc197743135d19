"""Encoding, scaling and imputation fitted by aggregation and applied by projection.

Fitted state (levels, medians, modes, scaling statistics) is one small row
per column or per level and is joined back as a broadcast whose size is
bounded by the schema and the level counts, never by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.profile import q, quantile_expr, to_long
from quarry.session import stored


def merge_levels(column: Column, merged: dict[str, list[str]]) -> Column:
    """Give the levels of each list the list's name; all others, null included, stay as they are."""
    out = column
    for name, levels in merged.items():
        out = F.when(column.isin(levels), F.lit(name)).otherwise(out)
    return out


def row_sum(*columns: Column) -> Column:
    """Sum over columns of a row that skips nulls; 0 if all are null."""
    return sum((F.coalesce(c.cast("long"), F.lit(0)) for c in columns), F.lit(0).cast("long"))


def rare_level_report(df: DataFrame, columns: list[str], target: str,
                      threshold: float = 0.01) -> DataFrame:
    """Per column and level (null is its own level): rows, share, target mean, encoded level."""
    total = df.select(F.count(F.lit(1)).alias("__total"))
    long = to_long(df, columns, ids=[target], value_type="string", keep_nulls=True)
    agg = long.groupBy("column", F.col("value").alias("level")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(q(target)).alias("target_mean"))
    out = agg.crossJoin(F.broadcast(total)).withColumn("share", F.col("rows") / F.col("__total"))
    encoded = F.when(F.col("level").isNotNull() & (F.col("share") < threshold), F.lit("Rare")) \
        .otherwise(F.col("level"))
    return out.select("column", "level", "rows", "share", "target_mean", encoded.alias("encoded"))


def frequent_levels(df: DataFrame, columns: list[str], threshold: float) -> dict[str, list[str]]:
    """Levels whose share of all rows is at least ``threshold`` (at most 1/threshold per column)."""
    total = df.count()
    long = to_long(df, columns, value_type="string")
    rows = (long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= F.lit(threshold * total)).collect())
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["column"]].append(r["value"])
    return out


def rare_encode(df: DataFrame, columns: list[str], threshold: float = 0.01) -> DataFrame:
    """Replace levels rarer than ``threshold`` by 'Rare'; null stays null."""
    keep = frequent_levels(df, columns, threshold)
    return df.withColumns({
        c: F.when(q(c).isNull() | q(c).isin(keep[c]), q(c)).otherwise(F.lit("Rare")) for c in columns})


def level_table(df: DataFrame, columns: list[str], min_levels: int = 1, max_levels: int | None = None,
                drop_first: bool = False) -> DataFrame:
    """Fitted one-hot levels ``(column, level)`` in ascending order, optionally without the first."""
    long = to_long(df, columns, value_type="string")
    levels = long.select("column", F.col("value").alias("level")).distinct()
    counted = levels.groupBy("column").agg(F.sort_array(F.collect_list("level")).alias("levels"))
    cond = F.size("levels") >= min_levels
    if max_levels is not None:
        cond = cond & (F.size("levels") <= max_levels)
    counted = counted.where(cond)
    if drop_first:
        counted = counted.withColumn("levels", F.slice("levels", F.lit(2), F.size("levels")))
    return counted.select("column", F.explode("levels").alias("level"))


def one_hot_long(df: DataFrame, key: str, columns: list[str], min_levels: int = 3,
                 max_levels: int = 10, drop_first: bool = False) -> DataFrame:
    """(key, column, level, value) indicators for columns with ``min..max`` levels."""
    levels = level_table(df, columns, min_levels, max_levels, drop_first)
    long = to_long(df, columns, ids=[key], value_type="string", keep_nulls=True)
    # levels holds at most max_levels rows per column: a schema-bounded broadcast.
    return long.join(F.broadcast(levels), "column").select(
        key, "column", "level", F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def one_hot_wide(df: DataFrame, columns: list[str], drop_first: bool = False,
                 max_levels: int | None = None) -> DataFrame:
    """0/1 ``<col>_<level>`` columns from fitted levels (a fixed schema once fitted).

    Encoded columns are replaced; one with more than ``max_levels`` levels stays as it is.
    """
    fitted: dict[str, list[str]] = {}
    for r in level_table(df, columns, 1, max_levels).collect():
        fitted.setdefault(r["column"], []).append(r["level"])
    new = {f"{c}_{level}": F.coalesce((q(c).cast("string") == F.lit(level)).cast("int"), F.lit(0))
           for c, levels in fitted.items() for level in sorted(levels)[int(drop_first):]}
    return df.withColumns(new).drop(*fitted)


def scale_long(df: DataFrame, key: str, columns: list[str],
               relative_error: float | None = None) -> DataFrame:
    """Standard (population std), robust (median, IQR) and min-max scaled values, long form."""
    long = to_long(df, columns, ids=[key], keep_nulls=True)
    stats = long.groupBy("column").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        quantile_expr(F.col("value"), (0.25, 0.5, 0.75), relative_error).alias("qs"),
        F.min("value").alias("mn"), F.max("value").alias("mx"))
    v = F.col("value")

    def div(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b)

    minmax = F.when(v.isNull(), F.lit(None)).when(F.col("mx") == F.col("mn"), F.lit(0.0)) \
        .otherwise((v - F.col("mn")) / (F.col("mx") - F.col("mn")))
    return long.join(F.broadcast(stats), "column").select(
        key, "column", "value",
        div(v - F.col("mean"), F.col("std")).alias("standard"),
        div(v - F.col("qs")[1], F.col("qs")[2] - F.col("qs")[0]).alias("robust"),
        minmax.alias("minmax"))


def mode_values(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Commonest non-null value per column, ties to the smallest (counted distributedly)."""
    counts = to_long(df, columns, value_type="string").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    # Highest count first, then the smallest string.
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    top = counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1)
    return {r["column"]: r["value"] for r in top.collect()}


def median_values(df: DataFrame, columns: list[str], relative_error: float | None = None) -> dict:
    """Exact median per column of its non-null values."""
    rows = to_long(df, columns).groupBy("column").agg(
        quantile_expr(F.col("value"), (0.5,), relative_error)[0].alias("m")).collect()
    return {r["column"]: r["m"] for r in rows}


def auto_impute(df: DataFrame, key: str, target: str | None, max_levels: int = 20,
                relative_error: float | None = None) -> DataFrame:
    """Fill text columns of at most ``max_levels`` levels with their mode and numeric ones with their median."""
    from quarry.operators.profile import column_counts, numeric_columns, string_columns
    skip = {key, target}
    texts = string_columns(df, exclude=skip)
    nums = numeric_columns(df, exclude=skip)
    counts = {r["column"]: r["distinct"] for r in column_counts(df, texts).collect()} if texts else {}
    small_texts = [c for c in texts if counts.get(c, 0) <= max_levels]
    modes = mode_values(df, small_texts) if small_texts else {}
    medians = median_values(df, nums, relative_error) if nums else {}
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for c, m in modes.items():
        fills[c] = F.coalesce(q(c), F.lit(m))
    for c, m in medians.items():
        if m is not None:
            fills[c] = F.coalesce(q(c), F.lit(m).cast(types[c]))
    return df.withColumns(fills)


def title_of(name_col: str = "name") -> Column:
    n = q(name_col)
    after = F.substring(n, F.instr(n, ", ") + 2, F.length(n))
    return F.when(F.instr(n, ", ") > 0, F.trim(F.substring_index(after, ".", 1)))


def group_median_fill(df: DataFrame, value: str, group: Column, group_name: str = "group",
                      relative_error: float | None = None) -> DataFrame:
    """Add ``<value>_filled``: the value, or its group's exact median when null."""
    keyed = df.withColumn(group_name, group)
    # Stored, the medians show their size: few of them go to all tasks, so a large group's rows stay spread.
    med = stored(keyed.groupBy(group_name).agg(
        quantile_expr(q(value), (0.5,), relative_error)[0].alias("__median")))
    return (keyed.join(med, group_name, "left")
            .withColumn(f"{value}_filled", F.coalesce(q(value), F.col("__median"))).drop("__median"))


def quantile_edges(df: DataFrame, column: str, bins: int = 5,
                   relative_error: float | None = None) -> list[float]:
    """Exact quantile cut points at 0, 1/bins, ..., 1 with repeated edges merged."""
    probs = [i / bins for i in range(bins + 1)]
    row = df.agg(quantile_expr(q(column), probs, relative_error).alias("e")).first()
    edges = []
    for e in row["e"] or []:
        if not edges or e != edges[-1]:
            edges.append(e)
    return edges


def assign_bins(value: Column, edges: list[float]) -> tuple[Column, Column, Column]:
    """(bin, lower, upper) for right-closed bins over ``edges``; the first bin includes its lower edge."""
    bin_no = F.lit(None).cast("int")
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    if len(edges) == 1:
        cond = value == F.lit(edges[0])
        return (F.when(cond, F.lit(1)), F.when(cond, F.lit(edges[0])), F.when(cond, F.lit(edges[0])))
    for i in range(len(edges) - 1, 0, -1):
        lo, hi = edges[i - 1], edges[i]
        cond = (value > F.lit(lo)) & (value <= F.lit(hi)) if i > 1 else (value >= F.lit(lo)) & (value <= F.lit(hi))
        bin_no = F.when(cond, F.lit(i)).otherwise(bin_no)
        lower = F.when(cond, F.lit(lo)).otherwise(lower)
        upper = F.when(cond, F.lit(hi)).otherwise(upper)
    return bin_no, lower, upper


def age_band(age: Column, young: float = 21, mature: float = 50) -> Column:
    """'young' up to ``young``, 'mature' up to ``mature``, 'senior' above; null for null."""
    return (F.when(age <= young, "young").when(age <= mature, "mature")
            .when(age > mature, "senior"))
