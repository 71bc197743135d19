"""Checks of the raw tables before other jobs rely on them: repeated rows, repeated keys, broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

TABLES = ["retail_lines", "movie_catalog", "movie_ratings", "course_catalog", "course_reviews", "product_reviews", "demand_history",
          "demand_requests", "monthly_traffic", "passenger_manifest", "house_listings"]
KEYS = {"movie_ratings": ["user_id", "movie_id"], "demand_history": ["sale_date", "store", "item"],
        "monthly_traffic": ["series_id", "year(month)", "month(month)"]}
REFERENCES = [("movie_ratings", "movie_catalog", ["movie_id"]), ("course_reviews", "course_catalog", ["course_id"]),
              ("demand_requests", "demand_history", ["store", "item"])]


def repeats(df: DataFrame, keys: list[Column]) -> DataFrame:
    """One row: all rows, and those beyond the first of each key; nulls equal each other.

    Rows are counted by key before they are shuffled, so a row repeated very often costs one row a task.
    """
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
                                         (F.coalesce(F.sum("count"), F.lit(0)) - F.count(F.lit(1))).alias("failures"))


def orphans(df: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """One row: all rows, and those whose ``columns`` no row of ``known`` has; a null reference has no match."""
    references = df.groupBy(*columns).count()
    found = references.join(known.select(*columns).distinct().withColumn("found", F.lit(True)), columns, "left")
    return found.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
                     F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("count"))), F.lit(0)).alias("failures"))


def raw_tables_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures of every check on every raw table, also where there are none."""
    tables = {name: spark.read.parquet(table_path(base_dir, name)) for name in TABLES}
    checks = [(name, "repeated_rows", repeats(df, [F.col(c) for c in df.columns])) for name, df in tables.items()]
    checks += [(name, "repeated_keys", repeats(tables[name], [F.expr(k) for k in keys])) for name, keys in KEYS.items()]
    checks += [(name, "orphans", orphans(tables[name], tables[other], columns)) for name, other, columns in REFERENCES]
    return reduce(DataFrame.unionByName, [found.select(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"),
                                                       F.col("rows").cast("long"), F.col("failures").cast("long")) for name, check, found in checks])


RAW_TABLES_AUDIT_SQL = "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'repeated_rows' AS check_name, (SELECT count(*) FROM {t}) AS rows, "
     f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS failures" for t in TABLES]
    + [f"SELECT '{t}', 'repeated_keys', (SELECT count(*) FROM {t}), "
       f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t}))" for t, keys in KEYS.items()]
    + [f"SELECT '{t}', 'orphans', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE "
       + " AND ".join(f"o.{c} = t.{c}" for c in columns) + f")) FROM {t} t" for t, other, columns in REFERENCES])
