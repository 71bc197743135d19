"""Parquet table access.

Every job reads its inputs through :func:`read_table`, so filters and column
selections written later reach the Parquet scan (pushed filters, pruned read
schema). Floating-point NaN means "missing" in the analyst's world but sorts
above every number in Spark, so it is turned into SQL NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f"`{field.name}`")
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType))
                        .otherwise(c).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with NaN turned into NULL."""
    return nan_to_null(spark.read.parquet(table_path(base_dir, name)))
