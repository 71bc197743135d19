"""CSV input: typed reads with quarantine of malformed lines, and folders stacked by header name.

Spark matches CSV columns by position, so a folder whose files order or
omit columns differently is read once per distinct header (each read is a
normal distributed scan of its files) and the reads are stacked by name.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined lines) of CSV files with a header under a declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty
    field is null. Lines that do not fit the schema are not guessed at: they
    go to the quarantine frame with their raw text.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt).option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("timestampNTZFormat", timestamp_format)
           .option("timestampFormat", timestamp_format).option("nullValue", "").option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path)).cache()
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return good, bad


def _headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """File path -> header line of every .csv file in ``folder`` (first line only is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(conf)
    out = {}
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if not st.isFile() or not name.endswith(".csv"):
            continue
        stream = fs.open(st.getPath())
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            line = reader.readLine() or ""
        finally:
            reader.close()
        out[st.getPath().toString()] = [h.strip().strip('"') for h in line.split(",")]
    return out


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every CSV file of ``folder`` stacked by column name; columns a file lacks are null."""
    by_header: dict[tuple, list[str]] = defaultdict(list)
    for path, header in _headers(spark, folder).items():
        by_header[tuple(header)].append(path)
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for header, paths in by_header.items():
        file_schema = T.StructType([T.StructField(h, types.get(h, T.StringType())) for h in header])
        df = (spark.read.schema(file_schema).option("header", True).option("multiLine", True)
              .option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths))
        parts.append(df.select(*[(F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name)
                                 for f in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)
