"""Tables kept current by key, where a load rewrites only the buckets that its keys fall into.

Rows are dealt over a fixed number of buckets by a hash of their key. A load first writes new files
for the buckets it touches, then a manifest: a row for each bucket, naming the folder that holds it.
The load counts once its manifest is complete, so one that stops halfway leaves the table as it was.
Loads carry increasing numbers; one that was applied already is skipped, so a rerun changes nothing.
Earlier files are never altered, and readers that opened the table before a load keep their state.
One load at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import stored
from quarry.streaming.batches import complete_batches, subfolders, write_batch


class KeyedTable:
    """The table at ``root``: at most one row for each value of ``keys``, in ``buckets`` parts.

    ``merge`` gets stored and new rows of the same keys together, all under ``schema``, and
    returns one row for each key. ``buckets`` is fixed by the first load; choose it so that a
    bucket of the grown table holds some GB. A bucket may consist of many files.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType | str,
                 merge: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.root, self.keys, self.merge = spark, root.rstrip("/"), keys, merge
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.buckets = buckets

    def _state(self) -> tuple[int, int, dict[int, str]]:
        """Number of the newest load, number of buckets, and the folder of every bucket that has rows."""
        done = complete_batches(self.spark, f"{self.root}/manifest")
        if not done:
            return -1, self.buckets, {}
        rows = self.spark.read.schema("bucket int, folder string, buckets int").parquet(done[max(done)]).collect()
        return max(done), rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows if r["folder"]}

    def _rows(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The table as the newest complete load left it."""
        return self._rows(sorted(self._state()[2].values()))

    def upsert(self, rows: DataFrame, load: int) -> bool:
        """Merge ``rows`` into the table as load number ``load``; False if that load or a later one is in it already."""
        newest, buckets, folders = self._state()
        if load <= newest:
            return False
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        touched = set(range(buckets))
        if folders:
            rows = stored(rows)
            touched = {r[0] for r in rows.select(bucket).distinct().collect()}
            rows = self._rows([folders[b] for b in sorted(touched & set(folders))]).unionByName(rows)
        merged = self.merge(rows).select(*self.schema.names).withColumn("bucket", bucket)
        written = write_batch(merged.hint("rebalance", F.col("bucket")), f"{self.root}/rows", load, ["bucket"])
        current = {b: folder for b, folder in folders.items() if b not in touched}
        current |= {int(name.split("=")[1]): folder for name, folder in subfolders(self.spark, written).items() if name.startswith("bucket=")}
        manifest = [(b, current.get(b), buckets) for b in range(buckets)]
        write_batch(self.spark.createDataFrame(manifest, "bucket int, folder string, buckets int").coalesce(1), f"{self.root}/manifest", load)
        return True
