"""Continuous curation of raw daily-sales loads: quarantine bad rows, upsert the rest by key.

Loads stream in file order under a declared schema. Each micro-batch
quarantines invalid rows (null or negative sales, with a reason) and merges
its rows into the curated table by the rules of ``quarry.plans.demand``,
rewriting only the buckets that it touches. The micro-batch's number is that of
the load, so a restart from the checkpoint repeats at most the unfinished
micro-batch and counts no load twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.demand import DEMAND_SCHEMA, curated_rows, curated_table, invalid_reason
from quarry.sources.tables import nan_to_null
from quarry.streaming.batches import write_batch


def run_demand_upsert(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None, buckets: int = 64) -> DataFrame:
    """Stream the files of folder ``source`` (optionally only names matching ``file_glob``) into ``root``.

    ``root`` receives curated/, quarantine/ and checkpoint/; the curated table is returned.
    """
    reader = spark.readStream.schema(DEMAND_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    curated = curated_table(spark, f"{root}/curated", buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = nan_to_null(batch).cache()
        write_batch(batch.where(invalid_reason().isNotNull()).withColumn("reason", invalid_reason()), f"{root}/quarantine", batch_id)
        curated.upsert(batch.withColumn("versions", F.lit(1)), batch_id)
        batch.unpersist()

    query = (reader.parquet(source).writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return curated_rows(curated)
