"""Streaming daily revenue per country from invoice lines, each exact repeat counted once, late rows included.

Per micro-batch: de-duplicate the batch, drop rows already seen (an anti
join against earlier batches' new rows, pruned to the days the batch
touches), store the new rows by day, and recompute the (country, day)
groups the batch touched from all stored rows of those days. Results are
upserts keyed by (country, day): the latest batch that touched a group holds
its value. State is the distinct lines themselves, partitioned by day, so no
watermark is needed and no late row is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.retail import RETAIL_SCHEMA
from quarry.streaming.batches import complete_batches, write_batch

COLUMNS = [f.name for f in RETAIL_SCHEMA.fields]


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines, invoices, revenue, cancellations and customers per country and day."""
    cancelled = F.col("invoice").startswith("C")
    amount = F.col("quantity") * F.col("price")
    return lines.groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice").alias("invoices"),
        F.coalesce(F.sum(F.when(~cancelled, amount)), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(cancelled, -amount)), F.lit(0.0)).alias("cancelled"),
        F.count_distinct("customer_id").alias("customers"))


def _stored(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    done = {b: p for b, p in complete_batches(spark, root).items() if b < before}
    if not done:
        return None
    return reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in done.values()])


def run_revenue_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Stream the files of folder ``source`` into ``root``; return the current (country, day) table."""
    reader = spark.readStream.schema(RETAIL_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    lines_root, results_root = f"{root}/lines", f"{root}/results"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("day", F.to_date("invoice_date")).dropDuplicates(COLUMNS + ["day"]).cache()
        days = [r[0] for r in fresh.select("day").distinct().collect()]
        seen = _stored(spark, lines_root, batch_id)
        if seen is not None:
            old = seen.where(F.col("day").isin(days))
            known = old.select([F.col(c).alias(f"old_{c}") for c in COLUMNS])
            fresh_new = fresh.join(known, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in COLUMNS], "left_anti")
        else:
            old, fresh_new = None, fresh
        write_batch(fresh_new.repartition("day"), lines_root, batch_id, partition_by=["day"])
        current = fresh_new if old is None else old.unionByName(fresh_new)
        write_batch(daily_revenue(current), results_root, batch_id)
        fresh.unpersist()

    query = (lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    done = complete_batches(spark, results_root)
    if not done:
        return spark.createDataFrame([], "country string, day date, lines long, invoices long, revenue double, "
                                         "cancelled double, customers long")
    parts = [spark.read.parquet(p).withColumn("__batch", F.lit(b)) for b, p in done.items()]
    allres = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("country", "day").orderBy(F.col("__batch").desc())
    return allres.withColumn("__rk", F.row_number().over(w)).where("__rk = 1").select(
        "country", "day", "lines", "invoices", "revenue", "cancelled", "customers")
