"""Online-shop invoice lines: cleaning, product naming, customer profiles, baskets and rules.

The invoice table is the largest input and is skewed: one wholesale customer
holds about a tenth of all rows and one country most of them. Every job here
aggregates with map-side partial aggregation before any shuffle, so a hot
key costs one partial row per task rather than one giant reducer input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import baskets as B
from quarry.operators.outliers import clamp
from quarry.operators.profile import quantile_expr
from quarry.session import stored, write_table
from quarry.sources.tables import nan_to_null, table_path

# Declared schema of raw invoice lines.
RETAIL_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()), T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()), T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()), T.StructField("country", T.StringType()),
])


def read_retail_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(spark.read.schema(RETAIL_SCHEMA).parquet(table_path(base_dir, "retail_lines")))


def clean_lines(lines: DataFrame, q_low: float = 0.01, q_high: float = 0.99, factor: float = 1.5,
                relative_error: float | None = None) -> DataFrame:
    """Drop incomplete, cancelled and non-positive lines, then clamp quantity and price to wide fences."""
    kept = lines.na.drop().where(~F.col("invoice").contains("C") & (F.col("quantity") > 0) & (F.col("price") > 0))
    kept = kept.withColumn("quantity", F.col("quantity").cast("double"))
    row = kept.agg(quantile_expr(F.col("quantity"), (q_low, q_high), relative_error).alias("qq"),
                   quantile_expr(F.col("price"), (q_low, q_high), relative_error).alias("pq")).first()
    out = kept
    for name, qs in (("quantity", row["qq"]), ("price", row["pq"])):
        if qs is None:
            continue
        r = qs[1] - qs[0]
        out = out.withColumn(name, clamp(name, qs[0] - factor * r, qs[1] + factor * r))
    return out.select(*[f.name for f in RETAIL_SCHEMA.fields])


def retail_lines_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned invoice lines, written as a new table run and read back."""
    return write_table(clean_lines(read_retail_lines(spark, base_dir)), spark, "retail_lines_clean")


RETAIL_LINES_CLEAN_SQL = """
WITH k AS (
  SELECT invoice, stock_code, description, quantity::DOUBLE AS quantity, invoice_date, price, customer_id, country
  FROM retail_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
    AND invoice_date IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
    AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0
), f AS (
  SELECT quantile_cont(quantity, 0.01) AS q1, quantile_cont(quantity, 0.99) AS q99,
         quantile_cont(price, 0.01) AS p1, quantile_cont(price, 0.99) AS p99 FROM k
)
SELECT invoice, stock_code, description,
  CASE WHEN quantity > q99 + 1.5 * (q99 - q1) THEN q99 + 1.5 * (q99 - q1)
       WHEN quantity < q1 - 1.5 * (q99 - q1) THEN q1 - 1.5 * (q99 - q1) ELSE quantity END AS quantity,
  invoice_date,
  CASE WHEN price > p99 + 1.5 * (p99 - p1) THEN p99 + 1.5 * (p99 - p1)
       WHEN price < p1 - 1.5 * (p99 - p1) THEN p1 - 1.5 * (p99 - p1) ELSE price END AS price,
  customer_id, country
FROM k, f
"""


def stock_descriptions(lines: DataFrame) -> DataFrame:
    """Description of each code's earliest line (ties: smallest text) and its number of variants."""
    d = lines.where(F.col("description").isNotNull())
    return d.groupBy("stock_code").agg(
        F.min(F.struct("invoice_date", "description")).getField("description").alias("description"),
        F.count_distinct("description").alias("n_variants"))


def stock_code_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One display name per stock code."""
    return stock_descriptions(read_retail_lines(spark, base_dir))


STOCK_CODE_DESCRIPTIONS_SQL = """
SELECT stock_code, arg_min(description, (invoice_date, description)) AS description,
  count(DISTINCT description) AS n_variants
FROM retail_lines WHERE description IS NOT NULL GROUP BY stock_code
"""


def customer_summary(lines: DataFrame) -> DataFrame:
    """Per customer: home country, invoices, cancellations, lines, spend, first and last purchase."""
    known = lines.where(F.col("customer_id").isNotNull())
    cancelled = F.col("invoice").startswith("C")
    main = known.groupBy("customer_id").agg(
        F.count_distinct(F.when(~cancelled, F.col("invoice"))).alias("invoices"),
        F.count_distinct(F.when(cancelled, F.col("invoice"))).alias("cancellations"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("price")).alias("spend"),
        F.min(F.when(~cancelled, F.col("invoice_date"))).alias("first_purchase"),
        F.max(F.when(~cancelled, F.col("invoice_date"))).alias("last_purchase"))
    per_country = known.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy(F.col("n").desc(), F.col("country"))
    home = per_country.withColumn("rk", F.row_number().over(w)).where("rk = 1").select("customer_id", "country")
    return main.join(home, "customer_id").select(
        "customer_id", "country", "invoices", "cancellations", "lines", "spend", "first_purchase", "last_purchase")


def customer_basket_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-customer aggregate behind retail profiling."""
    return customer_summary(read_retail_lines(spark, base_dir))


CUSTOMER_BASKET_SUMMARY_SQL = """
WITH k AS (SELECT * FROM retail_lines WHERE customer_id IS NOT NULL),
home AS (SELECT customer_id, arg_min(country, (-n, country)) AS country FROM
  (SELECT customer_id, country, count(*) AS n FROM k GROUP BY ALL) GROUP BY customer_id)
SELECT k.customer_id, any_value(home.country) AS country,
  count(DISTINCT invoice) FILTER (WHERE NOT starts_with(invoice, 'C')) AS invoices,
  count(DISTINCT invoice) FILTER (WHERE starts_with(invoice, 'C')) AS cancellations,
  count(*) AS lines, sum(quantity * price) AS spend,
  min(invoice_date) FILTER (WHERE NOT starts_with(invoice, 'C')) AS first_purchase,
  max(invoice_date) FILTER (WHERE NOT starts_with(invoice, 'C')) AS last_purchase
FROM k JOIN home USING (customer_id) GROUP BY k.customer_id
"""


def approx_monthly_customers(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct customers per country and month (HyperLogLog++), with exact line counts.

    rsd = 0.02 keeps the 95% error near 4% for large groups; small groups are
    counted almost exactly by the sketch's sparse mode.
    """
    lines = read_retail_lines(spark, base_dir).where(F.col("customer_id").isNotNull())
    return lines.groupBy("country", F.trunc(F.to_date("invoice_date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count(F.lit(1)).alias("lines"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month up to the last one."""
    bought = lines.where(F.col("customer_id").isNotNull() & ~F.col("invoice").startswith("C") & (F.col("quantity") > 0) & (F.col("price") > 0))
    month = F.trunc("invoice_date", "month")
    months = bought.select("customer_id", month.alias("month")).distinct()  # a customer has one row a month from here on
    cohorts = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    active = stored(cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    # Months times months at most, whatever the number of customers.
    sizes = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("customers"))
    last = active.agg(F.max("month").alias("last"))
    grid = sizes.crossJoin(F.broadcast(last)).withColumn("month", F.explode(F.expr("sequence(cohort, last, interval 1 month)")))
    joined = grid.join(active, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("long"))
    return joined.select("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customers", "active",
                         (F.col("active") / F.col("customers")).alias("retention"))


def retail_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer retention by month of first purchase."""
    return cohort_retention(read_retail_lines(spark, base_dir))


RETAIL_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM retail_lines
  WHERE customer_id IS NOT NULL AND invoice NOT LIKE 'C%' AND quantity > 0 AND price > 0
), c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM c GROUP BY cohort),
g AS (SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month FROM s)
SELECT g.cohort, date_diff('month', g.cohort, g.month)::INT AS months_since, customers, count(c.customer_id) AS active,
  count(c.customer_id) / customers AS retention
FROM g LEFT JOIN c ON c.cohort = g.cohort AND c.month = g.month GROUP BY g.cohort, g.month, customers
"""


def country_baskets(spark: SparkSession, base_dir: str, country: str) -> DataFrame:
    lines = clean_lines(read_retail_lines(spark, base_dir)).where(F.col("country") == country)
    return B.baskets(lines, "invoice", "stock_code", "quantity")


def retail_frequent_itemsets(spark: SparkSession, base_dir: str, country: str = "Nordavia",
                             min_support: float = 0.01) -> DataFrame:
    """Sets of stock codes bought together in at least ``min_support`` of one country's invoices."""
    sets, _ = B.frequent_itemsets(country_baskets(spark, base_dir, country), min_support)
    return sets


def retail_country_rules(spark: SparkSession, base_dir: str, country: str = "Nordavia",
                         min_support: float = 0.01) -> DataFrame:
    """Association rules between stock codes in one country's invoices, written as a table."""
    sets, _ = B.frequent_itemsets(country_baskets(spark, base_dir, country), min_support)
    return write_table(B.association_rules(sets, min_support), spark, "retail_country_rules")


def retail_rule_recommendations(spark: SparkSession, base_dir: str, country: str = "Nordavia",
                                min_support: float = 0.01, seeds: list[str] | None = None,
                                rec_count: int = 1) -> DataFrame:
    """Codes to recommend beside each seed code, by the lift of rules that contain the seed."""
    sets, _ = B.frequent_itemsets(country_baskets(spark, base_dir, country), min_support)
    rules = B.association_rules(sets, min_support)
    seed_df = spark.createDataFrame([(s,) for s in seeds], "seed_code string") if seeds else None
    return B.rule_recommendations(rules, seed_df, rec_count)


def retail_basket_recommendations(spark: SparkSession, base_dir: str, country: str = "Nordavia",
                                  min_support: float = 0.01, rec_count: int = 3) -> DataFrame:
    """For every invoice of one country, products to suggest beside those in the basket."""
    own = stored(country_baskets(spark, base_dir, country))
    rules = stored(B.association_rules(B.frequent_itemsets(own, min_support)[0], min_support))
    return B.basket_recommendations(own, rules, rec_count).withColumnRenamed("basket", "invoice")


def retail_daily_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue and cancellations per country, computed as a stream over invoice lines."""
    from quarry.session import fresh_output_path
    from quarry.streaming.batches import table_source
    from quarry.streaming.retail_revenue import run_revenue_stream
    source, file_glob = table_source(spark, base_dir, "retail_lines")
    return run_revenue_stream(spark, source, fresh_output_path(spark, "retail_revenue"), file_glob=file_glob)


RETAIL_DAILY_REVENUE_SQL = """
WITH d AS (SELECT DISTINCT *, invoice_date::DATE AS day FROM retail_lines)
SELECT country, day, count(*) AS lines, count(DISTINCT invoice) AS invoices,
  coalesce(sum(quantity * price) FILTER (WHERE NOT starts_with(invoice, 'C')), 0.0) AS revenue,
  coalesce(sum(-quantity * price) FILTER (WHERE starts_with(invoice, 'C')), 0.0) AS cancelled,
  count(DISTINCT customer_id) AS customers
FROM d GROUP BY country, day
"""
