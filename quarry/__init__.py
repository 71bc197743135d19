"""quarry: an analyst's toolkit on Spark.

Profiling, cleaning, feature preparation, rating and ranking, A/B tests,
basket analysis, recommenders, text mining, forecasting of many series at
once, clustering and model selection, written as DataFrame / SQL / MLlib
jobs that scale with the cluster rather than with one machine.

Layout:
    quarry.sources    readers for Parquet, CSV folders and spreadsheet workbooks
    quarry.functions  Column-level formulas and small numeric helpers
    quarry.operators  DataFrame -> DataFrame building blocks
    quarry.plans      end-to-end jobs that bind tables to operators
    quarry.streaming  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
