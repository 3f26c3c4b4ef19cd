"""lendscope: credit-risk analytics on Spark DataFrames.

The package validates and scores whole tables (or streams) of loan applications,
applies the early-warning rules, summarises the decision portfolio, and builds the
credit models behind the scores: profiling, cleaning, feature engineering,
rebalancing, training and evaluation.

Layout:
    functions/  column-expression helpers (rounding, hashing, text and dates)
    sources/    readers and writers (parquet tables, JSON lines, CSV, decision store)
    operators/  DataFrame -> DataFrame operators (validation, risk, rules, profiling, ...)
    models/     pyspark.ml Estimators that MLlib lacks, plus preprocessing stages
    plans/      end-to-end jobs that read the credit tables from a folder
    streaming/  Structured Streaming versions of assessment and portfolio counts
"""

__version__ = "0.1.0"
