"""End-to-end jobs. Each takes a SparkSession and the folder holding the credit
tables (one parquet file per table), and returns its result as a DataFrame.
Jobs that the data team runs on a schedule also write their tables below the
work folder (see ``lendscope.session``)."""
