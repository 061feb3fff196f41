"""Whole jobs. Each public job is a function of ``(spark, tables_dir)`` that reads the
reading tables from ``tables_dir`` (one ``<name>.parquet`` per table) and returns its
result as a DataFrame; jobs that store tables write them under the session's shared
checkpoint folder unless given an output folder."""
