"""Runnable jobs and reports over a folder of input tables.

Each function here takes ``(spark, tables_dir)``: ``tables_dir`` holds one
Parquet dataset per input table (``yellow_trips``, ``green_trips``,
``taxi_zones``, ``dim_location``, ``bronze_files``, ``pipeline_runs``).  The
functions read the tables, run the library's operators and plans with the
default parameters below, and return a DataFrame.  Jobs that write (Bronze,
Silver, Gold, ledger) write under a fresh folder of the shared checkpoint
folder and return what they wrote, read back.
"""
