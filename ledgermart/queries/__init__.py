"""Predefined queries that run the library's jobs and reports on a folder of Parquet extracts.

Every query takes `(spark, folder)` and returns a DataFrame. The extracts are read-only: queries
that write use an isolated warehouse in shared scratch space and return the data they wrote.
The queries cover Q1 2018; call the underlying functions for other periods.
"""
