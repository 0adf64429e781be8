"""End-to-end jobs: each reads a folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults, so it can be scheduled as is or composed.
"""
