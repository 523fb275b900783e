"""Runnable jobs.  Each takes ``(spark, data_dir)`` -- the folder holding the
input tables as ``<name>.parquet`` -- plus keyword parameters, and returns a
DataFrame."""
