"""Runnable jobs: each reads the tables it needs from a data folder and runs one plan.

Every job takes ``(spark, data_dir, ...)`` and returns a DataFrame; jobs that
publish files also take an output folder, defaulting to a fresh folder under the
session's shared ``spark.checkpoint.dir``.
"""
