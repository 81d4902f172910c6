"""Jobs: each builds one result table from the stored tables (or streams) it reads.

Every job has a DataFrame-level function (inputs in, result out) and a thin wrapper that
takes ``(spark, data_dir)`` and reads the stored tables under ``data_dir``.
"""
