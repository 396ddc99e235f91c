"""The named jobs. Each is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder with one parquet table per input. Batch jobs only declare
the plan; nothing runs until the caller writes or collects the result.
"""
