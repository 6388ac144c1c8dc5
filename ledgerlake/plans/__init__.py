"""Batch jobs that chain sources, operators and the pension model.

Each job function takes ``(spark, source_dir)``: ``source_dir`` holds the delivered tables (one Parquet
file or folder per table). Jobs that write place their output in the run's warehouse
(:func:`ledgerlake.session.warehouse_root`) and return DataFrames read back from what they wrote.
"""
