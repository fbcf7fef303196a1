"""Batch jobs.

Every job takes a SparkSession and a directory of exports and returns a DataFrame. Jobs that write
tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
