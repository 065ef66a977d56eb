"""Batch jobs.

Each job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that
write output also take ``lake_root``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
