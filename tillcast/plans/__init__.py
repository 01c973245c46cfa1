"""Batch jobs.

Every job takes a SparkSession and a data directory and returns its main result as a DataFrame. Jobs that write output
also take ``output_dir`` and publish a new version there. It defaults to a new directory under
``spark.checkpoint.dir``.
"""
