"""Batch jobs and reports.

Functions that take DataFrames, sources or paths contain the job logic. The accompanying entry points
take ``(spark, data_dir)``, run the job on the tables in that directory and return the result.
"""
