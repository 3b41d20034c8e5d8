"""Structured Streaming jobs.

Each ``start_...`` function starts a job on any feed, live or stored, and resumes from its checkpoint
on restart. Its companion function, which takes ``(spark, data_dir)``, replays the tables in a data
directory through that job and returns the final output.
"""
