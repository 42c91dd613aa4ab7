"""Runnable queries and jobs.

Each query function takes ``(spark, root)``, where ``root`` is the folder that
holds the raw tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs
take input and output locations, write their collection and report what they did.
"""
