"""End-to-end jobs.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables as ``<name>.parquet``, and returns one lazy result DataFrame.
"""
