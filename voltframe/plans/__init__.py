"""End-to-end jobs over the stored tables.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs with side
effects (exports, master tables, streams) write under a new folder in the
cluster's shared checkpoint folder and return what they wrote.
"""
