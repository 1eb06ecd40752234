"""Named queries over the post tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the tables as ``<name>.parquet``.
"""
