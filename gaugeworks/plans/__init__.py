"""Jobs: each function reads a folder of input tables and returns one result DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the input
tables as ``<name>.parquet``. Jobs that write results put them under the
session's shared folder (``spark.checkpoint.dir``).
"""
