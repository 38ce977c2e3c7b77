"""End-to-end jobs over a folder of tables.

Each public job takes ``(spark, tables_dir)``: ``tables_dir`` holds the
inputs as ``<name>.parquet`` (``request_extract``, ``request_history``,
``extract_pages``). Jobs that write tables put them under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""
