"""Whole jobs composed from the operators.

Every function named after a report takes ``(spark, tables_dir)``: the folder
holding the landed Parquet tables (``txn_raw``, ``batch_manifest``,
``txn_csv_lines``). Jobs that write output put it in a fresh folder under
the session's shared ``spark.checkpoint.dir``.
"""
