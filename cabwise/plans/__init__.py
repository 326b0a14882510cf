"""End-to-end runs over a folder of input tables.

Each function takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; jobs that publish tables write them under ``out_dir`` (default: a
folder per job under ``spark.checkpoint.dir``) and return what they wrote.
"""
