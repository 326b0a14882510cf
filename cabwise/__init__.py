"""cabwise: night-shift employee transport analytics on Spark.

Every job is a function from DataFrames to a DataFrame (or to a written table or
fitted model).  Column-level building blocks live in ``cabwise.functions``,
table readers and writers in ``cabwise.sources``, table-to-table jobs in
``cabwise.operators``, end-to-end runs over a folder of tables in
``cabwise.plans`` and incremental (streaming) jobs in ``cabwise.streaming``.
"""

__version__ = "0.1.0"
