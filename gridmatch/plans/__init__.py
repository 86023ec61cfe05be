"""Batch jobs, organized into one package per topic.

Each topic's modules define the jobs as DataFrame transformations. Its ``queries`` module runs them
on a data directory, as ``query(spark, data_dir)``. Queries that write data also accept ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``. If a query can be expressed in
plain SQL, the equivalent ``<query>.sql`` is in the same package.
"""
