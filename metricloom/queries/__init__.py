"""Ready-to-run queries. Each takes ``(spark, data_dir)``, a folder of input tables, and returns a DataFrame.

They run the library with the defaults in :mod:`metricloom.queries.settings`. Queries that write
output use a new folder under ``spark.checkpoint.dir`` and return the written data. The ``sql``
folder holds a plain SQL reference implementation of each exact query, used by the tests.
"""
