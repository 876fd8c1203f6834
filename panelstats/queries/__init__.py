"""Named queries over a folder of raw Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output
to a new scratch folder and read it back. Where a query can be expressed in SQL, the ``sql``
folder holds the equivalent statement, and the tests compare the two results.
"""
