"""Named queries. Each takes a SparkSession and an input table directory, and returns a DataFrame.

Queries never modify their input. Those that write tables or publish files use a new directory under
``spark.checkpoint.dir``; :mod:`launchboard.jobs` does the same work on a persistent warehouse.

Where a query can be expressed in SQL, ``sql/<query>.sql`` holds a DuckDB reference implementation
that serves as an independent check of the Spark code.
"""
