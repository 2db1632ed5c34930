"""A football data warehouse on Spark.

``sources`` handles file ingestion and table storage. ``functions`` and ``operators`` provide
reusable transformations. ``plans``, ``history`` and ``streaming`` contain the jobs that write to
the warehouse, and ``quality``, ``reports`` and ``models`` query it.
"""
