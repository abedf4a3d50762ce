"""Jobs and reports built from the operators.

Functions that take ``(spark, sf_dir)`` are predefined queries over the source directory ``sf_dir``, which contains
the tables defined in ``wareloom.sources.tables``. Queries that write output use a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a query contains its plain SQL equivalent.
"""
