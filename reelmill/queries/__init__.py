"""Job entry points. Each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the input tables defined in ``reelmill.schemas``. Jobs write any output to a new folder under
``spark.checkpoint.dir``; to choose the output path, call the function in ``reelmill.plans`` or ``reelmill.streaming``.

Each module's ``_sql`` counterpart has equivalent DuckDB queries, which the tests use as a reference implementation.
"""
