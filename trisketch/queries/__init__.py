"""Predefined queries over the standard tables.

Each query takes a SparkSession and the table directory (see ``trisketch.sources.tables``), runs an operator
or job with fixed parameters, and returns a DataFrame. Any data a query persists is written to a new directory
under ``spark.checkpoint.dir``. Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to
the query provides the DuckDB reference implementation, and the tests compare the two.
"""
