"""Built-in queries over a data directory containing the tables in :mod:`twinsift.sources.tables`.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Companion ``_sql`` modules define the
equivalent DuckDB SQL, using views with the same names as the tables.
"""
