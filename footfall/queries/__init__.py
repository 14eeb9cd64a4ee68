"""Standard queries over a folder of the site's tables, using the site's default parameters.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. If its job writes output,
it uses a new path under the shared checkpoint folder. Where a query can be expressed in plain SQL,
the adjacent ``_sql`` module provides a DuckDB reference implementation for the tests.
"""
