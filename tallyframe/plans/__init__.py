"""Named queries.

A query is a function ``(spark, data_dir) -> DataFrame`` over the tables in ``data_dir``; its
keyword arguments are options. Queries that write tables accept ``output``, the directory of a
:class:`~tallyframe.sources.store.Store`, and default to a new shared directory.

If a query can be expressed in SQL, the ``<QUERY>_SQL`` constant below it holds the equivalent
DuckDB statement, and the tests compare the two results.
"""
