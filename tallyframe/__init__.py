"""PySpark operators and jobs for retail invoices and flight summaries.

``functions`` builds column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` reads and writes them, ``jobs`` and ``streaming`` ingest input files into tables, and
``plans`` defines the named queries.
"""

__version__ = "0.1.0"
