"""ledgerlens: Spark jobs for auditing ordered records and refreshing call statistics.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
helpers (``functions``), readers and writers (``sources``), end-to-end jobs that
read and write tables (``plans``) and Structured Streaming variants
(``streaming``).  Every operator takes column names or DataFrames as arguments
and leaves physical planning to Spark.
"""

__version__ = "0.1.0"
