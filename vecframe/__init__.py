"""vecframe: collections of keyed rows with embedding vectors, processed as Spark jobs.

A collection is a Parquet directory whose field metadata records the primary key,
vector dimensions and string length limits. Every operator takes and returns
DataFrames, so Catalyst plans the scans, joins and shuffles; NumPy runs only
inside tasks for vector arithmetic.
"""

__version__ = "0.1.0"
