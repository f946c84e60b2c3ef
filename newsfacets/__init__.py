"""newsfacets: Spark DataFrame analytics for news items and their social-media popularity.

The package is a set of functions that take and return DataFrames or Columns.
The caller owns the SparkSession; nothing here starts or stops one.

Layout:
    sources    readers and writers with declared schemas (Parquet, CSV, file families)
    functions  Column -> Column building blocks (text cleaning, feedback slices, time parts)
    operators  DataFrame -> DataFrame analyses (counts, co-occurrence, popularity, volume, ...)
    plans      named reports and jobs over a folder of input tables
    streaming  Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
