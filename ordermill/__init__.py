"""Order analytics for an online marketplace, built on Spark.

Queries take ``(spark, source)`` and return a DataFrame. A source is either a directory with one Parquet
table per relation, or a mapping from relation names to DataFrames, such as a warehouse snapshot.
"""

__version__ = "0.1.0"
