"""reviewlens: product-review analytics and rating prediction on Spark.

The package turns multi-line review and product dumps into typed Parquet
tables, summarizes scores, helpfulness and reviewer activity, builds sparse
features, and trains and compares ALS and factorization-machine models.
Every operator is a function from DataFrames to DataFrames; callers own the
SparkSession.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
