"""kelpie: PySpark jobs for a chess match warehouse, course reports, tabular
learning, logged agent trajectories and keyed-state streams.

Every operator is a function from DataFrames to a DataFrame built on Spark SQL,
MLlib or Structured Streaming.  ``kelpie.plans`` binds the operators to landed
tables; each plan function takes ``(spark, tables_dir)``.
"""

__all__ = ["session"]
