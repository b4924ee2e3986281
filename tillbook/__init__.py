"""tillbook: retail analytics on Apache Spark.

Raw sale lines, customers, products and stores are cleaned, enriched with
exact decimal line economics and published as a star schema of marts.  Data
checks, report queries, customer analytics, streaming ingest and simple
models run on the same DataFrames.  Every job is a composition of built-in
DataFrame operations, so Catalyst plans it and the same code runs on one
machine or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
