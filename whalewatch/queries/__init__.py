"""Ready-to-run jobs over a folder of raw tables.

Each function takes a Spark session and the folder holding the raw Parquet
tables, applies the operators with the production defaults and returns a
DataFrame. Constants ending in ``_SQL`` state the same result as plain SQL
over the raw tables, for cross-checking in another engine.
"""
