"""The price catalogue's tables, marts, reports and jobs.

Each module builds DataFrames from DataFrames; ``catalog_queries`` binds them
to a folder of Parquet tables so that every job can be run by name.
"""
