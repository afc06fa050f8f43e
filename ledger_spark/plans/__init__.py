"""End-to-end jobs and named queries.

A *job* takes DataFrames and directories and writes tables or files. A *query* takes
``(spark, data_dir)``, reads the input tables from ``data_dir`` and returns a DataFrame. Queries
that run a job do so in a new scratch directory.
"""
