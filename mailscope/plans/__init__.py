"""Report, dashboard, check and ingest queries built from the operators.

Each query is a function of DataFrames plus a ``*_from_tables(spark, folder)``
job reading the Parquet tables of a folder; queries that can be stated in
SQL carry that statement beside them as a ``*_SQL`` constant.
"""
