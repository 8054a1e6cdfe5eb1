"""The jobs: order fact, RFM and segments, timelines, geography, cohorts,
data quality, reports, features, clustering and classification.

Each module holds DataFrame-level functions (taking and returning DataFrames)
and thin ``*_job(spark, data_dir)`` functions that load the tables and run
them. Where a result can be stated in SQL, the module also carries a reference
query (``*_SQL``) for DuckDB over the same tables, used by the tests.
"""
