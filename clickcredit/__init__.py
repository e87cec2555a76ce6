"""clickcredit: clickstream sessionization and purchase attribution on Spark.

The package turns a mobile shop's raw app events and billing records into
clean Parquet tables, groups events into user sessions, credits every
purchase to the campaign and channel that brought the user in, and reports
the best-earning campaigns and the most engaging channel of each.

Everything is a function from DataFrames to DataFrames built from Spark's own
operators, so Catalyst plans, prunes and pushes down the whole pipeline.

Sub-packages:

* ``functions``  column expressions (attribute parsing, session ids, event order)
* ``operators``  DataFrame transformations (cleaning, sessions, attribution, reports, profiles)
* ``sources``    readers and writers (raw tables, gzip CSV shards, Parquet, incremental ingest)
* ``plans``      end-to-end jobs over a folder of tables and the command-line job
* ``streaming``  Structured Streaming versions of cleaning, attribution and reports
"""

__version__ = "0.1.0"
