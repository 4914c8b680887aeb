"""Every job and report as a function of ``(spark, tables)``, where ``tables`` is a snapshot folder.

A snapshot holds an installation's tables as ``NAME.parquet``. Reports only read it. Jobs run end to end in a
new state folder initialized from the snapshot, and return what they stored or published. The snapshot is never
modified, so use these queries to test a job, a rule or a cluster size before deploying to production.

The ``*_sql`` modules provide equivalent DuckDB queries wherever the result can be expressed in SQL.
"""
