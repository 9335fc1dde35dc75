"""Named jobs: each reads the tables of a data directory and runs one
operator or plan with the standard run parameters.

Every job has the signature ``job(spark, data_dir) -> DataFrame``. Where a
job's result can be stated in plain SQL, a DuckDB query over the same tables
(registered as views under their table names) sits beside it as a constant
named ``<JOB>_SQL``; the test suite compares the two.
"""
