"""Named jobs: each reads the landed tables from a folder and returns a DataFrame.

Every job is a function ``(spark, folder) -> DataFrame``.  Where a job's
result can be stated in SQL, the module also holds that statement as a
constant named for what it computes; the tests run it in DuckDB over the
same tables and compare.
"""
