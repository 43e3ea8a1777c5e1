"""Jobs: compositions of operators that read named tables from a folder.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.  Where a
job's result can be stated in SQL, the statement sits beside it as a
constant named ``<JOB>_SQL``, written for DuckDB over the same tables
registered as views; the tests compare the two.
"""
