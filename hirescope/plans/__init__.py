"""Named queries that run the library's jobs and reports against a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new
directory in the shared scratch space and return the data read back from it. Where the result can be
expressed in plain SQL, a constant next to the query holds the DuckDB reference SQL, and the tests
compare the two results.
"""
