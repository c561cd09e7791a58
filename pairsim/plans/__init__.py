"""Built-in queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that also write files take an optional
`out_dir`, which defaults to scratch storage. Where a query can be expressed in SQL, the matching `*_sql` module
provides a DuckDB reference implementation, and the tests compare the two results.
"""
