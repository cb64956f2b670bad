"""Predefined queries over a data folder, each a function `(spark, folder) -> DataFrame`.

`rookery.sources.tables` describes the folder layout. A query that runs a job writes to new paths
under the folder set with `outputs_in`, or to scratch paths by default, and returns the job's
output. Where the result can be expressed in SQL, a `*_SQL` constant next to the query holds a
DuckDB reference implementation, and the tests compare the two.
"""
