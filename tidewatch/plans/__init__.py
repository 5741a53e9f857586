"""Predefined queries, each a function `(spark, data_dir) -> DataFrame`.

`data_dir` contains the input tables under their default names, such as `feed_actions.parquet`. A
plan only wires sources to operators or jobs. Plans that publish or write output take an optional
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each plan module has a matching `*_sql` module with reference queries in plain DuckDB SQL. The
tests compare their results.
"""
