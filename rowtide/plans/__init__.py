"""Preconfigured pipelines over a directory of a web shop's change data.

Each plan is a function of ``(spark, data_dir)`` that runs one job or report over the whole input
and returns its result. Plans write to a scratch directory and stop streams once the available data
is processed. To persist the outputs or consume a live topic, call the jobs directly or use the CLI.

Each plan module has a ``*_sql`` counterpart with DuckDB reference queries used by the tests.
"""
