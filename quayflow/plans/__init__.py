"""Streaming jobs and batch reports, organized by domain.

A job takes `(spark, source, options)` and keyword parameters, streams its feeds into its outputs
and returns their final contents. A report takes `(spark, source)` and returns a DataFrame.
Each is defined alongside the DataFrame transformation that implements it and a `.sql` file with
the equivalent DuckDB query.
"""
