"""Batch jobs and named queries.

A job takes DataFrames, paths and options. A named query takes `(spark, data_dir)`: it runs a job
or a report on the tables in a data directory with the settings in `defaults`, and writes any output
to a scratch directory. Each `*_sql` module holds plain SQL equivalents of the matching module's queries.
"""
