"""Batch jobs and reports, organized by domain.

Each consists of a DataFrame transformation and a short ``(spark, data_dir)`` entry point that runs
it on a data directory. The ``.sql`` file of the same name defines the result in plain SQL.
"""
