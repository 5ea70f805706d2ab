"""Batch jobs, organized into one package per domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output_dir``; if it is omitted, tables go to a scratch directory that lasts until the application ends. Each
package lists its jobs in ``__all__``, and its ``plain_sql`` module defines reference queries for the tests.
"""
