"""Batch analyses.

Each analysis is a transformation from DataFrames to a DataFrame. It is paired with an entry point,
named after the result, that takes ``(spark, data_dir)`` and runs it on a dataset directory.
"""
