"""Text preparation for language model training: filtering, deduplication, decontamination, formatting and packing.

Unless documented otherwise, an operator preserves its input rows and columns and appends its output
columns. Output columns replace input columns of the same name; no other column names are reserved.
"""
