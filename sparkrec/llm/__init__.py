"""Preparing text and vectors for language-model training: tokens, filters, de-duplication, packing.

Each module holds one operation on DataFrames and, at its end, a job over a folder of tables.
"""
