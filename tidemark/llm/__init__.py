"""Operators that prepare text and vectors for training language models.

Each module holds one operator: its general functions take DataFrames and
column names, and one function of ``(spark, root)`` applies it to a folder of
input tables.
"""
