"""Operators for preparing language-model training text.

Each module holds one operator: DataFrames in, DataFrames out. Nothing outside
this subpackage imports it.
"""
