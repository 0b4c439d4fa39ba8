"""Operators that turn raw text into training data.

Each module holds one operator: it takes DataFrames and returns DataFrames, and
runs as Spark jobs from end to end. Nothing outside this subpackage imports it.
"""
