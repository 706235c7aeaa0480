"""Analyses over the store and the jobs that run them.

Each module holds operators that take a `Store` (or DataFrames) and return lazy
DataFrames, job functions of (spark, path) that read a store folder and run one
analysis with its standard parameters, and beside each a DuckDB SQL statement
that states the same result over the raw tables.
"""
