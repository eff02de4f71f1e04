"""Read-only query plans, one package per subject area.

Plans take a ``Warehouse`` or DataFrames and return a DataFrame. Each package's ``queries`` module exposes them as
functions that take a session and a directory, and the ``.sql`` files beside it hold the equivalent DuckDB queries.
"""
