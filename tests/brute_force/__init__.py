"""Brute-force Python reference implementations of the queries, sharing no code with the library.

Each function is named after its query and returns the expected rows as dicts in column order.
"""
