"""Operators that prepare web-scale text for training language models.

Every operator is a function over DataFrames; :mod:`costpanel.llm.jobs` applies them to a folder of
tables. Nothing outside this package imports it.
"""
