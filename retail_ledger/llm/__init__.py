"""Operators that prepare text corpora: language, quality, privacy, duplicates, mixing, formats.

Each module holds one operator as functions on DataFrames; :mod:`retail_ledger.llm.jobs`
applies them to the tables of a data folder.
"""
