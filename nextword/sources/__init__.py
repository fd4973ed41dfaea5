"""Readers and writers of the corpus, count, component and model layouts.

Parquet is the working store; the tab-separated text layouts exist for exchange with
tools built around those text files. Parsers take a DataFrame with a `line`
column, so they serve text files read with `read_lines` and tables of stored lines alike.
"""
