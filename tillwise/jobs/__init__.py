"""Batch jobs that read and validate inputs, run the operators and publish a new output version.

An input is a DataFrame, `table:<name>`, or a path to Parquet or CSV with a header row. Each job is
also a subcommand of `python -m tillwise`.
"""
