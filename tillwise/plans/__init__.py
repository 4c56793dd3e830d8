"""Predefined queries that take a SparkSession and the raw data directory and return a DataFrame.

The queries set the parameters for the retailer's standard reports. Those that run a job write its output
to the scratch directory. Each `*_sql` module provides DuckDB reference SQL to independently validate
the results of the corresponding query module.
"""
