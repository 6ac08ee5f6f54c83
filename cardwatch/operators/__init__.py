"""Functions from DataFrames to DataFrames, which take no paths and write no output tables.

Those that order or join by card or user run a small job when called, to find the busy keys.
"""
