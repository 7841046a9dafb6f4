"""DataFrame operators of the workforce pay library.

Operators are pure functions from DataFrames (and plain parameters) to lazy
DataFrames. They compose with ``DataFrame.transform`` and never collect rows.
"""
