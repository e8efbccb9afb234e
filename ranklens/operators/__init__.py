"""Generic operators over ranked-list DataFrames.

Every operator takes DataFrames and column names and returns a lazy
DataFrame; none collects rows to the driver.  Top-k results are cut with
``orderBy().limit()`` (a distributed take-ordered) before any window runs, so
windows without a partition only ever see k rows.
"""
