"""DataFrame operators: ordering, running totals, statistics, rankings, keys and
load blocks.  Each takes DataFrames and column names and returns a DataFrame."""
