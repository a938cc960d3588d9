"""DataFrame operators: each takes DataFrames (and plain parameters) and
returns a DataFrame, leaving storage to ``lotscope.plans``."""
