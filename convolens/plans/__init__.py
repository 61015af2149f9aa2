"""End-to-end jobs composed from the operators: each takes DataFrames or paths
and returns a DataFrame (and, for loads, writes its outputs)."""
