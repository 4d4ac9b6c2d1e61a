"""DataFrame operators of the screening model; each takes and returns DataFrames."""
