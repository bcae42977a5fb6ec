"""Report plans for each reporting area; each takes DataFrames and returns DataFrames."""
