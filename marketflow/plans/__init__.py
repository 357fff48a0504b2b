"""Jobs and named queries: each reads the recorded tables of a data folder and returns a DataFrame."""
