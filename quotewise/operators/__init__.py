"""DataFrame operators of the quote pipeline, each a function of DataFrames to a DataFrame."""
