"""Reports that take DataFrames, from stored zones or any other source, and return a DataFrame."""
