"""Domain transforms: plain functions from DataFrames to DataFrames."""
