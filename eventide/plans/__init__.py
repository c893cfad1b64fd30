"""The analyses, as functions from input DataFrames to result DataFrames."""
