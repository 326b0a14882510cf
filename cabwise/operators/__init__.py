"""Table-level jobs: DataFrames in, DataFrame out."""
