"""Query plans: each function takes DataFrames and returns an unevaluated DataFrame."""
