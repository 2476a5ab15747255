"""Graph algorithms on edge DataFrames. Intermediate results are saved in the shared directory."""
