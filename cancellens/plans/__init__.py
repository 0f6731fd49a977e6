"""The jobs: each is a function from input tables to a DataFrame."""
