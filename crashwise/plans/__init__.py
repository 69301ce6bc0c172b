"""Whole jobs: each takes DataFrames (or a folder of tables) and returns a report."""
